"""Raw tables as landed Parquet files.

The warehouse calls the order table ``order`` and the supplier table
``supplier``; the landed Parquet exports name them ``shop_orders`` and
``suppliers``. ``LANDED_FILE_NAMES`` is that mapping; every other table
keeps its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.schemas import RAW_SCHEMAS, conform

# Warehouse table name -> base name of its landed Parquet file.
LANDED_FILE_NAMES = {
    "order": "shop_orders",
    "order_item": "order_item",
    "product": "product",
    "product_category": "product_category",
    "supplier": "suppliers",
    "coupons": "coupons",
    "customers": "customers",
    "login_attempts": "login_attempts",
}


def landed_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{LANDED_FILE_NAMES.get(table, table)}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Scan one landed raw table, with its required columns typed."""
    df = spark.read.parquet(landed_path(folder, table))
    return conform(df, RAW_SCHEMAS[table])


def raw_row_count(spark: SparkSession, folder: str, table: str) -> int:
    """Row count of a landed table; Parquet answers it from file footers."""
    return spark.read.parquet(landed_path(folder, table)).count()


class RawTables:
    """Lazy access to the raw tables of one landed folder.

    Each table is scanned when first asked for; ``bound(name)`` gives the
    raw row count, an upper bound on the rows any cleaned or filtered form
    of the table can hold, used to decide whether a join side is small
    enough to broadcast.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}
        self._bounds: dict[str, int] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_raw(self.spark, self.folder, table)
        return self._frames[table]

    def bound(self, table: str) -> int:
        if table not in self._bounds:
            self._bounds[table] = raw_row_count(self.spark, self.folder, table)
        return self._bounds[table]

    def byte_bound(self, table: str, row_limit: int) -> int | None:
        """Raw bytes of the table's values, measured only when its rows are within ``row_limit``."""
        from martlet.operators.joins import value_bytes

        key = f"bytes:{table}"
        if key not in self._bounds:
            self._bounds[key] = value_bytes(self[table]) if self.bound(table) <= row_limit else None
        return self._bounds[key]


class CatalogTables(RawTables):
    """The same access over the raw tables of a warehouse (see ``sources.warehouse``)."""

    def __init__(self, warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = conform(self.warehouse.table(table), RAW_SCHEMAS[table])
        return self._frames[table]

    def bound(self, table: str) -> int:
        if table not in self._bounds:
            self._bounds[table] = self.warehouse.table(table).count()
        return self._bounds[table]
