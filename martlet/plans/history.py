"""The history of every order's changes, kept from one delivery to the next.

``order_history`` has one row per version of an order: its columns as
delivered, a version number and whether it is the one in force. Rows are
stored by range of order ids. A delivery rewrites only the ranges it has rows
in, into new folders, and then one document names the folders in force (see
``sources.results``). So readers see a delivery wholly or not at all, a stop
midway leaves the table as it was, and a delivery that is sent again is known
by its number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martlet.schemas import RAW_SCHEMAS
from martlet.session import checkpointed, made_here, remove_made_here
from martlet.sources.results import Document
from martlet.sources.warehouse import Warehouse

# Order ids per range; ids grow with arrival, so a delivery falls into few ranges.
ID_RANGE = 1 << 20
# Arrivals of one order that a single task compares at first; far more than orders have.
ARRIVALS_AT_ONCE = 1 << 16


class VersionHistory:
    """Versions of the rows of one raw table, told apart by ``id``."""

    def __init__(self, warehouse: Warehouse, name: str = "order_history", table: str = "order", width: int = ID_RANGE):
        self.warehouse, self.spark, self.name, self.width = warehouse, warehouse.spark, name, width
        self.columns = RAW_SCHEMAS[table].fieldNames()
        self.schema = T.StructType([*RAW_SCHEMAS[table].fields, T.StructField("version", T.LongType()),
                                    T.StructField("is_current", T.BooleanType())])
        self.path = f"{warehouse.root}/{name}/versions"
        self.document = Document(self.spark, f"{self.path}/_current")

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """All versions as of the last finished delivery."""
        return self._read(list((self.document.read() or {"ranges": {}})["ranges"].values()))

    def register(self) -> None:
        """Name the history in this session's catalog, as of the last finished delivery."""
        folders = ",".join((self.document.read() or {"ranges": {}})["ranges"].values())
        if folders:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.warehouse.qualified(self.name)} AS SELECT "
                           f"{', '.join(self.schema.fieldNames())} FROM parquet.`{self.path}/{{{folders}}}`")

    def _with_changes(self, current: DataFrame, delivery: DataFrame, arrival: str) -> DataFrame:
        """Versions in force and delivered rows that differ from the row before them, in order of arrival."""
        content = F.struct(*self.columns)
        delivered = delivery.select(*self.columns, F.lit(None).cast("long").alias("version"),
                                    F.col(arrival).cast("long").alias("_arrival"))
        # Copies that follow each other go first, in parts, so that none of an order's many copies meet later.
        part = Window.partitionBy("id", F.floor(F.col("_arrival") / ARRIVALS_AT_ONCE)).orderBy("_arrival")
        delivered = (delivered.withColumn("_before", F.lag(content).over(part))
                     .filter(F.col("_before").isNull() | ~content.eqNullSafe(F.col("_before"))).drop("_before"))
        known = current.select(*self.columns, "version", F.lit(-1).cast("long").alias("_arrival"))
        in_order = Window.partitionBy("id").orderBy("_arrival")
        return (known.union(delivered).withColumn("_before", F.lag(content).over(in_order))
                .filter(F.col("_before").isNull() | ~content.eqNullSafe(F.col("_before"))).drop("_before"))

    def apply(self, delivery: DataFrame, number: int, arrival: str) -> None:
        """Close the versions that ``delivery`` changes and open new ones.

        ``arrival`` is a column of distinct integers from 0 that put the
        delivered rows in order. A row equal to its id's version in force, in
        every column, adds nothing. Deliveries are numbered upwards; one
        already applied changes nothing.
        """
        state = self.document.read() or {"last": -1, "ranges": {}, "replaced": []}
        if number <= state["last"]:
            self.register()
            return
        delivery = checkpointed(delivery)
        id_range = F.coalesce(F.floor(F.col("id") / self.width), F.lit(-1)).cast("long")
        touched = [str(r[0]) for r in delivery.select(id_range).distinct().collect()]
        old = self._read([state["ranges"][r] for r in touched if r in state["ranges"]])
        changed = self._with_changes(old.filter("is_current"), delivery, arrival)
        in_order = Window.partitionBy("id").orderBy("_arrival")
        # The version in force, if any, comes first; those after it count on from it.
        opened = changed.select(
            *self.columns,
            (F.coalesce(F.first("version").over(in_order), F.lit(1)) + F.row_number().over(in_order) - 1).alias("version"),
            F.lead(F.lit(True), 1, False).over(in_order).alias("_closed"))
        rows = old.filter("not is_current").union(opened.select(*self.columns, "version", (~F.col("_closed"))))
        folder = uuid.uuid4().hex
        written = {r: f"{folder}/_range={r}" for r in touched}
        rows.withColumn("_range", id_range).hint("rebalance", "_range").write.partitionBy("_range").parquet(
            f"{self.path}/{folder}")
        for part in written.values():
            made_here(f"{self.path}/{part}")
        self.document.write({"last": number, "ranges": state["ranges"] | written,
                             "replaced": [state["ranges"][r] for r in touched if r in state["ranges"]]})
        self.register()
        # Readers may still have the last versions open, but not those before them.
        for part in state["replaced"]:
            remove_made_here(self.spark, f"{self.path}/{part}")
