"""Keeping the fact and its aggregates current without rebuilding them.

``FactState`` holds three warehouse tables: the clean orders and clean
order lines seen so far, and the fact built from them. Merging a batch
of raw order and line rows (new, re-sent or late, in any order):

1. The batch is cleaned and reduced to rows not yet in the clean tables.
2. New fact rows are the new orders joined to all lines plus the known
   orders joined to the new lines, then to product and coupons. This is
   exactly the difference between the fact over all rows and the fact
   before, since cleaning keeps one copy of each row and every join is
   an inner equi-join.
3. Fact rows already present (from an interrupted earlier run of the same
   batch) are dropped, then the fact is appended first and the clean
   tables after it. Merging a batch twice, or again after a stop,
   changes nothing.

The state is partitioned by order-id range, and a batch reads only the
ranges its rows fall in (ids grow with arrival, so that is the newest
ranges plus those of late or re-sent rows). Within those, the batch side
is broadcast when its measured size allows, and the state side is first
narrowed with a semi-join on the batch's keys.

Aggregates kept current from the merged rows (``CustomerTotals``,
``MonthlyTotals``) store what each batch adds, sum that on reading, and merge
stored results now and then (see ``sources.results``).

What is stored is decided by the files, not by the session's catalog: a new
process finds the state of the last one and only names it again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import line_revenue, month_label
from martlet.operators.cleaning import clean, drop_null_rows
from martlet.operators.joins import measured_broadcast, merge
from martlet.plans import modelling as m
from martlet.schemas import RAW_SCHEMAS, conform
from martlet.sources.results import BatchResults
from martlet.sources.warehouse import Warehouse, path_exists, quote
from martlet.session import checkpointed


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _all_equal(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c] == right[c] for c in columns])


def new_rows(batch: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Clean ``batch`` rows that are not rows of ``known`` (compared on every column).

    ``known`` is first narrowed to the batch's keys with a semi-join, so
    only matching rows of the large table take part in the comparison.
    """
    fresh = clean(batch)
    keys = fresh.select(key).distinct()
    candidates = known.join(keys, key, "left_semi")
    cols = fresh.columns
    return fresh.join(candidates, _all_equal(fresh, candidates, cols), "left_anti")


# Width of the order-id ranges that partition the incremental state. Ids
# grow with arrival, so a batch touches the newest ranges plus the few
# that late or re-sent rows fall in.
ID_RANGE = 1 << 20


class RangeTable:
    """Rows stored in folders by ``floor(key / width)``, shown through a view without that column.

    Reads for a batch open only the folders its keys fall in, and appends
    only add files. ``_range=-1`` holds no rows; it is written last by the
    first build and tells that the table is complete.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str, schema, width: int = ID_RANGE):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.name, self.key, self.width = name, key, width
        self.columns = [f.name for f in schema.fields]
        self.schema = schema
        self.path = f"{warehouse.root}/{name}/ranges"
        self._built = f"{self.path}/_range=-1"

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self._built}/_SUCCESS")

    def _write(self, df: DataFrame, mode: str, batch: int | None = None) -> None:
        ranged = df.select(*[F.col(f"`{c}`") for c in self.columns]).withColumn(
            "_batch", F.lit(batch).cast("bigint")).withColumn(
            "_range", F.floor(F.col(f"`{self.key}`") / self.width))
        # Few files per range, while large ranges are still split over tasks.
        ranged.hint("rebalance", "_range").write.mode(mode).partitionBy("_range").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Replace all rows (used for the first build)."""
        self._write(df, "overwrite")
        none = self.spark.createDataFrame([], self.schema).withColumn("_batch", F.lit(None).cast("bigint"))
        none.write.mode("overwrite").parquet(self._built)
        self.register()

    def register(self) -> None:
        """Name the stored rows in this session's catalog; a table of that name gives way to the view."""
        wh = self.warehouse
        if wh.exists(self.name) and not wh.is_view(self.name):
            wh.drop(self.name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {wh.qualified(self.name)} AS SELECT "
                       f"{', '.join(quote(c) for c in self.columns)} FROM parquet.`{self.path}`")

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Add rows, tagged with the stream batch that added them."""
        self._write(df, "append", batch)

    def ranges_of(self, keys: DataFrame) -> list[int]:
        """The ranges a set of key values falls in (one value per range reaches the driver)."""
        return sorted(r[0] for r in keys.select(F.floor(F.col(keys.columns[0]) / self.width)).distinct().collect()
                      if r[0] is not None)

    def read(self, ranges: list[int], with_batch: bool = False) -> DataFrame:
        """The rows of some ranges; no other folder is listed."""
        stored = [p for r in ranges if path_exists(self.spark, p := f"{self.path}/_range={r}")]
        rows = self.spark.read.parquet(self._built, *stored)
        return rows.select(*[F.col(f"`{c}`") for c in self.columns], *([F.col("_batch")] if with_batch else []))


class FactState:
    """The fact and the clean inputs it was built from, partitioned by order-id range.

    ``order_fact2`` (or the given name) is a view over the fact rows.
    """

    def __init__(self, warehouse: Warehouse, fact: str = "order_fact2",
                 orders: str = "order_fact2_orders", items: str = "order_fact2_items",
                 with_dimensions: bool = True):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.fact_table, self.orders_table, self.items_table = fact, orders, items
        # Without dimensions the kept rows are the lines themselves (orders joined to lines).
        self.with_dimensions = with_dimensions
        self.orders = RangeTable(warehouse, orders, "id", RAW_SCHEMAS["order"])
        self.items = RangeTable(warehouse, items, "order_id", RAW_SCHEMAS["order_item"])
        self.fact = None

    def _fact_table(self, schema) -> RangeTable:
        if self.fact is None:
            self.fact = RangeTable(self.warehouse, self.fact_table, "order_id", schema)
        return self.fact

    def exists(self) -> bool:
        """Whether the state is stored; if so, its tables are named in this session."""
        fact = RangeTable(self.warehouse, self.fact_table, "order_id", RAW_SCHEMAS["order_item"])
        if not (self.orders.exists() and self.items.exists() and fact.exists()):
            return False
        stored = self.spark.read.parquet(fact._built).drop("_batch")
        for table in (self.orders, self.items, self._fact_table(stored.schema)):
            table.register()
        return True

    def build(self, orders: DataFrame, items: DataFrame, product: DataFrame, coupons: DataFrame) -> None:
        """Full build from a first set of rows; replaces all three tables."""
        o, i = checkpointed(clean(orders)), checkpointed(clean(items))
        fact = self._rows(merge(o, i, "id", "order_id"), product, coupons)
        self.orders.replace(o)
        self.items.replace(i)
        self._fact_table(fact.schema).replace(fact)

    def ensure(self, product: DataFrame, coupons: DataFrame) -> None:
        if not self.exists():
            self.build(_empty(self.spark, RAW_SCHEMAS["order"]), _empty(self.spark, RAW_SCHEMAS["order_item"]),
                       product, coupons)

    def merge_batch(self, orders: DataFrame, items: DataFrame, product: DataFrame, coupons: DataFrame,
                    batch: int | None = None) -> int:
        """Merge raw order and line rows; returns the number of fact rows added.

        Only the order-id ranges the batch touches are read from the state.
        Added fact rows carry ``batch`` (a stream's batch id), so a replay of
        the batch can find the rows it added before a stop.
        """
        orders = checkpointed(conform(orders, RAW_SCHEMAS["order"]))
        items = checkpointed(conform(items, RAW_SCHEMAS["order_item"]))
        ranges = self.orders.ranges_of(self.touched_orders(orders, items))
        if not ranges:
            return 0
        known_o, known_i = self.orders.read(ranges), self.items.read(ranges)
        new_o = checkpointed(new_rows(orders, known_o, "id"))
        new_i = checkpointed(new_rows(items, known_i, "id"))
        n_o, n_i = new_o.count(), new_i.count()
        if n_o == 0 and n_i == 0:
            return 0
        small_o, small_i = measured_broadcast(new_o, n_o), measured_broadcast(new_i, n_i)
        lines = merge(small_o, known_i.unionByName(new_i), "id", "order_id").unionByName(
            merge(known_o, small_i, "id", "order_id"))
        added = checkpointed(self._rows(lines, product, coupons))
        fact = self._fact_table(added.schema)
        present = fact.read(ranges).join(added.select("order_id").distinct(), "order_id", "left_semi")
        added = added.join(present, _all_equal(added, present, added.columns), "left_anti")
        n_added = added.count()
        if n_added:
            fact.append(added, batch)
        if n_o:
            self.orders.append(new_o)
        if n_i:
            self.items.append(new_i)
        return n_added

    def _rows(self, lines: DataFrame, product: DataFrame | None, coupons: DataFrame | None) -> DataFrame:
        return m.order_fact(lines, product, coupons) if self.with_dimensions else lines

    def fact_rows(self, order_ids: DataFrame | None = None) -> DataFrame:
        """Fact rows, all or those of the ranges holding ``order_ids``."""
        if order_ids is None:
            return self.warehouse.table(self.fact_table)
        return self.fact.read(self.fact.ranges_of(order_ids))

    def touched_orders(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        """Ids of the orders a batch can change: its orders and the orders of its lines."""
        o = drop_null_rows(conform(orders, RAW_SCHEMAS["order"])).select(F.col("id").alias("order_id"))
        i = drop_null_rows(conform(items, RAW_SCHEMAS["order_item"])).select("order_id")
        return o.unionByName(i).distinct()


class CustomerTotals(BatchResults):
    """Purchase behaviour per customer, kept current from each batch's new fact rows.

    A batch's deltas are its lines, their exact spend, and the (customer,
    order) pairs that no fact row of another batch already holds.
    """

    def __init__(self, warehouse: Warehouse, name: str = "customer_purchase_behavior"):
        super().__init__(
            warehouse, name, "customer_id long, orders long, spend decimal(38,2), n long",
            "SELECT customer_id, sum(orders) AS purchase_count, "
            "CAST(sum(spend) AS double) / sum(n) AS avg_order_value, CAST(sum(spend) AS double) AS total_spending "
            "FROM {results} GROUP BY customer_id",
            lambda rows: rows.groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.sum("spend").cast(
                "decimal(38,2)").alias("spend"), F.sum("n").alias("n")))

    def apply(self, state: FactState, ranges: list[int], batch: int) -> None:
        rows = state.fact.read(ranges, with_batch=True)
        mine = rows.filter(F.col("_batch") == batch)
        pairs = mine.select("customer_id", "order_id").distinct()
        older = (rows.filter(F.col("_batch").isNull() | (F.col("_batch") != batch))
                 .join(pairs.select("order_id").distinct(), "order_id", "left_semi")
                 .select("customer_id", "order_id").distinct())
        fresh = pairs.join(older, ["customer_id", "order_id"], "left_anti")
        self.add(mine.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(line_revenue()).cast("decimal(38,2)").alias("spend")).join(
            fresh.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")), "customer_id", "left")
            .select("customer_id", F.coalesce("orders", F.lit(0)).alias("orders"), "spend", "n"), batch)


class MonthlyTotals(BatchResults):
    """Units per order month kept current from each batch's new lines."""

    def __init__(self, warehouse: Warehouse, name: str = "monthly_sales"):
        super().__init__(
            warehouse, name, "order_month string, amount long",
            "SELECT order_month, sum(amount) AS amount FROM {results} GROUP BY order_month ORDER BY order_month",
            lambda rows: rows.groupBy("order_month").agg(F.sum("amount").alias("amount")))

    def apply(self, state: FactState, ranges: list[int], batch: int) -> None:
        mine = state.fact.read(ranges, with_batch=True).filter(F.col("_batch") == batch)
        self.add(mine.groupBy(month_label("created_at").alias("order_month")).agg(F.sum("amount").alias("amount")),
                 batch)


def add_batch(state: FactState, totals: CustomerTotals | MonthlyTotals, orders: DataFrame, items: DataFrame,
              product: DataFrame | None, coupons: DataFrame | None, batch: int) -> None:
    """Merge a numbered batch of raw orders and lines into ``state`` and bring ``totals`` up to date."""
    state.merge_batch(orders, items, product, coupons, batch)
    ranges = state.orders.ranges_of(state.touched_orders(orders, items))
    if ranges:
        totals.apply(state, ranges, batch)


class FailureWindows:
    """Failed sign-ins per customer and 10-minute window, whatever order the sign-ins arrive in.

    Distinct failed attempts are stored by id range; repeats of a row share
    its id, so only the ranges of a batch are searched for them. A view
    counts them by window.
    """

    def __init__(self, warehouse: Warehouse, name: str = "login_failure_windows"):
        self.warehouse, self.name = warehouse, name
        self.attempts = RangeTable(warehouse, f"{name}_attempts", "id", RAW_SCHEMAS["login_attempts"])

    def ensure(self) -> None:
        if self.attempts.exists():
            self.attempts.register()
        else:
            self.attempts.replace(_empty(self.warehouse.spark, self.attempts.schema))
        wh = self.warehouse
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.qualified(self.name)} AS SELECT customer_id, w.start AS window_start, "
                     "w.end AS window_end, failures FROM (SELECT customer_id, window(attempted_at, '10 minutes') AS w, "
                     f"count(*) AS failures FROM {wh.qualified(self.attempts.name)} GROUP BY 1, 2)")

    def merge_batch(self, attempts: DataFrame) -> None:
        failed = attempts.filter(~F.col("succeeded"))
        known = self.attempts.read(self.attempts.ranges_of(failed.select("id")))
        self.attempts.append(checkpointed(new_rows(failed, known, "id")))


# ---------------------------------------------------------------- upsert job


def upsert_fact(warehouse: Warehouse, delta_orders: DataFrame, delta_items: DataFrame,
                product: DataFrame, coupons: DataFrame, tables=None) -> int:
    """Merge a batch of order and line rows into ``order_fact2``; returns the fact rows added.

    The merge needs the clean orders and lines the fact was built from,
    which a fact stored by a full rebuild doesn't carry. If they are not
    stored yet, they are built from ``tables``, the raw tables behind it.
    """
    state = FactState(warehouse)
    if not state.exists():
        if tables is None:
            raise ValueError("no merge state in this warehouse: pass the raw tables to build it from")
        state.build(tables["order"], tables["order_item"], product, coupons)
    return state.merge_batch(delta_orders, delta_items, product, coupons)
