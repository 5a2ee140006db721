"""Data-quality reports over the raw tables: what cleaning keeps and drops.

All reports read the raw tables as landed, before any cleaning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martlet.functions import as_double, col
from martlet.operators.cleaning import present_predicate
from martlet.schemas import RAW_TABLES
from martlet.sources.tables import LANDED_FILE_NAMES, RawTables

# The references between raw tables: (child table, child column, parent table).
REFERENCES = [
    ("order_item", "order_id", "order"),
    ("order_item", "product_id", "product"),
    ("order_item", "coupon_id", "coupons"),
    ("product", "category_id", "product_category"),
    ("product", "supplier_id", "supplier"),
    ("order", "customer_id", "customers"),
    ("login_attempts", "customer_id", "customers"),
]


def report_name(table: str) -> str:
    """Tables are reported under their landed names (``shop_orders``, ``suppliers``)."""
    return LANDED_FILE_NAMES.get(table, table)


def cleaning_counts(df: DataFrame, name: str) -> DataFrame:
    """rows_in, rows_distinct and rows_clean of one table in one aggregation.

    Rows are grouped by their full content once; the group sizes give all
    three counts, so the table is shuffled once.
    """
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    complete = present_predicate(df)
    groups = groups.withColumn("_complete", complete)
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast(T.LongType()).alias("rows_in"),
        F.count(F.lit(1)).alias("rows_distinct"),
        F.count(F.when(col("_complete"), 1)).alias("rows_clean"),
    ).select(F.lit(name).alias("table_name"), "rows_in", "rows_distinct", "rows_clean")


def cleaning_report(tables) -> DataFrame:
    parts = [cleaning_counts(tables[t], report_name(t)) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def _row_json(df: DataFrame):
    return F.to_json(F.struct(*[col(c) for c in df.columns]), {"ignoreNullFields": "false"})


# Copies of one row that a single task writes out again.
COPIES_AT_ONCE = 100_000


def rejected_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows that cleaning removes, with the reason.

    Every row with a null is rejected as ``null_value`` (each copy), straight
    from the scan. Among complete rows, every copy beyond the first is a
    ``duplicate``: copies are counted before the shuffle, and a row copied
    very many times is written out again in runs that are dealt to many tasks.
    """
    def described(rows: DataFrame, reason: str) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), col(df.columns[0]).cast(T.LongType()).alias("id"),
                           F.lit(reason).alias("reason"), _row_json(df).alias("row"))

    complete = present_predicate(df)
    surplus = (df.filter(complete).groupBy(*[col(c) for c in df.columns])
               .agg((F.count(F.lit(1)) - 1).alias("_surplus")).filter("_surplus > 0"))
    step = F.lit(COPIES_AT_ONCE)
    runs = surplus.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), col("_surplus") - 1, step.cast("long"))))
    dealt = runs.repartition(col(df.columns[0]), "_from")
    copies = dealt.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"),
                                                            F.least(step, col("_surplus") - col("_from")))))
    return described(df.filter(~complete), "null_value").unionByName(described(copies, "duplicate"))


def quarantine_rejected_rows(tables) -> DataFrame:
    parts = [rejected_rows(tables[t], report_name(t)) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def dangling_reference_report(tables) -> DataFrame:
    """Child rows, dangling rows and dangling keys for each reference.

    Child keys are reduced to (key, rows) first, so a hot key (a customer
    with very many orders) is one row before the anti-join shuffles.
    """
    parts = []
    for child, column, parent in REFERENCES:
        keys = (tables[child].filter(col(column).isNotNull())
                .groupBy(col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_rows")))
        parent_ids = tables[parent].select(col("id").alias("_pid")).distinct()
        matched = keys.join(parent_ids, col("_k") == col("_pid"), "left")
        dangling = col("_pid").isNull()
        parts.append(matched.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast(T.LongType()).alias("child_rows"),
            F.coalesce(F.sum(F.when(dangling, col("_rows"))), F.lit(0)).cast(T.LongType()).alias("dangling_rows"),
            F.count(F.when(dangling, 1)).alias("dangling_keys"),
        ).select(F.lit(f"{report_name(child)}.{column}").alias("reference"),
                 "child_rows", "dangling_rows", "dangling_keys"))
    return reduce(DataFrame.unionByName, parts).orderBy("reference")


def duplicate_ids(df: DataFrame, name: str) -> DataFrame:
    """Ids whose rows differ in some column: distinct versions and copies per id."""
    first = df.columns[0]
    versions = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy(col(first).alias("_id")).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").cast(T.LongType()).alias("copies"))
    return per_id.filter(col("versions") >= 2).select(
        F.lit(name).alias("table_name"), col("_id").cast(T.LongType()).alias("id"), "versions", "copies")


def duplicate_id_report(tables) -> DataFrame:
    parts = [duplicate_ids(tables[t], report_name(t)) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "id")


# Text labels that group the marts: (reported name, table, column).
LABELS = [
    ("shop_orders.status", "order", "status"),
    ("product.name", "product", "name"),
    ("product_category.name", "product_category", "name"),
    ("suppliers.country", "supplier", "country"),
]


def label_variants_report(tables) -> DataFrame:
    """Label values that differ only by letter case or surrounding spaces.

    The marts compare labels exactly, so 'JP', 'jp' and 'JP ' are three
    countries and 'Done' is not 'done'. For each label column this lists
    every raw value whose trimmed, lower-cased form is shared by another
    value, with the rows holding it: the inputs a data steward would map
    to one label. Values are first reduced to one row each with a count,
    so the per-key window sees only distinct spellings.
    """
    parts = []
    for label, table, column in LABELS:
        values = (tables[table].filter(col(column).isNotNull())
                  .groupBy(col(column).alias("variant")).agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("canonical", F.lower(F.trim(col("variant")))))
        spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
        parts.append(values.withColumn("variants", spellings).filter(col("variants") >= 2).select(
            F.lit(label).alias("label"), "canonical", "variant", "rows", "variants"))
    return reduce(DataFrame.unionByName, parts).orderBy("label", "canonical", "variant")


# What a complete line needs to reach the fact, in the order it is looked for: (column, table, name in the report).
NEEDED = [("order_id", "order", "order"), ("product_id", "product", "product"), ("coupon_id", "coupons", "coupon")]
OUTCOMES = ["no_coupon", "null_value", "duplicate",
            *[f"{fault}_{name}" for _, _, name in NEEDED for fault in ("unknown", "rejected")], "in_fact"]


def lost_sales_report(tables) -> DataFrame:
    """Why each raw order line is or isn't in the fact: lines, units and share of units per outcome.

    A line is counted once, under the first outcome of ``OUTCOMES`` that
    applies. ``unknown`` references name no row at all, ``rejected`` ones only
    rows that cleaning removes. Copies of a line are counted, never written
    out, and lines are summed per product and coupon before those are looked
    up, so a product on very many lines is one row by then.
    """
    items = tables["order_item"]
    units = F.sum(F.coalesce(col("amount"), F.lit(0)))
    complete = present_predicate(items)
    incomplete = items.filter(~complete).groupBy(
        F.when(present_predicate(items.drop("coupon_id")), "no_coupon").otherwise("null_value").alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"), units.alias("units"))

    lines = (items.filter(complete).groupBy(*[col(c) for c in items.columns]).agg(F.count(F.lit(1)).alias("_copies"))
             .withColumn("_outcome", F.lit(None).cast("string")).withColumn("_n", F.lit(1).cast("long"))
             .select("order_id", "product_id", "coupon_id", "_outcome", "_n", col("amount").alias("_units"),
                     (col("_copies") - 1).alias("_surplus"), (col("amount") * (col("_copies") - 1)).alias("_surplus_units")))
    for position, (column, table, name) in enumerate(NEEDED):
        parent = tables[table]
        known = parent.groupBy(col("id").alias("_id")).agg(F.max(present_predicate(parent)).alias("_clean"))
        fault = F.when(col("_clean").isNull(), f"unknown_{name}").when(~col("_clean"), f"rejected_{name}")
        lines = (lines.join(known, col(column) == col("_id"), "left")
                 .groupBy(F.coalesce("_outcome", fault).alias("_outcome"), *[c for c, _, _ in NEEDED[position + 1:]])
                 .agg(*[F.sum(c).alias(c) for c in ("_n", "_units", "_surplus", "_surplus_units")]))
    outcome = F.coalesce("_outcome", F.lit("in_fact"))
    counted = lines.select(F.inline(F.array(*[
        F.struct(o.alias("outcome"), col(n).alias("lines"), col(amount).alias("units"))
        for o, n, amount in ((outcome, "_n", "_units"), (F.lit("duplicate"), "_surplus", "_surplus_units"))])))
    none = lines.sparkSession.createDataFrame([(o, 0, 0) for o in OUTCOMES], "outcome string, lines long, units long")
    total = F.sum("units").over(Window.partitionBy())
    return (none.unionByName(incomplete).unionByName(counted).groupBy("outcome")
            .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
            .withColumn("units_share", F.when(total != 0, as_double(col("units")) / total)).orderBy("outcome"))


def run_lost_sales_report(spark, folder):
    return lost_sales_report(RawTables(spark, folder))


def run_label_variants_report(spark, folder):
    return label_variants_report(RawTables(spark, folder))


def run_cleaning_report(spark, folder):
    return cleaning_report(RawTables(spark, folder))


def run_quarantine_rejected_rows(spark, folder, warehouse=None):
    """Compute rejected rows and store them as table ``quarantine``."""
    from martlet.sources.warehouse import Warehouse

    rejected = quarantine_rejected_rows(RawTables(spark, folder))
    return (warehouse or Warehouse(spark)).replace(rejected, "quarantine")


def run_dangling_reference_report(spark, folder):
    return dangling_reference_report(RawTables(spark, folder))


def run_duplicate_id_report(spark, folder):
    return duplicate_id_report(RawTables(spark, folder))

