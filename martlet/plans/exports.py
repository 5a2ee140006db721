"""Exports that read back exactly, and the month-partitioned fact.

CSV conventions (both directions): a header row, no row-index column,
fields quoted where needed with doubled quotes inside, a null as an
empty field and an empty string as two quotes, timestamps as ISO-8601
text with six fractional digits, doubles in their shortest round-trip
text (``Infinity`` included).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions import month_label
from martlet.plans import modelling as m
from martlet.plans.refresh import FACT_TABLE, MART_ORDER, daily_modelling_refresh
from martlet.session import new_run_dir
from martlet.sources.tables import RawTables
from martlet.sources.warehouse import Warehouse

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Marks a quoted empty field while reading, so it stays distinct from null.
_EMPTY_MARK = "\u0000empty\u0000"

CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "nullValue": "", "emptyValue": '""',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampNTZFormat": ISO_MICROS, "timestampFormat": ISO_MICROS}
CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "emptyValue": _EMPTY_MARK, "timestampNTZFormat": ISO_MICROS, "timestampFormat": ISO_MICROS,
            "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A folder written by ``write_csv``, typed by ``schema``."""
    df = spark.read.schema(schema).options(**CSV_READ).csv(path)
    fixes = [F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
             if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in schema.fields]
    return df.select(*fixes)


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each table as a folder of headered CSV files; report rows read back."""
    counts = []
    for name, df in tables.items():
        path = f"{out_root.rstrip('/')}/{name}"
        write_csv(df, path)
        counts.append((name, read_csv(spark, path, df.schema).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_marts_csv(spark: SparkSession, folder: str, out_root: str, warehouse: Warehouse | None = None):
    """Rebuild the fact and marts, then export each stored table as CSV."""
    warehouse = warehouse or Warehouse(spark)
    daily_modelling_refresh(spark, folder, warehouse)
    return export_tables_csv(spark, {n: warehouse.table(n) for n in [FACT_TABLE] + MART_ORDER}, out_root)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row; timestamps with six fractional digits; nulls omitted."""
    df.write.mode("errorifexists").option("timestampNTZFormat", ISO_MICROS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampNTZFormat", ISO_MICROS).option("mode", "FAILFAST").json(path)


def write_fact_by_month(fact: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Write the fact partitioned by ``order_month``.

    With ``months`` given, only those partitions are replaced (dynamic
    partition overwrite); every other month keeps its files. They are picked
    by ranges of ``created_at``, which reach the scan of the orders. Rows are
    gathered by month before writing; AQE splits large months over tasks.
    """
    if months is not None:
        starts = [F.lit(f"{month}-01").cast("timestamp_ntz") for month in months]
        fact = fact.filter(reduce(or_, [(F.col("created_at") >= s) & (F.col("created_at") < s + F.expr("INTERVAL 1 MONTH"))
                                        for s in starts], F.lit(False)))
    rows = fact.withColumn("order_month", month_label("created_at")).hint("rebalance", "order_month")
    writer = rows.write.mode("overwrite").partitionBy("order_month")
    if months is not None:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.parquet(path).groupBy("order_month").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("order_month"))


# ---------------------------------------------------------------- runners


def run_export_marts_csv(spark, folder):
    return export_marts_csv(spark, folder, new_run_dir(spark, "export"))


def run_export_login_attempts_jsonl(spark, folder):
    logins = RawTables(spark, folder)["login_attempts"]
    path = new_run_dir(spark, "export") + "/login_attempts"
    write_json_lines(logins, path)
    return read_json_lines(spark, path, logins.schema)


def run_order_fact_by_month_partitions(spark, folder, month: str | None = None):
    """Write the partitioned fact, then recompute and replace one month (default: the latest)."""
    path = new_run_dir(spark, "fact_by_month") + "/order_fact2"
    fact = m.fact_of(RawTables(spark, folder))
    write_fact_by_month(fact, path)
    if month is None:
        latest = spark.read.parquet(path).agg(F.max("order_month")).first()[0]
        month = latest
    if month is not None:
        write_fact_by_month(m.fact_of(RawTables(spark, folder)), path, [month])
    return partition_counts(spark, path)


def publish_marts_to_database(spark: SparkSession, folder: str, target, warehouse: Warehouse | None = None):
    """Rebuild the fact and marts, then publish each to the caller's database, replacing tables atomically.

    ``target`` is a ``sources.database.JdbcTarget``; one (table_name,
    row_count) row per table, counted in the database after the swap.
    """
    from martlet.sources.database import publish_tables

    warehouse = warehouse or Warehouse(spark)
    daily_modelling_refresh(spark, folder, warehouse)
    return publish_tables(spark, target, {n: warehouse.table(n) for n in [FACT_TABLE] + MART_ORDER})


def load_table_from_database(spark: SparkSession, target, table: str = "order", column: str = "id",
                             lower: int = 0, upper: int = 1 << 20, slices: int = 8) -> DataFrame:
    """Every row of a database table, read in ``slices`` parallel ranges of ``column``."""
    from martlet.sources.database import read_table_in_slices

    return read_table_in_slices(spark, target, table, column, lower, upper, slices)
