"""Ingestion: land each raw dataset from its files as a warehouse table.

One job per dataset, all of the same shape: a parallel scan of the
source files, typing of the required columns by name (extra columns
kept), and a whole-table replace. Nothing is cleaned on load, and no
intermediate staging file is written.

| table            | source                                             |
| ---------------- | -------------------------------------------------- |
| customers        | CSV exports, aligned by header name                |
| login_attempts   | JSON files: arrays of records or column documents  |
| coupons          | one column-oriented JSON document                  |
| order            | Parquet                                            |
| order_item       | Avro container                                     |
| product          | workbooks, first sheet of each                     |
| product_category | workbooks, first sheet of each                     |
| supplier         | workbooks, first sheet of each                     |
| activities       | CSV files, aligned by header name                  |
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.schemas import RAW_SCHEMAS, conform
from martlet.sources.files import read_avro, read_csv_files, read_json_documents, read_workbooks
from martlet.sources.tables import landed_path
from martlet.sources.warehouse import Warehouse


def typed(df: DataFrame, table: str) -> DataFrame:
    """Cast the required columns of ``table``; a column absent from every file is null.

    Money cells are rounded to the column's scale (cells may hold more
    decimals than cents).
    """
    schema = RAW_SCHEMAS[table]
    for field in schema.fields:
        if field.name in df.columns and "decimal" in field.dataType.simpleString():
            df = df.withColumn(field.name, F.round(F.col(field.name).cast("decimal(38,10)"),
                                                   field.dataType.scale))
    df = conform(df, schema, strict=False)
    required = [f.name for f in schema.fields]
    return df.select(*[F.col(f"`{c}`") for c in required + [c for c in df.columns if c not in required]])


def _store(df: DataFrame, table: str, warehouse: Warehouse | None) -> DataFrame:
    return (warehouse or Warehouse(df.sparkSession)).replace(df, table)


def load_customers(spark: SparkSession, pattern: str) -> DataFrame:
    return typed(read_csv_files(spark, pattern), "customers")


def load_login_attempts(spark: SparkSession, pattern: str, epoch_unit: str = "ms") -> DataFrame:
    return typed(read_json_documents(spark, pattern, epoch_unit), "login_attempts")


def load_coupons(spark: SparkSession, path: str) -> DataFrame:
    return typed(read_json_documents(spark, path), "coupons")


def load_orders(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), RAW_SCHEMAS["order"])


def load_order_items(spark: SparkSession, path: str) -> DataFrame:
    return typed(read_avro(spark, path), "order_item")


def load_workbook_table(spark: SparkSession, pattern: str, table: str, decoder=None) -> DataFrame:
    frame = read_workbooks(spark, pattern) if decoder is None else read_workbooks(spark, pattern, decoder)
    return typed(frame, table)


def ingest_customers(spark, pattern, warehouse=None):
    """Every customer CSV export matching ``pattern`` -> table ``customers``."""
    return _store(load_customers(spark, pattern), "customers", warehouse)


def ingest_login_attempts(spark, pattern, warehouse=None, epoch_unit="ms"):
    """Sign-in JSON files matching ``pattern`` (this dataset's only) -> table ``login_attempts``."""
    return _store(load_login_attempts(spark, pattern, epoch_unit), "login_attempts", warehouse)


def ingest_coupons(spark, path, warehouse=None):
    """The column-oriented coupons document -> table ``coupons``."""
    return _store(load_coupons(spark, path), "coupons", warehouse)


def ingest_orders(spark, path, warehouse=None):
    """The order Parquet file -> table ``order``, columns and rows unchanged."""
    return _store(load_orders(spark, path), "order", warehouse)


def ingest_order_items(spark, path, warehouse=None):
    """The order-line Avro container -> table ``order_item``."""
    return _store(load_order_items(spark, path), "order_item", warehouse)


def ingest_products(spark, pattern, warehouse=None, decoder=None):
    """Product workbooks matching ``pattern`` -> table ``product``."""
    return _store(load_workbook_table(spark, pattern, "product", decoder), "product", warehouse)


def ingest_product_categories(spark, pattern, warehouse=None, decoder=None):
    """Category workbooks matching ``pattern`` -> table ``product_category``."""
    return _store(load_workbook_table(spark, pattern, "product_category", decoder), "product_category", warehouse)


def ingest_suppliers(spark, pattern, warehouse=None, decoder=None):
    """Supplier workbooks matching ``pattern`` -> table ``supplier``."""
    return _store(load_workbook_table(spark, pattern, "supplier", decoder), "supplier", warehouse)


# How each raw table is loaded from its source files.
LOADERS = {
    "customers": ingest_customers,
    "login_attempts": ingest_login_attempts,
    "coupons": ingest_coupons,
    "order": ingest_orders,
    "order_item": ingest_order_items,
    "product": ingest_products,
    "product_category": ingest_product_categories,
    "supplier": ingest_suppliers,
}


def run_ingest_orders(spark, folder):
    """Land the order Parquet export of a landed folder as table ``order``."""
    return ingest_orders(spark, landed_path(folder, "order"))


def ingest_new_order_item_files(spark, source, warehouse, checkpoint, once=True, max_files=None, fmt="avro"):
    """Append order-line files landing in ``source`` to table ``order_item``, each file exactly once.

    The streaming file source remembers in ``checkpoint`` which files it
    has committed, so each run loads only new files, and a run stopped
    midway resumes without loading a file twice or skipping one.
    Returns the query and the folder holding the table.
    """
    from martlet.sources.files import AVRO_FORMATS
    from martlet.streaming.jobs import land_files

    # Streams name the Avro source by class: the short name needs the external module registered.
    source_format = AVRO_FORMATS[1] if fmt == "avro" else fmt
    return land_files(spark, source, source_format, RAW_SCHEMAS["order_item"], warehouse,
                      "order_item", checkpoint, once, max_files)


def ingest_activities(spark, pattern, warehouse=None):
    """Every activity CSV file matching ``pattern`` -> table ``activities``, timestamps kept as timestamps."""
    return _store(typed(read_csv_files(spark, pattern), "activities"), "activities", warehouse)
