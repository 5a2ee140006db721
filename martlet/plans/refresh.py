"""The modelling run: rebuild the fact and the seven marts as warehouse tables.

Order of work in one run:

1. Lines (clean orders joined to clean order lines) are computed once and
   checkpointed to the shared checkpoint folder, since four marts and the
   fact start from them; the checkpoint also cuts lineage, so a lost
   executor does not recompute the cleaning.
2. The fact is written as ``order_fact2``; the fact-based marts read that
   stored table, as the run always has.
3. Each mart is written whole; every write is a new version folder
   switched in atomically (see ``sources.warehouse``), so readers never
   see a half-written table and a rerun or a restart after a stop ends in
   the same tables.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from martlet.plans import modelling as m
from martlet.plans.ingest import LOADERS
from martlet.sources.tables import CatalogTables, RawTables
from martlet.sources.warehouse import Warehouse
from martlet.session import new_run_dir, remove_made_here

log = logging.getLogger(__name__)

FACT_TABLE = "order_fact2"
MART_ORDER = ["sales_by_country", "sales_by_category", "monthly_sales", "sales_trend_analysis",
              "product_sales_performance", "customer_purchase_behavior", "customer_order_status"]
# Marts written side by side, so that the last tasks of one don't leave the cluster idle.
MARTS_AT_ONCE = 4
# Row order each stored mart is read back in: (column, ascending).
MART_SORT = {
    "sales_by_country": [("amount", False), ("country", True)],
    "sales_by_category": [("amount", False), ("name_category", True)],
    "monthly_sales": [("order_month", True)],
    "sales_trend_analysis": [("created_at", True)],
    "product_sales_performance": [("name", True)],
    "customer_purchase_behavior": [("customer_id", True)],
    "customer_order_status": [("created_at", False), ("customer_id", True)],
}


def sort_columns(name: str):
    return [F.asc(c) if up else F.desc(c) for c, up in MART_SORT[name]]


@dataclass
class RefreshResult:
    tables: DataFrame          # table_name, row_count
    best_product: Row | None   # most_popular_product
    worst_product: Row | None  # least_popular_product


def build_marts(tables, warehouse: Warehouse) -> RefreshResult:
    """Write the fact, then the seven marts, from one set of raw tables."""
    spark = warehouse.spark
    stored_lines = new_run_dir(spark, "lines")  # as columns, so that each mart reads only those it needs
    m.lines_of(tables).write.parquet(stored_lines)
    lines = spark.read.parquet(stored_lines)
    product = m.clean_dimension(tables, "product")
    fact = m.order_fact(lines, product, m.clean_dimension(tables, "coupons"))
    stored_fact = warehouse.replace(fact, FACT_TABLE)

    marts = {
        "sales_by_country": m.sales_by_country(lines, product, m.clean_dimension(tables, "supplier")),
        "sales_by_category": m.sales_by_category(lines, product, m.clean_dimension(tables, "product_category")),
        "monthly_sales": m.monthly_sales(lines),
        "sales_trend_analysis": m.sales_trend_analysis(stored_fact),
        "product_sales_performance": m.product_sales_performance(stored_fact),
        "customer_purchase_behavior": m.customer_purchase_behavior(stored_fact),
        "customer_order_status": m.customer_order_status(lines, product, m.clean_dimension(tables, "customers")),
    }
    with ThreadPoolExecutor(MARTS_AT_ONCE) as pool:
        rows = pool.map(lambda name: warehouse.replace(marts[name], name).count(), MART_ORDER)
        counts = [(FACT_TABLE, stored_fact.count()), *zip(MART_ORDER, rows)]

    performance = warehouse.table("product_sales_performance")
    best = m.most_popular_product(performance).first()
    worst = m.least_popular_product(performance).first()
    if best is not None:
        log.info("most popular product: %s with %s units", best["name"], best["total_sales"])
        log.info("least popular product: %s with %s units", worst["name"], worst["total_sales"])
    remove_made_here(spark, stored_lines)
    report = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return RefreshResult(report, best, worst)


def daily_modelling_refresh(spark: SparkSession, folder: str | None = None,
                            warehouse: Warehouse | None = None) -> RefreshResult:
    """Rebuild all modelled tables from landed raw files, or from catalog tables when ``folder`` is None."""
    warehouse = warehouse or Warehouse(spark)
    tables = RawTables(spark, folder) if folder else CatalogTables(warehouse)
    return build_marts(tables, warehouse)


def compute_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One modelled table computed from landed raw files, in its published order, without storing it."""
    tables = RawTables(spark, folder)
    if name == FACT_TABLE:
        return m.fact_of(tables)
    fact = None
    if name == "sales_trend_analysis":
        fact = m.fact_of(tables)
    elif name in ("product_sales_performance", "customer_purchase_behavior"):
        fact = m.fact_by_order(tables)
    return m.mart_builders()[name](tables, fact)


def store_mart(spark: SparkSession, folder: str, name: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Compute one modelled table from landed raw files and replace it whole.

    Returns the stored table, in its published row order.
    """
    warehouse = warehouse or Warehouse(spark)
    stored = warehouse.replace(compute_mart(spark, folder, name), name)
    return stored if name == FACT_TABLE else stored.orderBy(*sort_columns(name))


def run_order_fact(spark, folder):
    return store_mart(spark, folder, FACT_TABLE)


def run_clean_order_lines(spark, folder):
    return m.lines_of(RawTables(spark, folder))


def run_sales_by_country(spark, folder):
    return store_mart(spark, folder, "sales_by_country")


def run_sales_by_category(spark, folder):
    return store_mart(spark, folder, "sales_by_category")


def run_monthly_sales(spark, folder):
    return store_mart(spark, folder, "monthly_sales")


def run_sales_trend_analysis(spark, folder):
    return store_mart(spark, folder, "sales_trend_analysis")


def run_product_sales_performance(spark, folder):
    return store_mart(spark, folder, "product_sales_performance")


def run_customer_purchase_behavior(spark, folder):
    return store_mart(spark, folder, "customer_purchase_behavior")


def run_customer_order_status(spark, folder):
    return store_mart(spark, folder, "customer_order_status")


def run_most_popular_product(spark, folder):
    return m.most_popular_product(m.product_sales_performance(m.fact_by_order(RawTables(spark, folder))))


def run_least_popular_product(spark, folder):
    return m.least_popular_product(m.product_sales_performance(m.fact_by_order(RawTables(spark, folder))))


def run_daily_modelling_refresh(spark, folder):
    return daily_modelling_refresh(spark, folder).tables


def full_warehouse_refresh(spark: SparkSession, sources: dict[str, str],
                           warehouse: Warehouse | None = None) -> RefreshResult:
    """Load every raw dataset from its files, then run the modelling on the loaded tables.

    ``sources`` maps each raw table to its path or pattern. All loads
    finish before modelling starts, every step uses the same session and
    warehouse, and every table is replaced whole, so a run stopped at any
    point and started again ends with the same tables. The report lists
    the eight raw tables, then the fact and the seven marts.
    """
    warehouse = warehouse or Warehouse(spark)
    counts = [(table, load(spark, sources[table], warehouse).count()) for table, load in LOADERS.items()]
    modelled = build_marts(CatalogTables(warehouse), warehouse)
    report = spark.createDataFrame(counts, "table_name string, row_count bigint").unionByName(modelled.tables)
    return RefreshResult(report, modelled.best_product, modelled.worst_product)
