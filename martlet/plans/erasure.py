"""Erasing customers from the whole warehouse, as a privacy request demands.

Rows of erased customers leave every raw table, the fact and the marts are
built again from what remains, and older versions of all sixteen tables are
removed. Tables are replaced in an order that a stop can't spoil: order lines
go first, while the orders that condemn them are still there. What a stopped
run has counted is kept in a document beside the tables, so that the next run
finishes its work and reports the same figures.

This process removes only table versions that it wrote itself. Those that
earlier processes left are returned by ``old_versions``, for whoever is in
charge of the storage to delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.joins import measured_broadcast
from martlet.plans.refresh import FACT_TABLE, MART_ORDER, build_marts
from martlet.schemas import RAW_TABLES
from martlet.session import checkpointed, remove_made_here
from martlet.sources.results import Document
from martlet.sources.tables import CatalogTables
from martlet.sources.warehouse import Warehouse

ALL_TABLES = (*RAW_TABLES, FACT_TABLE, *MART_ORDER)


def old_versions(warehouse: Warehouse, tables: tuple[str, ...] = ALL_TABLES) -> list[str]:
    """Stored folders of ``tables`` that no longer belong to them but may still hold their rows."""
    spark = warehouse.spark
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    found = []
    for name in tables:
        folder, current = to_path(f"{warehouse.root}/{name}"), to_path(warehouse.location(name) or "/").getName()
        store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if store.exists(folder):
            names = [f.getPath().getName() for f in store.listStatus(folder)]
            found += [f"{warehouse.root}/{name}/{version}" for version in names if version != current]
    return found


def _erase(warehouse: Warehouse, ids: DataFrame) -> bool:
    """Replace the raw tables that hold rows of the customers ``ids`` (column customer_id); whether there were any."""
    ids = checkpointed(ids.select("customer_id").filter("customer_id is not null").distinct())
    ids = measured_broadcast(ids, ids.count())
    orders, lines = warehouse.table("order"), warehouse.table("order_item")
    # An order id may also stand on a row of another customer; its lines stay then.
    remaining = orders.join(ids, "customer_id", "left_anti").select("id")
    erased = orders.join(ids, "customer_id", "left_semi").select("id").distinct().join(remaining, "id", "left_anti")
    doomed = erased.select(F.col("id").alias("order_id"))
    customers = ids.select(F.col("customer_id").alias("id"))
    changed = False
    for name, table, keys, key in (
            ("order_item", lines, doomed, "order_id"), ("order", orders, ids, "customer_id"),
            ("login_attempts", warehouse.table("login_attempts"), ids, "customer_id"),
            ("customers", warehouse.table("customers"), customers, "id")):
        if not table.join(keys, key, "left_semi").isEmpty():
            warehouse.replace(table.join(keys, key, "left_anti").select(table.columns), name)
            changed = True
    return changed


def erase_customers(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Erase the customers ``ids`` (column customer_id); row counts of all tables before and after.

    Their rows go from customers, orders and sign-ins, and so do the lines of
    orders that no other customer's row names. A second run changes nothing.
    """
    document = Document(warehouse.spark, f"{warehouse.root}/_erasure")
    state = document.read()
    unfinished = state is not None and not state["finished"]
    if not unfinished:
        state = {"before": {name: warehouse.table(name).count() for name in ALL_TABLES}, "finished": False}
        document.write(state)
    if _erase(warehouse, ids) or unfinished:
        build_marts(CatalogTables(warehouse), warehouse)
    for path in old_versions(warehouse):
        remove_made_here(warehouse.spark, path)
    document.write(state | {"finished": True})
    counts = [(name, state["before"][name], warehouse.table(name).count()) for name in ALL_TABLES]
    return warehouse.spark.createDataFrame(counts, "table_name string, rows_before long, rows_after long")
