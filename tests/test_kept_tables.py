"""Tables kept over many runs: order history, merged batch results and erasure. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlet.plans import erasure
from martlet.plans.history import VersionHistory
from martlet.plans.refresh import build_marts
from martlet.schemas import RAW_SCHEMAS, RAW_TABLES
from martlet.sources.results import BatchResults, Document, to_merge
from martlet.sources.tables import CatalogTables, read_raw
from martlet.sources.warehouse import Warehouse
from martlet.streaming import jobs
from tests.conftest import data_dir


class Stop(Exception):
    """Stands for a job that is stopped."""


def new_warehouse(spark, root=None):
    """A warehouse; over the ``root`` of another one it is like a new process, which knows none of its tables."""
    return Warehouse(spark, root or tempfile.mkdtemp(prefix="martlet-kept-"), database=f"kept_{uuid.uuid4().hex[:8]}")


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


# ---------------------------------------------------------------- order history

T0 = dt.datetime(2024, 1, 1)


def versions_of(rows):
    """Versions of each id, from one walk over all rows."""
    found = {}
    for row in rows:
        versions = found.setdefault(row[0], [])
        if not versions or versions[-1] != row:
            versions.append(row)
    return Counter((*row, n, n == len(v)) for v in found.values() for n, row in enumerate(v, start=1))


def test_history_is_the_same_wherever_deliveries_are_cut(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(12), rng.choice([None, 7]), rng.choice(["done", "Done", None]), T0) for _ in range(200)]
    for cuts in ([200], [60, 61, 150, 200]):
        warehouse = new_warehouse(spark)
        history, start = VersionHistory(warehouse, width=4), 0
        for number, end in enumerate(cuts):
            part = [(*row, k) for k, row in enumerate(rows[start:end])]
            delivery = spark.createDataFrame(part, "id long, customer_id long, status string, created_at timestamp_ntz, k long")
            history.apply(delivery, number, "k")
            history.apply(delivery, number, "k")   # sent again
            start = end
        assert multiset(history.read()) == multiset(warehouse.table("order_history")) == versions_of(rows)


def test_history_is_whole_after_a_stop(spark, monkeypatch):
    schema = "id long, customer_id long, status string, created_at timestamp_ntz, k long"
    first, second = [spark.createDataFrame([(1, 7, s, T0, 0), (9, 7, s, T0, 1)], schema) for s in ("new", "done")]
    warehouse = new_warehouse(spark)
    history = VersionHistory(warehouse, width=4)
    history.apply(first, 0, "k")
    with monkeypatch.context() as patch:
        patch.setattr(Document, "write", lambda *_: (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            history.apply(second, 1, "k")
    assert history.read().filter("version > 1").count() == 0
    again = VersionHistory(new_warehouse(spark, warehouse.root), width=4)
    again.apply(second, 1, "k")
    assert multiset(again.read().select("id", "version", "status", "is_current")) == Counter(
        [(i, v, s, v == 2) for i in (1, 9) for v, s in ((1, "new"), (2, "done"))])


# ---------------------------------------------------------------- merged batch results


def unit_sums(warehouse):
    return BatchResults(warehouse, "units", "k long, n long", "SELECT k, sum(n) AS n FROM {results} GROUP BY k",
                        lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), most=4)


def test_results_stay_few_and_totals_right(spark, monkeypatch):
    warehouse = new_warehouse(spark)
    units = unit_sums(warehouse)
    units.ensure()
    assert units.read().count() == 0
    for batch in range(12):
        rows = spark.createDataFrame([(0, 1), (batch, 10)], "k long, n long")
        if batch == 6:   # a stop while results are merged: the batch itself is in, the merge is not
            with monkeypatch.context() as patch:
                patch.setattr(BatchResults, "_merged", lambda *_: (_ for _ in ()).throw(Stop()))
                with pytest.raises(Stop):
                    units.add(rows, batch)
            units = unit_sums(new_warehouse(spark, warehouse.root))
        reader = units.read() if batch and batch != 6 else None
        units.add(rows, batch)
        units.add(rows, batch)   # replayed
        assert units.stored_results() <= 4
        assert units.read().agg(F.sum("n")).first()[0] == 11 * (batch + 1)
        if reader is not None:   # opened before the batch, and still whole
            assert reader.agg(F.sum("n")).first()[0] == 11 * batch


def test_merging_leaves_large_old_results_alone():
    assert to_merge([1, 1, 1], 4) == 0
    results, written = [], 0
    for _ in range(1000):
        results.append(1)
        if count := to_merge(results, 8):
            written += sum(results[-count:])
            results[-count:] = [sum(results[-count:])]
        assert len(results) < 8
    assert sum(results) == 1000 and written < 60 * 1000


def test_stream_tables_are_known_before_any_new_batch(spark):
    """After a restart without new files, readers find both tables."""
    product, coupons = [spark.createDataFrame([], RAW_SCHEMAS[t]) for t in ("product", "coupons")]
    root = None
    for _ in range(2):
        warehouse = new_warehouse(spark, root)
        jobs.monthly_sales_tables(warehouse)
        jobs.customer_behavior_tables(warehouse, product, coupons)
        assert warehouse.table("monthly_sales").columns == ["order_month", "amount"]
        assert warehouse.table("customer_purchase_behavior").count() == 0
        root = warehouse.root


# ---------------------------------------------------------------- erasure


def test_erased_customers_are_in_no_stored_file(spark, monkeypatch):
    folder, warehouse = data_dir("odd"), new_warehouse(spark)
    raw = {table: read_raw(spark, folder, table) for table in RAW_TABLES}
    for table, rows in raw.items():
        warehouse.replace(rows, table)
    build_marts(CatalogTables(warehouse), warehouse)
    gone = F.coalesce(F.col("customer_id") % 20 == 0, F.lit(False))
    ids = raw["order"].filter(gone).select("customer_id").union(raw["customers"].filter("id % 20 = 0").select("id"))
    ids = ids.union(raw["login_attempts"].filter(gone).select("customer_id"))
    before = {name: warehouse.table(name).count() for name in erasure.ALL_TABLES}

    # Stopped when orders are replaced and sign-ins are not, then started again.
    replace = Warehouse.replace

    def stopping(self, df, name, partition_by=None):
        if name == "login_attempts":
            raise Stop
        return replace(self, df, name, partition_by)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace", stopping)
        with pytest.raises(Stop):
            erasure.erase_customers(warehouse, ids)
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase_customers(warehouse, ids).collect()}
    assert {name: n for name, (n, _) in report.items()} == before

    erased = raw["order"].filter(gone).select("id").subtract(raw["order"].filter(~gone).select("id"))
    left = {"order": raw["order"].filter(~gone), "login_attempts": raw["login_attempts"].filter(~gone),
            "customers": raw["customers"].filter("id % 20 <> 0"),
            "order_item": raw["order_item"].join(erased.withColumnRenamed("id", "order_id"), "order_id", "left_anti")
            .select(raw["order_item"].columns)}
    for name in RAW_TABLES:
        assert multiset(warehouse.table(name)) == multiset(left.get(name, raw[name])), name
    expected = new_warehouse(spark)
    for name in RAW_TABLES:
        expected.replace(left.get(name, raw[name]), name)
    build_marts(CatalogTables(expected), expected)
    for name in erasure.ALL_TABLES:
        assert multiset(warehouse.table(name)) == multiset(expected.table(name)), name

    for name, column in (("order", "customer_id"), ("login_attempts", "customer_id"), ("customers", "id"),
                         ("order_fact2", "customer_id"), ("customer_purchase_behavior", "customer_id"),
                         ("customer_order_status", "customer_id")):
        stored = spark.read.option("recursiveFileLookup", True).parquet(f"{warehouse.root}/{name}")
        assert stored.filter(F.col(column) % 20 == 0).count() == 0, name
    assert erasure.old_versions(warehouse) == []
    places = [warehouse.location(name) for name in erasure.ALL_TABLES]
    again = erasure.erase_customers(warehouse, ids).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    assert places == [warehouse.location(name) for name in erasure.ALL_TABLES]
