"""Physical plans of the core jobs: JVM-only, no Cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from martlet.plans import analytics as a
from martlet.plans import modelling as m
from martlet.plans import refresh
from martlet.sources.tables import RawTables
from tests.conftest import as_multiset, data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = {
    "order_fact": lambda t: m.fact_of(t),
    "sales_by_country": lambda t: m.mart_builders()["sales_by_country"](t, None),
    "sales_by_category": lambda t: m.mart_builders()["sales_by_category"](t, None),
    "monthly_sales": lambda t: m.monthly_sales(m.lines_of(t)),
    "sales_trend_analysis": lambda t: m.sales_trend_analysis(m.fact_of(t)),
    "product_sales_performance": lambda t: m.product_sales_performance(m.fact_of(t)),
    "customer_purchase_behavior": lambda t: m.customer_purchase_behavior(m.fact_of(t)),
    "customer_order_status": lambda t: m.mart_builders()["customer_order_status"](t, None),
    "cohort_retention": lambda t: a.cohort_retention(m.fact_of(t)),
    "supplier_revenue": lambda t: a.supplier_revenue(a.country_lines(t)),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, capsys, name):
    df = JOBS[name](RawTables(spark, data_dir("sf0.01")))
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIR_NODES), name
    assert "PushedFilters: [IsNotNull(id)" in plan
    assert "WholeStageCodegen" in plan or "HashAggregate" in plan


BY_ORDER = {
    "order_totals": a.run_order_totals,
    "coupon_usage": a.run_coupon_usage,
    "product_sales_performance": lambda spark, folder: refresh.compute_mart(spark, folder, "product_sales_performance"),
    "most_popular_product": refresh.run_most_popular_product,
    "least_popular_product": refresh.run_least_popular_product,
}


@pytest.mark.parametrize("name", sorted(BY_ORDER))
def test_orders_are_joined_in_parts_of_bounded_size(spark, capsys, monkeypatch, name):
    folder = data_dir("sf0.001")
    tables = RawTables(spark, folder)
    monkeypatch.setattr(m, "ROWS_PER_PART", 50, raising=False)
    BY_ORDER[name](spark, folder).explain()
    parts = -(-(tables.bound("order") + tables.bound("order_item")) // 50)
    assert capsys.readouterr().out.count(f", {parts}), REPARTITION_BY_NUM") == 2


def test_parts_of_orders_hold_the_whole_fact(spark):
    tables = RawTables(spark, data_dir("sf0.001"))
    assert as_multiset(m.fact_by_order(tables).collect()) == as_multiset(m.fact_of(tables).collect())


def test_broadcast_needs_both_bounds(spark, capsys):
    from pyspark.sql import functions as F

    from martlet.operators.joins import bounded_broadcast, value_bytes

    wide = spark.range(50).select(F.col("id"), F.repeat(F.lit("x"), 1000).alias("name"))
    size = value_bytes(wide)
    assert size == 50 * (16 + 1000)
    facts = spark.range(1000).select((F.col("id") % 50).alias("id"))
    refused = facts.join(bounded_broadcast(wide, 50, size, size=size - 1), "id")
    refused.explain("extended")
    assert "strategy=broadcast" not in capsys.readouterr().out
    allowed = facts.join(bounded_broadcast(wide, 50, size, size=size), "id")
    allowed.explain("extended")
    assert "strategy=broadcast" in capsys.readouterr().out
    too_many = facts.join(bounded_broadcast(wide, 50, size, rows=49), "id")
    too_many.explain("extended")
    assert "strategy=broadcast" not in capsys.readouterr().out
