"""Properties that tie the marts together and make them insensitive to repeats and partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlet.plans import analytics as a
from martlet.plans import modelling as m
from martlet.sources.tables import RawTables
from tests.conftest import data_dir


class Doubled(RawTables):
    """Every raw table with each row twice and a different partitioning."""

    def __getitem__(self, table):
        df = super().__getitem__(table)
        return df.unionAll(df).repartition(7)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    return RawTables(spark, data_dir("odd"))


def test_repeated_rows_change_no_mart(spark, tables):
    doubled = Doubled(spark, data_dir("odd"))
    for build in (lambda t: m.mart_builders()["sales_by_country"](t, None),
                  lambda t: m.sales_trend_analysis(m.fact_of(t)),
                  lambda t: m.customer_purchase_behavior(m.fact_of(t)),
                  lambda t: m.mart_builders()["customer_order_status"](t, None)):
        assert rows(build(tables)) == rows(build(doubled))


def test_marts_agree_on_totals(tables):
    fact = m.fact_of(tables)
    trend = m.sales_trend_analysis(fact).agg(F.sum("total_sales"), F.sum("total_revenue")).first()
    perf = m.product_sales_performance(fact).agg(F.sum("total_sales")).first()
    spend = m.customer_purchase_behavior(fact).agg(F.sum("total_spending")).first()
    assert trend[0] == perf[0]
    assert math.isclose(trend[1], spend[0], rel_tol=1e-9)
    net = a.net_revenue_by_month(fact).agg(F.sum("gross_revenue")).first()[0]
    assert math.isclose(net, trend[1], rel_tol=1e-9)


def test_category_views_add_up(tables):
    joined = a.category_lines(tables)
    by_name = dict(m.mart_builders()["sales_by_category"](tables, None).collect())
    monthly = Counter()
    for r in a.monthly_sales_by(joined, "name_category").collect():
        monthly[r["name_category"]] += r["amount"]
    assert dict(monthly) == by_name
    for r in a.category_year_pivot(joined).collect():
        years = [v for k, v in r.asDict().items() if k.startswith("y") and v is not None]
        assert sum(years) == by_name[r["name_category"]]


def test_daily_series_agree_with_monthly_sales(tables):
    lines = m.lines_of(tables)
    daily = a.daily_sales_gap_filled(lines)
    per_month = Counter()
    for r in daily.collect():
        per_month[r["day"].strftime("%Y-%m")] += r["total_sales"]
    monthly = dict(m.monthly_sales(lines).collect())
    assert {k: v for k, v in per_month.items() if k in monthly} == monthly
    rolling = a.rolling_30_day_units(daily).collect()
    by_day = {r["day"]: r["total_sales"] for r in rolling}
    days = [r["day"] for r in rolling]
    for i in range(1, len(rolling)):
        earlier = days[i] - (days[1] - days[0]) * 30
        drop = by_day.get(earlier, 0)
        assert rolling[i]["units_30d"] - rolling[i - 1]["units_30d"] == rolling[i]["total_sales"] - drop


def test_cube_subtotals_and_supplier_shares(tables):
    cube = a.sales_cube_country_category(tables).collect()
    pairs = [r for r in cube if r["country"] is not None and r["name_category"] is not None]
    total = [r for r in cube if r["country"] is None and r["name_category"] is None][0]["amount"]
    assert total == sum(r["amount"] for r in pairs)
    for r in cube:
        if r["country"] is not None and r["name_category"] is None:
            assert r["amount"] == sum(p["amount"] for p in pairs if p["country"] == r["country"])
    shares = Counter()
    for r in a.supplier_revenue(a.country_lines(tables)).collect():
        if r["revenue_share"] is not None:
            shares[r["country"]] += r["revenue_share"]
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in shares.values())


def test_pairs_never_exceed_either_names_orders(tables):
    fact = m.fact_of(tables)
    orders = dict((r["name"], r["total_orders"]) for r in m.product_sales_performance(fact).collect())
    for r in a.product_copurchase_pairs(fact).collect():
        assert r["product_a"] < r["product_b"]
        assert r["orders"] <= min(orders[r["product_a"]], orders[r["product_b"]])
