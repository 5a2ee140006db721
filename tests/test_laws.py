"""Queries whose result is not fixed exactly, checked against their stated laws.

Estimates are compared with exact counts, the sample with its size bound
and partition independence, segments with the k-means fixed-point laws,
and frequent sets with a brute-force count over the same baskets.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martlet.operators.cleaning import clean
from martlet.plans import analytics as a
from martlet.plans import modelling as m
from martlet.sources.tables import RawTables
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, spark):
    return RawTables(spark, data_dir(request.param))


def test_distinct_customers_within_five_percent(tables):
    fact = m.fact_of(tables)
    exact = dict(fact.groupBy(F.date_format("created_at", "yyyy-MM").alias("m"))
                 .agg(F.count_distinct("customer_id")).collect())
    estimate = dict(a.approx_distinct_customers_by_month(fact).collect())
    assert set(exact) == set(estimate)
    for month, n in exact.items():
        assert abs(estimate[month] - n) <= 0.05 * n


def test_quantiles_are_actual_values_within_rank_bound(tables):
    joined = a.category_lines(tables)
    result = {r[0]: r[1:] for r in a.approx_line_revenue_quantiles(joined).collect()}
    revenues = {}
    for r in joined.select("name_category", (F.col("price") * F.col("amount")).cast("double").alias("v")).collect():
        revenues.setdefault(r[0], []).append(r[1])
    assert set(result) == set(revenues)
    for name, values in revenues.items():
        values.sort()
        n = len(values)
        p = result[name]
        assert p[0] <= p[1] <= p[2]
        for q, v in zip((0.5, 0.9, 0.99), p):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # some rank of v (ties in any order) lies within 0.01 n of q n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters(tables):
    lines = m.lines_of(tables)
    units = dict(lines.groupBy("product_id").agg(F.sum("amount")).collect())
    total = sum(units.values())
    found = dict(a.approx_top_products(lines).collect())
    for product, u in units.items():
        if u >= 0.01 * total:
            assert product in found
        if u < 0.005 * total:
            assert product not in found
    for product, est in found.items():
        assert abs(est - units[product]) <= 0.001 * total
    assert 100000 in found


def test_sample_is_bounded_and_partition_free(tables):
    items = clean(tables["order_item"])
    n = items.count()
    sample = a.sample_rows(items, 0.01, 7)
    again = a.sample_rows(items.repartition(13), 0.01, 7)
    rows, rows_again = Counter(map(tuple, sample.collect())), Counter(map(tuple, again.collect()))
    assert rows == rows_again
    assert not rows - Counter(map(tuple, items.collect()))
    size = sum(rows.values())
    assert abs(size - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_segments_are_a_kmeans_fixed_point(tables):
    behaviour = m.customer_purchase_behavior(m.fact_of(tables))
    segments = dict(a.customer_segments(behaviour).collect())
    rows = behaviour.select("customer_id", "purchase_count", "total_spending").collect()
    assert set(segments) == {r[0] for r in rows}
    assert set(segments.values()) == {0, 1, 2, 3}
    xs = [float(r[1]) for r in rows]
    ys = [float(r[2]) for r in rows]

    def scale(v):
        mean = sum(v) / len(v)
        sd = math.sqrt(sum((x - mean) ** 2 for x in v) / len(v))
        return [(x - mean) / sd if sd > 0 else 0.0 for x in v]

    points = list(zip(scale(xs), scale(ys)))
    labels = [segments[r[0]] for r in rows]
    centres = {}
    for k in range(4):
        members = [p for p, s in zip(points, labels) if s == k]
        centres[k] = (sum(p[0] for p in members) / len(members), sum(p[1] for p in members) / len(members))
    for p, s in zip(points, labels):
        own = math.dist(p, centres[s])
        for k, c in centres.items():
            assert own <= math.dist(p, c) * (1 + 1e-9) + 1e-12


def test_frequent_sets_match_brute_force(tables):
    fact = m.fact_of(tables)
    baskets = [set(r[1]) for r in fact.groupBy("order_id").agg(F.collect_set("name")).collect()]
    counts = Counter()
    for basket in baskets:
        items = sorted(basket)
        for size in range(1, len(items) + 1):
            for subset in combinations(items, size):
                counts[subset] += 1
    n = len(baskets)
    want = {k: v for k, v in counts.items() if v >= 0.01 * n}
    got = {tuple(r[0]): (r[1], r[2]) for r in a.frequent_product_sets(fact).collect()}
    assert set(got) == set(want)
    for items, (orders, support) in got.items():
        assert orders == want[items]
        assert math.isclose(support, orders / n)


def test_forecast_follows_the_trend(tables):
    trend = m.sales_trend_analysis(m.fact_of(tables))
    last = trend.agg(F.max("created_at")).first()[0]
    rows = a.monthly_units_forecast(trend, 6).collect()
    assert [r["months_ahead"] for r in rows] == [1, 2, 3, 4, 5, 6]
    year, month = last.year, last.month
    for r in rows:
        month += 1
        if month == 13:
            year, month = year + 1, 1
        assert r["order_month"] == f"{year:04d}-{month:02d}"
        assert 0 <= r["units_low"] <= r["units_forecast"] <= r["units_high"]


def _trend(spark, units):
    """A monthly trend from January 2020 on, made up for the test."""
    months = [(f"{2020 + k // 12}-{k % 12 + 1:02d}-01", u) for k, u in enumerate(units)]
    return spark.createDataFrame(months, "month string, total_sales long").select(
        F.last_day("month").cast("timestamp_ntz").alias("created_at"), "total_sales")


def test_forecast_continues_a_rising_seasonal_series(spark):
    def units(k):
        return 1000 + 20 * k + (300 if k % 12 == 11 else 0) + (-1) ** (k // 12 + k) * 5

    rows = a.monthly_units_forecast(_trend(spark, [units(k) for k in range(48)]), 12).collect()
    for k, r in enumerate(rows, start=48):
        assert abs(r["units_forecast"] - units(k)) < 60
        assert r["units_low"] < r["units_forecast"] < r["units_high"]
    assert max(rows, key=lambda r: r["units_forecast"])["order_month"] == "2024-12"


def test_forecast_of_a_short_series_admits_its_error(spark):
    rows = a.monthly_units_forecast(_trend(spark, [100, 140, 90, 160, 120, 150, 110, 170]), 3).collect()
    assert all(r["units_high"] - r["units_forecast"] > 20 for r in rows)
    assert [r["units_forecast"] for r in a.monthly_units_forecast(_trend(spark, [100, 140]), 2).collect()] == [120, 120]


def test_quarantine_writes_out_every_copy_of_a_row(spark, monkeypatch):
    from martlet.plans import quality

    monkeypatch.setattr(quality, "COPIES_AT_ONCE", 3)
    rows = [(1, "a")] * 9 + [(2, "b")] + [(3, None)] * 2
    found = quality.rejected_rows(spark.createDataFrame(rows, "id long, name string"), "t")
    assert Counter((r["id"], r["reason"]) for r in found.collect()) == {(1, "duplicate"): 8, (3, "null_value"): 2}


def test_quarantine_holds_every_row_cleaning_removes(tables):
    from martlet.plans import quality

    report = {r.table_name: r for r in quality.cleaning_report(tables).collect()}
    rejected = quality.quarantine_rejected_rows(tables)
    counts = {(r[0], r[1]): r[2] for r in rejected.groupBy("table_name", "reason").count().collect()}
    for name, r in report.items():
        assert r.rows_in >= r.rows_distinct >= r.rows_clean
        total = counts.get((name, "null_value"), 0) + counts.get((name, "duplicate"), 0)
        assert total == r.rows_in - r.rows_clean
