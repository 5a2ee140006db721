"""Hand-checkable rows where each mart covers a different set of lines.

The rows are made up for the test: a duplicated order and line, a line
without coupon, an unknown product, supplier, coupon and customer, two
empty months and a 100% coupon.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martlet.plans import modelling as m
from martlet.schemas import RAW_SCHEMAS


class Tables:
    """In-memory raw tables with row-count bounds, as the jobs expect."""

    def __init__(self, frames):
        self.frames = frames

    def __getitem__(self, name):
        return self.frames[name]

    def bound(self, name):
        return 10

    def byte_bound(self, name, row_limit):
        return 1000


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def edge(spark):
    rows = {
        "order": [
            (1, 1, "done", ts("2024-01-05 10:00:00")),
            (1, 1, "done", ts("2024-01-05 10:00:00")),
            (2, 2, "cancelled", ts("2024-01-31 23:59:59")),
            (3, 1, "done", ts("2024-04-01 00:00:00")),
            (4, 9, "done", ts("2024-05-10 12:00:00")),
            (5, 2, None, ts("2024-05-11 12:00:00")),
            (6, 3, "done", ts("2024-06-01 00:00:00")),
        ],
        "order_item": [
            (1, 1, 1, 2, 1), (1, 1, 1, 2, 1), (2, 1, 2, 1, 2), (3, 2, 1, 3, 10), (4, 2, 2, 7, None),
            (5, 3, 3, 4, 1), (6, 3, 99, 5, 1), (7, 4, 2, 8, 1), (8, 4, 1, 1, 99), (9, 5, 1, 6, 1),
        ],
        "product": [(1, "pen", Decimal("10.00"), 1, 1), (2, "lamp", Decimal("50.00"), 2, 2),
                    (3, "pen", Decimal("20.00"), 1, 99)],
        "product_category": [(1, "office"), (2, "home")],
        "supplier": [(1, "s1", "ID"), (2, "s2", "JP")],
        "customers": [(1, "c1"), (2, "c2"), (3, "c3")],
        "coupons": [(i, 10 * i) for i in range(1, 11)],
    }
    frames = {name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()}
    return Tables(frames)


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_fact_holds_lines_1_2_3_5_7(edge):
    fact = m.fact_of(edge)
    assert sorted(r["id_y"] for r in fact.collect()) == [1, 2, 3, 5, 7]
    total = fact.selectExpr("sum(amount) AS u", "sum(price * amount) AS r").first()
    assert (total["u"], float(total["r"])) == (18, 580.0)


def test_marts_cover_their_own_lines(edge):
    b = m.mart_builders()
    assert collect(b["sales_by_country"](edge, None)) == [("JP", 9), ("ID", 6)]
    assert collect(b["sales_by_category"](edge, None)) == [("office", 10), ("home", 9)]
    assert collect(m.monthly_sales(m.lines_of(edge))) == [("2024-01", 6), ("2024-04", 9), ("2024-05", 9)]
    perf = m.product_sales_performance(m.fact_of(edge))
    assert collect(perf) == [("lamp", 9, 2), ("pen", 9, 3)]
    assert collect(m.most_popular_product(perf)) == [("lamp", 9, 2)]
    assert collect(m.least_popular_product(perf)) == [("lamp", 9, 2)]
    assert collect(m.customer_purchase_behavior(m.fact_of(edge))) == [
        (1, 2, 50.0, 150.0), (2, 1, 30.0, 30.0), (9, 1, 400.0, 400.0)]
    assert collect(b["customer_order_status"](edge, None)) == [
        (1, ts("2024-04-01 00:00:00"), 3), (2, ts("2024-01-31 23:59:59"), 1)]


def test_trend_fills_empty_months_and_growth(edge):
    trend = collect(m.sales_trend_analysis(m.fact_of(edge)))
    inf = float("inf")
    assert trend == [
        (ts("2024-01-31 00:00:00"), 6, 100.0, 3.0, 3, None),
        (ts("2024-02-29 00:00:00"), 0, 0.0, None, 0, -1.0),
        (ts("2024-03-31 00:00:00"), 0, 0.0, None, 0, None),
        (ts("2024-04-30 00:00:00"), 4, 80.0, 12.0, 1, inf),
        (ts("2024-05-31 00:00:00"), 8, 400.0, 32.0, 1, 1.0),
    ]


def test_empty_inputs_give_empty_marts(spark):
    empty = Tables({name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in RAW_SCHEMAS})
    fact = m.fact_of(empty)
    assert fact.count() == 0
    assert m.sales_trend_analysis(fact).count() == 0
    assert m.most_popular_product(m.product_sales_performance(fact)).count() == 0


def test_cleaning_is_idempotent_and_order_free(edge):
    from martlet.operators.cleaning import clean

    once = clean(edge["order_item"])
    twice = clean(once)
    assert sorted(collect(once)) == sorted(collect(twice))
    doubled = edge["order_item"].unionAll(edge["order_item"]).repartition(5)
    assert sorted(collect(clean(doubled))) == sorted(collect(once))
