"""The incremental fact merge on small invented batches.

Rows are made up for the test: a line that arrives before its order, an
order re-sent with another status, an exact repeat, and a batch merged
twice.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections import Counter
from decimal import Decimal

from martlet.plans import incremental
from martlet.plans import modelling as m
from martlet.schemas import RAW_SCHEMAS
from martlet.sources.warehouse import Warehouse


def frame(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_batches_in_any_order_end_equal_to_the_full_build(spark):
    t0 = dt.datetime(2024, 1, 1, 10)
    orders = [(1, 7, "done", t0), (2, 8, "done", t0), (2, 8, "pending", t0), (3, 9, "done", t0)]
    items = [(10, 1, 100, 2, 1), (11, 2, 100, 1, 1), (11, 2, 100, 1, 1), (12, 3, 101, 4, 2), (13, 3, 101, 1, None)]
    product = frame(spark, "product", [(100, "pen", Decimal("2.50"), 1, 1), (101, "lamp", Decimal("9.00"), 1, 1)])
    coupons = frame(spark, "coupons", [(1, 10), (2, 20)])
    batches = [
        ([], [items[0], items[3]]),                # lines before their orders
        ([orders[0], orders[1]], [items[1]]),
        ([orders[2], orders[3], orders[1]], [items[2], items[4]]),  # re-sent order, repeat line
    ]
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="martlet-inc-"), database=f"inc_{uuid.uuid4().hex[:8]}")
    state = incremental.FactState(warehouse)
    state.ensure(product, coupons)
    totals = incremental.CustomerTotals(warehouse)
    for number, (o, i) in enumerate(batches):
        o_df, i_df = frame(spark, "order", o), frame(spark, "order_item", i)
        state.merge_batch(o_df, i_df, product, coupons, number)
        ranges = state.orders.ranges_of(state.touched_orders(o_df, i_df))
        totals.apply(state, ranges, number)
        totals.apply(state, ranges, number)   # a replayed batch adds nothing
    again = state.merge_batch(frame(spark, "order", batches[2][0]), frame(spark, "order_item", batches[2][1]),
                              product, coupons)
    assert again == 0
    want = m.order_fact(m.order_lines(frame(spark, "order", orders), frame(spark, "order_item", items)),
                        product, coupons)
    got = warehouse.table("order_fact2")
    assert got.columns == want.columns
    assert multiset(got) == multiset(want)
    assert sum(multiset(got).values()) == 4   # order 2 has two versions, line 13 has no coupon
    assert multiset(totals.read()) == multiset(m.customer_purchase_behavior(want))


def test_monthly_totals_from_line_batches(spark):
    t0, t1 = dt.datetime(2024, 1, 31, 23, 59, 59, 999999), dt.datetime(2024, 2, 1)
    orders = [(1, 7, "done", t0), (2, 8, "done", t1), (2, 8, "returned", t1)]
    items = [(10, 1, 100, 2, 1), (11, 2, 100, 3, 1), (12, 2, 101, 5, 2)]
    batches = [([], [items[0], items[1]]), ([orders[1]], [items[2]]), ([orders[0], orders[2]], [])]
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="martlet-inc-"), database=f"inc_{uuid.uuid4().hex[:8]}")
    state = incremental.FactState(warehouse, fact="lines", orders="o", items="i", with_dimensions=False)
    state.ensure(None, None)
    monthly = incremental.MonthlyTotals(warehouse)
    for number, (o, i) in enumerate(batches):
        o_df, i_df = frame(spark, "order", o), frame(spark, "order_item", i)
        state.merge_batch(o_df, i_df, None, None, number)
        ranges = state.orders.ranges_of(state.touched_orders(o_df, i_df))
        monthly.apply(state, ranges, number)
        monthly.apply(state, ranges, number)   # a replayed batch adds nothing
    want = m.monthly_sales(m.order_lines(frame(spark, "order", orders), frame(spark, "order_item", items)))
    assert [tuple(r) for r in monthly.read().collect()] == [tuple(r) for r in want.collect()]
    assert [tuple(r) for r in want.collect()] == [("2024-01", 2), ("2024-02", 16)]


def fresh_names(spark, root):
    """The same storage under a catalog that knows none of its tables, as in a new process."""
    return Warehouse(spark, root, database=f"inc_{uuid.uuid4().hex[:8]}")


def test_state_survives_a_new_process_a_refresh_and_a_stop(spark):
    t0 = dt.datetime(2024, 1, 1, 10)
    product = frame(spark, "product", [(100, "pen", Decimal("2.50"), 1, 1)])
    coupons = frame(spark, "coupons", [(1, 10)])
    first = frame(spark, "order", [(1, 7, "done", t0)]), frame(spark, "order_item", [(10, 1, 100, 2, 1)])
    second = frame(spark, "order", [(2, 8, "done", t0)]), frame(spark, "order_item", [(11, 2, 100, 3, 1)])
    root = tempfile.mkdtemp(prefix="martlet-inc-")
    state = incremental.FactState(fresh_names(spark, root))
    state.ensure(product, coupons)
    state.merge_batch(*first, product, coupons, 0)

    warehouse = fresh_names(spark, root)
    state = incremental.FactState(warehouse)
    state.ensure(product, coupons)
    assert warehouse.table("order_fact2").count() == 1

    # A scheduled refresh stores the fact as a table of the same name.
    warehouse.replace(warehouse.table("order_fact2"), "order_fact2")
    assert incremental.upsert_fact(warehouse, *second, product, coupons) == 1
    assert warehouse.table("order_fact2").count() == 2

    # A stop after the fact rows were written, but before the clean rows were, leaves a batch to replay.
    third = frame(spark, "order", [(3, 9, "done", t0)]), frame(spark, "order_item", [(12, 3, 100, 1, 1)])
    state = incremental.FactState(warehouse)
    assert state.exists()
    lines = m.order_lines(*third)
    state.fact.append(m.order_fact(lines, product, coupons), 2)
    state.merge_batch(*third, product, coupons, 2)
    assert sorted(r.order_id for r in warehouse.table("order_fact2").collect()) == [1, 2, 3]


def test_upsert_builds_missing_state_from_the_raw_tables(spark):
    t0 = dt.datetime(2024, 1, 1, 10)
    product = frame(spark, "product", [(100, "pen", Decimal("2.50"), 1, 1)])
    coupons = frame(spark, "coupons", [(1, 10)])
    tables = {"order": frame(spark, "order", [(1, 7, "done", t0)]),
              "order_item": frame(spark, "order_item", [(10, 1, 100, 2, 1)])}
    warehouse = fresh_names(spark, tempfile.mkdtemp(prefix="martlet-inc-"))
    late_line = frame(spark, "order_item", [(11, 1, 100, 3, 1)])
    assert incremental.upsert_fact(warehouse, tables["order"], late_line, product, coupons, tables) == 1
    assert warehouse.table("order_fact2").count() == 2


def test_a_sign_in_that_is_90_days_late_reaches_its_window(spark):
    late, now = dt.datetime(2024, 1, 1, 10, 3), dt.datetime(2024, 4, 1, 10)
    warehouse = fresh_names(spark, tempfile.mkdtemp(prefix="martlet-inc-"))
    windows = incremental.FailureWindows(warehouse)
    windows.ensure()
    batches = [[(1, 7, False, now), (2, 7, True, now), (3, None, False, now)],
               [(4, 7, False, late), (4, 7, False, late), (1, 7, False, now)], [(5, 7, False, late)]]
    for batch in [*batches, batches[-1]]:   # the last one is replayed
        windows.merge_batch(frame(spark, "login_attempts", batch))
    ten = dt.timedelta(minutes=10)
    assert Counter(tuple(r) for r in warehouse.table("login_failure_windows").collect()) == Counter(
        [(7, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10) + ten, 2), (7, now, now + ten, 1)])
