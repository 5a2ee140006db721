"""Sequence logic that crosses day buckets, and order-line validation, on invented rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from martlet.plans import logins, validation
from martlet.schemas import RAW_SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_streak_spanning_days_without_success(spark):
    rows = [
        (1, 7, True, ts("2024-01-01 08:00:00")),
        (2, 7, False, ts("2024-01-01 23:59:00")),
        (3, 7, False, ts("2024-01-02 00:01:00")),
        (4, 7, False, ts("2024-01-02 12:00:00")),
        (5, 7, False, ts("2024-01-03 00:02:00")),
        (6, 7, True, ts("2024-01-03 00:03:00")),
        (7, 7, False, ts("2024-01-04 10:00:00")),
        (8, 7, False, ts("2024-01-04 10:00:01")),
        (9, 8, False, ts("2024-01-05 10:00:00")),
        (10, 8, False, ts("2024-01-05 10:00:00")),   # same time: ordered by id
        (11, 8, True, ts("2024-01-05 10:00:05")),
        (12, 8, False, ts("2024-01-06 10:00:00")),
        (13, 8, False, ts("2024-01-06 10:00:01")),   # ties the first streak; the earlier one wins
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["login_attempts"])
    got = {r[0]: (r[1], r[2]) for r in logins.login_failure_streaks(df).collect()}
    assert got == {7: (4, ts("2024-01-01 23:59:00")), 8: (2, ts("2024-01-05 10:00:00"))}


def test_last_login_carries_over_days(spark):
    attempts = spark.createDataFrame([
        (1, 7, True, ts("2024-01-01 09:00:00")),
        (2, 7, False, ts("2024-01-03 09:00:00")),
        (3, 7, True, ts("2024-01-04 12:00:00")),
        (4, 7, True, ts("2024-01-04 12:00:00")),      # same time: the larger id wins
    ], RAW_SCHEMAS["login_attempts"])
    orders = spark.createDataFrame([
        (100, 7, "done", ts("2024-01-03 10:00:00")),  # no sign-in that day: carried from Jan 1
        (101, 7, "done", ts("2024-01-04 12:00:00")),  # at the same instant counts
        (102, 7, "done", ts("2024-01-04 11:59:59")),
        (103, 9, "done", ts("2024-01-04 11:59:59")),  # no sign-in at all
    ], RAW_SCHEMAS["order"])
    got = {r["order_id"]: r["login_id"] for r in logins.orders_with_last_login(orders, attempts).collect()}
    assert got == {100: 1, 101: 4, 102: 1, 103: None}


def test_order_lines_are_validated_field_by_field(spark):
    lines = [
        "1,5,done,2024-01-01 10:00:00",
        "2,,pending,",
        "x3,5,done,2024-01-01 10:00:00",
        "99999999999999999999,5,done,2024-01-01 10:00:00",
        "4,5.5,done,2024-01-01 10:00:00",
        "5,5,done,2023-02-30 10:00:00",
        "6,5,done",
        "7,5,done,2024-01-01 10:00:00,extra",
        '8,5,"done, shipped",2024-01-01T10:00:00.123456',
    ]
    df = spark.createDataFrame([("f.csv", line) for line in lines], "file string, line string")
    valid, rejected = validation.validate_order_lines(df)
    assert sorted(tuple(r) for r in valid.collect()) == [
        (1, 5, "done", ts("2024-01-01 10:00:00")),
        (2, None, "pending", None),
        (8, 5, "done, shipped", ts("2024-01-01 10:00:00.123456")),
    ]
    reasons = {r["line"].split(",")[0]: r["failing_column"] for r in rejected.collect()}
    assert reasons == {"x3": "id", "99999999999999999999": "id", "4": "customer_id", "5": "created_at",
                       "6": "field_count", "7": "field_count"}
