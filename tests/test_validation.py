"""Order times are valid only as whole ISO-8601 date-times; the lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from martlet.plans.validation import validate_order_lines


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29T10:00:00.5", dt.datetime(2024, 2, 29, 10, 0, 0, 500000)), ("2024-02-28 10:00", dt.datetime(2024, 2, 28, 10)),
    ("2024-02-28T10:00:00+07:00", dt.datetime(2024, 2, 28, 3)), ("2024-02-28T10:00:00Z", dt.datetime(2024, 2, 28, 10)),
])
def test_date_times_are_read_with_their_offset(spark, text, expected):
    valid, rejected = validate_order_lines(spark.createDataFrame([("f", f"1,2,done,{text}")], "file string, line string"))
    assert [r.created_at for r in valid.collect()] == [expected] and rejected.count() == 0


def test_other_times_are_rejected(spark):
    texts = ["2024", "2024-01", "2024-01-05", " 2024-01-05T10:00:00", "2024-01-05T10:00:00 ", "2023-02-29T10:00:00",
             "2024-01-05T25:00:00", "10:00:00", "2024-01-05T10:00:00 Asia/Bangkok"]
    lines = spark.createDataFrame([("f", f"1,2,done,{t}") for t in texts], "file string, line string")
    valid, rejected = validate_order_lines(lines)
    assert valid.count() == 0 and {r.failing_column for r in rejected.collect()} == {"created_at"}
