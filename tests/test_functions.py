"""Column expressions: growth rates, month labels and zone-free time conversion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martlet.functions import growth_rate, instant_to_ntz, month_end_timestamp, month_label, month_start, ntz_to_instant


def test_growth_rate_branches(spark):
    df = spark.createDataFrame([(None, 5), (0, 0), (0, 4), (4, 8), (8, 0)], "prev bigint, cur bigint")
    got = [r[0] for r in df.select(growth_rate(F.col("cur"), F.col("prev"))).collect()]
    assert got == [None, None, float("inf"), 1.0, -1.0]


def test_month_boundaries_are_taken_as_written(spark):
    df = spark.createDataFrame([("2024-01-31 23:59:59.999999",), ("2024-02-29 00:00:00",)], "s string")
    ts = F.col("s").cast("timestamp_ntz")
    rows = df.select(month_label(ts), month_end_timestamp(month_start(ts))).collect()
    assert [tuple(r) for r in rows] == [("2024-01", dt.datetime(2024, 1, 31)), ("2024-02", dt.datetime(2024, 2, 29))]


def test_wall_clock_round_trip_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; 01:30 on 2024-11-03 exists twice.
        df = spark.createDataFrame([("2024-03-10 02:30:00.123456",), ("2024-11-03 01:30:00",)], "s string")
        ts = F.col("s").cast("timestamp_ntz")
        rows = df.select(ts.alias("t"), instant_to_ntz(ntz_to_instant(ts)).alias("back"),
                         F.unix_micros(ntz_to_instant(ts)).alias("micros")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for r in rows:
        assert r["back"] == r["t"]
        assert r["micros"] == int((r["t"] - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
