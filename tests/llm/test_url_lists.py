"""Captures meet exactly the list entries in force at their fetch time; all rows are made up."""

from __future__ import annotations

from datetime import datetime

from martlet.llm.url_lists import active_entries


def day(n):
    return datetime(2024, 1, n)


def test_entries_hold_between_their_changes(spark):
    changes = spark.createDataFrame(
        [("Bad.example", day(5), True), ("bad.example", day(10), False), ("bad.example", day(10), None),
         ("*.shop.example/sale", day(1), True), ("twice.example", day(3), True), ("twice.example", day(3), False),
         (None, day(1), True), ("late.example", None, True)], "entry string, changed_at timestamp, listed boolean")
    captures = spark.createDataFrame(
        [(1, "http://bad.example/", day(4)), (2, "http://bad.example/", day(5)), (3, "https://a.b.BAD.example:8080/x", day(9)),
         (4, "http://bad.example", day(10)), (5, "http://notbad.example/", day(6)), (6, "http://shop.example/sale/1", day(2)),
         (7, "http://shop.example/other", day(2)), (8, "http://twice.example?q", day(9)), (9, None, day(9)),
         (10, "http://bad.example/", None), (11, "no url", day(6)), (2, "http://bad.example/", day(5))],
        "page_id long, url string, fetched_at timestamp").selectExpr("*", "'mine' as host", "1 as domain")
    judged = active_entries(captures, changes)
    assert judged.columns == [*captures.columns, "listed_entries"] and judged.count() == captures.count()
    got = {r.page_id: r.listed_entries for r in judged.collect() if r.listed_entries}
    assert got == {2: ["bad.example"], 3: ["bad.example"], 6: ["shop.example/sale"], 8: ["twice.example"]}
    assert active_entries(captures, changes.limit(0)).filter("size(listed_entries) > 0").count() == 0
    assert active_entries(captures.limit(0), changes).count() == 0
