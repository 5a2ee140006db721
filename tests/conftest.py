"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from martlet.session import build_session

SQL_DIR = Path(__file__).resolve().parent.parent / "martlet" / "plans" / "sql"
TABLES = ("coupons", "product_category", "suppliers", "product", "customers", "shop_orders", "order_item",
          "login_attempts")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="martlet-test-")
    session = build_session(
        "local[8]",
        app_name="martlet-tests",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.warehouse.dir": os.path.join(checkpoints, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    yield session
    session.stop()


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def oracle_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(value, digits=6):
    """Hashable, order-insensitive form of a value; floats coarsely rounded for sorting."""
    if value is None:
        return ("~none",)
    if isinstance(value, Decimal):
        return ("num", float(f"{float(value):.{digits}g}"))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        return ("num", float(f"{value:.{digits}g}"))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(f"{float(value):.{digits}g}")) if abs(value) > 2**53 else ("int", value)
    if isinstance(value, (list, tuple)):
        return ("seq",) + tuple(_norm(v, digits) for v in value)
    if isinstance(value, datetime):
        return ("ts", value.replace(tzinfo=None))
    if isinstance(value, date):
        return ("date", value)
    return ("str", value)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _sort_key(row):
    return tuple(_norm(v) for v in row)


def as_multiset(rows) -> Counter:
    return Counter(_sort_key(row) for row in rows)


def assert_same_rows(actual_df, expected_names, expected_rows, ordered_by=None):
    """Compare a Spark result with expected rows as multisets (and order, if asked).

    Rows are matched after sorting on a coarse key; numbers then compare
    with a relative tolerance of 1e-9.
    """
    assert actual_df.columns == list(expected_names), (actual_df.columns, expected_names)
    actual = [tuple(r) for r in actual_df.collect()]
    expected = [tuple(r) for r in expected_rows]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    got = sorted(actual, key=_sort_key)
    want = sorted(expected, key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    if ordered_by is not None:
        keys = [actual_df.columns.index(c) for c in ordered_by]
        got_keys = [tuple(r[i] for i in keys) for r in actual]
        want_keys = [tuple(r[i] for i in keys) for r in expected]
        assert all(_close(a, b) for a, b in zip(got_keys, want_keys))
