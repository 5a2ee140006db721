"""Equi-joins with the column naming of a keyed merge, and guarded broadcasts.

``merge`` joins on one key from each side and keeps both key columns. A
column name present on both sides gets a suffix per side (``_x``/``_y``
unless told otherwise); names on one side only are left alone. All other
naming follows from that, e.g. orders joined to lines yield ``id_x`` for
the order id and ``id_y`` for the line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that jobs broadcast to every executor, in rows and in
# bytes. Both are checked against proven upper limits (the raw row count,
# and the raw bytes of its values), never against estimates; above them
# the planner chooses a shuffle join, and AQE may still broadcast once
# real sizes are known.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def bounded_broadcast(df: DataFrame, row_bound: int | None, byte_bound: int | None = 0,
                      rows: int = BROADCAST_ROW_LIMIT, size: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its bounds prove it small enough.

    ``byte_bound`` 0 means the rows are fixed-width and the row bound
    alone proves the size (a batch of keys, a handful of columns).
    """
    if row_bound is not None and row_bound <= rows and byte_bound is not None and byte_bound <= size:
        return F.broadcast(df)
    return df


def value_bytes(df: DataFrame) -> int:
    """An upper bound on the bytes of ``df``'s values: string and binary lengths plus 16 per other value."""
    from pyspark.sql import types as T

    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)).cast("long"))
        else:
            parts.append(F.lit(16).cast("long"))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return df.agg(F.coalesce(F.sum(total), F.lit(0))).first()[0]


def measured_broadcast(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast ``df`` (already materialised, with ``row_count`` rows) when its measured size allows."""
    if row_count > BROADCAST_ROW_LIMIT:
        return df
    return bounded_broadcast(df, row_count, value_bytes(df))


def _renamed(df: DataFrame, clash: set[str], suffix: str) -> DataFrame:
    return df.select(
        *[F.col(f"`{c}`").alias(c + suffix) if c in clash else F.col(f"`{c}`") for c in df.columns]
    )


def merge(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    how: str = "inner",
) -> DataFrame:
    """Join ``left.left_on == right.right_on`` keeping every column of both.

    Duplicate keys multiply rows. Null keys never match; inputs are
    cleaned before every join in this package, so that never matters.
    """
    clash = set(left.columns) & set(right.columns)
    lsuf, rsuf = suffixes
    lkey = left_on + lsuf if left_on in clash else left_on
    rkey = right_on + rsuf if right_on in clash else right_on
    lhs = _renamed(left, clash, lsuf)
    rhs = _renamed(right, clash, rsuf)
    if set(lhs.columns) & set(rhs.columns):
        raise ValueError(f"suffixes {suffixes} leave clashing columns {set(lhs.columns) & set(rhs.columns)}")
    return lhs.join(rhs, F.col(f"`{lkey}`") == F.col(f"`{rkey}`"), how)
