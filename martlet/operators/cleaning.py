"""The standard cleaning step: drop rows with any null, keep one copy of each row.

Both steps look at every column, including columns no job reads, so a
projection must never run before cleaning. The two steps commute.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def present_predicate(df: DataFrame) -> Column:
    """True when no column of the row is null (or NaN, for floating columns).

    Written as one ``isNotNull`` per column rather than ``na.drop()``, so
    that the conditions reach the Parquet scan as pushed filters.
    """
    conditions = []
    for field in df.schema.fields:
        c = _quoted(field.name)
        conditions.append(c.isNotNull())
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            conditions.append(~F.isnan(c))
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop every row with a null in any column; empty strings stay."""
    return df.filter(present_predicate(df))


def clean(df: DataFrame) -> DataFrame:
    """Null removal then de-duplication over all columns.

    De-duplication aggregates map-side first, so copies of a row collapse
    before the shuffle, and the shuffle hashes all columns, so neither a
    hot key nor a row copied very many times lands in one task. Joins
    after cleaning shuffle on their own key, where AQE splits skewed
    partitions.
    """
    return drop_null_rows(df).dropDuplicates()
