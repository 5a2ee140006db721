"""Calendar series: gap filling by day or month, trailing sums and growth.

Spines are built from the aggregated series, never from raw rows, so their
size is the number of days or months in the span, whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martlet.functions import growth_rate


def _spine(bounds: DataFrame, keys: list[str], lo: str, hi: str, step: str, out: str) -> DataFrame:
    return bounds.select(*keys, F.explode(F.sequence(F.col(lo), F.col(hi), F.expr(step))).alias(out))


def fill_gaps(
    series: DataFrame,
    period: str,
    step: str,
    zero_fill: dict[str, Column],
    keys: list[str] | None = None,
) -> DataFrame:
    """Add every missing period between each key's first and last period.

    ``series`` has one row per (keys, period). ``step`` is an interval
    literal such as ``INTERVAL 1 DAY``; ``zero_fill`` maps columns to the
    value they take in an added period.
    """
    keys = keys or []
    bounds = series.groupBy(*keys).agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    spine = _spine(bounds, keys, "_lo", "_hi", step, period)
    filled = spine.join(series, keys + [period], "left")
    return filled.select(
        *keys, period,
        *[F.coalesce(F.col(c), zero_fill[c]).alias(c)
          for c in series.columns if c not in keys and c != period and c in zero_fill],
        *[F.col(c) for c in series.columns if c not in keys and c != period and c not in zero_fill],
    )


def trailing_sum(df: DataFrame, value: str, order: str, periods: int, out: str,
                 keys: list[str] | None = None) -> DataFrame:
    """Sum of ``value`` over the ``periods`` rows ending at each row.

    Rows must be gap-filled so that one row is one period.
    """
    w = Window.partitionBy(*(keys or [])).orderBy(order).rowsBetween(-(periods - 1), 0)
    return df.withColumn(out, F.sum(value).over(w))


def with_growth(df: DataFrame, value: str, order: str, out: str = "growth_rate",
                keys: list[str] | None = None) -> DataFrame:
    """Period-over-period growth of ``value`` (see ``functions.growth_rate``)."""
    w = Window.partitionBy(*(keys or [])).orderBy(order)
    return df.withColumn(out, growth_rate(F.col(value), F.lag(value).over(w)))
