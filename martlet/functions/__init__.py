"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact type for money sums: a line's revenue is decimal(18,2) * bigint,
# and sums stay decimal so they do not depend on partitioning.
REVENUE = T.DecimalType(38, 2)
# Exact type for sums of bigint products that may exceed 64 bits.
WIDE_INT = T.DecimalType(38, 0)


def col(name: str) -> Column:
    """A column reference that tolerates any character in the name."""
    return F.col(f"`{name}`")


def month_label(ts: Column | str) -> Column:
    """Timestamp to ``yyyy-MM`` text, taken as written (no zone shift)."""
    ts = col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    ts = col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def month_end_timestamp(month_first_day: Column) -> Column:
    """Last day of the month at 00:00:00, as a timestamp without zone."""
    return F.last_day(month_first_day).cast(T.TimestampNTZType())


def parse_timestamp(value: Column | str, fmt: str | None = None) -> Column:
    """Text or timestamp to a timestamp without zone; invalid text raises."""
    value = col(value) if isinstance(value, str) else value
    return F.to_timestamp_ntz(value, F.lit(fmt)) if fmt else F.to_timestamp_ntz(value)


def line_revenue(price: str = "price", amount: str = "amount") -> Column:
    """Exact revenue of a line: price times quantity, as a decimal."""
    return (col(price) * col(amount)).cast(REVENUE)


def as_double(expr: Column) -> Column:
    return expr.cast(T.DoubleType())


def growth_rate(current: Column, previous: Column) -> Column:
    """``current / previous - 1`` with the semantics of a percent change.

    Null when there is no previous value or both are 0; +Infinity when the
    previous value is 0 and the current one is positive (-Infinity when
    negative). Branches explicitly, since division by zero raises under
    ANSI mode.
    """
    cur = current.cast(T.DoubleType())
    prev = previous.cast(T.DoubleType())
    return (
        F.when(prev.isNull() | cur.isNull(), F.lit(None).cast(T.DoubleType()))
        .when((prev == 0) & (cur == 0), F.lit(None).cast(T.DoubleType()))
        .when((prev == 0) & (cur > 0), F.lit(float("inf")))
        .when(prev == 0, F.lit(float("-inf")))
        .otherwise(cur / prev - 1)
    )


def hash_unit_interval(seed: int, *cols: Column) -> Column:
    """A uniform value in [0, 1) from a seed and row content.

    Depends only on the values, never on partitioning or row order:
    64-bit xxhash of (seed, cols), its lowest 53 bits scaled to [0, 1).
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast(T.DoubleType())) / float(1 << 53)


def random_choice(values: list[str], seed: int, row_id: Column, label: str) -> Column:
    """Uniform draw with replacement from ``values``, reproducible per row.

    Uses the first eight hex digits of md5('seed:label:row_id') so the same
    draw can be recomputed by any SQL engine that has md5.
    """
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(label), row_id.cast("string"))), 1, 8),
               16, 10).cast(T.LongType())
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def minute_series(start: str, offset: Column) -> Column:
    """``start`` plus ``offset`` minutes, as a timestamp without zone."""
    return F.timestamp_add("MINUTE", offset, F.lit(start).cast(T.TimestampNTZType()))


_DAY_MICROS = 86_400_000_000


def ntz_to_instant(ts: Column) -> Column:
    """A wall-clock timestamp read as UTC, as an instant, whatever the session zone.

    Built from the calendar date and the time of day with integer
    arithmetic, so no zone rule (such as a daylight-saving gap) applies.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast(T.DateType())).cast(T.LongType())
    seconds = F.extract(F.lit("SECOND"), ts)
    micros = (days * _DAY_MICROS + F.hour(ts).cast(T.LongType()) * 3_600_000_000
              + F.minute(ts).cast(T.LongType()) * 60_000_000 + (seconds * 1_000_000).cast(T.LongType()))
    return F.timestamp_micros(micros)


def instant_to_ntz(ts: Column) -> Column:
    """The inverse of ``ntz_to_instant``: an instant's UTC wall-clock time, without zone rules."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / _DAY_MICROS)
    rest = micros - days * _DAY_MICROS
    date = F.date_add(F.lit("1970-01-01").cast(T.DateType()), days.cast(T.IntegerType()))
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        F.floor(rest / 3_600_000_000).cast(T.IntegerType()),
        F.floor(F.pmod(rest, F.lit(3_600_000_000)) / 60_000_000).cast(T.IntegerType()),
        (F.pmod(rest, F.lit(60_000_000)) / F.lit(1_000_000)).cast(T.DecimalType(8, 6)),
    )
