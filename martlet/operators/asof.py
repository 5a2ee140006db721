"""As-of lookup: for each probe row, the latest matching event at or before it.

Spark has no as-of join, and a window partitioned by key alone would put
every row of a hot key in one task. Rows are bucketed by (key, day):

1. Inside a bucket, events and probes are merged in time order (events
   first on equal times) and each probe takes the running maximum of the
   events before it.
2. For probes with no event earlier that day, the carry is the latest
   event of any earlier day: one summary row per (key, day), a running
   maximum over days per key, joined back on (key, day).

Ties between events at the same time go to the larger tie-breaker. Each
probe row yields exactly one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def latest_event_at_or_before(
    probes: DataFrame,
    probe_key: str,
    probe_ts: str,
    events: DataFrame,
    event_key: str,
    event_ts: str,
    event_tie: str,
) -> DataFrame:
    """``probes`` with ``_event_ts`` and ``_event_tie`` of the matched event (null if none)."""
    probe_cols = probes.columns
    tagged_probes = probes.select(
        F.struct(*[F.col(f"`{c}`") for c in probe_cols]).alias("_probe"),
        F.col(probe_key).alias("_k"), F.col(probe_ts).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(T.StructType([
            T.StructField("t", events.schema[event_ts].dataType),
            T.StructField("i", events.schema[event_tie].dataType),
        ])).alias("_ev"),
    )
    tagged_events = events.select(
        F.lit(None).cast(tagged_probes.schema["_probe"].dataType).alias("_probe"),
        F.col(event_key).alias("_k"), F.col(event_ts).alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(F.col(event_ts).alias("t"), F.col(event_tie).alias("i")).alias("_ev"),
    )
    merged = tagged_probes.unionByName(tagged_events).withColumn("_d", F.to_date("_t"))

    in_day = (Window.partitionBy("_k", "_d").orderBy("_t", "_kind")
              .rowsBetween(Window.unboundedPreceding, 0))
    merged = merged.withColumn("_same_day", F.max("_ev").over(in_day))

    daily_last = events.groupBy(F.col(event_key).alias("_k"), F.to_date(event_ts).alias("_d")).agg(
        F.max(F.struct(F.col(event_ts).alias("t"), F.col(event_tie).alias("i"))).alias("_last"))
    before = Window.partitionBy("_k").orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    probe_days = probes.select(F.col(probe_key).alias("_k"), F.to_date(probe_ts).alias("_d")).distinct()
    # Days holding probes but no event need the carry too: the latest day with events before them.
    all_days = probe_days.unionByName(daily_last.select("_k", "_d")).distinct()
    day_carry = (all_days.join(daily_last, ["_k", "_d"], "left")
                 .withColumn("_carry", F.max("_last").over(before))
                 .select("_k", "_d", "_carry"))

    out = (merged.filter(F.col("_kind") == 1)
           .join(day_carry, ["_k", "_d"], "left")
           .withColumn("_match", F.coalesce(F.col("_same_day"), F.col("_carry"))))
    return out.select(
        *[F.col(f"_probe.`{c}`").alias(c) for c in probe_cols],
        F.col("_match.t").alias("_event_ts"),
        F.col("_match.i").alias("_event_tie"),
    )
