"""Runs of consecutive failures per key, without one task per key.

A window partitioned by key alone would put all events of a hot key in one
task. Instead, events are bucketed by (key, day):

1. Within a bucket (bounded by one key's events of one day), runs of
   failures are numbered by the count of successes before them. Runs
   before the first success are the bucket's head, runs after the last
   success its tail; a bucket without successes is one open piece.
2. Across buckets (one summary row per key and day), a run that crosses
   midnight is the tail of a bucket with a success, all buckets without
   successes after it, and the head of the next bucket with a success.
   Chains are numbered by a running count of buckets with a success and
   assembled with a group-by.

The longest run per key, earliest start first, is then picked from the
runs inside buckets and the chains.

``failures_before_successes`` uses the same buckets for the run that ends at
each success: failures since the last success of the day, plus, for a day's
first success, those carried over from earlier days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def longest_failure_streaks(events: DataFrame, key: str, ts: str, tie: str, ok: str) -> DataFrame:
    """One row per ``key`` with a failure: ``longest_streak`` and ``streak_started_at``.

    Events are ordered by (``ts``, ``tie``); ``ok`` is the success flag.
    """
    ev = events.select(
        F.col(key).alias("k"), F.col(ts).alias("t"), F.col(tie).alias("i"), F.col(ok).alias("ok"),
        F.to_date(F.col(ts)).alias("d"),
    )
    in_bucket = Window.partitionBy("k", "d").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("s", F.sum(F.col("ok").cast("long")).over(in_bucket))

    # Runs of failures inside each bucket, numbered by successes seen so far.
    runs = (ev.filter(~F.col("ok")).groupBy("k", "d", "s").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("t", "i")).alias("start"),
    ))
    buckets = ev.groupBy("k", "d").agg(F.max("s").alias("s_max"))
    runs = runs.join(buckets, ["k", "d"])
    # Piece kinds: 0 = bucket without success (whole bucket), 1 = head, 2 = tail, 3 = inside.
    kind = (F.when(F.col("s_max") == 0, 0)
            .when(F.col("s") == 0, 1)
            .when(F.col("s") == F.col("s_max"), 2)
            .otherwise(3))
    runs = runs.withColumn("kind", kind)

    # Chain numbering over one summary row per (key, day).
    across = Window.partitionBy("k").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    chain_no = buckets.withColumn("g", F.sum((F.col("s_max") > 0).cast("long")).over(across)).select("k", "d", "g")
    pieces = runs.filter(F.col("kind") != 3).join(chain_no, ["k", "d"])
    # A head closes the chain opened by the previous bucket with a success.
    pieces = pieces.withColumn("chain", F.when(F.col("kind") == 1, F.col("g") - 1).otherwise(F.col("g")))
    chains = pieces.groupBy("k", "chain").agg(
        F.sum("n").alias("n"),
        F.min(F.struct("d", F.when(F.col("kind") == 2, 0).when(F.col("kind") == 0, 1).otherwise(2),
                       F.col("start").alias("start"))).alias("first"),
    ).select("k", "n", F.col("first.start").alias("start"))

    inside = runs.filter(F.col("kind") == 3).select("k", "n", "start")
    candidates = inside.unionByName(chains)
    best = candidates.groupBy("k").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("start"))).alias("b"))
    return best.select(
        F.col("k").alias(key),
        (-F.col("b.neg")).alias("longest_streak"),
        F.col("b.start.t").alias("streak_started_at"),
    )


def failures_before_successes(events: DataFrame, key: str, ts: str, tie: str, ok: str) -> DataFrame:
    """The successes among ``events``, with ``failures``: how many come directly before, on whatever day.

    Events are ordered by (``ts``, ``tie``). Flag and key are never null.
    """
    earlier = Window.partitionBy(key, "_day").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, -1)
    failed, passed = F.count(F.when(~F.col(ok), 1)), F.count(F.when(F.col(ok), 1))
    # Failures seen at the last success of the day; later ones come after it.
    seen_then = F.max(F.when(F.col(ok), F.col("_failed")))
    dated = events.withColumn("_day", F.to_date(ts)).withColumn("_failed", failed.over(earlier))
    successes = (dated.withColumn("_first", passed.over(earlier) == 0)
                 .withColumn("_since", F.col("_failed") - F.coalesce(seen_then.over(earlier), F.lit(0))).filter(ok))

    # One row per key and day: the failures after its last success, and their total up to each day.
    days = dated.groupBy(key, "_day").agg(failed.alias("_all"), seen_then.alias("_then")).withColumn(
        "_open", F.col("_all") - F.coalesce("_then", F.lit(0)))
    until = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_total", F.sum("_open").over(until))
    # A day with a success starts a new run, so the total before it no longer counts.
    closed = F.max(F.when(F.col("_then").isNotNull(), F.col("_total") - F.col("_open"))).over(before)
    carried = F.coalesce(F.col("_total") - F.col("_open") - F.coalesce(closed, F.lit(0)), F.lit(0))
    return (successes.join(days.select(key, "_day", carried.alias("_carried")), [key, "_day"])
            .select(*[successes[c] for c in events.columns],
                    (F.col("_since") + F.when(F.col("_first"), F.col("_carried")).otherwise(0)).alias("failures")))
