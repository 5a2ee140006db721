"""Seeded activity table: one row per minute with a random action and person.

Rows come from ``spark.range``, so the table can be any size and is built
in parallel. Every draw hashes (seed, column, row id), so the output does
not depend on the partition count and any SQL engine with md5 can
recompute it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import minute_series, random_choice
from martlet.schemas import RAW_SCHEMAS, conform
from martlet.sources.tables import raw_row_count

# The actions and people the activity generator draws from.
ACTIONS = ["walk", "run", "sit", "sleep"]
PEOPLE = ["1", "2", "3", "4"]


def generate_activities(spark: SparkSession, rows: int = 1000, seed: int = 0, start: str = "2021-01-01 00:00:00",
                        partitions: int | None = None) -> DataFrame:
    """``rows`` activities one minute apart from ``start``."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    df = ids.select(
        random_choice(ACTIONS, seed, F.col("id"), "action_type").alias("action_type"),
        minute_series(start, F.col("id")).alias("timestamp"),
        random_choice(PEOPLE, seed, F.col("id"), "person_id").cast("bigint").alias("person_id"),
    )
    return conform(df, RAW_SCHEMAS["activities"])


def run_generate_activities(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """As many activities as the landed activity table has rows."""
    return generate_activities(spark, raw_row_count(spark, folder, "activities"), seed)
