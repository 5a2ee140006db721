"""Pair counts of items that occur together in a basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import checkpointed


def pair_counts(basket_items: DataFrame, basket: str, item: str) -> DataFrame:
    """(item_a, item_b, baskets) for every pair a < b found in at least one basket.

    ``basket_items`` may repeat an item within a basket; it counts once.
    Each task counts the pairs it meets before the shuffle, so only distinct
    pairs leave it, and no basket is held in memory as a whole: a very large
    one is a skewed join key, which AQE splits.
    """
    items = checkpointed(basket_items.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct())
    a, b = items.withColumnRenamed("item", "item_a"), items.withColumnRenamed("item", "item_b")
    return (a.join(b, "basket").filter("item_a < item_b")
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")))
