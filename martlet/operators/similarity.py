"""Item-to-item similarity from baskets, and the best new items for each owner.

The similarities of a catalogue are a sparse table of item pairs. Items have
to be numbers: they are repeated for every pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from martlet.operators.cooccurrence import pair_counts
from martlet.operators.joins import measured_broadcast
from martlet.session import checkpointed, ship_package

# Owned items, and similarities, that one call of the scoring function holds, about.
ITEMS_AT_ONCE = 4_000_000
SIMILAR_AT_ONCE = 4_000_000


def cosine_similarity(basket_items: DataFrame, basket: str, item: str) -> DataFrame:
    """Rows (item, other, similarity), both ways round, for items that share a basket.

    That is baskets with both / sqrt(baskets with one * baskets with the
    other); an item repeated within a basket counts once.
    """
    held = basket_items.select(basket, item).distinct().groupBy(item).agg(F.count(F.lit(1)).alias("n"))
    each = checkpointed(held.select(F.col(item).alias("item"), "n"))
    each = measured_broadcast(each, each.count())
    pairs = (pair_counts(basket_items, basket, item)
             .join(each.select(F.col("item").alias("item_a"), F.col("n").alias("n_a")), "item_a")
             .join(each.select(F.col("item").alias("item_b"), F.col("n").alias("n_b")), "item_b")
             .withColumn("similarity", F.col("baskets") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))))
    return pairs.select(F.inline(F.array(*[
        F.struct(F.col(a).alias("item"), F.col(b).alias("other"), "similarity")
        for a, b in (("item_a", "item_b"), ("item_b", "item_a"))])))


def _best_of_part(owners: pa.Table, similar: pa.Table, most: int) -> pa.Table:
    """Rows (owner, item, score): each owner's ``most`` best new items among those that ``similar`` leads to.

    ``owners`` has a list of items for each owner, ``similar`` the lists
    ``others`` and ``similarities`` for each item.
    """
    near = similar["others"].combine_chunks()
    ends = near.offsets.to_numpy()
    reached, place = np.unique(near.flatten().to_numpy(), return_inverse=True)
    likeness = similar["similarities"].combine_chunks().flatten().to_numpy()
    starts = {item: (a, b) for item, a, b in zip(similar["item"].to_pylist(), ends[:-1], ends[1:])}
    place_of = {item: k for k, item in enumerate(reached.tolist())}
    rows, items, scores = [], [], []
    score = np.zeros(len(reached))
    lists = owners["items"].combine_chunks()
    bounds, owned = lists.offsets.to_numpy(), lists.flatten().to_numpy()
    for k in range(len(owners)):
        score[:] = 0
        own = owned[bounds[k] - bounds[0]:bounds[k + 1] - bounds[0]].tolist()
        for a, b in filter(None, map(starts.get, own)):
            score[place[a:b]] += likeness[a:b]  # an item's others are distinct
        score[[place_of[i] for i in own if i in place_of]] = 0
        least = np.partition(score, -most)[-most] if len(score) > most else 0
        best = np.flatnonzero((score >= least) & (score > 0))
        best = best[np.argsort(-score[best], kind="stable")[:most]]  # places follow the items' order
        rows.append(np.full(len(best), k))
        items.append(reached[best])
        scores.append(score[best])
    return pa.table({"owner": owners["owner"].take(pa.array(np.concatenate(rows))),
                     "item": np.concatenate(items), "score": np.concatenate(scores)})


def best_new_items(owned: DataFrame, owner: str, item: str, similar: DataFrame, most: int) -> DataFrame:
    """Rows (``owner``, rank, ``item``, score): up to ``most`` items that ``owner`` lacks, best first.

    An item's score is the sum of its similarities to the distinct items
    owned; equal scores rank by item. Each task adds up the scores of some
    owners for some of the items, so that no row is made for an owner and an
    item that isn't among the best, and memory is bounded for any catalogue.
    """
    spark = owned.sparkSession
    ship_package(spark)
    owned = checkpointed(owned.select(F.col(owner).alias("owner"), F.col(item).cast("long").alias("item"))
                         .filter("owner is not null and item is not null").distinct())
    similar = checkpointed(similar)
    blocks = 1 + similar.count() // SIMILAR_AT_ONCE
    parts = max(1 + owned.count() // ITEMS_AT_ONCE, -(-4 * spark.sparkContext.defaultParallelism // blocks))

    def every(number: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)

    lists = (owned.groupBy("owner").agg(F.collect_list("item").alias("items"))
             .select("owner", "items", F.pmod(F.xxhash64("owner"), F.lit(parts)).cast("int").alias("part"),
                     every(blocks, "block")))
    near = (similar.groupBy(F.col("item").cast("long").alias("item"),
                            F.pmod(F.xxhash64("other"), F.lit(blocks)).cast("int").alias("block"))
            .agg(F.collect_list(F.struct(F.col("other").cast("long").alias("other"), "similarity")).alias("near"))
            .select("item", "block", F.col("near.other").alias("others"),
                    F.col("near.similarity").alias("similarities"), every(parts, "part")))

    def best(owners: pa.Table, similar: pa.Table) -> pa.Table:
        if not len(owners) or not len(similar):
            return pa.table({"owner": owners["owner"][:0], "item": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _best_of_part(owners, similar, most)

    found = lists.groupBy("part", "block").cogroup(near.groupBy("part", "block")).applyInArrow(best, T.StructType([
        owned.schema["owner"], T.StructField("item", T.LongType()), T.StructField("score", T.DoubleType())]))
    rank = F.row_number().over(Window.partitionBy("owner").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= most).select(
        F.col("owner").alias(owner), "rank", F.col("item").alias(item), "score")
