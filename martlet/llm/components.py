"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node on a link; ``component`` is the smallest node reachable.

    ``links`` has columns a and b of one orderable type. Each round gives all
    neighbours of a node the smallest node among them, first those above it,
    then those below; paths shrink until every node points at its
    component's smallest. Null ends and links to oneself are ignored. The
    number of links never grows, and each round is stored before the next.
    """
    links = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        above = _lowest_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = above.distinct()
        below = _lowest_neighbour(above)
        links = checkpointed(
            below.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(below.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())
        # Equal sums over hashed links mean that the round changed nothing.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` with ``low``, the smallest of node a and its neighbours b.

    The minimum is combined before the shuffle and joined back, so a node
    with very many neighbours is never gathered in one task.
    """
    low = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return links.join(low, "a")
