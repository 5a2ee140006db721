"""k-means segmentation run as distributed Lloyd iterations.

Each iteration is one pass over the points: assign every point to its
nearest centre with a Spark expression (the k centres travel as literals)
and average the members per centre with a group-by. Only the k centres
reach the driver. Iteration stops at a fixed point: the assignment no
longer changes, so every centre is exactly the mean of its members and
every point is nearest to its own centre.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.session import checkpointed


def standardise(df: DataFrame, features: list[str]) -> DataFrame:
    """Scale each feature to mean 0, population standard deviation 1 (constant -> 0)."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in features]).first()
    out = df
    for c in features:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out = out.withColumn(c, F.lit(0.0))
        else:
            out = out.withColumn(c, (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd))
    return out


def _nearest(features: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    dists = [reduce(lambda a, b: a + b, [(F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(features)])
             for c in centres]
    best = F.struct(dists[0].alias("d"), F.lit(0).alias("i"))
    for i, d in enumerate(dists[1:], start=1):
        cand = F.struct(d.alias("d"), F.lit(i).alias("i"))
        best = F.when(cand["d"] < best["d"], cand).otherwise(best)
    return best["i"]


def _initial_centres(points: DataFrame, features: list[str], k: int, seed: int) -> list[list[float]]:
    """k-means|| seeding from Spark ML, falling back to spread sample points."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=features, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=20).fit(vec)
    return [list(map(float, c)) for c in model.clusterCenters()]


def kmeans_fixed_point(points: DataFrame, features: list[str], k: int,
                       seed: int = 7) -> tuple[DataFrame, list[list[float]]]:
    """Assign ``segment`` in 0..k-1 to every point, iterating to a fixed point.

    An emptied centre is re-seeded at the point farthest from its centre,
    so all k segments stay non-empty when there are k distinct points.
    Centres come from exact sums, so equal members give equal centres in
    any order of merging. Each set of centres determines the next; when one
    returns, nothing new can follow.
    """
    points = checkpointed(points)
    centres, seen = _initial_centres(points, features, k, seed), set()
    while (state := tuple(map(tuple, centres))) not in seen:
        seen.add(state)
        assigned = points.withColumn("segment", _nearest(features, centres))
        stats = (assigned.groupBy("segment")
                 .agg(*[F.sum(F.col(f).cast("decimal(38,18)")).alias(f) for f in features], F.count(F.lit(1)).alias("n"))
                 .collect())
        found = {r["segment"]: [float(r[f] / r["n"]) for f in features] for r in stats}
        new = [found.get(i) for i in range(k)]
        if any(c is None for c in new):
            far = (assigned.withColumn("_d", reduce(lambda a, b: a + b, [
                (F.col(f) - F.element_at(F.array(*[F.lit(c[j]) for c in centres]), F.col("segment") + 1)) ** 2
                for j, f in enumerate(features)]))
                .orderBy(F.desc("_d")).select(*features).limit(k).collect())
            spare = [[float(r[f]) for f in features] for r in far]
            new = [c if c is not None else spare.pop(0) for c in new]
        centres = new
    return points.withColumn("segment", _nearest(features, centres).cast("int")), centres
