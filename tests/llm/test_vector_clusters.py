"""Clusters of made-up vectors against a direct computation."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from martlet.llm.vector_clusters import Cells, cluster_vectors, nearest, nearest_by_cells


def directly(rows, k, rounds, seed, scale):
    rows = sorted(((i, np.floor(np.array(v, float) * scale).astype(int)) for i, v in rows),
                  key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    vectors = np.array([v for _, v in rows])
    centroids = vectors[:k].copy()
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids)**2).sum(axis=2)
        owner = distances.argmin(axis=1)
        if step < rounds:
            for c in set(owner):
                members = vectors[owner == c]
                centroids[c] = members.sum(axis=0) // len(members)
    return sorted((i, c, d) for (i, _), c, d in zip(rows, owner.tolist(), distances.min(axis=1).tolist())), centroids


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_clusters_equal_a_direct_computation(spark, spread):
    """Vectors in tight groups and in no groups at all, with repeated rows and unusable ones."""
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(5, 8))
    rows = [(i, (middles[i % 5] + spread * rng.normal(size=8)).tolist()) for i in range(400)]
    rows += rows[:3] + [(7, [0.0] * 8)]
    odd = [(900, None), (901, [1.0] * 7), (902, [float("nan")] + [0.0] * 7), (903, [None] + [0.0] * 7),
           (904, [float("inf")] + [0.0] * 7), (905, [1e9] * 8), (906, [])]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, id int")
    placed, centroids = cluster_vectors(df, 6, 3, 1, 8, 64)
    want, means = directly(rows, 6, 3, 1, 64)
    assert sorted(map(tuple, placed.collect())) == want and (centroids == means).all()


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    placed, centroids = cluster_vectors(df, 16, 3, 1, 2, 64)
    assert sorted(map(tuple, placed.collect())) == [(1, 0, 0), (2, 0, 0)] and len(centroids) == 2
    placed, centroids = cluster_vectors(df.limit(0), 16, 3, 1, 2, 64)
    assert placed.columns == ["id", "cluster", "distance"] and placed.count() == len(centroids) == 0


def test_cells_decide_most_vectors_of_tight_groups_and_none_wrongly():
    rng = np.random.default_rng(4)
    middles = rng.integers(-500, 500, (4, 16))
    vectors = middles[rng.integers(0, 4, 2000)] + rng.integers(-20, 20, (2000, 16))
    cuts = np.quantile(vectors, np.arange(64) / 64, axis=0, method="lower").T.astype(int)
    low = np.array([np.pad(u := np.unique(c), (0, 64 - len(u)), constant_values=10_000) for c in cuts])
    cells = Cells(low, np.minimum(np.column_stack([low[:, 1:] - 1, low[:, -1]]), vectors.max(axis=0)[:, None]))
    decided = nearest_by_cells(cells.codes(vectors), cells.lookup_tables(middles))
    assert (decided >= 0).mean() > 0.9
    assert (decided == nearest(vectors, middles))[decided >= 0].all()
