"""k-means over vectors that are also stored as a few bits per dimension.

Every component is assigned to one of at most 64 cells of its dimension, cut
at quantiles over all vectors. For a set of centroids, a lookup table holds
what each cell can add to the distance, at least and at most, so a vector's
cells alone give an interval for every centroid. Where one interval lies
below all others, the nearest centroid is known. Full vectors leave the
stored table only where intervals overlap, or where a vector changes its
centroid and so moves two means.

All arithmetic is on integers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.session import new_run_dir, ship_package

CELLS = 64
# Squared distances between vectors of 64 such components fit a signed 64-bit integer.
LARGEST = 2**27


def integer_components(vector: Column, dimensions: int, scale: int) -> Column:
    """floor(scale * x) of every component; null for vectors that can't take part.

    Those are missing, have another length, or hold a component that is
    missing, not finite or ``LARGEST`` and more when scaled.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    whole = F.forall(scaled, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return F.when((F.size(vector) == dimensions) & whole,
                  F.transform(scaled, lambda x: F.floor(x).cast("int")))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


@dataclass(frozen=True)
class Cells:
    """The smallest and largest integer of every cell, one row per dimension."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, dimensions: int) -> Cells:
        """Cells with about equally many of ``vectors`` each; equal quantiles leave fewer cells."""
        shares = [k / CELLS for k in range(1, CELLS)]
        found = (vectors.select(F.posexplode("components").alias("d", "x")).groupBy("d")
                 .agg(F.min("x"), F.max("x"), F.percentile_approx("x", shares)).collect())
        low, high = np.empty((2, dimensions, CELLS), np.int64)
        for d, least, most, cuts in found:
            cuts = sorted({c for c in cuts if c > least})
            # Cells that no value falls into repeat the last one.
            low[d] = ([least, *cuts] + [most + 1] * CELLS)[:CELLS]
            high[d] = ([c - 1 for c in cuts] + [most] * CELLS)[:CELLS]
        return cls(low, high)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(low, x, "right") - 1 for low, x in zip(self.low, vectors.T)], axis=1)

    def lookup_tables(self, centroids: np.ndarray) -> np.ndarray:
        """By bound, dimension, cell and centroid: what a component in the cell adds to the distance.

        Distances are taken less the one to the centroids' middle. That is
        the same for all of them, and what remains varies far less within a
        cell.
        """
        middle = centroids.sum(axis=0) // len(centroids)
        offset, constant = (centroids - middle).T[:, None, :], (centroids**2 - middle**2).T[:, None, :]
        ends = np.stack([constant - 2 * end[:, :, None] * offset for end in (self.low, self.high)])
        return np.stack([ends.min(axis=0), ends.max(axis=0)])


def nearest_by_cells(codes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The nearest centroid of every vector as far as its cells decide it, else -1."""
    low, high = [sum(table[d][codes[:, d]] for d in range(codes.shape[1])) for table in tables]
    candidates = low <= high.min(axis=1)[:, None]
    return np.where(candidates.sum(axis=1) == 1, candidates.argmax(axis=1), -1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of every vector, of equally near ones the first."""
    return ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def _store(df: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> tuple[DataFrame, Cells | None]:
    """The vectors that take part, as rows (id, components, codes) of a stored table."""
    vectors = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), integer_components(
        F.col(f"`{vector_col}`"), dimensions, scale).alias("components")).filter("components is not null")
    if vectors.isEmpty():
        return vectors, None
    cells = Cells.of(vectors, dimensions)

    @F.arrow_udf("array<tinyint>")
    def codes(components: pa.Array) -> pa.Array:
        found = cells.codes(_matrix(components, dimensions)).astype(np.int8)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * dimensions, found.ravel())

    stored = new_run_dir(df.sparkSession, "vectors")
    vectors.withColumn("codes", codes("components")).write.parquet(stored)
    return df.sparkSession.read.parquet(stored), cells


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded ids have the smallest digests; fewer if there are fewer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r.components for r in vectors.orderBy(digest, "components").limit(k).collect()], np.int64)


def _changes(vectors: DataFrame, cells: Cells, before: np.ndarray | None, after: np.ndarray) -> list[tuple]:
    """(centroid, dimension, change of sum, change of count) when ``after`` takes the place of ``before``."""
    k, dimensions = after.shape
    if before is not None:
        tables = [cells.lookup_tables(c) for c in (before, after)]

        @F.arrow_udf("boolean")
        def may_move(codes: pa.Array) -> pa.Array:
            old, new = [nearest_by_cells(_matrix(codes, dimensions), t) for t in tables]
            return pa.array((old != new) | (new < 0))

        vectors = vectors.filter(may_move("codes"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The count is kept as one more dimension.
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            full = _matrix(batch.column(0), dimensions)
            counted = np.column_stack([full, np.ones(len(full), np.int64)])
            for centroids, sign in ((before, -1), (after, 1)):
                if centroids is not None:
                    owner = nearest(full, centroids)
                    for c in range(k):
                        total[c] += sign * counted[owner == c].sum(axis=0)
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, at), pa.array(total.ravel())], names=["c", "d", "change"])

    return (vectors.select("components").mapInArrow(add_up, "c long, d long, change long")
            .groupBy("c", "d").agg(F.sum("change")).collect())


def cluster_vectors(df: DataFrame, k: int, rounds: int, seed: int, dimensions: int, scale: int,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Rows (id, cluster, distance) and the final centroids, after ``rounds`` rounds of k-means.

    Vectors are compared by squared distance after ``integer_components``,
    which also says which ones are left out. A mean is the floor of the exact
    one; a centroid without vectors stays as it is. Repeated rows count each.
    Without any vector there are no rows and no centroids.
    """
    ship_package(df.sparkSession)
    vectors, cells = _store(df, id_col, vector_col, dimensions, scale)
    if cells is None:
        return vectors.selectExpr("id", "0 as cluster", "0L as distance"), np.zeros((0, dimensions), np.int64)
    before, centroids = None, first_centroids(vectors, k, seed)
    totals = np.zeros((len(centroids), dimensions + 1), np.int64)
    for _ in range(rounds):
        for c, d, change in _changes(vectors, cells, before, centroids):
            totals[c, d] += change
        count = totals[:, -1:]
        before, centroids = centroids, np.where(count > 0, totals[:, :-1] // np.maximum(count, 1), centroids)
    tables = cells.lookup_tables(centroids)

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def place(components: pa.Array, codes: pa.Array) -> pa.Array:
        full, owner = _matrix(components, dimensions), nearest_by_cells(_matrix(codes, dimensions), tables)
        owner[owner < 0] = nearest(full[owner < 0], centroids)
        distance = ((full - centroids[owner])**2).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(owner.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    placed = vectors.select("id", place("components", "codes").alias("p")).select("id", "p.cluster", "p.distance")
    return placed, centroids
