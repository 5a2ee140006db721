"""Near-duplicate texts by SimHash, with candidate pairs from tables of pivot distances.

A fingerprint sums up a text's shingles in 64 bits; similar texts differ in
few of them. To find all fingerprints within ``max_bits`` of each other
without comparing all pairs, their Hamming distances to many reference
fingerprints are computed first. References come in groups; each group
measures one slice of the bits. By the triangle inequality two fingerprints
differ in a slice by at least the largest difference among that slice's
distances, and the slices' differences add up. So a pair within
``max_bits`` has the same distances in all but ``max_bits`` slices: joining
on the distances of every such choice of slices meets all linked pairs, and
few others. Survivors are verified bit by bit.

Equal fingerprints are merged before the join, so thousands of copies count
as one. Missing text, like text without words, has the fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.session import checkpointed, ship_package

BITS = 64
SEED = 42
# ASCII letters only; other letters keep their case.
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text, as a signed integer.

    A bit is set when over half of the shingles' XXH64 values have it.
    Repeated shingles count each time; a text with fewer words than a
    shingle is one shingle.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        some = zip(starts[at:at + _HASHES_AT_ONCE], ends[at:at + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in some], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def pivot_table(max_bits: int) -> list[tuple[int, list[int]]]:
    """The references: for each slice of the bits, its mask and patterns whose distances tell its values apart.

    The distances to zero and to each single bit of a slice do so, as they
    differ by one up or down with that bit.
    """
    slices = max_bits + 3
    bounds = [BITS * k // slices for k in range(slices + 1)]
    return [(((1 << b) - 1) ^ ((1 << a) - 1), [0] + [1 << bit for bit in range(a, b - 1)])
            for a, b in zip(bounds, bounds[1:])]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) with a < b of distinct ``fingerprint`` values at most ``max_bits`` bits apart."""
    fp = F.col("fingerprint")
    slices = []
    for mask, references in pivot_table(max_bits):
        distances = [F.bit_count(fp.bitwiseXOR(F.lit(_signed(r))).bitwiseAND(F.lit(_signed(mask)))) for r in references]
        slices.append(F.xxhash64(*distances))
    table = prints.select("fingerprint", F.array(*slices).alias("distances"))
    # Which slices agree is not known beforehand, so each choice of them is a key.
    choices = list(combinations(range(len(slices)), len(slices) - max_bits))
    keys = F.array(*[F.xxhash64(F.lit(i), *[F.col("distances")[k] for k in choice])
                     for i, choice in enumerate(choices)])
    keyed = checkpointed(table.select("fingerprint", F.explode(keys).alias("key")))
    pairs = keyed.withColumnRenamed("fingerprint", "a").join(keyed.withColumnRenamed("fingerprint", "b"), "key")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return pairs.filter(near).select("a", "b").distinct()


def near_duplicates(df: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Rows (id, text_key, fingerprint, group, component_id), one per row of ``df``.

    Texts are linked when their fingerprints differ in ``max_bits`` bits or
    fewer. ``group`` names the texts that links lead to, ``component_id`` is
    the smallest id among them, the row's own included. Rows without an id
    keep a null id and still link others. ``text_key`` is a hash of the text.
    """
    ship_package(df.sparkSession)
    text = F.col(f"`{text_col}`")
    rows = checkpointed(df.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"),
                                  fingerprints(text, shingle_words).alias("fingerprint")))
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = connected_components(near_pairs(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "group").select("fingerprint", "group", "component_id")
    return rows.join(named, "fingerprint").select("id", "text_key", "fingerprint", "group", "component_id")


def first_of_each_group(df: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``df`` with one row left of each group of near-duplicates: the one with the smallest id, known ids first."""
    found = near_duplicates(df, shingle_words, max_bits, id_col, text_col)
    first = found.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "text_key")).alias("r"))
    # Two columns that no caller's column can be named like, for rows may repeat an id.
    id_key, text_key = "__group_id__", "__group_text__"
    keyed = df.withColumn(id_key, F.xxhash64(f"`{id_col}`")).withColumn(text_key, F.xxhash64(f"`{text_col}`"))
    first = first.select(F.xxhash64("r.id").alias(id_key), F.col("r.text_key").alias(text_key))
    return keyed.join(first, [id_key, text_key], "left_semi").dropDuplicates([id_key, text_key]).select(
        *[F.col(f"`{c}`") for c in df.columns])
