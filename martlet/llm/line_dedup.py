"""Drop lines that many documents share, all but the copy in the last document.

One pass counts in how many documents each distinct line occurs. The shared
ones go into a sharded index: a minimal perfect hash gives each line a place
in arrays that hold its fingerprint, its count and the last document with it.
Documents then look their own lines up in these arrays; lines themselves are
never sent anywhere or joined.

Every worker holds the index of the most frequent lines, up to a fixed
number. Rarer lines beyond it stay in the shards of a table. Only hashes go
there, and as each of these lines is rarer than all those that every worker
holds, no shard meets a hot one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.perfect_hash import PerfectHash
from martlet.session import checkpointed, ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
SHARD_LINES = 1 << 16
# Lines whose index every worker holds, at some 21 bytes each.
INDEX_LINES = 2_000_000

SHARD = "shard int, words binary, sizes binary, fingerprints binary, counts binary, last binary"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keys(lines: Column, min_chars: int) -> Column:
    """Two independent 64-bit hashes of every line's key, null for keys under ``min_chars`` code points."""
    keys = F.transform(lines, lambda line: F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase,
                                                       ascii_lowercase))
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, F.struct(
        F.xxhash64(key).alias("first"), F.xxhash64(F.lit(1), key).alias("second"))))


def shared_lines(df: DataFrame, min_chars: int, min_documents: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (first, second, documents, last): the key hashes of shared lines, their count and greatest id."""
    keys = F.array_distinct(F.array_compact(_keys(_lines(F.col(f"`{text_col}`")), min_chars)))
    return (df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.explode(keys).alias("key"))
            .groupBy("key.first", "key.second").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("last"))
            .filter(F.col("documents") >= min_documents))


def _shard_of(first: Column, shards: int) -> Column:
    return F.pmod(first, F.lit(shards)).cast("int")


def _unsigned(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.fill_null(0).to_numpy().view(np.uint64)


def _known(ids: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Ids with missing ones before all others."""
    return ids.fill_null(np.iinfo(np.int64).min).to_numpy()


def index_shards(lines: DataFrame, shards: int) -> DataFrame:
    """One row of arrays, see ``SHARD``, for each shard of ``shared_lines``."""
    ship_package(lines.sparkSession)

    def build(table: pa.Table) -> pa.Table:
        first, second = _unsigned(table["first"]), _unsigned(table["second"])
        hashed = PerfectHash.of(first, second)
        order = np.argsort(hashed.places(first, second))
        arrays = (hashed.words, hashed.sizes, second[order], table["documents"].to_numpy()[order],
                  _known(table["last"])[order])
        return pa.table([table["shard"][:1], *[pa.array([a.tobytes()]) for a in arrays]],
                        names=["shard", "words", "sizes", "fingerprints", "counts", "last"])

    return (lines.withColumn("shard", _shard_of(F.col("first"), shards)).groupBy("shard").applyInArrow(build, SHARD))


def _look_up(shard: dict[str, bytes], first: np.ndarray, second: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """In how many documents each line occurs if a later one than its own has it, else 0."""
    if not len(first):
        return np.zeros(0, np.int64)
    places = PerfectHash(np.frombuffer(shard["words"], "<u8"), np.frombuffer(shard["sizes"], "<i8")).places(first, second)
    known = (places >= 0) & (np.frombuffer(shard["fingerprints"], "<u8")[places] == second)
    later = np.frombuffer(shard["last"], "<i8")[places] > ids
    return np.where(known & later, np.frombuffer(shard["counts"], "<i8")[places], 0)


def _held_by_workers(keys: Column, ids: Column, lines: DataFrame, count: int) -> Column:
    """``_look_up`` for arrays of keys in an index of ``lines`` that every worker holds."""
    shards = 1 + count // SHARD_LINES
    index = {row.shard: row.asDict() for row in index_shards(lines, shards).collect()}
    shared = lines.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("array<long>")
    def look_up(keys: pa.Array, ids: pa.Array) -> pa.Array:
        each, sizes = keys.flatten(), keys.value_lengths().fill_null(0).to_numpy()
        owners, found = np.repeat(_known(ids), sizes), np.zeros(len(each), np.int64)
        first, second = [_unsigned(pc.struct_field(each, name)) for name in ("first", "second")]
        asked = np.flatnonzero(each.is_valid().to_numpy(zero_copy_only=False))
        # Python and Spark agree on the remainder of the signed hash.
        shard_of = first[asked].view(np.int64) % shards
        asked = asked[np.argsort(shard_of, kind="stable")]
        ends = np.cumsum(np.bincount(shard_of, minlength=shards))
        for shard, arrays in shared.value.items():
            at = asked[ends[shard - 1] if shard else 0:ends[shard]]
            found[at] = _look_up(arrays, first[at], second[at], owners[at])
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(found))

    return look_up(keys, ids)


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """Equal for equal rows only; those share all verdicts."""
    own = [F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")]
    return [F.xxhash64(F.lit(seed), own[0].isNull(), own[1].isNull(), *own) for seed in (1, 2)]


def _held_in_shards(df: DataFrame, lines: DataFrame, count: int, min_chars: int, id_col: str,
                    text_col: str) -> DataFrame:
    """Rows (row_a, row_b, rare): for rows of ``df`` by ``_row_key``, a map from line number to ``_look_up``."""
    asked = (df.select(*[key.alias(name) for key, name in zip(_row_key(id_col, text_col), ("row_a", "row_b"))],
                       F.col(f"`{id_col}`").cast("long").alias("id"),
                       F.posexplode(_keys(_lines(F.col(f"`{text_col}`")), min_chars)).alias("line", "key"))
             .filter("key is not null").select("row_a", "row_b", "id", "line", "key.first", "key.second"))
    # Enough shards for the lines in the index and for those that ask.
    shards = 1 + max(count, asked.count() // 16) // SHARD_LINES

    def answer(questions: pa.Table, index: pa.Table) -> pa.Table:
        found = np.zeros(len(questions), np.int64)
        if len(index) and len(questions):
            found = _look_up(index.to_pylist()[0], _unsigned(questions["first"]), _unsigned(questions["second"]),
                             _known(questions["id"]))
        return questions.select(["row_a", "row_b", "line"]).append_column("found", pa.array(found)).filter(
            pa.array(found > 0))

    return (asked.withColumn("shard", _shard_of(F.col("first"), shards)).groupBy("shard")
            .cogroup(index_shards(lines, shards).groupBy("shard"))
            .applyInArrow(answer, "row_a long, row_b long, line int, found long").distinct()
            .groupBy("row_a", "row_b").agg(F.map_from_entries(F.collect_list(F.struct("line", "found"))).alias("rare")))


def drop_shared_lines(df: DataFrame, min_chars: int = 20, min_documents: int = 3, id_col: str = "doc_id",
                      text_col: str = "text", into: str = "lines", index_lines: int = INDEX_LINES) -> DataFrame:
    """Add the struct ``into``: text (without shared lines), n_lines, n_dropped and most_shared.

    Lines are compared without white space at their ends and with A-Z in
    lower case. One of at least ``min_chars`` code points in at least
    ``min_documents`` rows stays only in rows with the greatest id that has
    it; ``most_shared`` is the highest count of rows among those dropped.
    Missing text is an empty line, a missing id comes before all others, and
    repeated rows count as documents of their own. A column named ``into``
    is replaced.
    """
    ship_package(df.sparkSession)
    lines = checkpointed(shared_lines(df, min_chars, min_documents, id_col, text_col))
    total = lines.count()
    common, count = lines, total
    if total > index_lines:
        least, count = _least_common(lines, index_lines)
        common = lines.filter(F.col("documents") >= least)
    own = _lines(F.col(f"`{text_col}`"))
    out = df.withColumn(into, _held_by_workers(_keys(own, min_chars), F.col(f"`{id_col}`").cast("long"), common, count))
    shared = F.col(f"`{into}`")
    if total > index_lines:
        rare = _held_in_shards(df, lines.filter(F.col("documents") < least), total - count, min_chars, id_col, text_col)
        row_a, row_b = _row_key(id_col, text_col)
        merged = F.transform(shared, lambda n, i: F.greatest(n, F.coalesce(F.try_element_at(rare["rare"], i), F.lit(0))))
        out = out.join(rare, (row_a == rare["row_a"]) & (row_b == rare["row_b"]), "left").select(
            *[merged.alias(into) if c == into else out[f"`{c}`"] for c in out.columns])
    return out.withColumn(into, F.struct(
        F.array_join(F.filter(own, lambda line, i: F.get(shared, i) == 0), "\n").alias("text"),
        F.size(own).cast("long").alias("n_lines"),
        F.size(F.filter(shared, lambda n: n > 0)).cast("long").alias("n_dropped"),
        F.array_max(shared).alias("most_shared")))


def _least_common(lines: DataFrame, most: int) -> tuple[int, int]:
    """The lowest count that at most ``most`` lines reach, and how many do."""
    reached, least = 0, None
    for documents, n in lines.groupBy("documents").count().orderBy(F.desc("documents")).toLocalIterator():
        if reached + n > most:
            break
        reached, least = reached + n, documents
    return (least, reached) if least is not None else (np.iinfo(np.int64).max, 0)
