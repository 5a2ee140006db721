"""Packing documents into as few training sequences as possible by bin completion.

Documents longer than a sequence are cut into full pieces and a rest. What
has to be packed is then known from how many pieces have each length, a
table of at most ``capacity`` rows. ``fill_sequences`` solves that table on
the driver: it takes the largest piece left, lists undominated fillings of
the space beside it, and searches over them depth first, dropping any branch
whose waste can't beat the best packing known. That best packing starts as
the best-fit one. The answer is a short list of fillings, each with the
number of sequences that use it; Spark then numbers the pieces within their
lengths and looks up each one's place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.encoding import text_encoder
from martlet.session import new_run_dir, ship_package

Filling = tuple[int, ...]

# The search's only bound: when so many steps are spent, the best complete
# packing found so far is the answer. Small tables take far fewer.
SEARCH_STEPS = 2_000_000
# Looks at the ways to fill one space: after so many steps each ends, or when it
# has found so many without waste. The next follows if those lead nowhere.
LOOKS = ((400, 1), (400, 4), (20_000, None))
# A filling is compared with so many of the best others; a dominated one that stays costs time only.
COMPARED = 50
LENGTHS_A_STEP = 64


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Largest piece first, each into the fullest sequence that still takes it; equal sequences move together."""
    open_bins: dict[int, Counter[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = min((s for s in open_bins if s >= length), default=None)
            if space is None:
                each = capacity // length
                group = [((length,) * each, left // each), ((length,) * (left % each), 1)]
                left = 0
            else:
                filling, many = open_bins[space].popitem()
                if not open_bins[space]:
                    del open_bins[space]
                each = space // length
                full = min(many, left // each)
                group = [(filling + (length,) * each, full)]
                rest, left = many - full, left - full * each
                if rest and left:
                    group.append((filling + (length,) * left, 1))
                    rest, left = rest - 1, 0
                group.append((filling, rest))
            for filling, many in group:
                if many and filling:
                    open_bins.setdefault(capacity - sum(filling), Counter())[filling] += many
    return [(f, n) for bins in open_bins.values() for f, n in bins.items()]


def _fits_into(pieces: Counter[int], places: Counter[int]) -> bool:
    """Whether ``pieces`` can be laid into places of the given lengths; False if that is hard to tell.

    What both have can lie in its own place, so only the rest matters.
    """
    rest = sorted((pieces - places).elements(), reverse=True)
    if len(rest) > 5:
        return False

    def lay(at: int, free: tuple[int, ...]) -> bool:
        return at == len(rest) or any(
            lay(at + 1, (*free[:k], space - rest[at], *free[k + 1:]))
            for k, space in enumerate(free) if space >= rest[at] and space not in free[:k])

    return lay(0, tuple((places - pieces).elements()))


def completions(counts: dict[int, int], space: int, steps: int, perfect: int | None = None) -> tuple[list[Filling], int, bool]:
    """Undominated ways to fill ``space`` from ``counts`` (longest first), least waste first, the steps taken and if that is all.

    A filling is dominated when a piece left over could still be added, or
    when its pieces fit into those of another filling. All are found unless
    ``steps`` run out or ``perfect`` ones without waste were enough.
    """
    usable = [n for n, c in counts.items() if c and n <= space]
    shorter = [-n for n in usable]
    found: list[tuple[int, int, Filling]] = []
    stack: list[tuple[int, int, Filling, int]] = [(0, space, (), space + 1)]
    # Looking through all lengths is work too, and so is comparing fillings below.
    taken, exact = len(counts) // LENGTHS_A_STEP, 0
    steps += taken
    while stack and taken < steps and exact != perfect:
        taken += 1
        # The shortest piece passed over so far must not fit into what is left.
        at, left, filling, passed = stack.pop()
        at = max(at, bisect_left(shorter, -left))
        if at == len(usable):
            if left < passed:
                found.append((left, len(filling), filling))
                exact += left == 0
            continue
        length = usable[at]
        most = min(counts[length], left // length)
        for n in range(most + 1):
            over = passed if n == counts[length] else min(passed, length)
            stack.append((at + 1, left - n * length, filling + (length,) * n, over))
    kept: list[tuple[Filling, Counter[int]]] = []
    for _, _, filling in sorted(found):
        pieces = Counter(filling)
        taken += min(len(kept), COMPARED)
        if not any(_fits_into(pieces, other) for _, other in kept[:COMPARED]):
            kept.append((filling, pieces))
    return [filling for filling, _ in kept], taken, not stack


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each, so that together they hold every piece of ``counts``."""
    left = {n: counts[n] for n in sorted(counts, reverse=True) if counts[n]}
    best = best_fit(left, capacity)
    total = sum(n * c for n, c in left.items())
    bins, least = sum(m for _, m in best), -(-total // capacity)
    chosen: list[tuple[Filling, int]] = []
    waste = used = steps = 0
    pieces = sum(left.values())

    def options(tried: set[Filling]) -> Iterator[tuple[Filling, int, set[Filling]]]:
        """Fillings around the largest piece left that aren't ``tried``, each used as often as it can be, then less often.

        With each comes what is tried by then: sequences of equal largest
        pieces may stand in any order, so one order is enough.
        """
        nonlocal steps
        largest = next(n for n in left if left[n])
        tried = {f for f in tried if f[0] == largest}
        for limit, perfect in LOOKS:
            left[largest] -= 1
            fillings, taken, whole = completions(left, capacity - largest, min(limit, SEARCH_STEPS - steps), perfect)
            left[largest] += 1
            steps += taken
            for rest in fillings:
                filling = (largest, *rest)
                if filling not in tried:
                    tried = tried | {filling}
                    for many in range(min(left[n] // c for n, c in Counter(filling).items()), 0, -1):
                        yield filling, many, tried
            if whole:
                return

    levels = [options(set())] if left else []
    while levels and bins > least and steps < SEARCH_STEPS:
        steps += 1
        step = next(levels[-1], None)
        if step is None:
            levels.pop()
            if chosen:
                filling, many = chosen.pop()
                for n in filling:
                    left[n] += many
                pieces += many * len(filling)
                waste -= many * (capacity - sum(filling))
                used -= many
            continue
        filling, many, tried = step
        more = many * (capacity - sum(filling))
        # A packing with one sequence less than the best can waste no more than this.
        if waste + more > (bins - 1) * capacity - total:
            continue
        for n in filling:
            left[n] -= many
        pieces -= many * len(filling)
        chosen.append((filling, many))
        waste, used = waste + more, used + many
        if pieces:
            levels.append(options(tried))
        else:
            best, bins = list(chosen), used
            levels.append(iter(()))
    return best


def tokenized_pieces(df: DataFrame, tokenizer: str, end_id: int, capacity: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, piece, start, length, ids): every text's token ids and ``end_id``, cut at ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit integers. Missing text has
    the end id only, so every row of ``df`` gives at least one piece.
    """
    ship_package(df.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part, rows = batch.slice(at, 512), []
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encode(text) + end
                    rows += [(key, k, k * capacity, ids[a:a + 4 * capacity])
                             for k, a in enumerate(range(0, len(ids), 4 * capacity))]
                keys, pieces, starts, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"])

    return df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns id, piece and length (1 to ``capacity``).

    ``pieces`` is read more than once, so it should be a stored table. Equal
    rows are placed separately. An empty table stays empty.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    # Pieces of one length are numbered in salted groups, so that a length
    # which a third of all pieces share is still spread over many tasks.
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("id", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    counts = {n: c for n, c in groups.groupBy("length").agg(F.sum("_n")).collect()}

    # A run: pieces of one length, numbered from `rank`, go to sequences numbered from `sequence`.
    runs, sequence, taken = [], 0, Counter()
    for filling, many in fill_sequences(counts, capacity):
        offset = 0
        for length in filling:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += many
            offset += length
        sequence += many
    runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        # Runs are sorted by (length, rank); both fit one integer.
        wide, runs = np.int64(1) << 48, shared.value
        run = runs[np.searchsorted(runs[:, 0] * wide + runs[:, 1], length.to_numpy() * wide + number, "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + number - run[:, 1], "offset": run[:, 3]})

    earlier = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("length", "_salt", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("id", "piece")) - 1
    return (salted.withColumn("_number", number).join(before, ["length", "_salt"])
            .withColumn("_place", place("length", F.col("_number") + F.col("_before")))
            .select(*[F.col(f"`{c}`") for c in pieces.columns], "_place.sequence_id", "_place.offset"))


def store_pieces(df: DataFrame, tokenizer: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``tokenized_pieces`` written once to shared storage, ready for ``pack_pieces``."""
    stored = new_run_dir(df.sparkSession, "pieces")
    tokenized_pieces(df, tokenizer, end_id, capacity, id_col, text_col).write.option(
        "compression", "zstd").parquet(stored)
    return df.sparkSession.read.parquet(stored)
