"""Find benchmark passages inside documents by spaced-seed hashing.

A seed is a mask over consecutive words: it hashes some and ignores the
rest, so a passage is still found when ignored words were replaced. The
seeds of all benchmark items are looked up at every word of every document.
Around each hit, document and item are laid side by side and the stretch
with the best balance of equal and replaced words is measured; only a long
enough stretch counts.

Words are compared in lower case without ASCII punctuation. Benchmarks are
sent to the tasks in blocks of a checked size, each looked up against all
documents, so they may have any size. Missing and empty texts match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.session import ship_package

# Each keeps 6 words. Every overlap with 8 or more equal words that make up at
# least three quarters of it contains one of them, wherever its replaced words lie.
SEEDS = ("11010111", "1110010011", "111111", "1101000111", "11101011", "101011011", "11100111", "110110101",
         "100101111", "10011111")
SURE_WORDS = 8
BLOCK_BYTES = 8 << 20
FILTER_BITS = 22
_KEPT_WORDS = 500_000
DOCUMENTS_AT_ONCE = 256

_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_WEIGHTS = np.random.default_rng(20).integers(1, 1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

MATCHES = "array<struct<item_id: long, start_word: int, n_words: int, n_equal: int>>"


class _WordHashes(dict):
    """Word -> 64-bit hash, remembered for the words seen most recently."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= _KEPT_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def hashed_words(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    return np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of ``mask`` laid over ``words`` at each position where it fits."""
    places = len(words) - len(mask) + 1
    total = np.full(max(places, 0), len(mask), dtype=np.uint64)
    for k, kept in enumerate(mask):
        if kept == "1" and places > 0:
            total += words[k:k + places] * _WEIGHTS[k]
    return total ^ (total >> np.uint64(29))


class SeedIndex:
    """The seeds of one block of benchmark items, ready to be looked up in documents."""

    def __init__(self, items: list[tuple[int, str]], min_words: int, min_equal: float):
        hashes = _WordHashes()
        self.min_words, self.min_equal = min_words, min_equal
        self.items = [(key, words) for key, text in items if len(words := hashed_words(text, hashes)) >= min_words]
        # An item too short to be sure of a seed is looked up whole.
        self.masks = [*SEEDS, *sorted({"1" * len(w) for _, w in self.items if len(w) < SURE_WORDS})]
        found = [(m, i, seed_hashes(words, mask)) for m, mask in enumerate(self.masks)
                 for i, (_, words) in enumerate(self.items)
                 if (m < len(SEEDS) or len(words) == len(mask)) and len(words) >= len(mask)]
        values = np.concatenate([h for _, _, h in found] or [np.empty(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.item = np.repeat([i for _, i, _ in found], [len(h) for *_, h in found]).astype(np.int64)[order]
        self.place = np.concatenate([np.arange(len(h)) for *_, h in found] or [np.empty(0, np.int64)])[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.values & np.uint64((1 << FILTER_BITS) - 1)] = True

    def matches(self, documents: list[np.ndarray]) -> list[list[tuple[int, int, int, int]]]:
        """For each document, the longest overlap with each item: (item id, first word, words, equal words)."""
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in documents]
        ends = np.cumsum([len(words) for words in documents])
        if not len(self.items) or not len(ends) or not ends[-1]:
            return found
        together, lined_up = np.concatenate(documents), set()
        for mask in self.masks:
            hashes = seed_hashes(together, mask)
            at = np.flatnonzero(self.filter[hashes & np.uint64((1 << FILTER_BITS) - 1)])
            owner = np.searchsorted(ends, at, "right")
            inside = at + len(mask) <= ends[owner]
            at, owner = at[inside], owner[inside]
            first, last = (np.searchsorted(self.values, hashes[at], side) for side in ("left", "right"))
            many = last - first
            hit = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            owner = np.repeat(owner, many)
            shift = np.repeat(at, many) - self.place[hit] - np.concatenate([[0], ends])[owner]
            lined_up.update(zip(owner.tolist(), self.item[hit].tolist(), shift.tolist()))
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for d, i, shift in sorted(lined_up):
            (key, item), words = self.items[i], documents[d]
            low, high = max(0, -shift), min(len(item), len(words) - shift)
            equal = item[low:high] == words[low + shift:high + shift]
            if equal.sum() < self.min_words:
                continue
            start, end = self._stretch(equal)
            n_equal = int(equal[start:end].sum())
            if n_equal >= self.min_words and n_equal > best.get((d, i), (0, 0, 0, 0))[3]:
                best[d, i] = (key, low + shift + start, end - start, n_equal)
        for (d, _), match in best.items():
            found[d].append(match)
        return found

    def _stretch(self, equal: np.ndarray) -> tuple[int, int]:
        """The stretch with the highest score, where replaced words cost what ``min_equal`` equal ones earn.

        If that one is too short to count, it is the stretch with the most
        equal words among those whose share of them is at least ``min_equal``.
        """
        gain = np.where(equal, 1 - self.min_equal, -self.min_equal)
        sums = np.concatenate([[0.0], np.cumsum(gain)])
        lowest = np.minimum.accumulate(sums)
        end = int(np.argmax(sums - lowest))
        start = int(np.argmin(sums[:end + 1]))
        if equal[start:end].sum() >= self.min_words:
            return start, end
        # For each end, the first start from which the score doesn't fall; the margin is for rounding.
        starts = np.searchsorted(-lowest, -sums - 1e-9)
        counts = np.concatenate([[0], np.cumsum(equal)])
        end = int(np.argmax(counts - counts[starts]))
        inside = np.flatnonzero(equal[starts[end]:end]) + starts[end]
        return int(inside[0]), int(inside[-1]) + 1


def benchmark_matches(text: Column, benchmark: DataFrame, min_words: int, min_equal: float,
                      item_col: str = "item_id", item_text_col: str = "text") -> Column:
    """An array column (see ``MATCHES``) of the benchmark items that a text overlaps.

    Items with fewer than ``min_words`` words or without text are left out,
    as are overlaps with fewer equal words than that; at least ``min_equal``
    of an overlap's words are equal.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(f"`{item_col}`").cast("long").alias("id"), F.col(f"`{item_text_col}`").alias("text"))
    items = items.filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([tuple(row) for row in rows])
        found.append(_looked_up(text, shared, min_words, min_equal))
    return found[0] if len(found) == 1 else F.concat(*found)


def _looked_up(text: Column, items: Broadcast, min_words: int, min_equal: float) -> Column:
    names = ("item_id", "start_word", "n_words", "n_equal")

    @F.pandas_udf(MATCHES)
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index, hashes = SeedIndex(items.value, min_words, min_equal), _WordHashes()
        for texts in batches:
            rows = []
            for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
                words = [hashed_words(t, hashes) for t in texts.iloc[at:at + DOCUMENTS_AT_ONCE]]
                rows += [[dict(zip(names, m)) for m in found] for found in index.matches(words)]
            yield pd.Series(rows, dtype=object)

    return look_up(text)
