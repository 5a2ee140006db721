"""Quality rules on a text's own words, with repetition measured by a suffix array.

``repetition_measures`` sorts all word positions of a text by what follows
them. Neighbours in that order share their longest common prefixes, so each
interval of the order with a common prefix of ``min_repeat`` words or more
is a repeated substring, and the longest prefix that a position shares with
a neighbour is the longest repeat that starts there. The union of those
spans is the text covered by maximal repeated substrings.

Words are runs of anything but ASCII white space. Missing text has none.
Sorting is done in numpy, one text at a time: memory grows with the longest
text, not with the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_covered_words long, longest_repeat long")


def shared_prefixes(codes: np.ndarray, least: int) -> np.ndarray:
    """For each position of ``codes``, the longest run from it that also starts elsewhere; below ``least``: 0.

    Suffixes are ranked by their first 1, 2, 4, ... words. Only positions
    whose rank is still shared are sorted again, and prose leaves few after
    three or four words. The ranks kept for each width then give common
    prefixes by halving.
    """
    n = len(codes)
    longest = np.zeros(n, dtype=np.int64)
    if n <= least:
        return longest
    rank = codes.astype(np.int64) + 1
    ranks, width = [rank], 1
    shared = np.arange(n)
    while width < n and len(shared):
        follows = np.zeros(len(shared), dtype=np.int64)
        inside = shared + width < n
        follows[inside] = rank[shared[inside] + width]
        # Ranks are at most about 2n, so a pair of them fits one integer.
        key = rank[shared] * np.int64(4 * n + 4) + follows
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.empty(len(key), dtype=bool)
        new[0] = True
        np.not_equal(key[1:], key[:-1], out=new[1:])
        start = np.flatnonzero(new)
        size = np.diff(np.append(start, len(key)))
        # A group's rank is where it starts within its old group, so ranks stay ordered and distinct.
        old = rank[shared[order]]
        first_of_old = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), np.arange(len(key)), 0))
        group = np.repeat(np.arange(len(start)), size)
        if width == 1:
            fresh = start[group] + 1
        else:
            fresh = old + start[group] - first_of_old
        rank = rank.copy()
        rank[shared[order]] = fresh
        ranks.append(rank)
        shared = np.sort(shared[order[size[group] > 1]])
        width *= 2
    order = np.argsort(rank, kind="stable")
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        fits = np.flatnonzero((a < n) & (b < n))
        same = fits[ranks[level][a[fits]] == ranks[level][b[fits]]]
        common[same] += 1 << level
    common[common < least] = 0
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> int:
    """How many of ``n`` positions lie in the union of the spans [start, start + length)."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return int(np.count_nonzero(np.cumsum(edges[:n])))


def repetition_measures(text: str | None, min_repeat: int) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    codes = np.fromiter(map(defaultdict(count().__next__).__getitem__, words), dtype=np.int64, count=n)
    in_windows = in_repeats = longest = 0
    if n > 3:
        distinct = int(codes.max()) + 1
        _, pairs = np.unique(codes[:-1] * distinct + codes[1:], return_inverse=True)
        triples = pairs[:-1] * distinct + codes[2:]
        order = np.argsort(triples, kind="stable")
        same = triples[order[1:]] == triples[order[:-1]]
        repeated = np.zeros(n - 2, dtype=bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        starts = np.flatnonzero(repeated)
        in_windows = covered(starts, np.full(len(starts), 3), n)
        if len(starts):
            runs = shared_prefixes(codes, min_repeat)
            starts = np.flatnonzero(runs)
            in_repeats, longest = covered(starts, runs[starts], n), int(runs.max())
    return n, chars, symbols, len(lines) - len(set(lines)), in_windows, in_repeats, longest


def measured(text: Column, min_repeat: int) -> Column:
    """A struct of ``MEASURES`` for a text column."""

    @F.pandas_udf(MEASURES)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in MEASURES.split(",")]
        for texts in batches:
            yield pd.DataFrame([repetition_measures(t, min_repeat) for t in texts], columns=names)

    return measure(text)


def quality_rules(df: DataFrame, text_col: str = "text", into: str = "quality", min_words: int = 50,
                  max_window_percent: int = 50, min_repeat: int = 10, max_covered: float = 0.3,
                  max_repeat: int = 200) -> DataFrame:
    """Add a struct column ``into`` with the measures, ``base_failed`` and ``kept``; a column of that name is replaced.

    A text fails the base rules with fewer than ``min_words`` words, or with
    more than ``max_window_percent`` % of its words in repeated three-word
    windows. It is kept if it passes them, repeated substrings of at least
    ``min_repeat`` words cover at most ``max_covered`` of its words, and none
    is longer than ``max_repeat`` words. Every row is returned.
    """
    m = F.col(f"`{into}`")
    base_failed = (m.n_words < min_words) | (100 * m.n_repeat_words > max_window_percent * m.n_words)
    kept = ~base_failed & (m.n_covered_words <= max_covered * m.n_words) & (m.longest_repeat <= max_repeat)
    return (df.withColumn(into, measured(F.col(f"`{text_col}`"), min_repeat))
            .withColumn(into, m.withField("base_failed", base_failed).withField("kept", kept)))
