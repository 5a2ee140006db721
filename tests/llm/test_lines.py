"""Shared lines against a plain count; every line is made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from martlet.llm.line_dedup import WHITE_SPACE, drop_shared_lines
from martlet.llm.perfect_hash import PerfectHash
from tests.llm.conftest import ODD_ROWS

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def plainly(rows, min_chars, min_documents):
    """(id, text left, lines, lines dropped) of every row."""
    def key(line):
        return line.strip(WHITE_SPACE).translate(ASCII_LOWER)

    holders = defaultdict(list)
    for i, text in rows:
        for one in {key(line) for line in (text or "").split("\n")}:
            holders[one].append(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if len(key(line)) < min_chars or len(holders[key(line)]) < min_documents
                or (-1 if i is None else i) == max(holders[key(line)])]
        out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return Counter(out)


def test_every_key_has_a_place_of_its_own():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 50, 5000):
        first, second = rng.integers(0, 2**64, (2, n), dtype=np.uint64)
        first[:3] = 7
        assert sorted(PerfectHash.of(first, second).places(first, second).tolist()) == list(range(n))


@pytest.mark.parametrize("index_lines", [1000, 6, 0])
def test_shared_lines_stay_in_the_last_document_only(spark, index_lines):
    """The same result whether workers hold the whole index, its most frequent lines or nothing."""
    rng = random.Random(5)
    lines = [f"{rng.choice(['', ' ', chr(9)])}Line {'é' * rng.randrange(9)} {k % 17}{rng.choice(['', chr(13)])}"
             for k in range(60)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(60)] + ODD_ROWS
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, `lines` int")
    got = drop_shared_lines(df, min_chars=9, min_documents=3, index_lines=index_lines)
    found = Counter((r.doc_id, r["lines"].text, r["lines"].n_lines, r["lines"].n_dropped) for r in got.collect())
    want = plainly(rows, 9, 3)
    assert found == want and sum(n for *_, n in want) > 50


def test_no_documents_have_no_lines(no_documents):
    assert drop_shared_lines(no_documents).count() == 0
