"""Token files and packed sequences give back every id, and packing is as tight as an exhaustive search."""

from __future__ import annotations

import io
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from martlet.llm import packing, token_frames
from martlet.llm.encoding import text_encoder, tokenizer_path
from tests.llm.conftest import ODD_ROWS

BYTE_BPE = tokenizer_path("byte_bpe_50k.json")


def ids(*values):
    return np.array(values, "<u4").tobytes()


def test_readers_touch_only_the_frames_asked_for():
    out = io.BytesIO()
    documents = [(None, ids(9)), (1, ids(1, 2, 3)), (2, ids(*range(5000))), (2, ids(7)), (3, ids())]
    assert token_frames.write_frames(out, documents, 2) == (5, 5005)
    assert [(k, d) for k, _, d in token_frames.read_frames(out)] == documents
    assert list(token_frames.read_frames(out, [2])) == [(2, 4, ids(*range(5000))), (2, 5004, ids(7))]
    damaged = bytearray(out.getvalue())
    damaged[14] ^= 255  # within the frame of document 1
    assert len(list(token_frames.read_frames(io.BytesIO(damaged), [2]))) == 2
    with pytest.raises(Exception):
        list(token_frames.read_frames(io.BytesIO(damaged), [1]))


def test_token_files_round_trip(spark, odd_documents, no_documents, tmp_path):
    token_frames.write_token_files(odd_documents, f"file://{tmp_path}/odd", BYTE_BPE, end_id=0, id_bytes=2)
    read = token_frames.read_token_files(spark, f"file://{tmp_path}/odd").orderBy("start").collect()
    encode = text_encoder(BYTE_BPE)
    assert Counter((r.id, bytes(r.ids)) for r in read) == Counter((i, encode(t) + ids(0)) for i, t in ODD_ROWS)
    assert [r.id for r in read] == sorted((i for i, _ in ODD_ROWS), key=lambda i: (i is not None, i))
    assert [r.start for r in read] == [0, *np.cumsum([len(r.ids) // 4 for r in read])[:-1]]
    token_frames.write_token_files(no_documents, f"file://{tmp_path}/none", BYTE_BPE, end_id=0)
    assert token_frames.read_token_files(spark, f"file://{tmp_path}/none").count() == 0


def fewest_bins(pieces, capacity):
    best = len(pieces)

    def place(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + rest[0] <= capacity and bins[k] not in bins[:k]:
                place(rest[1:], (*bins[:k], bins[k] + rest[0], *bins[k + 1:]))
        place(rest[1:], (*bins, rest[0]))

    place(sorted(pieces, reverse=True), ())
    return best


@settings(max_examples=1500, deadline=None)
@given(st.sampled_from([10, 20, 37]), st.lists(st.integers(1, 20), max_size=12))
@example(20, [11, 10, 7, 7, 7, 6, 4, 4, 3])
def test_fillings_hold_every_piece_in_the_fewest_sequences(capacity, pieces):
    pieces = [min(n, capacity) for n in pieces]
    fillings = packing.fill_sequences(Counter(pieces), capacity)
    assert all(sum(f) <= capacity for f, _ in fillings)
    assert sum((Counter({n: c * m for n, c in Counter(f).items()}) for f, m in fillings), Counter()) == Counter(pieces)
    assert sum(m for _, m in fillings) == fewest_bins(pieces, capacity)


def test_best_fit_places_everything():
    for pieces in combinations_with_replacement((3, 5, 7, 11), 6):
        placed = packing.best_fit(Counter(pieces), 12)
        assert sorted(n for f, m in placed for n in f * m) == sorted(pieces)


def test_packed_sequences_are_gapless(odd_documents, no_documents):
    pieces = packing.store_pieces(odd_documents, tokenizer_path("word_bpe_49k.json"), 1, 256)
    packed = packing.pack_pieces(pieces, 256)
    rows = sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset))
    assert Counter((r.id, r.piece, bytes(r.ids)) for r in rows) == Counter(
        (r.id, r.piece, bytes(r.ids)) for r in pieces.collect())
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0) and r.length == len(r.ids) // 4
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 256 and len(end) == -(-sum(end.values()) // 256)
    empty = packing.store_pieces(no_documents, tokenizer_path("word_bpe_49k.json"), 1, 256)
    assert packing.pack_pieces(empty, 256).count() == 0
