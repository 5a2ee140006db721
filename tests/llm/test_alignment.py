"""Aligned tokens against whole-text encoding and plain counts; all texts are made up."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martlet.llm import alignment
from martlet.llm.encoding import byte_level_encoder, byte_level_tokens, sentence_tokens, tokenizer_path
from tests.llm.conftest import ODD_ROWS
from tests.llm.test_encoding import ODD

A, B = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
BY_RANK, BYTE_TOKENS, WHOLE = byte_level_encoder(A), byte_level_tokens(A), Tokenizer.from_file(A)
WHOLE.encode_special_tokens = True
PIECES_B, BYTES_B = SentencePieceProcessor(model_file=B), sentence_tokens(B)


@settings(max_examples=1500, deadline=None)
@given(ODD)
def test_ranks_give_the_ids_of_the_tokenizer_file(text):
    encoded = BY_RANK(text)
    assert encoded == WHOLE.encode(text, add_special_tokens=False).ids
    assert b"".join(BYTE_TOKENS[i] for i in encoded) == text.encode()


@settings(max_examples=1000, deadline=None)
@given(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59)))
def test_groups_end_where_both_sides_do(a, b):
    a, b = sorted(a | {60}), sorted(b | {60})
    ends = sorted(set(a) & set(b))
    sizes = alignment.group_sizes(np.array(a), np.array(b))
    for side, got in zip((a, b), sizes):
        assert got.tolist() == np.diff([side.index(e) for e in ends], prepend=-1).tolist()


def test_tokens_have_the_type_that_is_stored():
    for numbers in alignment.aligned_tokens("Unusual tokenisation", A, B):
        assert numbers.dtype == np.int32


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.one_of(ODD, st.sampled_from(["it's", " word.", "naïve", "  ", "();\r\n", "\t", "▁", "l'eau"])), max_size=6)
       .map("".join))
def test_pieces_align_like_whole_texts(text):
    a, b, a_sizes, b_sizes = (x.tolist() for x in alignment.aligned_tokens(text, A, B))
    whole = PIECES_B.encode(text)
    if not text or b"".join(BYTES_B[i] for i in whole) != (" " + text).encode():
        assert a == b == a_sizes == b_sizes == []
        return
    assert (a, b) == (WHOLE.encode(" " + text, add_special_tokens=False).ids, whole)
    ends = [np.cumsum([len(tokens[i]) for i in ids]) for tokens, ids in ((BYTE_TOKENS, a), (BYTES_B, b))]
    assert [a_sizes, b_sizes] == [x.tolist() for x in alignment.group_sizes(*ends)]


def test_a_repeated_piece_is_encoded_once(monkeypatch):
    aligner, learnt = alignment._Aligner(A, B), []
    learn = aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda pieces: (learnt.extend(pieces), learn(pieces)))
    aligner.align(["one two, two", None, "two one"])
    aligner.align(["two three"])
    assert learnt == [" one", " two", ",", " three"]


def test_groups_are_written_in_decimal():
    a, b, a_sizes, b_sizes = map(np.array, ([0, 50256, 7], [31999, 10, 0], [2, 1], [1, 2]))
    assert alignment.groups_as_text(a, b, a_sizes, b_sizes) == b"0,50256|31999;7|10,0"


def plainly(rows):
    """What ``score_links`` returns, from common byte offsets alone."""
    tokens_a, tokens_b, model = BYTE_TOKENS, sentence_tokens(B), SentencePieceProcessor(model_file=B)
    found, counts = [], Counter()
    for key, text in rows:
        a, b = (WHOLE.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        if text and not b"".join(tokens_a[i] for i in a) == b"".join(tokens_b[i] for i in b) == (" " + text).encode():
            a = b = []
        ends_a = np.cumsum([len(tokens_a[i]) for i in a]).tolist()
        ends_b = np.cumsum([len(tokens_b[i]) for i in b]).tolist()
        groups, links, i, j = [], [], 0, 0
        after_a, after_b = [{end: k for k, end in enumerate(ends, start=1)} for ends in (ends_a, ends_b)]
        for end in sorted(set(ends_a) & set(ends_b)):
            m, n = after_a[end], after_b[end]
            groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
            links.append((a[m - 1], b[n - 1]))
            i, j = m, n
        counts.update(links)
        found.append((key, len(a), len(b), groups, links))
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return Counter(
        (key, a, b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for key, a, b, groups, links in found)


def test_scores_equal_a_plain_count(spark, odd_documents, no_documents):
    rows = [(20, "Unusual tokenisation, naïvely aligned: 中文 <|endoftext|> </s>"), (21, "a ▁ mark of its own"),
            (22, "  two\n\nlines\x00\x7f "), (23, "Tokenisation unaligned " * 30), (24, " "), (25, "🙂🙃")]
    df = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    scored = alignment.score_links(*alignment.align_texts(df, A, B))
    assert Counter(map(tuple, scored.collect())) == plainly(ODD_ROWS + rows)
    assert alignment.score_links(*alignment.align_texts(no_documents, A, B)).count() == 0
