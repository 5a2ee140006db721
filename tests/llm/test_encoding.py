"""Remembered pieces give the ids that the tokenizer gives for whole texts."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martlet.llm.encoding import _word_encoder, text_encoder, tokenizer_path

NAMES = ("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>")
ODD = st.text(alphabet=st.one_of(st.sampled_from(list(" \n\t\r_-…\x1c\x1f\x85\xa0　aAbΣé'1.,!<|>́​中")),
                                 st.characters(exclude_categories=["Cs"])), max_size=60)


@pytest.mark.parametrize("plain_names", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_whole_text_ids(name, plain_names):
    path = tokenizer_path(name)
    whole, encoder = Tokenizer.from_file(path), text_encoder(path, plain_names)
    if plain_names:
        whole.encode_special_tokens = True

    @settings(max_examples=1500, deadline=None)
    @given(st.lists(st.one_of(ODD, st.sampled_from(NAMES)), max_size=4).map("".join))
    def check(text):
        got = np.frombuffer(encoder(text), dtype="<u4").tolist()
        assert got == whole.encode(text, add_special_tokens=False).ids

    check()
    for text in ("a <|endoftext|> b", "it's  two   spaces\n\n\nlines ", "", "x" * 5000):
        assert np.frombuffer(encoder(text), dtype="<u4").tolist() == whole.encode(
            text, add_special_tokens=False).ids
    assert encoder(None) == b""


def test_single_words_go_straight_to_the_model():
    class Tokenizing:
        """Has the model of a tokenizer and can't split text."""
        model = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).model

    whole, encode = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), _word_encoder(Tokenizing)
    for word in (" Tokenisation", "naïvely", " Žižek", "x", " ßƻǃɏ"):
        assert encode(word) == whole.encode(word, add_special_tokens=False).ids
