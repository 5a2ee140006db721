"""Tokenizer files turned into encoders that remember the pieces they have seen.

A tokenizer splits text at white space before it merges characters, so the
ids of a text are the ids of its pieces in order. Prose repeats its words:
encoding each distinct piece once per worker process gives the same ids as
encoding whole texts, for a fraction of the work.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from itertools import count

import numpy as np

# Unicode White_Space, as the tokenizers' own patterns define it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_MARKS = "!-/:-@\\[-`{-~"
# A run of letters ends a piece when an ASCII mark or white space follows, so
# that words don't differ by their punctuation. Letters of Latin script will do.
_WORD = f"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+(?![^{_SPACE}{_MARKS}])"
# Byte-level vocabularies attach one leading space to a word, so a piece takes
# the white-space character before it; longer runs leave pieces of their own.
_SPACED_PIECES = re.compile(f"[{_SPACE}]?(?:{_WORD}|[^{_SPACE}]+)|[{_SPACE}]+(?![^{_SPACE}])")
_SINGLE_WORD = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+").fullmatch
_BARE_PIECES = re.compile(f"{_WORD}|[^{_SPACE}]+")

MEMO_PIECES = 800_000
MEMO_PIECE_CHARS = 48


class _PieceIds(dict):
    """Piece -> its ids as little-endian unsigned 32-bit integers; starts afresh when full."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        # For a few ids this is much quicker than numpy.
        ids = struct.pack(f"<{len(ids := self._encode(piece))}I", *ids)
        if len(piece) <= MEMO_PIECE_CHARS:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    # Printable bytes stand for themselves, all others for the characters from 256 on, in order.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(256)
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _word_encoder(tokenizer) -> Callable[[str], list[int]]:
    """A function from a piece to its ids that hands single words straight to the byte-level model.

    The tokenizer wouldn't split such a piece either; without looking for
    names and splits, a new word takes a third of the time.
    """
    merge, characters = tokenizer.model.tokenize, _byte_characters()

    def encode(piece: str) -> list[int]:
        if _SINGLE_WORD(piece):
            return [token.id for token in merge("".join([characters[b] for b in piece.encode()]))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return encode


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, which defaults to the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def text_encoder(path: str, plain_names: bool = False) -> Callable[[str | None], bytes]:
    """A function from text to its token ids as little-endian unsigned 32-bit integers.

    No special tokens are added. Where a text holds the name of one, that
    name is its token, or ordinary text with ``plain_names``. Missing text
    has no ids.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    byte_level = (settings["pre_tokenizer"] or {}).get("type") == "ByteLevel"
    pieces = (_SPACED_PIECES if byte_level else _BARE_PIECES).findall
    ids_of = _PieceIds(_word_encoder(tokenizer) if byte_level and not settings["normalizer"] else
                       lambda piece: tokenizer.encode(piece, add_special_tokens=False).ids).__getitem__

    def encode(text: str | None) -> bytes:
        return b"".join(map(ids_of, pieces(text))) if text else b""

    special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in settings["added_tokens"]}
    if plain_names or not special:
        return encode
    names = re.compile(f"({'|'.join(map(re.escape, special))})")

    def encode_with_names(text: str | None) -> bytes:
        parts = names.split(text or "")
        return encode(text) if len(parts) == 1 else b"".join(
            special[part] if k % 2 else encode(part) for k, part in enumerate(parts))

    return encode_with_names


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, by id."""
    byte_of = {c: b for b, c in enumerate(_byte_characters())}
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    vocabulary = settings["model"]["vocab"] | {t["content"]: t["id"] for t in settings["added_tokens"]}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes([byte_of[c] for c in token])
    return tokens


def sentence_tokens(path: str) -> list[bytes]:
    """The bytes of every piece of a SentencePiece model, by id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("\u2581", " ").encode() for i in range(model.get_piece_size())]


# How byte-level vocabularies of this kind split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from text to its ids in a byte-level vocabulary, names of special tokens being plain text.

    It gives what ``text_encoder`` gives with ``plain_names``. As ids follow
    the order of merges, they are ranks too, and an encoder for ranks takes a
    quarter of the time over texts whose words don't repeat.
    """
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        special = {t["id"] for t in json.load(file)["added_tokens"]}
    ranks = {token: i for i, token in enumerate(byte_level_tokens(path)) if i not in special}
    return Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
