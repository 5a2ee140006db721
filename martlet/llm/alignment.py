"""Alignment of two tokenizers' tokens over the same text, and how reliably their tokens meet.

Both tokenizers cut the same bytes, so a text's tokens fall into groups at
the offsets where a token of each ends. Each side marks its ends in a row of
bytes as long as the text; a token ends a group if the other side has marked
its end too. Prose repeats its words, so texts are cut into pieces where both
tokenizers cut them, and each distinct piece is aligned once per worker process.

The last tokens of a group end together and form a link. How often a pair of
ids is linked in the whole corpus tells a translation from a coincidence.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from martlet.llm.encoding import byte_level_encoder, byte_level_tokens, sentence_tokens
from martlet.session import new_run_dir, ship_package

# Rows that a task handles at a time.
SLICE_ROWS = 256

# Neither tokenizer has tokens across these cuts: before a space or line break that follows a word, and between a run
# of Latin letters and an ASCII mark. Other white space stays with what surrounds it.
PIECES = re.compile(r"[ \n]*(?:[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]++(?![^ \n!-/:-@\[-`{-~])|(?:\S+|[^\S \n]\s*)++)|[ \n]+")
MEMO_TOKENS = 1_000_000


def group_sizes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side form each group.

    ``a`` and ``b`` are ascending byte offsets where tokens end. Both end at
    the same offset, and no token is empty.
    """
    ends_a, ends_b = np.zeros((2, a[-1] + 1), bool)
    ends_a[a] = ends_b[b] = True
    return tuple(np.diff(np.flatnonzero(met), prepend=-1).astype(np.int32) for met in (ends_b[a], ends_a[b]))


class _Aligner:
    """Aligns texts piece by piece and remembers the pieces it has seen; starts afresh when they have many tokens."""

    def __init__(self, byte_level: str, sentence: str):
        self._encode_a = byte_level_encoder(byte_level)
        model = ModelProto.FromString(Path(sentence).read_bytes())
        model.normalizer_spec.add_dummy_prefix = False  # texts come with their leading space
        self._model = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._tokens_b = sentence_tokens(sentence)
        self._lengths = [np.array(list(map(len, x))) for x in (byte_level_tokens(byte_level), self._tokens_b)]
        # A vocabulary with tokens across the cuts needs whole texts.
        self._split = PIECES.findall if all(len(PIECES.findall(x.decode(errors="replace"))) < 2
                                            for x in self._tokens_b) else lambda text: [text]
        self._forget()

    def _forget(self) -> None:
        self._numbers = defaultdict(count().__next__)
        # Where each piece's ids of both sides and its groups start, and the lists themselves, one after the other.
        self._starts = [np.zeros(1, np.int64)] * 3
        self._values = [np.zeros(0, np.int32)] * 4

    def _learn(self, pieces: list[str]) -> None:
        b = [ids if b"".join(map(self._tokens_b.__getitem__, ids)) == piece.encode() else []
             for piece, ids in zip(pieces, self._model.encode(pieces, num_threads=1))]
        a = [self._encode_a(piece) if ids else [] for piece, ids in zip(pieces, b)]
        ends = [np.cumsum(list(map(len, side))) for side in (a, b)]
        ids = [np.fromiter(chain.from_iterable(side), np.int32) for side in (a, b)]
        if not len(ids[0]):
            sizes = ids
        else:
            sizes = group_sizes(*[np.cumsum(lengths[side]) for lengths, side in zip(self._lengths, ids)])
        ends.append(np.searchsorted(np.cumsum(sizes[0]), ends[0], "right"))
        self._starts = [np.concatenate([x, x[-1] + new]) for x, new in zip(self._starts, ends)]
        self._values = [np.concatenate(x) for x in zip(self._values, (*ids, *sizes))]

    def align(self, texts: list[str | None]) -> list[pa.ListArray]:
        """The lists that ``aligned_tokens`` describes, for each text."""
        if len(self._values[0]) > MEMO_TOKENS:
            self._forget()
        known, found, n_pieces = len(self._numbers), [], []
        for text in texts:
            pieces = self._split(" " + text) if text else ()
            found.extend(map(self._numbers.__getitem__, pieces))
            n_pieces.append(len(pieces))
        if len(self._numbers) > known:
            self._learn(list(islice(reversed(self._numbers), len(self._numbers) - known))[::-1])
        found, row = np.array(found, np.int64), np.repeat(np.arange(len(texts)), n_pieces)
        # A piece without groups isn't spelt by its tokens, nor is its text then.
        groups = self._starts[2]
        spelt = np.ones(len(texts), bool)
        spelt[row[groups[found] == groups[found + 1]]] = False
        found, row = found[spelt[row]], row[spelt[row]]
        lists = []
        for starts, values in zip(self._starts, (self._values[:1], self._values[1:2], self._values[2:])):
            lengths = starts[found + 1] - starts[found]
            at = np.repeat(starts[found] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            offsets = np.concatenate([[0], np.cumsum(np.bincount(row, lengths, len(texts)))]).astype(np.int32)
            lists += [pa.ListArray.from_arrays(offsets, x[at]) for x in values]
        return lists


@lru_cache(maxsize=2)
def _aligner(byte_level: str, sentence: str) -> _Aligner:
    return _Aligner(byte_level, sentence)


def aligned_tokens(text: str | None, byte_level: str, sentence: str) -> tuple[np.ndarray, ...]:
    """Ids of both tokenizers for a space and ``text``, and the sizes of their groups.

    All four are empty for missing and empty text, and where the second
    tokenizer's pieces don't spell the text byte for byte, since it may
    replace characters. Byte-level tokens always spell it.
    """
    return tuple(x.flatten().to_numpy() for x in _aligner(byte_level, sentence).align([text]))


LISTS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
ALIGNED = "id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python in small batches, since each may hold thousands of tokens."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(SLICE_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _links(lists: list[pa.Array]) -> np.ndarray:
    """All links of some rows in order, each as one number: the first id in the upper half, the second in the lower."""
    a, b, a_sizes, b_sizes = [x.flatten().to_numpy() for x in lists]
    return a[np.cumsum(a_sizes) - 1].astype(np.int64) << 32 | b[np.cumsum(b_sizes) - 1]


class _Counts:
    """Links seen so far and how often, as two sorted arrays."""

    def __init__(self):
        self.links = self.n = np.zeros(0, np.int64)

    def add(self, links: np.ndarray) -> None:
        new, n = np.unique(links, return_counts=True)
        self.links, at = np.unique(np.concatenate([self.links, new]), return_inverse=True)
        self.n = np.bincount(at, np.concatenate([self.n, n]), len(self.links)).astype(np.int64)


def align_texts(df: DataFrame, byte_level: str, sentence: str, id_col: str = "doc_id",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The aligned tokens of every row of ``df`` (columns ``ALIGNED``), and how often each pair of ids is linked.

    See ``aligned_tokens`` for the lists. Both come from one pass, stored on
    shared storage: each task adds a row with its own link counts. Counts are
    rows (link, n), see ``_links``. As two linked tokens end together, one's
    bytes end with the other's; so however large the corpus, there are no
    more pairs than the vocabularies have tokens and endings of tokens.
    """
    spark = df.sparkSession
    ship_package(spark)
    lists, numbers = pa.list_(pa.int32()), pa.list_(pa.int64())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts()
        for batch in batches:
            if not len(batch):
                continue
            columns = _aligner(byte_level, sentence).align(batch.column(1).to_pylist())
            counts.add(_links(columns))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *[pa.nulls(len(batch), numbers)] * 2],
                                             names=["id", *LISTS, "links", "n"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), *[pa.nulls(1, lists)] * 4, *[pa.array([x], numbers) for x in (counts.links, counts.n)]],
            names=["id", *LISTS, "links", "n"])

    stored = new_run_dir(spark, "aligned-tokens")
    with _small_batches(spark):
        (df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
         .mapInArrow(align, f"{ALIGNED}, links array<long>, n array<long>")
         .write.option("compression", "zstd").parquet(stored))
    rows = spark.read.parquet(stored)
    counts = (rows.filter("links is not null").select(F.inline(F.arrays_zip("links", "n"))).groupBy(F.col("links").alias("link"))
              .agg(F.sum("n").alias("n")))
    return rows.filter("links is null").select("id", *LISTS), counts


@lru_cache(maxsize=None)
def _marked_ids(bits: int) -> np.ndarray:
    """At 3 * id + k, the id in decimal and the mark k, for all ids of up to ``bits`` bits."""
    return np.array([f"{number}{mark}" for number in range(1 << bits) for mark in ",|;"], "S")


def groups_as_text(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``, in ASCII."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    # Where each token stands when the groups are written out, and the mark after it.
    place_a = np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)
    place_b = np.arange(len(b)) + np.repeat(a_ends, b_sizes)
    written = np.empty(len(a) + len(b), np.int64)
    written[place_a], written[place_b] = 3 * a, 3 * b
    written[place_a[a_ends - 1]] += 1
    written[place_b[b_ends - 1]] += 2
    # Short ids are filled up with null bytes, which go.
    marked = _marked_ids(int(written.max() // 3).bit_length())[written]
    return marked.tobytes().translate(None, b"\0")[:-1]


def _digest(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    return hashlib.sha256(groups_as_text(a, b, a_sizes, b_sizes)).hexdigest() if len(a) else ""


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """One row for each aligned text: its tokens, groups and links in numbers, from what ``align_texts`` returns.

    ``n_best`` counts links that no other partner of the same second id is
    linked more often with, ``count_sum`` adds up the corpus-wide counts of
    all links, and ``groups_sha256`` is a digest of ``groups_as_text``, empty
    for a text without tokens. The result is stored on shared storage.
    """
    spark = aligned.sparkSession
    ship_package(spark)
    known = counts.toPandas().sort_values("link")
    highest = known["n"].groupby(known["link"] & 0xFFFFFFFF).transform("max")
    shared = spark.sparkContext.broadcast(
        (known["link"].to_numpy(np.int64), known["n"].to_numpy(np.int64), (known["n"] == highest).to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, best = shared.value
        for batch in batches:
            lists = [batch.column(name) for name in LISTS]
            n_a, n_b, n_groups = [x.value_lengths().to_numpy().astype(np.int64) for x in lists[:3]]
            found, ends = np.searchsorted(keys, _links(lists)), np.cumsum(n_groups)

            def total(values: np.ndarray) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(values[found])])
                return sums[ends] - sums[ends - n_groups]

            digests = [_digest(*[x.values.to_numpy().astype(np.int64) for x in row]) for row in zip(*lists)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_a, n_b, n_groups, n_groups, total(best), total(counts))),
                 pa.array(digests, pa.string())],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    stored = new_run_dir(spark, "link-scores")
    with _small_batches(spark):
        aligned.mapInArrow(score, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                  "count_sum long, groups_sha256 string").write.parquet(stored)
    return spark.read.parquet(stored)
