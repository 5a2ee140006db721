"""Every corpus query over whole small tables: columns, folds and digests against plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martlet.llm import queries
from martlet.llm.encoding import tokenizer_path
from tests.conftest import data_dir
from tests.llm.test_lines import plainly
from tests.llm.test_secrets import known_forms


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in queries.documents(spark, folder).collect()}


def fields(df):
    return [f"{name} {kind}" for name, kind in df.dtypes]


def crc(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@lru_cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def encoded(name, text, end):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end]


def test_token_files(spark, folder, texts):
    df = queries.token_files(spark, folder)
    assert fields(df) == ["doc_id bigint", "start bigint", "n_tokens bigint", "ids_crc32 bigint"]
    want, start = [], 0
    for i in sorted(texts):
        ids = encoded("byte_bpe_50k.json", texts[i], 0)
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, df.collect())) == want


def test_packed_sequences(spark, folder, texts):
    df = queries.packed_sequences(spark, folder)
    assert fields(df) == ["doc_id bigint", "piece int", "start bigint", "length bigint", "ids_crc32 bigint",
                          "sequence_id bigint", "offset bigint"]
    rows, want, places = df.collect(), [], defaultdict(list)
    for i, text in texts.items():
        ids = encoded("word_bpe_49k.json", text, 1)
        want += [(i, k, at, len(ids[at:at + 4096]), crc(ids[at:at + 4096])) for k, at in enumerate(range(0, len(ids), 4096))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)]).tolist()
        assert [at for at, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_secrets(spark, folder, texts):
    df = queries.document_secrets(spark, folder)
    assert fields(df) == ["doc_id bigint", "n_assign bigint", "n_access bigint", "n_hex bigint", "base_sha256 string",
                          "spans string"]
    rows = df.collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = known_forms(texts[r.doc_id] or "")
        assert r.base_sha256 == sha(base)
        assert [r.n_assign, r.n_access, r.n_hex] == [base.count(kind) for kind in ("assign", "access", "hex")]


def test_shared_lines(spark, folder, texts):
    df = queries.shared_line_digest(spark, folder)
    assert fields(df) == ["doc_id bigint", "n_lines bigint", "n_dropped bigint", "kept_sha256 string"]
    want = Counter((i, n, gone, sha(left)) for i, left, n, gone in plainly(list(texts.items()), 20, 3))
    assert Counter(map(tuple, df.collect())) == want


def test_shards(spark, folder, texts):
    df = queries.document_shards(spark, folder)
    assert fields(df) == ["doc_id bigint", "size bigint", "text_crc32 bigint", "law string", "shard int", "slot bigint",
                          "grown_shard int"]
    rows, slots = df.collect(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, crc32(data), "bytes")
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and set(slots) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("query,folds,fold,columns", [
    (queries.document_languages, 3, 1, ["lang_pred string", "score double"]),
    (queries.document_toxicity, 5, 0, ["score double", "predicted int"]),
])
def test_folds_of_learnt_queries(spark, folder, texts, query, folds, fold, columns):
    df = query(spark, folder)
    assert fields(df) == ["doc_id bigint", "held_out boolean", *columns]
    rows = df.collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)


def test_columns_of_the_other_queries(spark, folder):
    assert fields(queries.quality_verdicts(spark, folder))[:8] == [
        "doc_id bigint", *[f"{n} bigint" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed boolean", "kept boolean"]
    assert fields(queries.simhash_groups(spark, folder)) == ["doc_id bigint", "fingerprint string", "component_id bigint"]
    assert fields(queries.embedding_clusters(spark, folder)) == [
        "vec_id bigint", "cluster int", "distance bigint", "cluster_inertia bigint", "inertia bigint",
        "centroid_sha256 string"]
    assert fields(queries.tokenizer_alignment(spark, folder)) == [
        "doc_id bigint", *[f"{n} bigint" for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")],
        "groups_sha256 string"]


def test_pipeline_passes_on_what_each_stage_keeps(spark, folder, texts):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "near-duplicates", "benchmark decontamination", "secret redaction", "sequence packing"]
    docs = queries.documents(spark, folder)
    kept = {r.doc_id for r in queries.quality_verdicts(spark, folder).filter("kept").collect()}
    first = corpus_pipeline.keep_quality(spark, docs, folder)
    assert first.columns == docs.columns and {r.doc_id for r in first.collect()} == kept
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed and packed <= kept
