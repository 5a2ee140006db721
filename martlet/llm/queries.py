"""The operators applied to whole landed tables, with production parameters.

Each function takes (spark, folder), where ``folder`` holds one Parquet
file or folder per table, and returns one row per document unless its
docstring says otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import (
    alignment,
    decontamination,
    language_id,
    line_dedup,
    packing,
    repetition,
    secrets,
    sharding,
    simhash,
    token_frames,
    toxicity,
    vector_clusters,
)
from martlet.llm.encoding import tokenizer_path
from martlet.session import checkpointed, new_run_dir, ship_package


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as seekable token files and describe each one as read back from them."""
    files = new_run_dir(spark, "token-files")
    token_frames.write_token_files(documents(spark, folder), files, tokenizer_path("byte_bpe_50k.json"), end_id=0,
                                   id_bytes=2)
    read = token_frames.read_token_files(spark, files)
    return read.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


SEQUENCE_TOKENS = 4096


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per piece of a document: where it lies in the training sequences, and a checksum of its ids."""
    return packed_digest(documents(spark, folder))


def packed_digest(df: DataFrame) -> DataFrame:
    pieces = packing.store_pieces(df, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS)
    # Only the checksum moves with a piece; its ids stay in the stored table.
    described = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(described, SEQUENCE_TOKENS).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition measures of every document and whether the quality rules keep it."""
    ship_package(spark)
    judged = repetition.quality_rules(documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_covered_words", "longest_repeat")])


SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_BITS = 2


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(documents(spark, folder), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_BITS)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


MIN_BENCHMARK_WORDS = 8
MIN_EQUAL_SHARE = 0.75


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item that a document contains, wholly or with some words replaced."""
    docs = documents(spark, folder)
    found = leak_matches(docs, folder)
    return (docs.select("doc_id", F.explode(found).alias("match"))
            .select("doc_id", "match.item_id", "match.start_word", "match.n_words", "match.n_equal"))


def leak_matches(docs: DataFrame, folder: str) -> Column:
    benchmark = docs.sparkSession.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return decontamination.benchmark_matches(F.col("text"), benchmark, MIN_BENCHMARK_WORDS, MIN_EQUAL_SHARE)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two of three folds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = _fold(3) == 1
    model = language_id.train(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.predicted(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learnt from four of five folds of the labelled ones."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    held_out = _fold(5) == 0
    seen = docs.filter(~held_out)
    model = toxicity.train(seen, labels.filter(~held_out), language_id.train(seen))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.scored(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of those of known forms."""
    found = secrets.find_secrets(documents(spark, folder).select("doc_id", "text"))
    base = F.col("secrets.base")
    counts = [secrets.count_of(base, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secrets.joined(base), 256).alias("base_sha256"),
                        secrets.joined(F.col("secrets.all")).alias("spans"))


SHARDS = 8


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document, in shards of near equal bytes that keep equal texts side by side."""
    placed = sharding.shard_documents(documents(spark, folder), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "placed.shard", "placed.slot",
                         F.lit(None).cast("int").alias("grown_shard"))


CLUSTERS = 16


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every usable embedding, with squared distances and a digest of the cluster's centroid."""
    embeddings = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    placed, centroids = vector_clusters.cluster_vectors(embeddings, CLUSTERS, rounds=3, seed=1, dimensions=64, scale=64)
    placed = checkpointed(placed)
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
                for c, n in inertia.items()]
    described = spark.createDataFrame(
        clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(described), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def shared_line_digest(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document go because later documents share them, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a digest of their groups."""
    aligned, counts = alignment.align_texts(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"),
                                            tokenizer_path("piece_bpe_32k.model"))
    return alignment.score_links(aligned, counts).withColumnRenamed("id", "doc_id")
