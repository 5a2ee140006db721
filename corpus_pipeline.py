"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``docs`` is
what the stage before it kept. All but the last return the columns of
``documents``. ``folder`` holds the landed tables, the benchmark among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import queries, repetition, secrets, simhash
from martlet.session import new_run_dir, ship_package


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    ship_package(spark)
    return repetition.quality_rules(docs, into="_quality").filter("_quality.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.first_of_each_group(docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return docs.withColumn("_leaks", queries.leak_matches(docs, folder)).filter("size(_leaks) = 0").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with secrets in its text replaced by a mark."""
    clean = docs.withColumn("text", secrets.without_secrets(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return queries.packed_digest(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    root = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
