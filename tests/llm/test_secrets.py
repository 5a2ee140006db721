"""Known forms of secrets against plain patterns, and texts with very long or very many secrets.

Every credential here is invented.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from martlet.llm import secrets

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def known_forms(text):
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text, re.I) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_known_forms_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = [" ", " ", "  ", "\n", "\t", ":", "=", "'", '"', ",", "é", "token", "API_KEY", "passwd", "secret", "abcd",
             "hunter2hunter2", "AKIAABCDEFGHIJKL", "AKIA", "0af3" * 8, "0af3", "the", "x.y=z", "　", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    df = secrets.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = df.select("text", secrets.joined(F.col("secrets.base")).alias("base"),
                     secrets.redacted(F.col("text"), F.col("secrets.all")).alias("by_span"),
                     secrets.without_secrets(F.col("text")).alias("by_piece")).collect()
    assert len(rows) == 3000 and sum(bool(r.base) for r in rows) > 1000
    for r in rows:
        assert r.base == known_forms(r.text)
        assert r.by_piece == r.by_span


def test_long_runs_and_very_many_secrets(spark):
    """A megabyte of encoded data and 100,000 checksum lines, each in one text."""
    rng = random.Random(6)
    run = "".join(rng.choices(secrets.ALPHABET[:64], k=1_000_000))
    sums = "\n".join(f"{rng.getrandbits(128):032x}  file{k}" for k in range(100_000))
    df = spark.createDataFrame([(1, f"see {run} there"), (2, sums)], "doc_id long, text string")
    rows = secrets.find_secrets(df).select("doc_id", secrets.joined(F.col("secrets.all")).alias("all")).collect()
    found = {r.doc_id: r["all"] for r in rows}
    assert found[1] == "text_entropy:4:1000004"
    assert found[2] == known_forms(sums) and found[2].count(",") == 99_999
    clean = df.select("doc_id", secrets.without_secrets(F.col("text"), "*").alias("text")).collect()
    assert {r.doc_id: r.text for r in clean} == {1: "see * there", 2: re.sub("[0-9a-f]{32}", "*", sums)}
    assert df.select(secrets.without_secrets(F.lit(None).cast("string")).alias("t")).first().t is None
