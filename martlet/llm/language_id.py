"""Language identification by prediction by partial matching over bytes.

For each language a context tree counts which byte follows the last three,
two, one and no bytes. A byte's code length in a context is that of its
share of the counts there; a byte never seen there costs an escape and then
its code length in the next shorter context, down to eight bits for a byte
never seen at all. The language that codes a text in the fewest bits wins.

Statistics are frozen after training, so the code length of every byte in
every context is worked out once. Scoring a text is then two table look-ups
per byte, over the whole text. The tables take (contexts kept) x (distinct
bytes) x (languages) x 4 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.session import ship_package

ORDER = 3
UNDETERMINED = "und"
_BYTES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    symbols: np.ndarray  # byte -> symbol; the last symbol stands for all bytes never seen
    contexts: np.ndarray  # the last three symbols, as one number -> row of the longest context kept
    bits: np.ndarray  # (context row * symbols + symbol, language) -> code length

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's tree needs for ``text``."""
        size = int(self.symbols.max()) + 1
        data = self.symbols[np.frombuffer(b" " * ORDER + text.lower().encode("utf-8", "surrogatepass"), np.uint8)]
        total = np.zeros(len(self.languages))
        for at in range(0, len(data) - ORDER, _BYTES_AT_ONCE):
            some = data[at:at + _BYTES_AT_ONCE + ORDER]
            context = (some[:-3] * size + some[1:-2]) * size + some[2:-1]
            total += self.bits[self.contexts[context] * size + some[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability if all were equally likely before; ``und`` without any letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def compile_trees(grams: pd.DataFrame, min_context: int) -> LanguageModel:
    """The model for counts (lang, gram, n) of four-byte runs; rarer contexts than ``min_context`` are pruned."""
    if grams.empty:
        return LanguageModel((), np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    languages = tuple(sorted(grams["lang"].unique()))
    runs = grams["gram"].to_numpy(np.int64)
    split = [(runs >> shift) & 255 for shift in (24, 16, 8, 0)]
    seen = np.unique(np.concatenate(split))
    size = len(seen) + 1
    symbols = np.full(256, size - 1, dtype=np.int64)
    symbols[seen] = np.arange(len(seen))
    *before, follows = [symbols[s] for s in split]
    language = np.searchsorted(languages, grams["lang"].to_numpy(str))
    n = grams["n"].to_numpy(np.float64)

    rows = np.full((1, size, len(languages)), 8.0)
    contexts = np.zeros(1, dtype=np.int64)
    tables = []
    for order in range(ORDER + 1):
        key = np.zeros(len(runs), dtype=np.int64)
        for symbol in before[len(before) - order:]:
            key = key * size + symbol
        # Without a longer context kept, the one a byte shorter holds.
        longer = np.tile(contexts, size) if order else contexts
        kept, place = np.unique(key, return_inverse=True)
        enough = np.bincount(place, n, len(kept)) >= (min_context if order else 0)
        number = np.cumsum(enough) - 1
        used = enough[place]
        shape = (int(enough.sum()), size, len(languages))
        counts = np.bincount((number[place[used]] * size + follows[used]) * len(languages) + language[used], n[used],
                             int(np.prod(shape))).reshape(shape)
        total, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        shorter = rows[longer[kept[enough]]] if order else np.broadcast_to(rows[0], shape)
        with np.errstate(divide="ignore", invalid="ignore"):
            coded = np.where(counts > 0, np.log2(total + distinct) - np.log2(counts),
                             np.log2(total + distinct) - np.log2(distinct) + shorter)
        coded = np.where(total > 0, coded, shorter)
        contexts = longer.copy()
        contexts[kept[enough]] = (len(rows) if tables else 0) + np.arange(shape[0])
        tables.append(coded)
        rows = np.concatenate(tables)
    return LanguageModel(languages, symbols, contexts.astype(np.int32),
                         rows.reshape(-1, len(languages)).astype(np.float32))


def _gram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            data = np.frombuffer("".join(" " * ORDER + t.lower() for t in texts).encode("utf-8", "surrogatepass"),
                                 np.uint8).astype(np.int64)
            runs, n = np.unique((data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:],
                                return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": runs, "n": n})


def train(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = 3000, min_context: int = 64) -> LanguageModel:
    """Learn from ``df``, using about ``texts_per_language`` texts of each language, picked by a hash of the id.

    Rows without a text or a language are left out. Only counts of byte runs
    reach the driver. An empty table gives a model that knows no language.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                     F.col(f"`{lang_col}`").alias("lang")).filter("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    sample = rows.join(F.broadcast(sizes), "lang").filter(draw * F.col("rows") < texts_per_language)
    grams = (sample.select("lang", "text").mapInPandas(_gram_counts, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).filter("n > 1"))
    return compile_trees(grams.toPandas(), min_context)


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct column (lang, score) for a text column."""
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
