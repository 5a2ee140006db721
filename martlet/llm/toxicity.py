"""A convolutional text classifier for toxic documents, trained in numpy.

Words are hashed to rows of an embedding table. Filters of several widths
slide over a text's embeddings, each keeps its strongest response, and a
logistic layer weighs those. Rows met in few training texts stay zero, so
rare words can't be learnt by heart.

All labelled texts teach the model. A first part of them trains it alone;
then every part goes on from there at the same time, and the results are
averaged, several times over. A fifth of the texts is kept from training.
Each language gets the threshold that separates those of its own best,
and scores are shifted so that 0.5 is that threshold. A text's language
comes from its own bytes (see ``language_id``), at training and at scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm import language_id
from martlet.operators.joins import measured_broadcast
from martlet.session import checkpointed, ship_package

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
FILTERS = 12
DIMENSIONS = 8
# Labelled texts that one task learns from at once, about.
TEXTS_AT_ONCE = 10_000
# Passes over all texts after the first part has been learnt, and how much smaller their steps are.
ROUNDS, SLOWER = 3, 0.2
# Passes over the first part: enough to show about TEXTS_SHOWN texts, within these limits.
TEXTS_SHOWN = 20_000
PASSES = (4, 15)
BATCH = 32
RARE_TEXTS = 3
STEM_LETTERS = 5
# A language with fewer labelled toxic texts than this takes the common threshold.
LANGUAGE_EXAMPLES = 15
_KEPT_WORDS = 500_000
_WORDS_AT_ONCE = 1 << 15
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


class _Buckets(dict):
    """Word -> the rows of the word and of its stem in one number, remembered for the words seen most recently."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= _KEPT_WORDS:
            self.clear()
        stem = word.decode("utf-8", "replace")[:STEM_LETTERS]
        value = self[word] = (xxhash.xxh64_intdigest(word) % BUCKETS * BUCKETS
                              + xxhash.xxh64_intdigest(stem, 1) % BUCKETS)
        return value


def word_rows(text: str | None, buckets: dict[bytes, int]) -> np.ndarray:
    """Two embedding rows for each word: the word's own and that of its first letters."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    both = np.fromiter(map(buckets.__getitem__, words), dtype=np.int64, count=len(words))
    return np.stack([both // BUCKETS, both % BUCKETS], axis=1).astype(np.int32)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # (bucket, dimension)
    filters: list[np.ndarray]  # for each width: (word in the window, dimension, filter)
    weights: np.ndarray  # one for each filter of each width
    bias: float
    languages: language_id.LanguageModel
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.0

    def slide(self, x: np.ndarray) -> np.ndarray:
        """Every filter's response at every window of ``x``, whose last rows are padding."""
        n = len(x) - max(WIDTHS) + 1
        parts = []
        for weights in self.filters:
            each = x[:n] @ weights[0]
            for j in range(1, len(weights)):
                each += x[j:j + n] @ weights[j]
            parts.append(each)
        return np.concatenate(parts, axis=1)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter over a whole text, not below zero."""
        best = np.zeros(len(self.weights), dtype=np.float32)
        for at in range(0, len(rows), _WORDS_AT_ONCE):
            x = self.embeddings[rows[at:at + _WORDS_AT_ONCE + max(WIDTHS) - 1]].sum(axis=1)
            if at + _WORDS_AT_ONCE >= len(rows):
                x = np.concatenate([x, np.zeros((max(WIDTHS) - 1, DIMENSIONS), np.float32)])
            np.maximum(best, self.slide(x).max(axis=0), out=best)
        return best

    def logit(self, rows: np.ndarray) -> float:
        return float(self.responses(rows) @ self.weights + self.bias)

    def score(self, text: str | None, buckets: dict[bytes, int]) -> float:
        """Probability-like score of label 1; 0.5 is the threshold of the text's language."""
        language, _ = self.languages.predict(text) if self.thresholds else ("", 0.0)
        shifted = self.logit(word_rows(text, buckets)) - self.thresholds.get(language, self.threshold)
        return float(1 / (1 + np.exp(-np.clip(shifted, -30, 30))))


class _Adam:
    """Adam's running means for one array, changed in place."""

    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.steps = value, rate, 0
        self.mean, self.square = np.zeros_like(value), np.zeros_like(value)

    def step(self, slope: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        self.value -= (self.rate * self.mean / (1 - 0.9 ** self.steps)
                       / (np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-6))


def texts_with(texts: list[np.ndarray]) -> np.ndarray:
    """How many texts meet each row of the embedding table."""
    met = np.zeros(BUCKETS, dtype=np.float32)
    for rows in texts:
        met[np.unique(rows)] += 1
    return met


def start(known: np.ndarray, languages: language_id.LanguageModel, seed: int = 0) -> ToxicityModel:
    """A model that has learnt nothing yet; only the rows ``known`` can learn."""
    random = np.random.default_rng(seed)
    return ToxicityModel(
        (random.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * known[:, None]).astype(np.float32),
        [random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), 0.0, languages)


def parameters(model: ToxicityModel, squares: np.ndarray) -> np.ndarray:
    """Everything that training changes, as one array."""
    return np.concatenate([model.embeddings.ravel(), squares.ravel(), *[f.ravel() for f in model.filters], model.weights,
                           np.array([model.bias])]).astype(np.float32)


def with_parameters(values: np.ndarray, languages: language_id.LanguageModel | None) -> tuple[ToxicityModel, np.ndarray]:
    """The model and the squares that ``parameters`` made ``values`` from."""
    shapes = [(BUCKETS, DIMENSIONS), (BUCKETS, 1), *[(w, DIMENSIONS, FILTERS) for w in WIDTHS], (len(WIDTHS) * FILTERS,)]
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    embeddings, squares, *filters, weights = [
        part.reshape(shape).copy() for part, shape in zip(np.split(values[:-1], ends[:-1]), shapes)]
    return ToxicityModel(embeddings, filters, weights, float(values[-1]), languages), squares


def fit(model: ToxicityModel, squares: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, known: np.ndarray,
        class_weights: tuple[float, float], passes: int, speed: float = 1.0, seed: int = 0) -> None:
    """Train ``model`` in place on word rows and 0/1 labels; ``squares`` are the embeddings' mean squared slopes so far."""
    random = np.random.default_rng(seed)
    kinds = len(WIDTHS) * FILTERS
    bias = np.array([model.bias], np.float32)
    learn_filters = [_Adam(f, 0.01 * speed) for f in model.filters]
    learn_weights, learn_bias = _Adam(model.weights, 0.01 * speed), _Adam(bias, 0.01 * speed)
    share = np.where(labels == 1, class_weights[1], class_weights[0])
    gap = np.zeros((max(WIDTHS) - 1, DIMENSIONS), np.float32)
    for _ in range(passes):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = [i for i in order[at:at + BATCH] if len(texts[i])]
            if not chosen:
                continue
            x = np.concatenate([part for i in chosen for part in (model.embeddings[texts[i]].sum(axis=1), gap)])
            sizes = np.array([len(texts[i]) for i in chosen])
            starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
            each = model.slide(x)
            place = np.stack([s + each[s:s + n].argmax(axis=0) for s, n in zip(starts, sizes)])
            top = np.maximum(each[place, np.arange(kinds)], 0)
            slope = (share[chosen] * (1 / (1 + np.exp(-np.clip(top @ model.weights + bias, -30, 30)))
                                      - labels[chosen])).astype(np.float32) / len(chosen)
            back = slope[:, None] * model.weights * (top > 0)
            learn_weights.step(slope @ top + 1e-4 * model.weights)
            learn_bias.step(slope.sum(keepdims=True))
            words = np.concatenate([part for i in chosen for part in (texts[i], np.zeros((len(gap), 2), np.int32))])
            rows, slopes = [], []
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                window = place[:, own, None] + np.arange(width)
                slopes.append((back[:, own, None, None] * model.filters[k].transpose(2, 0, 1)).reshape(-1, DIMENSIONS))
                rows.append(words[window].reshape(-1, 2))
                learn_filters[k].step(np.einsum("bf,bfwd->wdf", back[:, own], x[window]) + 1e-4 * model.filters[k])
            rows, slopes = np.concatenate(rows), np.concatenate(slopes)
            touched, where = np.unique(rows.T.ravel(), return_inverse=True)
            total = np.zeros((len(touched), DIMENSIONS), np.float32)
            np.add.at(total, where, np.concatenate([slopes, slopes]))
            squares[touched] += (total * total).mean(axis=1, keepdims=True)
            model.embeddings[touched] -= 0.05 * speed * total / np.sqrt(squares[touched]) * known[touched, None]
    model.bias = float(bias[0])


def best_threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap that gives the highest F1, if each text stands for ``weights`` texts."""
    order = np.argsort(-logits, kind="stable")
    logits, labels, weights = logits[order], labels[order], weights[order]
    f1 = 2 * np.cumsum(labels * weights) / (np.cumsum(weights) + (labels * weights).sum())
    f1[:-1][logits[:-1] == logits[1:]] = -1  # equal scores can't be told apart
    k = int(np.argmax(f1))
    return float((logits[k] + (logits[k + 1] if k + 1 < len(logits) else logits[k] - 2)) / 2)


def _summed(arrays: DataFrame) -> np.ndarray:
    """The sum of arrays that come in pieces (piece, value); each piece is summed by a task of its own."""
    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, np.float32).astype(np.float64) for v in pieces["value"])
        return pd.DataFrame({"piece": pieces["piece"][:1], "value": [total.astype(np.float32).tobytes()]})

    sums = arrays.groupBy("piece").applyInPandas(add, "piece int, value binary").collect()
    return np.concatenate([np.frombuffer(r["value"], np.float32) for r in sorted(sums, key=lambda r: r["piece"])])


def _pieces(values: np.ndarray, number: int = 16) -> pd.DataFrame:
    return pd.DataFrame({"piece": np.arange(number, dtype=np.int32),
                         "value": [part.astype(np.float32).tobytes() for part in np.array_split(values, number)]})


def _texts_of(part: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    part = part.sort_values(["id", "label"])
    return [np.frombuffer(r, np.uint16).reshape(-1, 2).astype(np.int32) for r in part["rows"]], part["label"].to_numpy()


def train(df: DataFrame, labelled: DataFrame, languages: language_id.LanguageModel, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from all texts of ``df`` that ``labelled`` marks 0 or 1; both tables have ``id_col``.

    A fifth of them, picked by a hash of the id, sets the thresholds, if
    there are enough. Without both labels every score is below 0.5.
    """
    spark = df.sparkSession
    ship_package(spark)
    known_labels = checkpointed(labelled.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias(
        "label")).filter("id is not null and label in (0, 1)").distinct())
    counts = {0: 0, 1: 0} | dict(known_labels.groupBy("label").count().collect())
    checked = F.pmod(F.xxhash64("id"), F.lit(5)) == 0 if counts[1] >= 5 * LANGUAGE_EXAMPLES else F.lit(False)
    shards = 1 + sum(counts.values()) // TEXTS_AT_ONCE
    texts = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).filter("text is not null")
    marked = texts.join(measured_broadcast(known_labels, sum(counts.values())), "id").withColumn("checked", checked)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = _Buckets()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"],
                                "rows": [word_rows(t, buckets).astype(np.uint16).tobytes() for t in batch["text"]]})

    learnt = checkpointed(marked.filter(~F.col("checked")).select("id", "text", "label")
                          .mapInPandas(hashed, "id long, label int, rows binary")
                          .repartition(shards, F.xxhash64("id", F.lit(1))).coalesce(shards).withColumn("shard", F.spark_partition_id()))
    sizes = {0: 0, 1: 0} | dict(learnt.groupBy("label").count().collect())
    if not sizes[0] or not sizes[1]:
        return ToxicityModel(np.zeros((BUCKETS, DIMENSIONS), np.float32),
                             [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS],
                             np.zeros(len(WIDTHS) * FILTERS, np.float32), -3.0, languages)
    class_weights = tuple(0.5 * sum(sizes.values()) / sizes[label] for label in (0, 1))

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield _pieces(sum((texts_with(_texts_of(b)[0]) for b in batches), np.zeros(BUCKETS, np.float32)))

    known = _summed(learnt.mapInPandas(met, "piece int, value binary")) >= RARE_TEXTS
    model, squares = start(known, languages), np.full((BUCKETS, 1), 1e-6, np.float32)
    first, labels = _texts_of(learnt.filter("shard = 0").drop("shard").toPandas())
    fit(model, squares, first, labels, known, class_weights,
        min(max(TEXTS_SHOWN // max(1, len(first)), PASSES[0]), PASSES[1]))
    for number in range(ROUNDS if shards > 1 else 0):
        shared = spark.sparkContext.broadcast((parameters(model, squares), known))

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            values, known = shared.value
            own = list(batches)
            if own:
                texts, labels = _texts_of(pd.concat(own))
                model, squares = with_parameters(values, None)
                fit(model, squares, texts, labels, known, class_weights, 1, SLOWER, number + 1)
                yield _pieces(parameters(model, squares) * (len(texts) / total))

        total = sum(sizes.values())
        model, squares = with_parameters(_summed(learnt.mapInPandas(learn, "piece int, value binary")), languages)
    # Training weighs both labels the same; this is the even threshold under their real shares.
    model.threshold = float(np.log(max(1, counts[0]) / max(1, counts[1])))
    shared_model = spark.sparkContext.broadcast(model)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, buckets = shared_model.value, _Buckets()
        for batch in batches:
            yield pd.DataFrame({"lang": [model.languages.predict(t)[0] for t in batch["text"]], "label": batch["label"],
                                "logit": [round(model.logit(word_rows(t, buckets)), 2) for t in batch["text"]]})

    # Logits to two digits, so that their number stays small however many texts there are.
    found = (marked.filter("checked").select("text", "label").mapInPandas(judged, "lang string, label int, logit double")
             .groupBy("lang", "label", "logit").count().toPandas().sort_values(["logit", "lang", "label"]))
    if found["label"].nunique() == 2:
        model.threshold = best_threshold(*[found[c].to_numpy() for c in ("logit", "label", "count")])
        for name, own in found.groupby("lang"):
            if own["count"][own["label"] == 1].sum() >= LANGUAGE_EXAMPLES:
                model.thresholds[name] = best_threshold(*[own[c].to_numpy() for c in ("logit", "label", "count")])
    return model


def scored(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, 0 to 1; missing and empty texts are scored like a text without known words."""
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, buckets = shared.value, _Buckets()
        for texts in batches:
            yield pd.Series([model.score(t, buckets) for t in texts], dtype="float64")

    return score(text)
