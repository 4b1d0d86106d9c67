"""A quality classifier: a factorisation machine over hashed words, text structure and metadata.

Besides a weight, every feature has a short vector; two features that occur
together add the product of their vectors. By the sum-of-squares identity
all pairs together cost no more than one pass over the features.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 16
FACTORS = 8
#: Labelled documents used for fitting, at most. They are drawn by a hash of their id.
TRAINING_ROWS = 10_000

#: Characters whose share of a text describes its structure.
CHARACTER_SETS = [b"#*$%&|<>=_~^@{}[]\\/+", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?"]
#: The character shares, then: distinct words, commonest word, distinct lines, length in words, length on record, always 1.
STRUCTURE = len(CHARACTER_SETS) + 6


class _Buckets(dict):
    """Hash buckets of words met so far; starts afresh when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        found = self[word] = STRUCTURE + xxhash.xxh3_64_intdigest(word) % WORD_BUCKETS
        return found


_buckets = _Buckets()


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a document's features; never none, also for an empty text."""
    text = text or ""
    raw, words, lines = text.encode(), Counter(text.split()), text.split("\n")
    total = max(1, words.total())
    shares = [(len(raw) - len(raw.translate(None, chars))) / max(1, len(raw)) for chars in CHARACTER_SETS]
    structure = [*(min(1.0, 4 * share) for share in shares), len(words) / total, max(words.values(), default=0) / total,
                 len(set(lines)) / len(lines), np.log1p(total) / 10, np.log1p(max(0, n_chars or 0)) / 15, 1.0]
    counts = np.log1p(np.fromiter(words.values(), "f4", len(words)))
    places = np.fromiter(map(_buckets.__getitem__, words), "i4", len(words))
    norm = np.sqrt((counts ** 2).sum()) or 1.0
    return (np.concatenate([np.arange(STRUCTURE, dtype="i4"), places]),
            np.concatenate([np.array(structure, "f4"), counts / norm]).astype("f4"))


@dataclass
class FactorisationMachine:
    """Weights and vectors of all features."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 8, batch: int = 64,
            rate: float = 0.1, decay: float = 1e-5, seed: int = 5) -> FactorisationMachine:
        """Minimise the logistic loss by AdaGrad. Without rows of both labels, every score is their share."""
        random = np.random.default_rng(seed)
        size = STRUCTURE + WORD_BUCKETS
        share = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(float(np.log(share / (1 - share))), np.zeros(size, "f4"),
                    (0.05 * random.standard_normal((size, FACTORS))).astype("f4"))
        if len(set(labels.tolist())) < 2:
            model.vectors[:] = 0
            return model
        weight_sums, vector_sums = np.full(size, 1e-6, "f4"), np.full((size, FACTORS), 1e-6, "f4")
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                places, values, starts, owner = _joined([rows[i] for i in chosen])
                margin, sums = model._margins(places, values, starts)
                error = (1 / (1 + np.exp(-margin)) - labels[chosen]).astype("f4")[owner]
                used, back = np.unique(places, return_inverse=True)
                by_weight = np.bincount(back, error * values, len(used)) + decay * model.weights[used]
                pull = error[:, None] * values[:, None] * (sums[owner] - model.vectors[places] * values[:, None])
                by_vector = np.stack([np.bincount(back, column, len(used)) for column in pull.T], 1) \
                    + decay * model.vectors[used]
                weight_sums[used] += by_weight ** 2
                vector_sums[used] += by_vector ** 2
                model.weights[used] -= rate * by_weight / np.sqrt(weight_sums[used])
                model.vectors[used] -= rate / 2 * by_vector / np.sqrt(vector_sums[used])
        return model

    def _margins(self, places: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every document, and its summed vectors. Pairs: half of (square of the sum - sum of the squares)."""
        parts = self.vectors[places] * values[:, None]
        sums = np.add.reduceat(parts, starts)
        pairs = (sums ** 2 - np.add.reduceat(parts ** 2, starts)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[places] * values, starts) + pairs, sums

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Chance of label 1 for every document."""
        places, values, starts, _ = _joined(rows)
        return 1 / (1 + np.exp(-self._margins(places, values, starts)[0].astype("f8")))


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(places) for places, _ in rows])
    return (np.concatenate([places for places, _ in rows]), np.concatenate([values for _, values in rows]),
            np.cumsum(lengths) - lengths, np.repeat(np.arange(len(rows)), lengths))


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fit_classifier(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on labelled documents that aren't held out.

    ``labels`` has doc_id and quality (0 or 1; others are ignored). At most
    ``training_rows`` labels are used, so what is broadcast and what reaches the driver is bounded.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))

    @F.arrow_udf("struct<places: binary, values: binary>")
    def extract(texts: pa.Array, n_chars: pa.Array) -> pa.Array:
        found = [features(text.as_py(), n.as_py()) for text, n in zip(texts, n_chars, strict=True)]
        return pa.StructArray.from_arrays([pa.array([places.tobytes() for places, _ in found], pa.binary()),
                                           pa.array([values.tobytes() for _, values in found], pa.binary())],
                                          ["places", "values"])

    rows = sorted(docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", extract("text", F.col("n_chars").cast("long")).alias("x")).collect(),
        key=lambda row: (row["doc_id"], row["quality"]))
    return FactorisationMachine.fit(
        [(np.frombuffer(row["x"]["places"], "i4"), np.frombuffer(row["x"]["values"], "f4")) for row in rows],
        np.array([row["quality"] for row in rows], "f4"))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add score (0 to 1, higher is better) and predicted (1 if score >= 0.5), in place of columns so named.

    Uses text and n_chars only. NULL and empty texts are scored by their
    structure; a NULL n_chars counts as 0. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights, model.vectors))

    @F.arrow_udf("double")
    def score(texts: pa.Array, n_chars: pa.Array) -> pa.Array:
        machine, found = FactorisationMachine(*shared.value), []
        for at in range(0, len(texts), 256):
            found.append(machine.scores([features(text.as_py(), n.as_py()) for text, n in zip(
                texts[at:at + 256], n_chars[at:at + 256], strict=True)]))
        return pa.array(np.concatenate(found) if found else [], "float64")

    return (docs.withColumn("score", score("text", F.col("n_chars").cast("long")))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
