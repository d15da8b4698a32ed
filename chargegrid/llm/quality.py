"""Document quality with a factorisation machine.

A document is described by its hashed words, by statistics of its structure and by its length. The
machine adds a weight for each feature and, for each pair of features, the product of their
low-rank vectors. The sum over all pairs is half the square of the vectors' sum minus the sum of
their squares, so scoring takes time in proportion to the features present.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.llm.samples import id_fold, labelled_texts

TRAINING_ROWS = 5_000  # labelled documents that the machine is fitted on, at most
WORD_BUCKETS = 512
RANK = 8
STEPS = 300
BATCH = 512
_PUNCTUATION = string.punctuation.encode()
_UPPER, _DIGITS = string.ascii_uppercase.encode(), string.digits.encode()


def describe(text: str | None) -> np.ndarray:
    """Features of one document: statistics first, then its share of distinct words by bucket."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    distinct = set(words)
    size, n = max(len(raw), 1), max(len(words), 1)
    share = lambda characters: 1 - len(raw.translate(None, characters)) / size
    row = np.zeros(STATISTICS + WORD_BUCKETS, np.float32)
    upper, marks = share(_UPPER), share(_PUNCTUATION)
    runs = sum(a == b for a, b in zip(words, words[1:])) / n
    row[:STATISTICS] = [
        1.0, np.log1p(len(raw)) / 12, np.log1p(n) / 10, len(distinct) / n, min(size / n, 40) / 40, upper, upper > 0.3,
        marks, marks > 0.08, share(_DIGITS), raw.count(b"\n") / n, runs, runs > 0.3, raw.count(b"|") / n, not words]
    places = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % WORD_BUCKETS
    row[STATISTICS:] = np.sqrt(np.bincount(places, minlength=WORD_BUCKETS) / max(len(distinct), 1))
    return row


STATISTICS = 15


class QualityModel:
    """Feature weights and low-rank vectors of the factorisation machine."""

    def __init__(self, weights: np.ndarray, vectors: np.ndarray):
        self.weights, self.vectors = weights, vectors

    def margin(self, x: np.ndarray) -> np.ndarray:
        together, alone = x @ self.vectors, (x * x) @ (self.vectors * self.vectors)
        return x @ self.weights + 0.5 * (together * together - alone).sum(1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def train(x: np.ndarray, y: np.ndarray, steps: int = STEPS, penalty: float = 1e-4) -> QualityModel:
    """Logistic loss over all rows, by Adam steps; the same data always give the same model."""
    rng = np.random.default_rng(0)
    model = QualityModel(np.zeros(x.shape[1], np.float32), rng.normal(0, 0.05, (x.shape[1], RANK)).astype(np.float32))
    squares = x * x
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.vectors)]
    for step in range(1, steps + 1):
        error = (model.score(x) - y).astype(np.float32) / len(y)
        slopes = (
            x.T @ error + penalty * model.weights,
            x.T @ (error[:, None] * (x @ model.vectors)) - (squares.T @ error)[:, None] * model.vectors + penalty * model.vectors)
        for value, slope, (mean, power) in zip((model.weights, model.vectors), slopes, moments):
            mean += 0.1 * (slope - mean)
            power += 0.001 * (slope * slope - power)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    At most about ``max_rows`` labelled documents are used, chosen by hash of their ids; only
    their features reach the Spark driver. Without labels every text scores 0.5.
    """

    def features(frames):
        for frame in frames:
            for k in range(0, len(frame), BATCH):
                some = frame.iloc[k : k + BATCH]
                yield pd.DataFrame({"x": [describe(t).tobytes() for t in some["text"]], "y": some["label"].astype(float)})

    sample = labelled_texts(docs, labels, max_rows).mapInPandas(features, "x binary, y double").toPandas().sort_values(["y", "x"])
    if not len(sample):
        return QualityModel(np.zeros(STATISTICS + WORD_BUCKETS, np.float32), np.zeros((STATISTICS + WORD_BUCKETS, RANK), np.float32))
    return train(np.stack([np.frombuffer(b, np.float32) for b in sample["x"]]), sample["y"].to_numpy())


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; NULL counts as empty, and empty texts have a score too."""

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.score(np.stack([describe(t) for t in texts[k : k + BATCH]])) for k in range(0, len(texts), BATCH)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0), dtype="float64")

    return score(text)


def quality_labels(labels: DataFrame, held_out: int = 1) -> DataFrame:
    """(doc_id, label) of the documents whose id is not in the held-out third."""
    return labels.where(id_fold(F.col("doc_id"), 3) != held_out).select("doc_id", F.col("quality").alias("label"))
