"""Language identification with string kernels.

Two texts are alike by the share of character n-grams of length 1 to 3 that both contain.
A few labelled texts serve as landmarks (Nyström's method), and kernel ridge regression learns
one score per language from the likeness to the landmarks. Scoring is one matrix product for the
n-grams of a batch and one for the landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.llm.samples import id_fold, labelled_texts

TRAINING_ROWS = 3_000  # labelled texts that the scores are fitted on, at most
LANDMARKS = 160
RIDGE = 1e-2
BUCKETS = (512, 2048, 5632)  # hash buckets for n-grams of length 1, 2 and 3
BATCH = 128
# Everything in ASCII that is not a letter counts as a space.
_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def gram_presence(texts) -> np.ndarray:
    """One row per text: which n-gram buckets occur in it, as 0 or 1."""
    found = np.zeros((len(texts), sum(BUCKETS)), np.float32)
    for row, text in zip(found, texts):
        letters = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).decode("utf-8")
        code = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
        gram, base = np.zeros(len(code), np.uint32), 0
        for n, buckets in enumerate(BUCKETS):
            gram = gram[: len(code) - n] * np.uint32(0x9E3779B1) + code[n:]
            row[base + ((gram ^ (gram >> np.uint32(15))) % np.uint32(buckets)).astype(np.int64)] = 1
            base += buckets
    return found


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


class LanguageModel:
    """Landmark texts' n-grams and, per language, a weight for the likeness to each."""

    def __init__(self, languages: list[str], landmarks: np.ndarray, weights: np.ndarray):
        self.languages, self.landmarks, self.weights = languages, landmarks, weights

    def kernel(self, grams: np.ndarray) -> np.ndarray:
        sizes = np.sqrt(np.outer(grams.sum(1), self.landmarks.sum(1)))
        return grams @ self.landmarks.T / np.maximum(sizes, 1)

    def predict(self, texts) -> pd.DataFrame:
        names, scores = [], []
        for k in range(0, len(texts), BATCH):
            some = list(texts[k : k + BATCH])
            if self.languages:
                values = self.kernel(gram_presence(some)) @ self.weights
                best = values.argmax(1)
                chance = np.clip((1 + values[np.arange(len(some)), best]) / 2, 0, 1)
            for i, text in enumerate(some):
                known = bool(self.languages) and has_letter(text)
                names.append(self.languages[best[i]] if known else "und")
                scores.append(float(chance[i]) if known else 0.0)
        return pd.DataFrame({"lang": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype="float64")})


def fit_languages(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label: a language name).

    At most about ``max_rows`` texts are used, chosen by hash of their ids; only their n-gram
    bits reach the Spark driver. Landmarks are dealt evenly over the languages. Without
    labels every text is undetermined.
    """

    def grams(frames):
        for frame in frames:
            for k in range(0, len(frame), BATCH):
                some = frame.iloc[k : k + BATCH]
                bits = np.packbits(gram_presence(list(some["text"])).astype(bool), axis=1)
                yield pd.DataFrame({"bits": [b.tobytes() for b in bits], "label": some["label"].to_numpy()})

    sample = labelled_texts(docs, labels, max_rows).mapInPandas(grams, "bits binary, label string").toPandas().sort_values(["label", "bits"])
    languages = sorted(sample["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, sum(BUCKETS)), np.float32), np.zeros((0, 0)))
    known = np.unpackbits(np.stack([np.frombuffer(b, np.uint8) for b in sample["bits"]]), axis=1)[:, : sum(BUCKETS)].astype(np.float32)
    turn = sample.groupby("label").cumcount().to_numpy()
    model = LanguageModel(languages, known[np.argsort(turn, kind="stable")[:LANDMARKS]], np.zeros((0, 0)))
    across, within = model.kernel(known).astype(float), model.kernel(model.landmarks).astype(float)
    values, vectors = np.linalg.eigh(within)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = across @ whiten
    wanted = np.where(sample["label"].to_numpy()[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    ridge = features.T @ features + RIDGE * len(known) * np.eye(features.shape[1]) / 100
    model.weights = (whiten @ np.linalg.solve(ridge, features.T @ wanted)).astype(np.float32)
    return model


def language(text: Column, model: LanguageModel) -> Column:
    """(lang, score) of a text column; ``und`` with score 0 if a text is NULL or has no letter."""

    @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.predict(texts)

    return predict(text)


def language_labels(docs: DataFrame, held_out: int = 2) -> DataFrame:
    """(doc_id, label) from the documents' own language names, without the held-out quarter."""
    return docs.where(id_fold(F.col("doc_id"), 4) != held_out).select("doc_id", F.col("lang").alias("label"))
