"""Toxicity by maximum-scoring segments.

Each word scores the log-odds of toxic against clean documents for its start or its whole
form, with Dirichlet priors that come from all words. Words without evidence cost a little. One pass
over a text finds every segment whose score cannot be raised by making it longer or shorter.
Extreme-value statistics tell how likely chance alone gives such a segment in a text of that
length, and a logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.llm.samples import id_fold, labelled_texts, without_copies
from chargegrid.session import materialize

TRAINING_ROWS = 12_000  # labelled documents that the model is fitted on, at most
STARTS = (3, 4, 5, 6)  # lengths of word starts that count as terms, next to whole words
PRIOR = 0.5  # Dirichlet prior: documents of either class added to every term
EVIDENCE = 3.3  # standard errors that a term's log-odds must be above zero
TELLING = 3.0  # least log-odds of a term with evidence
DRIFT = 0.5  # cost of a word without evidence
WORD = re.compile(r"[^\W\d_]+")


def terms(word: str) -> list[str]:
    """The whole word, marked by a closing ``$``, and its starts, longest first."""
    return [word + "$", *(word[:n] for n in reversed(STARTS) if len(word) >= n)]


def segments(scores: list[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, last, score), in linear time.

    ``scores`` gives (place, score) of the words with evidence, in order; every other word
    scores ``-drift``. Candidates wait on a stack with the running totals before and after
    them; a new one absorbs earlier ones for as long as that raises its score.
    """
    found: list[tuple[int, int, float, float]] = []
    total, at = 0.0, -1
    for place, score in scores:
        total -= drift * (place - at - 1)
        first, before, total, at = place, total, total + score, place
        if score <= 0:
            continue
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, before, total))
    return [(a, b, after - before) for a, b, before, after in found]


class ToxicityModel:
    """Term scores, the decay rate of chance segments, and the calibration curve."""

    def __init__(self, weights: dict[str, float], rate: float, slope: float = 1.0, offset: float = -3.0):
        self.weights, self.rate, self.slope, self.offset = weights, rate, slope, offset

    def word_score(self, word: str) -> float:
        """Score of the longest known form of a word; 0 if none is known."""
        return next((self.weights[t] for t in terms(word) if t in self.weights), 0.0)

    def scored(self, texts) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Number of words and toxic segments of each text."""
        known: dict[str, float] = {}
        for text in texts:
            words = WORD.findall((text or "").lower())
            for word in set(words).difference(known) if len(known) < 300_000 else set(words):
                known[word] = self.word_score(word)
            values = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
            hits = np.flatnonzero(values)
            yield len(words), segments(list(zip(hits.tolist(), values[hits].tolist())))
            if len(known) > 400_000:
                known.clear()

    def surprise(self, words: int, found: list[tuple[int, int, float]]) -> float:
        """Minus log10 of the chance that clean text of this length has such segments.

        A segment of score s turns up by chance about words * exp(-rate * s) times; the
        segments that are rarer than once are taken together.
        """
        rarity = [self.rate * s - math.log(max(words, 1)) for _, _, s in found]
        return sum(r for r in rarity if r > 0) / math.log(10)

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.minimum(surprise, 30) + self.offset, -30, 30)))


def _decay_rate(weights: np.ndarray, chances: np.ndarray, drift: float) -> float:
    """The positive solution of E[exp(rate * score)] = 1 over words of clean text."""
    low, high = 0.0, 50.0
    rest = max(0.0, 1 - chances.sum())
    for _ in range(60):
        mid = (low + high) / 2
        mean = float((chances * np.exp(np.minimum(mid * weights, 600))).sum()) + rest * math.exp(-mid * drift)
        low, high = (mid, high) if mean < 1 else (low, mid)
    return max(low, 1e-3)


def _logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton steps, halved until they help. A weak prior
    keeps the curve finite when the classes are fully apart."""
    design, prior = np.stack([x, np.ones_like(x)], 1), np.array([1.0, -3.0])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, np.where(y > 0, -1, 1) * (design @ w)).sum() + 0.5 * ((w - prior) ** 2).sum())

    w = prior
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2), design.T @ (p - y) + w - prior)
        while np.abs(step).max() > 1e-9 and loss(w - step) > loss(w):
            step = step / 2
        w = w - step
    return max(float(w[0]), 0.05), float(w[1])


def _counted(counts: dict[str, int]) -> pd.DataFrame:
    return pd.DataFrame({"term": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    At most about ``max_rows`` labelled documents are used, chosen by hash of their ids; so
    every table below has a bounded number of rows. Terms are counted once per document, and
    clean documents only for terms that some toxic documents have. Without labels the model
    knows no terms and scores every text alike.
    """
    sample = materialize(without_copies(labelled_texts(docs, labels, max_rows)))

    def toxic_terms(frames):
        counts: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update({t for w in set(WORD.findall(text.lower())) for t in terms(w)})
        yield _counted(counts)

    toxic = sample.where("label = 1").select("text").mapInPandas(toxic_terms, "term string, n long")
    toxic = toxic.groupBy("term").agg(F.sum("n").alias("n")).where("n >= 3").toPandas()
    candidates = dict(zip(toxic["term"], toxic["n"]))

    def clean_terms(frames):
        counts, docs_, words = Counter(), Counter(), 0
        for frame in frames:
            docs_.update(frame["label"].tolist())
            for text, label in zip(frame["text"], frame["label"]):
                if label == 0:
                    found = WORD.findall(text.lower())
                    words += len(found)
                    counts.update({t for w in set(found) for t in terms(w) if t in candidates})
        yield _counted(counts | {"#0": docs_[0], "#1": docs_[1], "#words": words})

    clean = sample.mapInPandas(clean_terms, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    clean = dict(zip(clean["term"], clean["n"]))
    n_clean, n_toxic, n_words = (int(clean.get(k, 0)) for k in ("#0", "#1", "#words"))
    if not n_clean or not n_toxic or not candidates:
        return ToxicityModel({}, 1.0)
    names = np.array(list(candidates), object)
    a = np.array([candidates[t] for t in names], float)
    b = np.array([clean.get(t, 0) for t in names], float)
    odds = np.log((a + PRIOR) / (n_toxic - a + PRIOR)) - np.log((b + PRIOR) / (n_clean - b + PRIOR))
    sure = odds / np.sqrt(1 / (a + PRIOR) + 1 / (b + PRIOR)) >= EVIDENCE
    sure &= odds >= TELLING
    known = set(names[sure])
    weights = {t: float(o) for t, o in zip(names, odds) if t in known}
    # A common longer form of a telling start that is harmless itself scores nothing.
    weights |= {t: 0.0 for t, n, o in zip(names, a + b, odds) if t not in known and n >= 10 and o < 1 and any(t[:k] in known for k in STARTS)}
    scores = np.array([weights[t] for t in weights if t in known])
    chances = np.array([(clean.get(t, 0) + PRIOR) / max(n_words, 1) for t in weights if t in known])
    model = ToxicityModel(weights, _decay_rate(scores, chances / max(1.0, chances.sum() * 2), DRIFT))

    def surprises(frames):
        for frame in frames:
            values = [model.surprise(n, found) for n, found in model.scored(frame["text"])]
            yield pd.DataFrame({"x": values, "y": frame["label"].astype(float)})

    told = sample.mapInPandas(surprises, "x double, y double").toPandas()
    model.slope, model.offset = _logistic_curve(np.minimum(told["x"].to_numpy(), 30), told["y"].to_numpy())
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """(score, passages) of a text column: the probability that the text is toxic, and its
    toxic passages as first word, last word and score. NULL and empty texts have none."""
    passage = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("score", T.DoubleType())])

    @F.pandas_udf(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("passages", T.ArrayType(passage))]))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = list(model.scored(texts))
            chance = model.probability(np.array([model.surprise(n, s) for n, s in found], float))
            passages = [[{"first": a, "last": b, "score": s} for a, b, s in x] for _, x in found]
            yield pd.DataFrame({"score": chance, "passages": pd.Series(passages, dtype=object)})

    return score(text)


def toxic_labels(labels: DataFrame, held_out: int = 2) -> DataFrame:
    """(doc_id, label) of the documents whose id is not in the held-out quarter."""
    return labels.where(id_fold(F.col("doc_id"), 4) != held_out).select("doc_id", F.col("toxic").alias("label"))
