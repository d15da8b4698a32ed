"""String similarity scores, vectorized over Arrow batches.

Both scores run once per distinct name pair (distinct header slugs against canonical
headers, distinct payer keys against canonical payer keys), never per charge row, so a
pandas UDF is the cheap place for the dynamic programs.
"""

from __future__ import annotations

from collections import Counter
from difflib import SequenceMatcher

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions that run in Python workers ship by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ratcliff_obershelp(a: str, b: str) -> float:
    """2 * matched / total length, matching the longest common block first and recursing left
    and right of it, with no junk heuristic."""
    if not a and not b:
        return 1.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def _lcs_length(x: str, y: str) -> int:
    if len(x) < len(y):
        x, y = y, x
    prev = [0] * (len(y) + 1)
    for cx in x:
        cur = [0]
        for j, cy in enumerate(y, 1):
            cur.append(prev[j - 1] + 1 if cx == cy else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def _ratio(x: str, y: str) -> float:
    total = len(x) + len(y)
    if total == 0:
        return 0.0
    return 200.0 * _lcs_length(x, y) / total


def token_set_ratio(a: str, b: str) -> float:
    """Token-set ratio of two space-separated keys, 0 to 100.

    I is the sorted shared tokens, A and B each side's sorted remaining tokens. A non-empty
    I with an empty A or B scores 100; otherwise the best of r(I, I+A), r(I, I+B) and
    r(I+A, I+B), where r(x, y) = 200 * LCS(x, y) / (len(x) + len(y)). An empty side scores 0.
    """
    ta = set(a.split()) if a else set()
    tb = set(b.split()) if b else set()
    if not ta or not tb:
        return 0.0
    inter = sorted(ta & tb)
    only_a = sorted(ta - tb)
    only_b = sorted(tb - ta)
    if inter and (not only_a or not only_b):
        return 100.0
    si = " ".join(inter)
    sa = " ".join(inter + only_a)
    sb = " ".join(inter + only_b)
    best = _ratio(sa, sb)
    if inter:
        best = max(best, _ratio(si, sa), _ratio(si, sb))
    return best


def token_set_udf(threshold: float):
    """pandas UDF: the token-set ratio of each pair of keys, 0 where it cannot reach the threshold."""

    @F.pandas_udf(T.DoubleType())
    def udf(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([token_set_ratio(x, y) if token_set_bound(x, y) >= threshold else 0.0 for x, y in zip(a, b)], dtype=float)

    return udf


_BEST = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def _lcs_bound(x: str, y: str) -> int:
    """An upper bound of LCS(x, y): the size of the multiset intersection of characters."""
    cx, cy = Counter(x), Counter(y)
    return sum(min(n, cy[ch]) for ch, n in cx.items())


def _ratio_bound(x: str, y: str) -> float:
    total = len(x) + len(y)
    return 0.0 if total == 0 else 200.0 * _lcs_bound(x, y) / total


def token_set_bound(a: str, b: str) -> float:
    """An upper bound of :func:`token_set_ratio`, cheap enough to skip hopeless candidates."""
    ta = set(a.split()) if a else set()
    tb = set(b.split()) if b else set()
    if not ta or not tb:
        return 0.0
    inter = sorted(ta & tb)
    only_a = sorted(ta - tb)
    only_b = sorted(tb - ta)
    if inter and (not only_a or not only_b):
        return 100.0
    si = " ".join(inter)
    sa = " ".join(inter + only_a)
    sb = " ".join(inter + only_b)
    best = _ratio_bound(sa, sb)
    if inter:
        best = max(best, _ratio_bound(si, sa), _ratio_bound(si, sb))
    return best


def best_header_udf(canonical: list[str]):
    """pandas UDF: for each slug, (position in ``canonical`` of the best name, its ratio).

    The highest ratio wins, ties going to the alphabetically smallest name. ``canonical`` is
    a fixed list of header names shipped with the function.
    """
    order = sorted(range(len(canonical)), key=lambda i: canonical[i])

    def best(slug: str):
        top, top_score = None, -1.0
        for i in order:
            matcher = SequenceMatcher(None, slug, canonical[i], autojunk=False)
            if top is not None and matcher.quick_ratio() <= top_score:
                continue
            r = matcher.ratio() if (slug or canonical[i]) else 1.0
            if r > top_score:
                top, top_score = i, r
        return top, top_score

    @F.pandas_udf(_BEST)
    def udf(slugs: pd.Series) -> pd.DataFrame:
        res = [best(s or "") for s in slugs]
        return pd.DataFrame({"pos": [r[0] for r in res], "score": [r[1] for r in res]})

    return udf


def best_payer_udf(keys: list[str], threshold: float = 0.0):
    """pandas UDF: for each payer key, (index into ``keys`` of the best-scoring canonical key,
    its token-set ratio). Ties go to the lowest index; ``keys`` is in tie-break order.
    Candidates whose upper bound cannot reach the threshold or beat the best so far are
    skipped, which never changes the answer once it is at least the threshold."""

    def best(key: str):
        top, top_score = None, -1.0
        for i, k in enumerate(keys):
            bound = token_set_bound(key, k)
            if bound < threshold or (top is not None and bound <= top_score):
                continue
            r = token_set_ratio(key, k)
            if r > top_score:
                top, top_score = i, r
        return top, top_score

    @F.pandas_udf(_BEST)
    def udf(values: pd.Series) -> pd.DataFrame:
        res = [best(v or "") for v in values]
        return pd.DataFrame({"pos": [r[0] for r in res], "score": [r[1] for r in res]})

    return udf
