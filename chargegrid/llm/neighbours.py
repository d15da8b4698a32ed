"""Approximate nearest neighbours by several shifted Hilbert orderings.

One random rotation splits the unit vectors' dimensions into groups; each group is laid on a
grid with a shift of its own and ordered along a Hilbert curve. A curve is cut into ranges
of equal size, and a query looks at the ranges around its own key on every curve. Equal keys
stay in one range; where that makes a range large, its rows are dealt into pieces, and a query
looks at all of them. What the windows yield is merged and ranked by the cosine of the
original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURVES = 8
GRID_BITS = 4
RANGES = 32  # ranges that each curve is cut into, at least, if they hold enough rows to search
RANGE_ROWS = 50_000  # aimed size of a range and of a piece; larger tables have more ranges
REACH = 1 / 8  # share of a curve's ranges searched on either side of a query's own
BLOCK_QUERIES = 50_000  # aimed number of queries that meet one range in one task
SAMPLE_ROWS = 50_000  # vectors that the grid and the ranges are fitted on
DIGITS = 12  # decimals that rank a score; vectors of one direction then tie, whatever their lengths


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (rows of coordinates below 2**bits) on a Hilbert curve."""
    x = [c.astype(np.uint64) for c in cells.T]
    one = np.uint64(1)
    for b in range(bits - 1, 0, -1):
        low = np.uint64((1 << b) - 1)
        for i in range(len(x)):
            high = (x[i] >> np.uint64(b)) & one == 1
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turned = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turned = np.where((x[-1] >> np.uint64(b)) & one == 1, turned ^ np.uint64((1 << b) - 1), turned)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            key = (key << one) | (((c ^ turned) >> np.uint64(b)) & one)
    return key


class Curves:
    """The fitted orderings: rotation, grids, shifts, the keys where ranges begin, and the number
    of each range's first piece. ``sample`` stands for a table of ``total`` rows."""

    def __init__(self, sample: np.ndarray, curves: int, ranges: int, total: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = sample.shape[1]
        self.axes = np.array_split(np.linalg.qr(rng.normal(size=(size, size)))[0], min(curves, size), axis=1)
        self.axes = [a[:, : 52 // GRID_BITS] for a in self.axes]
        spans = [np.quantile(sample @ a, [0.001, 0.999], axis=0) for a in self.axes]
        self.low = [s[0] - rng.random(s.shape[1]) * 0.5 * (s[1] - s[0]) for s in spans]
        self.width = [np.maximum(1.5 * (s[1] - s[0]), 1e-12) for s in spans]
        self.starts, self.firsts = [], []
        for c in range(len(self.axes)):
            keys = self.keys(sample, c).astype(np.float64)
            # A key that fills several ranges starts only one, so that no range is empty.
            starts = np.unique(np.quantile(keys, np.arange(1, ranges) / ranges, method="higher"))
            self.starts.append(starts[starts > keys.min()])
            rows = np.bincount(self.ranges(sample, c), minlength=len(self.starts[c]) + 1) * (total / len(sample))
            self.firsts.append(np.cumsum([0, *np.maximum(1, np.rint(rows / RANGE_ROWS))]).astype(np.int32))

    def keys(self, unit: np.ndarray, curve: int) -> np.ndarray:
        at = (unit @ self.axes[curve] - self.low[curve]) / self.width[curve]
        return hilbert_keys(np.clip(at * (1 << GRID_BITS), 0, (1 << GRID_BITS) - 1).astype(np.int64), GRID_BITS)

    def ranges(self, unit: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.starts[curve], self.keys(unit, curve).astype(np.float64), side="right")

    def pieces(self, unit: np.ndarray, curve: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last piece of the ranges up to ``reach`` away from each vector's own."""
        own, firsts = self.ranges(unit, curve), self.firsts[curve]
        return firsts[np.maximum(own - reach, 0)], firsts[np.minimum(own + reach + 1, len(firsts) - 1)] - 1


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that can be compared: an id, finite components only, and
    not all of them zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL").where(~bad & F.exists("embedding", lambda x: x != 0))


def common_length(vectors: DataFrame) -> int:
    """The most frequent vector length; 0 for an empty table."""
    size = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return size["n"] if size else 0


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for every query.

    Both tables have vec_id and embedding; a query's own row is no candidate. Rows are ranked
    by cosine in double precision; those that agree in 12 decimals tie, and the smaller vec_id
    comes first. Vectors that are NULL, zero, not finite or of another length than most rows take no part. Of equal vectors only the k + 1
    smallest ids can ever be returned, so only they are kept, which also keeps a very common
    vector from filling its range.

    A query searches the same share of every curve at any table size. Larger tables have more
    ranges, large groups of almost equal vectors more pieces and larger query sets more blocks,
    so what one task holds stays bounded.
    """
    rows = usable_vectors(vectors)
    same_length = F.size("embedding") == common_length(rows)
    rows, wanted = rows.where(same_length), usable_vectors(queries).where(same_length)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    total = rows.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = int(1_000_000 * min(1.0, SAMPLE_ROWS / total))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).orderBy("vec_id").select("embedding").toPandas()
    sample = sample if len(sample) else rows.limit(1).select("embedding").toPandas()
    ranges = max(1, min(RANGES, total // (k + 1)), math.ceil(total / RANGE_ROWS))
    reach = math.ceil(ranges * REACH)
    blocks = max(1, math.ceil(wanted.count() * (2 * reach + 1) / ranges / BLOCK_QUERIES))
    curves = Curves(_unit(_matrix(sample["embedding"])), CURVES, ranges, total)

    def placed(table: DataFrame, reach: int) -> DataFrame:
        def place(frames):
            for frame in frames:
                if len(frame):
                    unit = _unit(_matrix(frame["embedding"]))
                    for c in range(len(curves.axes)):
                        first, last = curves.pieces(unit, c, reach)
                        yield frame.assign(curve=np.int32(c), first=first, last=last)

        typed = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return typed.mapInPandas(place, "vec_id long, embedding array<double>, curve int, first int, last int")

    dealt = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("last") - F.col("first") + 1).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    stored = placed(rows, 0).withColumn("piece", dealt).drop("first", "last").withColumn("block", every_block)
    asked = placed(wanted, reach).withColumn("piece", F.explode(F.sequence("first", "last"))).drop("first", "last")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def best(found: pd.DataFrame) -> pd.DataFrame:
        ranked = found.assign(rounded=found["score"].round(DIGITS)).sort_values(["query_id", "rounded", "vec_id"], ascending=[True, False, True])
        return ranked.groupby("query_id").head(k).drop(columns="rounded")

    def search(stored_rows: pd.DataFrame, asked_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(stored_rows) and len(asked_rows):
            ids, there = stored_rows["vec_id"].to_numpy(), _matrix(stored_rows["embedding"])
            lengths = np.sqrt(np.einsum("ij,ij->i", there, there))
            unit, take = there / lengths[:, None], min(len(ids), 2 * k + 2)
            for at in range(0, len(asked_rows), 256):
                some = asked_rows.iloc[at : at + 256]
                mine, own = _matrix(some["embedding"]), some["vec_id"].to_numpy()
                sizes = np.sqrt(np.einsum("ij,ij->i", mine, mine))

                def scored(q: np.ndarray, c: np.ndarray) -> pd.DataFrame:
                    exact = np.einsum("ij,ij->i", mine[q], there[c]) / (sizes[q] * lengths[c])
                    return pd.DataFrame({"query_id": own[q], "vec_id": ids[c], "score": exact})[own[q] != ids[c]]

                rough = _unit(mine) @ unit.T
                rough[own[:, None] == ids[None, :]] = -np.inf
                taken = np.argpartition(-rough, take - 1, axis=1)[:, :take]
                likeness = np.sort(np.take_along_axis(rough, taken, axis=1), axis=1)
                least = likeness[:, -min(k, take)] - 2 * 10.0**-DIGITS
                # Where all that were taken may tie with the k-th best, others may as well.
                tied = (likeness[:, 0] >= least) & (take < len(ids))
                found.append(scored(np.repeat(np.flatnonzero(~tied), take), taken[~tied].ravel()))
                for q in np.flatnonzero(tied):
                    c = np.flatnonzero(rough[q] >= least[q])
                    found.append(best(scored(np.full(len(c), q), c)))
        if found:
            return best(pd.concat(found))
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})

    windows = stored.groupBy("curve", "piece", "block").cogroup(asked.groupBy("curve", "piece", "block"))
    merged = windows.applyInPandas(search, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
