"""Near-duplicate documents by SimHash, found with vantage-point trees.

Two fingerprints within d bits have a 32-bit half in which they differ by at most d // 2 bits.
Each half has its own tree: a node splits values by their Hamming distance to a vantage
point, and by the triangle inequality a value needs only those branches that its search
radius reaches. The top of each tree, built on a bounded sample, deals the values into
shards; a value belongs to one shard and also visits the shards its radius overlaps.
Inside a shard the tree goes on until the branches are small enough to compare directly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.operators.components import connected_components
from chargegrid.session import materialize

SAMPLE_ROWS = 50_000  # distinct fingerprints that the top of the trees is built on
SHARD_ROWS = 20_000  # aimed size of a shard, without visitors
LEAF_ROWS = 512
CHUNK = 1 << 16


def simhash_bits(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as a signed 64-bit number.

    Letters A-Z are lower-cased, words are runs of anything but ASCII white space, and every
    shingle of consecutive words counts as often as it occurs. A bit is set if it is set in
    more than half of the shingles' XXH64 (seed 42). A shorter text is one shingle; a text
    without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    if len(words) <= shingle_words:
        spans = [(0, len(joined))]
    else:
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = list(zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist()))
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for k in range(0, len(spans), CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[k : k + CHUNK]], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        for j in range(0, len(bits), 255):
            counts += bits[j : j + 255].sum(0, dtype=np.uint8)
    chosen = np.packbits(counts * 2 > len(spans), bitorder="little")
    return int(chosen.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, row_key, fingerprint) of every document; the key is a hash of id and text."""

    @F.pandas_udf(T.LongType())
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash_bits(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), bits("text").alias("fingerprint"))


# ---------------------------------------------------------------- vantage-point trees


def _distance(values: np.ndarray, point) -> np.ndarray:
    return np.bitwise_count(values ^ point)


def _vantage(values: np.ndarray, rng) -> tuple | None:
    """The vantage point and radius that split ``values`` most evenly, of a few tried."""
    best = None
    for point in rng.choice(values, min(8, len(values)), replace=False):
        distance = _distance(values, point)
        radius = int(np.median(distance))
        for r in (radius - 1, radius):
            inside = np.count_nonzero(distance <= r)
            if 0 < inside < len(values) and (best is None or abs(2 * inside - len(values)) < best[0]):
                best = (abs(2 * inside - len(values)), point, r)
    return best and best[1:]


def build_tree(values: np.ndarray, depth: int, rng) -> list | None:
    """Nested [point, radius, inner, outer] of at most ``depth`` levels; None is a leaf."""
    split = _vantage(values, rng) if depth and len(values) > 1 else None
    if not split:
        return None
    inside = _distance(values, split[0]) <= split[1]
    return [*split, build_tree(values[inside], depth - 1, rng), build_tree(values[~inside], depth - 1, rng)]


def route(tree: list | None, values: np.ndarray, own: np.ndarray, near: np.ndarray, reach: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each leaf in order, the places of the ``own`` values that belong there and of the
    values that visit it.

    A value close outside a node's radius visits the inner branch; the other way is not
    needed, as one meeting of each pair is enough. Visitors follow every branch in reach.
    """
    if tree is None:
        return [(own, near)]
    point, radius, inner, outer = tree
    d, e = _distance(values[own], point), _distance(values[near], point)
    crossing = own[(d > radius) & (d <= radius + reach)]
    return [
        *route(inner, values, own[d <= radius], np.concatenate([near[e <= radius + reach], crossing]), reach),
        *route(outer, values, own[d > radius], near[e + reach > radius], reach),
    ]


def _forest(prints: np.ndarray, own: int, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is within ``max_bits``, without all pairs of a group.

    The first ``own`` fingerprints are compared with all; those with a neighbour are then
    joined breadth first, each new one to the one that reached it.
    """
    linked = np.zeros(len(prints), bool)
    for k in range(0, own, 256):
        block = np.bitwise_count(prints[k : k + 256, None] ^ prints[None, :]) <= max_bits
        rows = np.arange(len(block))
        block[rows, k + rows] = False
        linked[k : k + 256] |= block.any(1)
        linked |= block.any(0)
    left, links = prints[linked], []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            batch, frontier = frontier[:64], frontier[64:]
            block = np.bitwise_count(batch[:, None] ^ left[None, :]) <= max_bits
            hit = block.any(0)
            if hit.any():
                links.append((batch[block[:, hit].argmax(0)], left[hit]))
                frontier, left = np.concatenate([frontier, left[hit]]), left[~hit]
    return links


def shard_links(prints: np.ndarray, own: int, half: int, max_bits: int, rng) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of one shard: its first ``own`` fingerprints against all, by a local tree."""
    if own == 0 or len(prints) < 2:
        return []
    values = _half(prints, half)
    split = _vantage(values[:own], rng) if own > LEAF_ROWS else None
    if split:
        branches = route([*split, None, None], values, np.arange(own), np.arange(own, len(prints)), max_bits // 2)
        if sum(len(a) + len(b) for a, b in branches) < 1.8 * len(prints):
            return [x for a, b in branches for x in shard_links(prints[np.concatenate([a, b])], len(a), half, max_bits, rng)]
    return _forest(prints, own, max_bits)


def _half(prints: np.ndarray, half: int) -> np.ndarray:
    return (prints >> np.uint64(32 * half)).astype(np.uint32)


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b): links that connect all of the distinct ``fingerprint`` values within
    ``max_bits`` of each other. Groups of near copies come as trees, not as all pairs."""
    rows = prints.count()
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(share * 1_000_000)).toPandas()
    known = np.sort(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    depth = max(0, int(np.ceil(np.log2(max(rows, 1) / SHARD_ROWS))))
    trees = [build_tree(_half(known, half), depth, np.random.default_rng(half)) for half in (0, 1)]

    def deal(frames):
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64)
            for half, tree in enumerate(trees):
                for leaf, (own, near) in enumerate(route(tree, _half(values.view(np.uint64), half), np.arange(len(values)), np.arange(0), max_bits // 2)):
                    at = np.concatenate([own, near])
                    yield pd.DataFrame({"half": np.full(len(at), half, np.int32), "leaf": np.full(len(at), leaf, np.int32),
                                        "own": np.arange(len(at)) < len(own), "fingerprint": values[at]})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["own", "fingerprint"], ascending=[False, True])
        values = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
        links = shard_links(values, int(frame["own"].sum()), int(frame["half"].iloc[0]), max_bits, np.random.default_rng(0))
        a, b = (np.concatenate([x[i] for x in links] or [np.zeros(0, np.uint64)]).view(np.int64) for i in (0, 1))
        return pd.DataFrame({"a": a, "b": b})

    dealt = prints.select("fingerprint").mapInPandas(deal, "half int, leaf int, own boolean, fingerprint long")
    return dealt.groupBy("half", "leaf").applyInPandas(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, row_key, fingerprint, group, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; a group
    is whatever links connect. ``component_id`` is the smallest doc_id of the group, ``group``
    a fingerprint that names it. NULL and blank texts have fingerprint 0 and are linked like
    any other; equal texts always share a group. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(near_links(distinct, max_bits))
    named = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "fingerprint").alias("group"), "first_id")
    least = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = named.join(least, "group").select("print", "group", "component_id")
    return prints.join(groups, F.col("fingerprint") == F.col("print")).select("doc_id", "row_key", "fingerprint", "group", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns.

    The row with the smallest doc_id stays; of several rows with that id, one with the smallest
    hash of id and text, and of equal rows any one.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id <=> component_id")
    kept = groups.groupBy("group").agg(F.min("row_key").alias("kept_key")).select("kept_key")
    rows = docs.select(F.struct("*").alias("doc")).withColumn("row_key", F.xxhash64("doc.doc_id", "doc.text"))
    rows = rows.join(kept, F.col("row_key") == F.col("kept_key"))
    place = F.row_number().over(Window.partitionBy("row_key").orderBy("kept_key"))
    return rows.withColumn("place", place).where("place = 1").select("doc.*")
