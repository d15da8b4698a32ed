"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# A table of source targets is broadcast up to this many rows; a larger one is joined by shuffle.
MAX_BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """(source, weight): weights from a repeating cycle over the distinct sources by code point,
    NULL last. The window sees one row per source, not documents."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source").distinct().select("source", F.get(weights, place % len(cycle)).alias("weight"))


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size, weight).

    Targets are proportional to the weights and add up to ``share`` of all sizes, but none is
    above ``max_repeats`` times its source's size; what a capped source leaves is shared among
    the others by weight until none is above its cap. Each pass is one aggregation over
    the source table, and passes end when no further source reaches its cap.
    """
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    capped, level = -1, 0.0
    while True:
        full = F.col("source_size") * F.lit(max_repeats) <= F.lit(level) * F.col("weight")
        n, taken, weight = sizes.agg(
            F.count_if(full), F.sum(F.when(full, F.col("source_size") * max_repeats)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == capped or not weight:
            break
        capped, level = n, max(level, (share * total - (taken or 0.0)) / weight)
    full = F.col("source_size") * F.lit(max_repeats) <= F.lit(level) * F.col("weight")
    target = F.when(full, F.col("source_size") * F.lit(max_repeats)).otherwise(F.lit(level) * F.col("weight"))
    return sizes.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """(doc, size, source_size, target, copies): how often the mix takes each document.

    ``docs`` has doc_id, text and source; ``doc`` holds all of its columns, whatever their
    names. ``weights`` has one row per source; sources without one get no share. A source's
    repetition rate is its target over its size. Each document is taken floor(rate) times, and
    once more when a uniform number from a hash of its id and text is below the fraction, so
    reruns agree. Documents of a source without any word are taken once.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source_key"), word_count(F.col("text")).alias("size"))
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("weighed"), "weight")
    sizes = sizes.join(w, F.col("source_key").eqNullSafe(F.col("weighed")), "left").select(
        F.col("source_key").alias("source"), "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    targets = materialize(source_targets(materialize(sizes), share, max_repeats))
    targets = F.broadcast(targets) if targets.count() <= MAX_BROADCAST_SOURCES else targets
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")
    return rows.join(targets, F.col("source_key").eqNullSafe(F.col("source"))).select(
        "doc", "size", "source_size", "target", copies.alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed documents themselves: each as many times as the mix takes it."""
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
