"""Best canonical name by token-set ratio where the canonical list is too long to score in full.

A score can only reach the threshold in one of two ways, and either leaves something to join on:

* Shared words make up nearly all of one name. Of its words, those that may be missing are few and
  short, so one of its rarest words, taken until they are longer than that, is shared.
* The names are nearly equal letter by letter. Each letter inserted or deleted destroys two pairs
  of letters within words, so of a name's rarest pairs, one more than can be destroyed, one is left.
  Names of very short words, without enough pairs, use single letters. Lengths are close, too.

Rare means rare among the canonical names. What the joins find is scored in full, so the result is
that of comparing all names with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.functions.similarity import token_set_udf


def _words(key: str) -> str:
    return f"filter(split({key}, ' '), w -> w != '')"


def _letters(key: str, size: int) -> str:
    """All runs of ``size`` letters within words, repeats included."""
    return (f"flatten(transform(filter({_words(key)}, w -> length(w) >= {size}), "
            f"w -> transform(sequence(1, length(w) - {size - 1}), i -> concat('{size}', substring(w, i, {size})))))")


def _rarest(names: DataFrame, features: Column, counts: DataFrame, taken: str) -> DataFrame:
    """(key, feature): each key's features from the rarest on, as far as ``taken`` says, SQL for how
    many places to use of ``sorted``, the features in that order."""
    each = names.select("key", F.explode(features).alias("feature")).join(counts, "feature", "left")
    ordered = each.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "feature"))).alias("sorted"))
    return ordered.select("key", F.explode(F.expr(f"array_distinct(slice(sorted.feature, 1, {taken}))")).alias("feature"))


def _counts(names: DataFrame, features: Column) -> DataFrame:
    return names.select(F.explode(F.array_distinct(features)).alias("feature")).groupBy("feature").agg(F.count("*").alias("names"))


def candidate_pairs(keys: DataFrame, canonical: DataFrame, threshold: float) -> DataFrame:
    """(key, other) for every key and canonical key whose score may reach ``threshold``, and some more."""
    words, both = F.expr(_words("key")), F.expr(f"concat({_letters('key', 2)}, {_letters('key', 1)})")
    word_counts, letter_counts = _counts(canonical, words), _counts(canonical, both)
    # Words are taken while those before them could all be missing.
    missing = f"length(key) * {2 * (100 - threshold)} / {200 - threshold}"
    enough = (f"size(filter(sequence(1, size(sorted)), i -> aggregate(slice(sorted.feature, 1, i - 1), 0, (n, w) -> n + length(w) + 1) <= {missing}))")
    changed = f"CAST(floor(length(key) * {2 * (100 - threshold)} / {threshold}) AS INT)"
    letters = F.expr(f"CASE WHEN size({_letters('key', 2)}) > 2 * {changed} THEN {_letters('key', 2)} ELSE {_letters('key', 1)} END")
    places = f"CASE WHEN startswith(sorted[0].feature, '2') THEN 2 * {changed} ELSE {changed} END + 1"

    def met(rare: DataFrame, names: DataFrame, features: Column) -> DataFrame:
        return rare.join(names.select(F.col("key").alias("other"), F.explode(F.array_distinct(features)).alias("feature")), "feature").select("key", "other")

    pairs = met(_rarest(keys, words, word_counts, enough), canonical, words)
    pairs = pairs.unionByName(met(_rarest(canonical, words, word_counts, enough), keys, words).select(F.col("other").alias("key"), F.col("key").alias("other")))
    alike = met(_rarest(keys, letters, letter_counts, places), canonical, both).where(
        f"abs(length(key) - length(other)) * 100 <= (length(key) + length(other)) * {100 - threshold}")
    return pairs.unionByName(alike).distinct()


def best_matches(keys: DataFrame, canonical: DataFrame, threshold: float) -> DataFrame:
    """(key, name, score) for the keys with a canonical name that scores at least ``threshold``: the
    best, ties to the lowest place. ``canonical`` is (key, place, name) with distinct keys."""
    named = canonical.where("key <> ''")
    pairs = candidate_pairs(keys.where("key <> ''").distinct(), named.select("key"), threshold)
    scored = pairs.withColumn("score", token_set_udf(threshold)("key", "other")).where(F.col("score") >= threshold)
    placed = scored.join(named.select(F.col("key").alias("other"), "place", "name"), "other")
    best = placed.groupBy("key").agg(F.max_by(F.struct("name", "score"), F.struct("score", -F.col("place"))).alias("best"))
    return best.select("key", "best.*")
