"""Phrases of words that keep company, mined from counts of all word n-grams per language.

The counts are kept as stripes: a prefix of words keys a counter of the words that follow it.
Each task adds up stripes of the texts it reads and ships them whole, many to a row and written
out as text; stripes of one prefix are then merged element by element. One structure so gives the count of every phrase (an element), of
its parts, and of the longer phrases that contain it.

Texts are read three times, for words, for pairs, and for triples and quadruples. A phrase can only
be frequent if all shorter ones in it are, so each pass leaves out phrases with a word or pair that
the last pass found to be rare. It knows them by a bitmap of fixed size, which may let
others through but never keeps a frequent one out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.session import materialize

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
CONTAINED_PERCENT = 80  # a phrase is dropped if a longer one has this share of its occurrences
HELD_WORDS = 1 << 20  # words a task counts before it ships their stripes
SEGMENT_BYTES = 1 << 22  # long texts are split into words by parts of about this size
FILTER_BITS = 1 << 24
ALL_WORDS = "\t"
STRIPE_PARTS = (256, 16, 1, 1)  # parts of a stripe by the length of its prefix; a short one has many words after it
BUCKETS = 4096  # stripes of a bucket travel together
# Lines of 'prefix.word:count word:count ...'; no word holds any of these marks.
STRIPES = "lang string, bucket int, stripes string"

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_WORDS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(_BREAKS))


def word_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """Words of a text in order, with a full stop wherever a piece ends. Letters A-Z are
    lower-cased. A long text comes as several lists, cut after a piece or, where a piece is very
    long, after white space; only the last list is sure to end with a full stop."""
    text, start = text or b"", 0
    while start < len(text):
        end = len(text)
        if end - start > SEGMENT_BYTES:
            for marks in (_BREAKS, b" \t"):
                found = [text.find(bytes([c]), start + SEGMENT_BYTES, start + 2 * SEGMENT_BYTES) for c in marks]
                if max(found) >= 0:
                    end = min(f + 1 for f in found if f >= 0)
                    break
        yield [w for w in text[start:end].translate(_TO_WORDS).replace(b".", b" . ").split(b" ") if w] + [b"."] * (end == len(text))
        start = end


def _word_hash(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _slots(lang: str, first: np.ndarray, second: np.ndarray | int = 0) -> np.ndarray:
    """Place of words or word pairs in a filter, from the hashes of the words."""
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + np.uint64(second) + seed) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(40)).astype(np.int64) % FILTER_BITS


class _Counter:
    """Counts n-grams of one language and turns them into stripes. ``frequent`` is a filter of the
    n-grams one word shorter than the shortest of ``sizes``."""

    def __init__(self, lang: str, sizes: tuple[int, ...], frequent: np.ndarray | None):
        self.lang, self.sizes, self.frequent = lang, sizes, frequent
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {b".": 0}
        self.held: list[np.ndarray] = []
        self.words = 0

    def add(self, words: list[bytes]) -> None:
        numbers = self.numbers
        self.held.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
        self.words += len(words)

    def stripes(self) -> Iterator[pa.RecordBatch]:
        """The stripes of everything held, in a record batch for each n-gram size."""
        if not self.held:
            return
        ids, names = np.concatenate(self.held), list(self.numbers)
        self.clear()
        hashes = _word_hash(names)
        spelled = pc.cast(pa.array(names, pa.binary()), options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))
        # ``at`` are the places where n-grams of the size at hand begin, ``prefix`` numbers all but
        # their last word.
        at = np.flatnonzero(ids)
        if 1 in self.sizes:
            counts = np.bincount(ids)
            counts[0] = len(at)  # of all words, which go by a name that no word has
            yield self._batch(pa.concat_arrays([pa.array([ALL_WORDS]), spelled[1:]]), hashes, np.zeros((len(names), 0), np.int64),
                              np.arange(len(names)), np.zeros(len(names), np.int64), counts)
            return
        known = self.sizes[0] - 1
        if known == 1:
            passes = self.frequent[_slots(self.lang, hashes)][ids]
            at = at[passes[at]]
        else:
            passes = np.append(self.frequent[_slots(self.lang, hashes[ids[:-1]], hashes[ids[1:]])], False)
        prefix = ids[at]
        for size in range(2, max(self.sizes) + 1):
            fits = at + size - 1 < len(ids)
            fits[fits] = (ids[at[fits] + size - 1] > 0) & passes[at[fits] + size - known]
            at, prefix = at[fits], prefix[fits]
            if not len(at):
                return
            last = ids[at + size - 1]
            grams, first, number, counts = np.unique(prefix * len(names) + last, return_index=True, return_inverse=True, return_counts=True)
            if size in self.sizes:
                begins = ids[at[first][:, None] + np.arange(size - 1)]
                yield self._batch(spelled, hashes, begins, last[first], grams // len(names), counts)
            prefix = number

    def _batch(self, spelled, hashes, begins, last, prefix, counts) -> pa.RecordBatch:
        """Stripes of n-grams given by the words they begin with, their last word, a number for
        each prefix, and their counts."""
        width = begins.shape[1]
        mixed = hashes[last] % np.uint64(STRIPE_PARTS[width])
        for k in range(width):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[begins[:, k]]
        bucket = ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(40)).astype(np.int64) % BUCKETS
        order = np.lexsort((prefix, bucket))
        begins, last, prefix, bucket, counts = (x[order] for x in (begins, last, prefix, bucket, counts))
        other = np.append(True, bucket[1:] != bucket[:-1])
        new = np.flatnonzero(other | np.append(True, prefix[1:] != prefix[:-1]))
        entries = pc.binary_join_element_wise(spelled.take(pa.array(last)), pa.array(counts).cast(pa.string()), ":")
        entries = pc.binary_join(_lists(new, entries), " ")
        prefixes = pc.binary_join_element_wise(*(spelled.take(pa.array(begins[new, k])) for k in range(width)), " ") if width else pa.array([""] * len(new))
        lines = pc.binary_join_element_wise(prefixes, entries, ".")
        rows = np.flatnonzero(other[new])
        return pa.RecordBatch.from_arrays([
            pa.array([self.lang] * len(rows), pa.string()), pa.array(bucket[new][rows].astype(np.int32)), pc.binary_join(_lists(rows, lines), "\n"),
        ], names=["lang", "bucket", "stripes"])


def _lists(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), values)


def _stripes(texts: DataFrame, sizes: tuple[int, ...], frequent=None) -> DataFrame:
    """Stripes of the n-grams of the given sizes, added up by task."""

    def count(batches):
        counters: dict[str, _Counter] = {}
        known = None if frequent is None else np.unpackbits(frequent.value, bitorder="little").view(bool)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counter = counters.setdefault(lang, _Counter(lang, sizes, known))
                for words in word_lists(text.as_py()):
                    counter.add(words)
                    if counter.words >= HELD_WORDS and words[-1:] == [b"."]:
                        yield from counter.stripes()
        for counter in counters.values():
            yield from counter.stripes()

    return texts.mapInArrow(count, STRIPES)


def merged(stripes: DataFrame, least_count: int) -> DataFrame:
    """(lang, words, n): stripes added up element by element, without rare phrases. Stripes move
    whole and are counted where they arrive."""
    lines = stripes.repartition("lang", "bucket").select("lang", "bucket", F.explode(F.split("stripes", "\n")).alias("line"))
    lines = lines.select("lang", "bucket", F.substring_index("line", ".", 1).alias("prefix"), F.explode(F.split(F.substring_index("line", ".", -1), " ")).alias("entry"))
    each = lines.select("lang", "bucket", "prefix", F.substring_index("entry", ":", 1).alias("following"), F.substring_index("entry", ":", -1).cast("long").alias("count"))
    sums = each.groupBy("lang", "bucket", "prefix", "following").agg(F.sum("count").alias("n")).where(F.col("n") >= least_count)
    words = F.when(F.col("prefix") == "", F.array("following")).otherwise(F.split(F.concat_ws(" ", "prefix", "following"), " "))
    return sums.select("lang", words.alias("words"), "n")


def _filter(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with those of all given phrases of one or two words set."""

    def places(batches):
        for batch in batches:
            langs, phrases = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                hashes = _word_hash([w for of, words in zip(langs, phrases) if of == lang for w in words])
                slots = np.unique(_slots(lang, hashes[::size], hashes[1::2] if size == 2 else 0))
                yield pa.RecordBatch.from_arrays([pa.array(slots // 64), pa.array(slots % 64)], names=["place", "bit"])

    words = phrases.selectExpr("lang", "transform(words, w -> CAST(w AS BINARY)) AS words").mapInArrow(places, "place long, bit long")
    bits = words.groupBy("place").agg(F.expr("bit_or(shiftleft(1L, CAST(bit AS INT)))").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[bits["place"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def phrase_counts(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, words, n) of all phrases of one to four words with at least ``least_count``
    occurrences; the phrase ``ALL_WORDS`` has the number of all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    share = docs.sparkSession.sparkContext.broadcast
    words = materialize(merged(_stripes(texts, (1,)), least_count))
    pairs = materialize(merged(_stripes(texts, (2,), share(_filter(words, 1))), least_count))
    longer = materialize(merged(_stripes(texts, (3, 4), share(_filter(pairs, 2))), least_count))
    return words.unionByName(pairs).unionByName(longer)


def _long(name: str) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return F.col(name).cast("decimal(19,0)")


def collocations(docs: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases of two to four words.

    ``a`` is how often the phrase occurs, overlaps included, within pieces of text between
    punctuation marks or line ends. Cut in two, its parts occur ``l`` and ``r`` times; the score is
    2,000,000 a / (l + r), rounded down, at the cut where it is lowest (the first of equals). A
    phrase is left out if a longer one that contains it occurs almost as often. ``n`` counts the
    language's words. NULL texts are empty, a NULL language is 'und', repeated rows count
    again, ties rank by ``a``, then phrase, and other columns are ignored.
    """
    counts = phrase_counts(docs, least_count)
    phrases = counts.where(F.size("words") > 1)
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words))")})
    cuts = cuts.join(counts.select("lang", F.col("words").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumns({"twice": _long("a") * 2_000_000, "both": _long("l") + _long("r")}).withColumn("score", F.expr("twice div both"))
    scored = cuts.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("best"))
    # Every phrase inside a longer one, with the most that any such longer one occurs.
    inside = phrases.where(F.size("words") > 2).select("lang", "n", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), w -> transform(sequence(1, size(words) - w + 1), i -> slice(words, i, w))))")).alias("words"))
    inside = inside.groupBy("lang", "words").agg(F.max("n").alias("longer"))
    kept = scored.join(inside, ["lang", "words"], "left").select("lang", F.array_join("words", " ").alias("phrase"), "best.*", "longer")
    kept = kept.where(F.col("longer").isNull() | (_long("longer") * 100 < _long("a") * CONTAINED_PERCENT))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    totals = counts.where(F.col("words")[0] == ALL_WORDS).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
