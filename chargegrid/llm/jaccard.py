"""Documents linked by the Jaccard similarity of their word n-grams, found with PartEnum signatures.

Two sets of at least 80 % similarity differ in at most a ninth of the elements of both together. A
band of set sizes bounds that number by k. The domain of all n-grams is cut into more than k
partitions by a hash, so two similar sets agree in at least one partition; its elements are the
signature that both share. A set has the signatures of its own band and of the band below, where
its smaller partners are.

Sets that share a signature are candidates. A few rounds compare each set with one likely partner
and join what is similar; then all candidates that are still apart are compared. Every
comparison reads the two whole texts, so no signature or filter decides a link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.operators.components import connected_components
from chargegrid.session import materialize, new_run_dir, release_shuffles, remove_run_dir, saved

SHINGLE_WORDS = 5
PERCENT = 80  # least similarity: intersection to union
ROUNDS = 3  # comparisons of each set with one likely partner, before all that are left
SEEN_SETS = 100_000  # sets that a task remembers in order not to repeat their signatures
SKETCH_WORDS = 16  # 64-bit words of the parity sketch

_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Letters A-Z are lower-cased and words are runs of anything but ASCII white space. A text with
    fewer words than a shingle is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * _MIX[2] + hashes[k : len(words) - size + 1 + k]
    out = np.sort(_mixed(out))
    return out[np.append(True, out[1:] != out[:-1])]


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


# ---------------------------------------------------------------- signatures


def band_ends(percent: int = PERCENT) -> np.ndarray:
    """Largest size of each band: a set's partners lie in its own band and the next ones."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, (ends[-1] + 1) * 100 // percent))
    return np.array(ends)


def _most_differing(smaller: int, larger: int, percent: int) -> int:
    """Most elements in which similar sets of these sizes, or of smaller ones, differ."""
    return (smaller + larger) * (100 - percent) // (100 + percent)


def signatures(elements: np.ndarray, ends: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Signatures of a set; similar sets that are not equal share at least one. ``ends`` are the
    ends of the size bands.

    Under a band whose smaller sets differ from their partners in at most k elements there are
    k + 1 partitions and some spare ones. Partitions without elements say nothing and have no
    signature. A set with so many of these that it could agree with a partner in them alone gets
    one more signature, which all such sets of the band share.
    """
    size, out = len(elements), []
    own = int(np.searchsorted(ends, size))
    least = -(-size * percent // 100)
    for band in range(int(np.searchsorted(ends, least)), own + 1) if size else ():
        top = int(ends[band])
        k = _most_differing(top, top * 100 // percent, percent)
        if k == 0:
            continue  # only equal sets are similar here
        parts = k + 2 + k // 24
        seeded = np.sort(_mixed(elements + np.uint64(band * 2 + 1)))
        place = ((seeded >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        bounds = np.searchsorted(place, np.arange(parts + 1, dtype=np.uint64))
        sums = np.diff(np.append(np.uint64(0), np.cumsum(_mixed(seeded)))[bounds])  # wraps around
        filled = bounds[1:] > bounds[:-1]
        tags = _mixed(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32))
        out.append(_mixed(sums + tags)[filled])
        partner = size * 100 // percent if band == own else min(top, size)
        if parts - filled.sum() >= parts - _most_differing(size, partner, percent):
            out.append(_mixed(np.array([band], np.uint64) + _MIX[0]))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """Bits that each count, odd or even, the elements dealt to them. An element that only one
    of two sets has changes one bit, so the sets differ in at least as many elements as bits."""
    bits = np.bincount((elements >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


# ---------------------------------------------------------------- Spark jobs


def _digest(elements: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(elements.tobytes())


def _short(digest: bytes) -> int:
    """Half of a set's key. It names sets where mistaking one for another only costs a comparison."""
    return int.from_bytes(digest[:8], "little", signed=True)


def _set_keys(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, set_key, short_key) of every document. Equal sets have equal
    keys; a document without words has NULL keys."""

    @F.pandas_udf("n_shingles long, set_key binary, short_key long")
    def made(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for elements in (shingle_set(text, shingle_words) for text in texts):
            digest = _digest(elements)
            rows.append((len(elements), digest, _short(digest)) if len(elements) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "short_key"]).astype({"short_key": "Int64"})

    return docs.select("doc_id", _row_key(), made("text").alias("made")).select("doc_id", "row_key", "made.*")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _signature_rows(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(signature, short_key) of the documents' sets. A task gives the copies it meets once."""
    ends = band_ends(percent)

    def emit(batches):
        seen = set()
        for batch in batches:
            found, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in batch.column(0):
                elements = shingle_set(text.as_py(), shingle_words)
                key = _short(_digest(elements))
                if key not in seen:
                    seen.add(key)
                    found.append(signatures(elements, ends, percent))
                    keys.append(np.full(len(found[-1]), key))
            if len(seen) > SEEN_SETS:
                seen.clear()
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(keys))], names=["signature", "short_key"])

    return docs.select("text").mapInArrow(emit, "signature long, short_key long")


def _sketch_of(shingle_words: int):
    @F.pandas_udf("array<long>")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series([parity_sketch(shingle_set(t, shingle_words)) for t in texts])

    return made


def _similar_texts(shingle_words: int, percent: int):
    @F.pandas_udf(T.BooleanType())
    def test(a: pd.Series, b: pd.Series) -> pd.Series:
        held: dict[str, np.ndarray] = {}  # the right text is often the same in many rows on end

        def once(text: str) -> np.ndarray:
            if text not in held:
                held.clear()
                held[text] = shingle_set(text, shingle_words)
            return held[text]

        return pd.Series([similar(shingle_set(x, shingle_words), once(y), percent) for x, y in zip(a, b)], dtype=bool)

    return test


def _bits_apart(a: str, b: str) -> Column:
    """Number of bits in which two sketches differ."""
    return F.expr(" + ".join(f"bit_count({a}[{k}] ^ {b}[{k}])" for k in range(SKETCH_WORDS)))


def _grouped(members: DataFrame, links: DataFrame | None) -> DataFrame:
    """``members`` with the group that each set belongs to by the links found so far, in the
    signatures whose sets are still in more than one group."""
    if links is None:
        return members.withColumn("group", F.col("set_id"))
    groups = connected_components(links)
    rows = members.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "signature", "set_id", F.coalesce("component", "set_id").alias("group"))
    mixed = rows.groupBy("signature").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h").select("signature")
    return materialize(rows.join(mixed, "signature", "left_semi"))


def _likely_partners(members: DataFrame, turn: int) -> DataFrame:
    """(a, b): each set with one other. Every signature names one of its sets, and a set takes the
    one that most of its signatures name. Named are first the sets that share most with others,
    as the original among edited copies does, and in later turns any, another each time."""
    if turn:
        rank = F.xxhash64("set_id", F.lit(turn))
    else:
        sizes = members.groupBy("signature").agg(F.count("*").alias("sets"))
        shared = members.join(sizes, "signature").groupBy("set_id").agg(F.sum("sets").alias("shared"))
        members, rank = members.join(shared, "set_id"), F.struct(-F.col("shared"), F.xxhash64("set_id"))
    named = members.groupBy("signature").agg(F.min_by(F.struct("set_id", "group"), rank).alias("named"))
    pairs = members.join(named, "signature").where("group <> named.group").groupBy(F.col("set_id").alias("a"), F.col("named.set_id").alias("b")).count()
    return pairs.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _pairs_left(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(a, b): all sets of different groups that share a signature and that neither size nor
    sketch tells apart. Only such pairs leave the join."""
    rows = members.join(sketches, "set_id")
    a, b = (rows.select("signature", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "group", "n_shingles", "sketch")]) for side in "ab")
    most = f"(n_shingles_a + n_shingles_b) * {100 - percent}"
    close = (F.expr(f"set_id_a < set_id_b AND group_a <> group_b AND abs(n_shingles_a - n_shingles_b) * {100 + percent} <= {most}")
             & (_bits_apart("sketch_a", "sketch_b") * (100 + percent) <= F.expr(most)))
    joined = a.join(b, (a["signature"] == b["signature"]) & close)
    return joined.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()


def similar_set_links(docs: DataFrame, sets: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(a, b): ids of similar sets, enough of them to connect all that are similar. ``sets`` names
    a document for each set: (set_id, short_key, row_key, n_shingles)."""
    # Signatures move once: those of one set only go where they arrive, and the rest stay.
    same = Window.partitionBy("signature")
    rows = _signature_rows(docs, shingle_words, percent).withColumns({"a": F.min("short_key").over(same), "b": F.max("short_key").over(same)})
    members = rows.where("a < b").select("signature", "short_key").distinct()
    members = materialize(members.join(sets.select("short_key", "set_id"), "short_key").select("signature", "set_id"))
    release_shuffles(docs.sparkSession)
    folder = new_run_dir(docs.sparkSession, "working")
    asked = sets.join(members.select("set_id").distinct(), "set_id", "left_semi")
    texts = docs.select(_row_key(), "text").join(asked, "row_key")
    # Repeated rows lie together after the join by row_key, so that grouping them moves no text.
    texts = texts.groupBy("row_key", "set_id").agg(F.first("text").alias("text"), F.first("n_shingles").alias("n_shingles"))
    texts = saved(texts.drop("row_key"), folder)
    release_shuffles(docs.sparkSession)
    test = _similar_texts(shingle_words, percent)

    def compared(pairs: DataFrame) -> DataFrame:
        left = pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
        both = left.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
        return materialize(both.where(test("text_a", "text_b")).select("a", "b"))

    links = None
    for turn in range(ROUNDS):
        found = compared(_likely_partners(_grouped(members, links), turn))
        links = found if links is None else links.unionByName(found)
        release_shuffles(docs.sparkSession)
    left = _grouped(members, links)
    sketches = texts.join(left.select("set_id").distinct(), "set_id", "left_semi").select(
        "set_id", "n_shingles", _sketch_of(shingle_words)("text").alias("sketch"))
    links = links.unionByName(compared(_pairs_left(left, sketches, percent)))
    remove_run_dir(docs.sparkSession, folder)
    return links


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when their sets of word n-grams have an intersection of at least
    ``percent`` % of their union; ``component_id`` is the smallest doc_id that links reach. NULL,
    empty and blank texts have no n-grams and are linked with nothing. Repeated rows are
    linked like other copies; other columns are ignored.
    """
    made = materialize(_set_keys(docs, shingle_words))
    sets = made.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("short_key").alias("short_key"))
    sets = materialize(sets.withColumn("set_id", F.monotonically_increasing_id()))
    parts = connected_components(similar_set_links(docs, sets.select("set_id", "short_key", "row_key", "n_shingles"), shingle_words, percent))
    named = sets.join(parts, F.col("set_id") == F.col("node"), "left").select("set_key", F.coalesce("component", "set_id").alias("group"), "first_id")
    least = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = named.join(least, "group").select("set_key", "component_id")
    return made.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
