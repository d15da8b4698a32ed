"""Labelled training samples of bounded size, chosen by a hash of the document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 4  # smallest hashes that near copies share


def id_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``; NULL ids are in no fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(text, label) of at most about ``max_rows`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label. Rows with a NULL label or id
    are left out and repeated label rows count once. When there are more labelled rows than
    ``max_rows``, ids are kept by hash, evenly over the table and alike on every run; the
    kept ids are few enough to broadcast.
    """
    known = labels.select("doc_id", "label").where("doc_id IS NOT NULL AND label IS NOT NULL").distinct()
    total = max(1, known.count())
    share = min(1.0, max_rows / total)
    kept = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(kept), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")


def without_copies(texts: DataFrame) -> DataFrame:
    """A sample of texts with near copies mostly gone, so that a word which only one much-copied
    document has does not look common. Texts of one label count as copies if their ``MARKS``
    smallest hashes of adjacent words are the same; one alone may come from a common phrase."""
    words = F.split(F.lower("text"), r"\s+")
    pairs = F.transform(F.col("words"), lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    marked = texts.withColumn("words", words).withColumn("marks", F.slice(F.array_sort(F.array_distinct(pairs)), 1, MARKS))
    return marked.dropDuplicates(["marks", "label"]).drop("words", "marks")
