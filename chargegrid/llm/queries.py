"""Jobs over a tables folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm import bpe, jaccard, language, mixing, neighbours, phrases, pii, quality, simhash, toxicity
from chargegrid.llm.samples import id_fold
from chargegrid.session import table_path

QUERY_STEP = 50


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors found for each vector whose id is divisible by 50."""
    vectors = _table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.token_digests(_table(spark, sf_dir, "documents"), bpe.read_model(bpe.model_path()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(docs, toxicity.toxic_labels(_table(spark, sf_dir, "labels")))
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", F.coalesce(id_fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
        F.col("found.score").alias("score"), (F.col("found.score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from the names outside the held-out quarter."""
    docs = _table(spark, sf_dir, "documents")
    model = language.fit_languages(docs, language.language_labels(docs))
    scored = docs.select("doc_id", language.language(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id", F.coalesce(id_fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighing 3, 1, 2 in turn, takes of each document."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, mixing.repeating_weights(docs))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out third."""
    docs = _table(spark, sf_dir, "documents")
    model = quality.fit_quality(docs, quality.quality_labels(_table(spark, sf_dir, "labels")))
    scored = docs.select("doc_id", quality.quality(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(id_fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    return pii.span_digests(_table(spark, sf_dir, "documents"))


def phrase_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's 2,000 best phrases of two to four words."""
    return phrases.collocations(_table(spark, sf_dir, "documents"))


def overlapping_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of word 5-grams of every document, and the documents it is linked with by them."""
    return jaccard.similar_documents(_table(spark, sf_dir, "documents"))
