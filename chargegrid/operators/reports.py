"""Reports over charges and files: match quality, duplicates, missing values, coverage,
rate statistics, code types and the corpus profile.

Every report is a grouped aggregation with map-side partial aggregation, so hot groups
(one file or one payer with a large share of the rows) are pre-aggregated in every task
before the shuffle. Distinct counts over hot groups are bounded by the distinct values,
not the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.functions import duck
from chargegrid.functions.text import decimal_text, ident, is_nulllike
from chargegrid.schemas import CHARGE_COLUMNS

QUANTILE_ACCURACY = 10000


def unmatched_payer_report(standardized: DataFrame) -> DataFrame:
    """(payer_clean, rows, variants, example) for named rows that matched no canonical payer."""
    unmatched = standardized.filter(F.col("payer_name").isNotNull() & F.col("payer_match").isNull())
    return unmatched.groupBy("payer_clean").agg(
        F.count("*").alias("rows"),
        F.count_distinct("payer_name").alias("variants"),
        F.min("payer_name").alias("example"),
    )


def payer_match_summary(charges: DataFrame, mapping: DataFrame) -> DataFrame:
    """(match_kind, rows, names): rows by how their payer matched (rule, fuzzy, none, no_name).

    ``mapping`` is (payer_name, is_rule, payer_canonical) over distinct non-NULL names.
    """
    m = mapping.select(F.col("payer_name").alias("m_name"), "is_rule", "payer_canonical")
    j = charges.select("payer_name").join(m, F.col("payer_name") == F.col("m_name"), "left")
    kind = (
        F.when(F.col("payer_name").isNull(), F.lit("no_name"))
        .when(F.col("is_rule"), F.lit("rule"))
        .when(F.col("payer_canonical").isNotNull(), F.lit("fuzzy"))
        .otherwise(F.lit("none"))
    )
    return j.groupBy(kind.alias("match_kind")).agg(
        F.count("*").alias("rows"), F.count_distinct("payer_name").alias("names")
    )


def retry_duplicate_report(charges: DataFrame) -> DataFrame:
    """(source_file, rows, distinct_rows, duplicate_rows) per source file, NULL as a group.

    Rows are first counted per distinct row (one shuffle on the whole row, so a hot file is
    spread over many partitions), then per file.
    """
    per_row = charges.groupBy(*CHARGE_COLUMNS).agg(F.count("*").alias("copies"))
    out = per_row.groupBy("source_file").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows")
    )
    return out.select(
        "source_file",
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def missing_value_profile(charges: DataFrame) -> DataFrame:
    """(column_name, null_cells, nulllike_cells, filled_cells) for each of the 19 columns,
    from a single aggregation pass."""
    aggs = []
    for c in CHARGE_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.expr(is_nulllike(ident(c)))).alias(f"{c}__like"),
            F.count("*").alias(f"{c}__all"),
        ]
    wide = charges.agg(*aggs)
    stacked = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("null_cells"),
            F.col(f"{c}__like").alias("nulllike_cells"),
            (F.col(f"{c}__all") - F.col(f"{c}__null") - F.col(f"{c}__like")).alias("filled_cells"),
        )
        for c in CHARGE_COLUMNS
    ])
    return wide.select(F.inline(stacked))


def payer_coverage_by_file(standardized: DataFrame) -> DataFrame:
    """(source_file, payer_match, rows, codes) for matched rows."""
    matched = standardized.filter(F.col("payer_match").isNotNull())
    return matched.groupBy("source_file", "payer_match").agg(
        F.count("*").alias("rows"), F.count_distinct("code").alias("codes")
    )


def negotiated_rates(standardized: DataFrame) -> DataFrame:
    """(code, payer_match, source_file, rate) for CPT rows with a matched payer and a
    negotiated dollar amount that reads as a number."""
    rated = standardized.select(
        "code", "payer_match", "source_file", F.expr(decimal_text("standard_charge_negotiated_dollar")).alias("rate"),
        "code_type",
    )
    return rated.filter(
        (F.col("code_type") == "CPT") & F.col("code").isNotNull() & F.col("payer_match").isNotNull()
        & F.col("rate").isNotNull()
    ).drop("code_type")


def negotiated_rate_summary(standardized: DataFrame) -> DataFrame:
    """(code, payer_match, rates, files, min_rate, max_rate, mean_rate)."""
    return negotiated_rates(standardized).groupBy("code", "payer_match").agg(
        F.count("*").alias("rates"),
        F.count_distinct("source_file").alias("files"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("rate").alias("mean_rate"),
    )


def negotiated_rate_quantiles(standardized: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(code, payer_match, rates, p50, p90) with approximate quantiles from bounded sketches."""
    return negotiated_rates(standardized).groupBy("code", "payer_match").agg(
        F.count("*").alias("rates"),
        F.percentile_approx("rate", 0.5, accuracy).alias("p50"),
        F.percentile_approx("rate", 0.9, accuracy).alias("p90"),
    )


def rate_outliers(standardized: DataFrame, factor: float = 3.0, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(source_file, code, payer_match, rate, median_rate, ratio) for negotiated rates more
    than ``factor`` times above or below the approximate median of the same CPT code and
    canonical payer. Group medians come from a partial aggregation and join back to the
    rates on (code, payer_match)."""
    rates = negotiated_rates(standardized)
    medians = rates.groupBy("code", "payer_match").agg(
        F.percentile_approx("rate", 0.5, accuracy).alias("median_rate")
    )
    joined = rates.join(medians, ["code", "payer_match"])
    ratio = F.when(F.col("median_rate") > 0, F.col("rate") / F.col("median_rate"))
    flagged = joined.withColumn("ratio", ratio).filter(
        (F.col("ratio") > factor) | (F.col("ratio") < 1.0 / factor)
    )
    return flagged.select("source_file", "code", "payer_match", "rate", "median_rate", "ratio")


def code_type_census(codes: DataFrame) -> DataFrame:
    """(code_type, rows, files, kept) over unpivoted code rows; NULL is its own group."""
    return codes.groupBy("code_type").agg(
        F.count("*").alias("rows"), F.count_distinct("path").alias("files")
    ).select("code_type", "rows", "files", F.coalesce(F.col("code_type") == "CPT", F.lit(False)).alias("kept"))


def corpus_profile(catalog: DataFrame, encodings: DataFrame, delimiters: DataFrame, layouts: DataFrame,
                   gate: DataFrame) -> DataFrame:
    """(extension, encoding, delimiter, layout, status, files, bytes) over all files."""
    j = (
        catalog.select("path", "extension", "length")
        .join(encodings.select("path", "encoding"), "path", "left")
        .join(delimiters.select("path", "delimiter"), "path", "left")
        .join(layouts.select("path", "layout"), "path", "left")
        .join(gate.select("path", "status"), "path", "left")
    )
    return j.groupBy("extension", "encoding", "delimiter", "layout", "status").agg(
        F.count("*").alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )


# DuckDB statements of the same results over ``loaded_charges``.
RETRY_DUPLICATES_SQL = (
    "SELECT source_file, sum(copies) AS rows, count(*) AS distinct_rows, sum(copies) - count(*) AS duplicate_rows "
    "FROM (SELECT " + ", ".join(CHARGE_COLUMNS) + ", count(*) AS copies FROM loaded_charges GROUP BY ALL) g "
    "GROUP BY source_file"
)
MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_cells, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {duck.normalize(c)} IS NULL) AS nulllike_cells, "
    f"count(*) FILTER (WHERE {duck.normalize(c)} IS NOT NULL) AS filled_cells FROM loaded_charges"
    for c in CHARGE_COLUMNS
)
