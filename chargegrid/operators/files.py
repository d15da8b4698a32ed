"""Record-level operators on parsed price files: blank rows, validation, preamble and
ragged-row repair.

A record table has one row per CSV record: ``path``, ``record_no`` (0-based among the
file's records), ``kept_no`` (0-based among records that hold a non-whitespace character,
NULL for blank records), ``cells`` and ``width``. Empty lines appear as markers with a
NULL ``record_no`` and width 0 so that they can be counted; each file also has one
dialect marker row (width -1).

Per-file results are aggregations over records. They use partial (map-side) aggregation,
so a file that holds a large share of all records is reduced inside each task before the
shuffle, and a file's header travels to its data rows through a join that AQE broadcasts
when the per-file table is small and splits when one file is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.functions.text import WS, lit, strip_ws
from chargegrid.schemas import VALIDATION_META_KEYS, VALIDATION_TABULAR_HINTS
from chargegrid.sources.price_files import file_name, name_matches

ACCEPTED = "accepted"
REJECTED = "rejected"
REASON_TOO_FEW = "too few records"
REASON_NOT_HEADER = "header not header-like"
REASON_NOT_META = "preamble not metadata-like"


def csv_records(records: DataFrame) -> DataFrame:
    """Records only (empty-line markers removed)."""
    return records.filter(F.col("record_no").isNotNull())


def drop_blank_rows(records: DataFrame) -> DataFrame:
    """Keep records with at least one cell holding a non-whitespace character."""
    recs = csv_records(records)
    keep = F.exists("cells", lambda c: c.isNotNull() & c.rlike(f"(?U)[^{WS}]"))
    return recs.filter(keep)


def _record(no_col: str, n: int) -> Column:
    return F.first(F.when(F.col(no_col) == n, F.col("cells")), ignorenulls=True)


def file_heads(records: DataFrame, files: DataFrame, glob: str = "*.csv") -> DataFrame:
    """One row per matching file: counts and its first three kept records.

    Files without any record (zero bytes, only empty lines) are included through a join
    from the file listing.
    """
    per_file = records.groupBy("path").agg(
        F.count_if(F.col("width") == 0).alias("empty_lines"),
        F.count_if(F.col("record_no").isNotNull() & F.col("kept_no").isNull()).alias("blank_records"),
        F.count_if(F.col("kept_no").isNotNull()).alias("records"),
        _record("kept_no", 0).alias("r0"),
        _record("kept_no", 1).alias("r1"),
        _record("kept_no", 2).alias("r2"),
    )
    listing = files.filter(name_matches(F.col("path"), glob)).select("path")
    return listing.join(per_file, "path", "left").select(
        "path",
        F.coalesce("empty_lines", F.lit(0)).alias("empty_lines"),
        F.coalesce("blank_records", F.lit(0)).alias("blank_records"),
        F.coalesce("records", F.lit(0)).alias("records"),
        "r0",
        "r1",
        "r2",
    )


def _token_hits(cells: str, vocab: list[str]) -> str:
    """Number of distinct trimmed, lower-cased non-empty cells found in ``vocab``."""
    toks = f"array_distinct(filter(transform({cells}, c -> lower({strip_ws('c')})), t -> t IS NOT NULL AND t != ''))"
    words = ", ".join(lit(v) for v in vocab)
    return f"coalesce(size(array_intersect({toks}, array({words}))), 0)"


def header_like(cells: str) -> str:
    """2+ cells, none over 200 characters after trimming, at least max(1, n // 2) holding a
    letter or '_', fewer than n / 2 made only of digits and '.-+'."""
    trimmed = strip_ws("coalesce(c, '')")
    clean = f"transform({cells}, c -> {trimmed})"
    n = f"size({cells})"
    alpha = f"size(filter({clean}, c -> c RLIKE {lit('[\\p{L}_]')}))"
    numeric = f"size(filter({clean}, c -> c RLIKE {lit('(?U)^[\\d.+\\-]+$')}))"
    long_cell = f"exists({clean}, c -> length(c) > 200)"
    return (
        f"coalesce({n} >= 2 AND NOT {long_cell} AND {alpha} >= greatest(1, floor({n} / 2)) "
        f"AND {numeric} < {n} * 0.5, false)"
    )


def metadata_like(cells: str, header_width: str) -> str:
    """At most one cell, a width far from the header's, or a cell over 200 characters."""
    n = f"size({cells})"
    trimmed = strip_ws("coalesce(c, '')")
    long_cell = f"exists({cells}, c -> length({trimmed}) > 200)"
    far = f"({header_width} >= 2 AND abs({n} - {header_width}) >= greatest(1, floor({header_width} / 2)))"
    return f"coalesce({n} <= 1 OR {far} OR {long_cell}, false)"


def validate(heads: DataFrame) -> DataFrame:
    """Apply the structural rules to each file's first three kept records, in order.

    1. fewer than three records: reject; 2. a preamble of metadata keys over a header with
    tabular hints: accept; 3. a third record that is not header-like: reject; 4. accept when
    the first record is metadata-like, else reject.
    """
    meta_hits = F.expr(f"CASE WHEN r0 IS NOT NULL THEN {_token_hits('r0', VALIDATION_META_KEYS)} ELSE 0 END")
    hint_hits = F.expr(f"CASE WHEN r2 IS NOT NULL THEN {_token_hits('r2', VALIDATION_TABULAR_HINTS)} ELSE 0 END")
    hdr_like = F.expr(f"CASE WHEN r2 IS NOT NULL THEN {header_like('r2')} ELSE false END")
    meta_like = F.expr(metadata_like("r0", "size(r2)"))
    reason = (
        F.when(F.col("records") < 3, F.lit(REASON_TOO_FEW))
        .when((F.col("meta_hits") >= 3) & (F.col("hint_hits") >= 2), F.lit(None).cast("string"))
        .when(~F.col("header_like"), F.lit(REASON_NOT_HEADER))
        .when(meta_like, F.lit(None).cast("string"))
        .otherwise(F.lit(REASON_NOT_META))
    )
    return (
        heads.withColumn("meta_hits", meta_hits.cast("int"))
        .withColumn("hint_hits", hint_hits.cast("int"))
        .withColumn("header_like", hdr_like)
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("status", F.when(F.col("valid"), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))
        .withColumn("blank_rows", (F.col("blank_records") + F.col("empty_lines")).cast("bigint"))
    )


def validate_files(heads: DataFrame) -> DataFrame:
    """Validation scores and verdict per file."""
    return validate(heads).select(
        "path",
        F.col("records").cast("bigint").alias("records"),
        "meta_hits",
        "hint_hits",
        "header_like",
        "valid",
    )


def gate_files(heads: DataFrame) -> DataFrame:
    """Status, reason and blank-row count per file."""
    return validate(heads).select("path", "status", "reason", "blank_rows")


def strip_preamble(kept: DataFrame, accepted: DataFrame, header_no: int = 2) -> DataFrame:
    """Data records after each accepted file's header (its third kept record)."""
    return (
        kept.filter(F.col("kept_no") > header_no)
        .join(accepted.select("path"), "path", "left_semi")
        .select("path", (F.col("kept_no") - header_no - 1).alias("data_no"), "cells")
    )


def repair_cells(cells: Column, w: Column, delimiter: Column) -> Column:
    """Exactly ``w`` cells: overflow joined with the delimiter into the last cell (NULL parts
    as empty text), short records padded with NULL."""
    n = F.size(cells)
    folded = F.concat(
        F.slice(cells, F.lit(1), F.greatest(w - 1, F.lit(0))),
        F.array(
            F.call_function(
                "array_join",
                F.slice(cells, F.greatest(w, F.lit(1)), F.greatest(n - w + 1, F.lit(1))),
                delimiter,
                F.lit(""),
            )
        ),
    )
    padded = F.concat(cells, F.array_repeat(F.lit(None).cast("string"), F.greatest(w - n, F.lit(0))))
    return F.when(n > w, folded).when(n < w, padded).otherwise(cells)


def header_widths(kept: DataFrame, dialect: DataFrame, header_no: int = 2) -> DataFrame:
    """Per file: header width and delimiter."""
    hdr = kept.filter(F.col("kept_no") == header_no).select("path", F.col("width").alias("w"))
    return hdr.join(dialect.select("path", "delimiter"), "path", "left")


def repair_ragged_rows(data: DataFrame, widths: DataFrame) -> DataFrame:
    """Bring every data record to its header's width and flag the ones changed."""
    j = data.join(widths, "path")
    return j.select(
        "path",
        "data_no",
        repair_cells(F.col("cells"), F.col("w"), F.col("delimiter")).alias("cells"),
        (F.size("cells") != F.col("w")).alias("repaired"),
    )


def source_file(path: Column) -> Column:
    return file_name(path)
