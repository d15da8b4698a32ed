"""Header analysis: loader names, header-row detection, code families, payer groups,
classifier slugs, fuzzy header mapping, layout labels and preamble keys.

Headers are data here: one row per (file, position, name). Each file's layout becomes a
few small per-file tables, and no Spark column name ever depends on header text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions import names as N
from chargegrid.functions.similarity import best_header_udf
from chargegrid.schemas import (
    CANONICAL_HEADERS,
    HEADER_EXPECTED_KEYS,
    LONG_HEADERS,
    TALL_HEADERS,
)

TEXT_EXTENSIONS_RE = "(?i)\\.(csv|tsv|txt)$"


def header_cells(records: DataFrame, no_col: str, header_no) -> DataFrame:
    """(path, pos, raw) for the header record of every file; ``header_no`` is a constant or a
    column of the joined per-file table."""
    hdr = records.filter(F.col(no_col) == header_no)
    return hdr.select("path", F.posexplode("cells").alias("pos", "raw")).select(
        "path", F.col("pos").cast("int").alias("pos"), "raw"
    )


def name_dictionary(cells: DataFrame) -> DataFrame:
    """(raw, name, ci, ti, label, measure, bounded, payer, plan) once per distinct raw header text:
    the loader name, its code-family number as a code or type column, its payer label and measure,
    and whether the header itself keeps payer and plan apart, with both. Header texts repeat
    across files, so the rules run once per distinct text."""
    distinct = cells.select("raw").distinct()
    named = distinct.selectExpr("raw", f"{N.loader_header_name('raw')} AS name")
    return named.selectExpr(
        "raw", "name", f"{N.code_index('name')} AS ci", f"{N.type_index('name')} AS ti",
        f"{N.payer_label('name')} AS label", f"{N.payer_measure('name')} AS measure",
        f"{N.has_boundary('raw')} AS bounded", f"{N.header_payer('raw')[0]} AS payer", f"{N.header_payer('raw')[1]} AS plan",
    )


def loader_names(cells: DataFrame) -> DataFrame:
    """(path, pos, name, ci, ti, label, ...) in the loader's grammar; dropped (notes)
    columns have no row. NULL header cells count as empty text."""
    cells = cells.selectExpr("path", "pos", "coalesce(raw, '') AS raw")
    named = cells.join(name_dictionary(cells), "raw")
    return named.filter(F.col("name").isNotNull()).select("path", "pos", "name", "ci", "ti", "label", "measure", "bounded", "payer", "plan")


def standardize_headers(records: DataFrame) -> DataFrame:
    """Header dictionary: each distinct raw name of record 2, its loader name, and files."""
    cells = header_cells(records, "record_no", 2).filter(F.col("raw").isNotNull())
    return (
        cells.groupBy("raw")
        .agg(F.count_distinct("path").alias("files"))
        .select("raw", F.expr(N.loader_header_name("raw")).alias("name"), "files")
    )


def _cell_score() -> str:
    """Score SQL of a cell whose loader name is in column ``name``."""
    expected = ", ".join(f"'{k}'" for k in HEADER_EXPECTED_KEYS)
    return (
        "CASE WHEN name IS NULL THEN 0 ELSE "
        f"(CASE WHEN substring_index(name, ' : ', 1) IN ({expected}) THEN 2 ELSE 0 END) + "
        f"(CASE WHEN {N.is_indexed_code_column('name')} THEN 2 ELSE 0 END) END"
    )


def detect_header_row(records: DataFrame, listing: DataFrame, no_col: str = "record_no") -> DataFrame:
    """Score records 0 and 2 of each file against expected column names; the header is
    record 2 when it scores at least as high as record 0. A missing record scores -1."""
    cand = records.filter(F.col(no_col).isin(0, 2)).select(
        "path", F.col(no_col).alias("rec"), F.posexplode_outer("cells").alias("pos", "raw")
    )
    cand = cand.selectExpr("path", "rec", "coalesce(raw, '') AS raw")
    names = cand.select("raw").distinct().selectExpr("raw", f"{N.loader_header_name('raw')} AS name")
    scores = names.select("raw", F.expr(_cell_score()).alias("s"))
    scored = cand.join(scores, "raw")
    per = scored.groupBy("path").agg(
        F.sum(F.when(F.col("rec") == 0, F.col("s"))).alias("s0"),
        F.sum(F.when(F.col("rec") == 2, F.col("s"))).alias("s2"),
    )
    out = listing.select("path").join(per, "path", "left")
    s0 = F.coalesce(F.col("s0"), F.lit(-1)).cast("int")
    s2 = F.coalesce(F.col("s2"), F.lit(-1)).cast("int")
    return out.select(
        "path",
        s0.alias("score0"),
        s2.alias("score2"),
        F.when(s2 >= s0, 2).otherwise(0).cast("int").alias("header_record"),
    )


def detect_code_families(names: DataFrame) -> DataFrame:
    """(path, code_index, code_pos, type_pos) for each indexed code family, leftmost columns. The
    index of a family with a number beyond INT is NULL."""
    idx = names.select(
        "path", "pos", F.expr(N.code_index("name")).alias("ci"), F.expr(N.type_index("name")).alias("ti")
    ).filter(F.col("ci").isNotNull() | F.col("ti").isNotNull())
    return (
        idx.withColumn("code_index", F.coalesce("ci", "ti"))
        .groupBy("path", "code_index")
        .agg(
            F.min(F.when(F.col("ci").isNotNull(), F.col("pos"))).alias("code_pos"),
            F.min(F.when(F.col("ti").isNotNull(), F.col("pos"))).alias("type_pos"),
        )
        .select("path", F.col("code_index").try_cast("int"), F.col("code_pos").cast("int"), F.col("type_pos").cast("int"))
    )


def payer_columns(names: DataFrame) -> DataFrame:
    """(path, pos, label, measure, occurrence): payer-scoped columns, numbered per repeat."""
    cols = names.select(
        "path", "pos", F.expr(N.payer_label("name")).alias("label"), F.expr(N.payer_measure("name")).alias("measure")
    ).filter(F.col("label").isNotNull())
    w = Window.partitionBy("path", "label", "measure").orderBy("pos")
    return cols.withColumn("occurrence", F.row_number().over(w))


def detect_payer_groups(names: DataFrame) -> DataFrame:
    """(path, label, measures, columns) for each payer label of each file."""
    cols = payer_columns(names)
    return cols.groupBy("path", "label").agg(
        F.array_sort(F.collect_set("measure")).alias("measures"),
        F.count("*").cast("int").alias("columns"),
    )


# ---------------------------------------------------------------- classifier


def slug_headers(kept: DataFrame) -> DataFrame:
    """(path, pos, slug): classifier names of each text file's header (third kept record),
    repeats within a file suffixed '__2', '__3', ..."""
    hdr = kept.filter(F.col("path").rlike(TEXT_EXTENSIONS_RE))
    cells = header_cells(hdr, "kept_no", 2)
    base = cells.select("path", "pos", F.expr(N.slug_base("raw")).alias("base"))
    w = Window.partitionBy("path", "base").orderBy("pos")
    k = F.row_number().over(w)
    return base.select(
        "path",
        "pos",
        F.when(k == 1, F.col("base")).otherwise(F.concat(F.col("base"), F.lit("__"), k.cast("string"))).alias("slug"),
    )


def match_headers_fuzzy(slugs: DataFrame, canonical: list[str] = CANONICAL_HEADERS, threshold: float = 0.86) -> DataFrame:
    """(slug, mapped, ratio) for each distinct slug: canonical slugs map to themselves with
    ratio 1.0; others to their most similar canonical name when the ratio reaches the threshold."""
    distinct = slugs.select("slug").distinct()
    is_canon = F.col("slug").isin(*canonical)
    scored = distinct.withColumn("best", F.when(~is_canon, best_header_udf(canonical)(F.col("slug"))))
    canon_arr = F.array(*[F.lit(c) for c in canonical])
    best_name = F.get(canon_arr, F.col("best.pos"))
    ratio = F.when(is_canon, F.lit(1.0)).otherwise(F.coalesce(F.col("best.score"), F.lit(0.0)))
    mapped = F.when(is_canon, F.col("slug")).when(ratio >= threshold, best_name).otherwise(F.col("slug"))
    return scored.select("slug", mapped.alias("mapped"), ratio.alias("ratio"))


# Payer-scoped classifier names: a pattern with the payer's key, and the field if the name has none.
PAYER_NAMES = [
    ("^standard_charge(?:_(.+))?_(negotiated_dollar|negotiated_percentage|negotiated_algorithm|methodology)$", None),
    ("^estimated_amount_(.+)$", "estimated_amount"),
    ("^additional_payer_notes_(.+)$", "additional_payer_notes"),
]


def _payer_key_field(name):
    """(key, field) of a payer-scoped name, else NULLs. A charge column that names no payer has
    the key 'standard_charge'."""
    keys, fields = [], []
    for pattern, field in PAYER_NAMES:
        key = F.trim(F.regexp_replace(F.regexp_extract(name, pattern, 1), "_+", "_"), F.lit("_"))
        keys.append(F.when(name.rlike(pattern), F.coalesce(F.nullif(key, F.lit("")), F.lit("standard_charge"))))
        fields.append(F.when(name.rlike(pattern), F.lit(field) if field else F.regexp_extract(name, pattern, 2)))
    return F.coalesce(*keys), F.coalesce(*fields)


def classify_layout(mapped_names: DataFrame, heads: DataFrame) -> DataFrame:
    """(path, layout, payer_groups, payer_fields, max_code_index) per text file.

    ``mapped_names`` has (path, name) after fuzzy mapping; ``heads`` has (path, records).
    """
    names = mapped_names.select("path", "name").distinct()
    key, field = _payer_key_field(F.col("name"))
    code_re = "^code_(\\d+)(?:$|__\\d+)"
    per_name = names.select(
        "path",
        "name",
        key.alias("key"),
        field.alias("field"),
        F.when(F.col("name").rlike(code_re), F.regexp_extract("name", code_re, 1).cast("double")).alias("ci"),
    )
    per_file = per_name.groupBy("path").agg(
        F.count_distinct("key").alias("G"),
        F.count_distinct("key", "field").alias("T"),
        F.coalesce(F.max("ci"), F.lit(0)).alias("M"),
        F.collect_set("name").alias("names"),
    )

    def has_all(required):
        return F.size(F.array_except(F.array(*[F.lit(x) for x in required]), F.col("names"))) == 0

    G, T, M = F.col("G"), F.col("T"), F.col("M")
    wide = (T >= 15) | (G >= 5) | ((T >= 6) & (M >= 2)) | (
        F.array_contains("names", "billing_class") & (T >= 3) & (M >= 2)
    )
    label = (
        F.when(wide, F.lit("wide"))
        .when(has_all(TALL_HEADERS), F.lit("single_payer_multi_code"))
        .when(has_all(LONG_HEADERS), F.lit("long"))
    )
    labelled = per_file.select(
        "path", label.alias("layout"), G.cast("int").alias("payer_groups"), T.cast("int").alias("payer_fields"),
        F.least(M, F.lit(2**31 - 1)).cast("int").alias("max_code_index"),
    )
    text_files = heads.filter(F.col("path").rlike(TEXT_EXTENSIONS_RE)).select("path", "records")
    out = text_files.join(labelled, "path", "left")
    return out.select(
        "path",
        F.when(F.col("records") >= 3, F.col("layout")).alias("layout"),
        F.coalesce("payer_groups", F.lit(0)).alias("payer_groups"),
        F.coalesce("payer_fields", F.lit(0)).alias("payer_fields"),
        F.coalesce("max_code_index", F.lit(0)).alias("max_code_index"),
    )


def classify(kept: DataFrame, heads: DataFrame) -> DataFrame:
    """Slug, suffix, fuzzy-map and label every text file's header."""
    slugs = slug_headers(kept)
    mapping = match_headers_fuzzy(slugs)
    mapped = slugs.join(mapping, "slug").select("path", F.col("mapped").alias("name"))
    return classify_layout(mapped, heads)


# ---------------------------------------------------------------- preamble keys


def canonicalize_meta_keys(kept: DataFrame) -> DataFrame:
    """(raw, token, field, files): every distinct non-NULL key of record 0."""
    keys = kept.filter(F.col("kept_no") == 0).select("path", F.explode("cells").alias("raw")).filter(
        F.col("raw").isNotNull()
    )
    agg = keys.groupBy("raw").agg(F.count_distinct("path").alias("files"))
    tokens = agg.select("raw", F.expr(N.meta_key_token("raw")).alias("token"), "files")
    return tokens.select("raw", "token", F.expr(N.meta_field("token")).alias("field"), "files")
