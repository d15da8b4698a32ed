"""Reshaping: per-file layouts, the code-family and payer-group unpivots, payer/plan labels,
preamble metadata and the composite charge load.

A layout is one row per file: the header record's number and width, the file's delimiter,
the position of each named charge column, the code families and the payer groups (each
with its payer, plan and measure positions). Data records join their file's layout once;
the two unpivots are then ``explode`` generators over small per-file arrays, so the plan
has the same shape whatever the number of files or layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions.names import meta_field, meta_key_token, split_label
from chargegrid.functions.text import clean_amount, ident, in_list, normalize_cell, strip_ws
from chargegrid.operators.files import repair_cells
from chargegrid.schemas import (
    AMOUNT_COLUMNS,
    CHARGE_COLUMNS,
    META_FIELDS,
    NA_TOKENS,
    PAYER_MEASURES,
    PRICE_COLUMNS,
)

NAMED_COLUMNS = CHARGE_COLUMNS[:-1]
MAX_DICTIONARY_ROWS = 10_000


def bounded_values(df: DataFrame, column: str, limit: int = MAX_DICTIONARY_ROWS) -> list:
    """Collect one column of a small dictionary table, refusing tables over ``limit`` rows."""
    rows = df.select(column).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"dictionary table has more than {limit} rows; refusing to collect it")
    return [r[0] for r in rows]


def split_payer_plan(labels: DataFrame, prefixes: list[str], column: str = "label") -> DataFrame:
    """(label, payer, plan) for each distinct non-NULL label."""
    distinct = labels.select(F.col(column).alias("label")).filter(F.col("label").isNotNull()).distinct()
    payer, plan = split_label("label", prefixes)
    return distinct.select("label", F.expr(payer).alias("payer"), F.expr(plan).alias("plan"))


def build_layout(names: DataFrame, headers: DataFrame, prefixes: list[str], header_boundary: bool = False) -> DataFrame:
    """One row per file: header_no, w, delimiter, pos_<column>, families, groups.

    ``names`` is the output of :func:`chargegrid.operators.headers.loader_names`;
    ``headers`` is (path, header_no, w, delimiter). Header cells are dealt out by file once;
    the named positions, code families and payer groups are then groupings within each
    file, so the work grows with the header's width. The n-th column of a payer label and
    measure belongs to the label's n-th group.

    A label is split into payer and plan by the longest known prefix. With ``header_boundary``,
    headers that name both in parts of their own are taken at their word, and groups are told
    apart by payer and plan instead of the label.
    """
    cells = names.repartition("path")
    named = cells.groupBy("path").agg(*[F.min(F.when(F.col("name") == c, F.col("pos"))).alias(f"pos_{c}") for c in NAMED_COLUMNS])
    families = (
        cells.withColumn("code_index", F.coalesce("ci", "ti")).where("code_index IS NOT NULL")
        .groupBy("path", "code_index")
        .agg(F.expr("min(pos) FILTER (WHERE ci IS NOT NULL) AS code_pos"), F.expr("min(pos) FILTER (WHERE ti IS NOT NULL) AS type_pos"))
        .groupBy("path").agg(F.array_sort(F.collect_list(F.struct("code_index", "code_pos", "type_pos"))).alias("families"))
    )
    payer, plan = split_label("label", prefixes)
    scoped = cells.where("label IS NOT NULL")
    if header_boundary:
        scoped = scoped.withColumns({"payer": F.expr(f"CASE WHEN bounded THEN payer ELSE {payer} END"),
                                     "plan": F.expr(f"CASE WHEN bounded THEN plan ELSE {plan} END")})
        scoped = scoped.withColumn("label", F.to_json(F.array("payer", "plan")))
    repeats = Window.partitionBy("path", "label", "measure").orderBy("pos")
    parts = ("payer", "plan") if header_boundary else (payer, plan)
    groups = (
        scoped.withColumn("occurrence", F.row_number().over(repeats))
        .groupBy("path", "label", "occurrence")
        .agg(F.first("payer").alias("payer"), F.first("plan").alias("plan"),
             *[F.min(F.when(F.col("measure") == m, F.col("pos"))).alias(m) for m in PAYER_MEASURES])
        .selectExpr("path", "label", "occurrence", f"{parts[0]} AS payer", f"{parts[1]} AS plan", *PAYER_MEASURES)
        .groupBy("path").agg(F.collect_list(F.struct("label", "occurrence", "payer", "plan", *PAYER_MEASURES)).alias("groups"))
    )
    layout = named.join(families, "path", "left").join(groups, "path", "left")
    return headers.join(layout, "path", "left")


def data_rows(kept: DataFrame, layout: DataFrame) -> DataFrame:
    """Data records (after each file's header) joined to their layout, repaired to width."""
    recs = kept.select("path", "kept_no", "cells", "width")
    j = recs.join(layout, "path").filter(F.col("kept_no") > F.col("header_no"))
    return j.withColumn("data_no", F.col("kept_no") - F.col("header_no") - 1).withColumn(
        "cells", repair_cells(F.col("cells"), F.col("w"), F.col("delimiter"))
    )


RECORD_COLUMNS = [c for c in NAMED_COLUMNS if c not in ("code", "code_type", "payer_name", "plan_name", *PAYER_MEASURES)]


def _at(pos: str) -> str:
    return f"get(cells, {pos})"


def code_slots() -> str:
    """SQL: cleaned (code_index, code, code_type) per code family, or one slot read by name."""
    per_family = (
        "transform(families, f -> named_struct('code_index', f.code_index, "
        f"'code', {normalize_cell(_at('f.code_pos'))}, 'code_type', {normalize_cell(_at('f.type_pos'))}))"
    )
    by_name = (
        "array(named_struct('code_index', CAST(NULL AS STRING), "
        f"'code', {normalize_cell(_at('pos_code'))}, 'code_type', {normalize_cell(_at('pos_code_type'))}))"
    )
    return f"CASE WHEN size(families) > 0 THEN {per_family} ELSE {by_name} END"


def _measure(v: str, m: str, amounts: bool = True) -> str:
    return clean_amount(v) if amounts and m in AMOUNT_COLUMNS else normalize_cell(v)


def payer_slots(amounts: bool = True) -> str:
    """SQL: cleaned (label, payer_name, plan_name, measures) per payer group, or one slot read
    by name when the file has no payer-scoped columns."""
    per_group = (
        "transform(groups, g -> named_struct('label', g.label, "
        f"'payer_name', {normalize_cell('g.payer')}, 'plan_name', {normalize_cell('g.plan')}, "
        + ", ".join(f"'{m}', {_measure(_at(f'g.{m}'), m, amounts)}" for m in PAYER_MEASURES)
        + "))"
    )
    by_name = (
        "array(named_struct('label', CAST(NULL AS STRING), "
        f"'payer_name', {normalize_cell(_at('pos_payer_name'))}, 'plan_name', {normalize_cell(_at('pos_plan_name'))}, "
        + ", ".join(f"'{m}', {_measure(_at(f'pos_{m}'), m, amounts)}" for m in PAYER_MEASURES)
        + "))"
    )
    return f"CASE WHEN size(groups) > 0 THEN {per_group} ELSE {by_name} END"


def with_codes(rows: DataFrame) -> DataFrame:
    """One row per code family (or one row per record without families): code_index, code,
    code_type, cleaned. Cleaning happens inside the generator's input, once per slot."""
    keep = [c for c in rows.columns if c != "families"]
    return rows.select(*keep, F.inline(F.expr(code_slots())))


def with_record_columns(rows: DataFrame) -> DataFrame:
    """Cleaned per-record charge columns (description, setting, gross, ...), once per record."""
    cols = [f"{_measure(_at(f'pos_{c}'), c)} AS {c}" for c in RECORD_COLUMNS]
    return rows.selectExpr(*[ident(c) for c in rows.columns], *cols)


def with_payers(rows: DataFrame, amounts: bool = True) -> DataFrame:
    """One row per payer group (or one row per record without groups); with ``amounts`` the
    amount measures also lose ',' and '%'."""
    keep = [c for c in rows.columns if c != "groups"]
    return rows.select(*keep, F.inline(F.expr(payer_slots(amounts))))


def unpivot_codes(rows: DataFrame) -> DataFrame:
    """(path, data_no, code_index, code, code_type)."""
    return with_codes(rows).select("path", "data_no", F.col("code_index").try_cast("int"), "code", "code_type")


def unpivot_payers(rows: DataFrame) -> DataFrame:
    """(path, data_no, label, payer_name, plan_name, five measures)."""
    measures = [
        "standard_charge_negotiated_dollar", "standard_charge_negotiated_percentage",
        "standard_charge_negotiated_algorithm", "estimated_amount", "standard_charge_methodology",
    ]
    return with_payers(rows, amounts=False).select("path", "data_no", "label", "payer_name", "plan_name", *measures)


def unpivot_rows(rows: DataFrame, code_types: list[str] | None = None) -> DataFrame:
    """Both unpivots with every charge column cleaned; with ``code_types``, rows of other code
    types are dropped between the two unpivots, before they multiply by the payer groups."""
    coded = with_codes(rows)
    if code_types is not None:
        coded = coded.filter(F.col("code_type").isin(*code_types))
    slim = coded.select("path", "data_no", "cells", "groups", *[f"pos_{c}" for c in RECORD_COLUMNS],
                        "pos_payer_name", "pos_plan_name", *[f"pos_{m}" for m in PAYER_MEASURES],
                        "code", "code_type")
    full = with_payers(with_record_columns(slim))
    return full.select(
        "path", "data_no", *NAMED_COLUMNS, F.substring_index("path", "/", -1).alias("source_file")
    )


def has_code() -> Column:
    return F.expr("code IS NOT NULL OR code_type IS NOT NULL")


def priced_cpt(code_types: list[str] = ("CPT",)) -> Column:
    """Exact code-type test and at least one filled standard charge column."""
    any_price = " OR ".join(f"{ident(c)} IS NOT NULL" for c in PRICE_COLUMNS)
    return F.expr(f"code_type IN ({in_list(code_types)}) AND ({any_price})")


def charges_from_rows(rows: DataFrame, code_types: list[str] = ("CPT",), keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot data rows of files with layouts into priced charge rows: 19 columns, after those
    of ``keep`` (path, data_no)."""
    out = unpivot_rows(rows, list(code_types)).filter(priced_cpt(code_types))
    return out.select(*keep, *CHARGE_COLUMNS)


# ---------------------------------------------------------------- metadata


def meta_value(x: str) -> str:
    """Preamble value SQL: NA tokens NULL, else trimmed, empty NULL."""
    t = strip_ws(x)
    return f"(CASE WHEN {x} IN ({in_list(NA_TOKENS)}) OR {t} = '' THEN NULL ELSE {t} END)"


def extract_metadata(heads: DataFrame) -> DataFrame:
    """One metadata row per file from its first two kept records; the rightmost key of a field
    wins, even with a NULL value. Files with fewer than two records get NULL fields."""
    pairs = heads.filter((F.col("records") >= 2) & F.col("r0").isNotNull()).select(
        "path", F.posexplode("r0").alias("pos", "key"), "r1"
    )
    pairs = pairs.filter(F.col("key").isNotNull()).selectExpr(
        "path", "pos", f"{meta_key_token('key')} AS token", f"{meta_value('get(r1, pos)')} AS value"
    ).selectExpr("path", "pos", f"{meta_field('token')} AS field", "value").filter(F.col("field").isNotNull())
    per = pairs.groupBy("path").agg(
        *[
            F.max_by(F.col("value"), F.when(F.col("field") == f, F.col("pos"))).alias(f)
            for f in META_FIELDS
        ]
    )
    out = heads.select("path").join(per, "path", "left")
    return out.select("path", *META_FIELDS, F.substring_index("path", "/", -1).alias("source_file"))
