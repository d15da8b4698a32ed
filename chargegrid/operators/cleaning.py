"""Cleaning, projection and filters on the 19-column charges table.

All are narrow column expressions: they run map-side in whole-stage generated code and
never shuffle, so they cost one pass over the table at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.functions import duck
from chargegrid.functions.text import clean_amount, ident, normalize_cell, scrub
from chargegrid.schemas import AMOUNT_COLUMNS, CHARGE_COLUMNS, PRICE_COLUMNS, WATCHLIST_CODES


def normalize_cells(charges: DataFrame) -> DataFrame:
    """Trim every cell and turn null-like text into NULL."""
    return charges.select(*[F.expr(normalize_cell(ident(c))).alias(c) for c in CHARGE_COLUMNS])


def clean_numeric(normalized: DataFrame) -> DataFrame:
    """Remove ',' and '%' from the seven amount columns of normalized rows, then normalize
    them again (so a lone '%' is NULL)."""
    return normalized.select(
        *[
            (F.expr(normalize_cell(scrub(ident(c)))) if c in AMOUNT_COLUMNS else F.col(c)).alias(c)
            for c in CHARGE_COLUMNS
        ]
    )


def clean_charges(charges: DataFrame) -> DataFrame:
    """normalize_cells then clean_numeric in one projection."""
    return charges.select(
        *[
            F.expr(clean_amount(ident(c)) if c in AMOUNT_COLUMNS else normalize_cell(ident(c))).alias(c)
            for c in CHARGE_COLUMNS
        ]
    )


def scrub_values(charges: DataFrame) -> DataFrame:
    """Delete every ',' and '%' in every column; nothing else changes."""
    return charges.select(*[F.expr(scrub(ident(c))).alias(c) for c in charges.columns])


def conform(df: DataFrame, source_file: str | None = None) -> DataFrame:
    """The fixed charge schema: missing columns as NULL text, extra ones dropped, in order."""
    cols = []
    for c in CHARGE_COLUMNS:
        if c == "source_file" and source_file is not None:
            cols.append(F.lit(source_file).alias(c))
        elif c in df.columns:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return df.select(*cols)


def filter_has_code(charges: DataFrame) -> DataFrame:
    """Rows with a code or a code type."""
    return charges.filter(F.col("code").isNotNull() | F.col("code_type").isNotNull())


def filter_priced_cpt(charges: DataFrame, code_types: list[str] = ("CPT",)) -> DataFrame:
    """Rows whose code type equals an accepted type exactly and that have at least one filled
    standard charge column ('0' counts; estimated_amount does not)."""
    any_price = F.lit(False)
    for c in PRICE_COLUMNS:
        any_price = any_price | F.col(c).isNotNull()
    return charges.filter(F.col("code_type").isin(*code_types) & any_price)


def select_codes(charges: DataFrame, codes: list[str] | None = WATCHLIST_CODES) -> DataFrame:
    """description, code, code_type, payer_name for the listed codes (exact), or all rows."""
    out = charges.select("description", "code", "code_type", "payer_name")
    if codes is None:
        return out
    return out.filter(F.col("code").isin(*codes))


# DuckDB statements of the same results over the raw charges table ``loaded_charges``.
NORMALIZED_CHARGES_SQL = (
    "SELECT " + duck.charge_select({c: duck.normalize(c) for c in CHARGE_COLUMNS}) + " FROM loaded_charges"
)
CLEAN_NUMERIC_CHARGES_SQL = (
    "SELECT " + duck.charge_select({c: duck.normalize(duck.scrub(c)) for c in AMOUNT_COLUMNS})
    + f" FROM ({NORMALIZED_CHARGES_SQL}) n"
)
SCRUBBED_CHARGES_SQL = "SELECT " + duck.charge_select({c: duck.scrub(c) for c in CHARGE_COLUMNS}) + " FROM loaded_charges"
CHARGES_WITH_CODE_SQL = f"SELECT * FROM ({NORMALIZED_CHARGES_SQL}) n WHERE code IS NOT NULL OR code_type IS NOT NULL"
PRICED_CPT_CHARGES_SQL = (
    f"SELECT * FROM ({CLEAN_NUMERIC_CHARGES_SQL}) c WHERE code_type = 'CPT' AND ("
    + " OR ".join(f"{c} IS NOT NULL" for c in PRICE_COLUMNS) + ")"
)
WATCHLIST_ROWS_SQL = (
    "SELECT description, code, code_type, payer_name FROM loaded_charges WHERE code IN ("
    + ", ".join(duck.q(c) for c in WATCHLIST_CODES) + ")"
)
ALL_CHARGES_SQL = "SELECT " + duck.charge_select({}) + " FROM loaded_charges"
