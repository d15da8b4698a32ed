"""The charges table with types, free of repeated rows, and reports on its prices.

A row's key is a digest of its 19 text columns. Equal rows, as retried loads leave them, have equal
keys and count once, within a load and across loads into one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.functions.text import clean_amount, ident, normalize_cell, strip_ws
from chargegrid.schemas import AMOUNT_COLUMNS, CHARGE_COLUMNS

# Checks of prices that contradict each other: a row fails where the first is above the second.
PRICE_CHECKS = {
    "min_above_max": ("standard_charge_min", "standard_charge_max"),
    "rate_below_min": ("standard_charge_min", "standard_charge_negotiated_dollar"),
    "rate_above_max": ("standard_charge_negotiated_dollar", "standard_charge_max"),
    "cash_above_gross": ("standard_charge_discounted_cash", "standard_charge_gross"),
}


def row_key() -> Column:
    """Digest of a charge row's 19 columns; NULL differs from any text."""
    return F.unhex(F.md5(F.to_json(F.array(*CHARGE_COLUMNS)).cast("binary")))


def amount(cleaned: str) -> str:
    """SQL: the number that cleaned amount text states once '$', ',' and '%' are gone, else NULL."""
    digits = strip_ws(f"translate({cleaned}, '$,%', '')")
    return f"(CASE WHEN {digits} RLIKE '^[0-9]+([.][0-9]+)?$' THEN CAST({digits} AS DOUBLE) END)"


def typed_charges(standardized: DataFrame) -> DataFrame:
    """One typed row for each distinct charge row, after its ``row_key``.

    ``standardized`` has the 19 text columns and ``payer_match``. Text is cleaned, code types are
    upper-case, settings lower-case. ``unreadable_amounts`` counts amount cells that hold text
    but no number.
    """
    text = [c for c in CHARGE_COLUMNS if c not in AMOUNT_COLUMNS]
    cleaned = {c: clean_amount(ident(c)) if c in AMOUNT_COLUMNS else normalize_cell(ident(c)) for c in CHARGE_COLUMNS}
    once = standardized.select(*CHARGE_COLUMNS, "payer_match").distinct()
    rows = once.select(row_key().alias("row_key"), *[F.expr(sql).alias(c) for c, sql in cleaned.items()], "payer_match")
    unreadable = " + ".join(f"CAST({c} IS NOT NULL AND {amount(c)} IS NULL AS INT)" for c in AMOUNT_COLUMNS)
    case = {"code_type": F.upper("code_type"), "setting": F.lower("setting")}
    columns = [(case.get(c, F.col(c)) if c in text else F.expr(amount(c))).alias(c) for c in CHARGE_COLUMNS]
    return rows.select("row_key", *columns, "payer_match", F.expr(unreadable).alias("unreadable_amounts"))


def _both(check: str) -> str:
    a, b = PRICE_CHECKS[check]
    return f"{a} IS NOT NULL AND {b} IS NOT NULL"


def _fails(check: str) -> str:
    a, b = PRICE_CHECKS[check]
    return f"coalesce({a} > {b}, false)"


def contradicting_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that fail a price check, with ``failed_checks``, the names of those."""
    names = F.array_compact(F.array(*[F.expr(f"CASE WHEN {_fails(c)} THEN '{c}' END") for c in PRICE_CHECKS]))
    return typed.withColumn("failed_checks", names).where(F.size("failed_checks") > 0)


def charge_consistency(typed: DataFrame) -> DataFrame:
    """(source_file, check_name, checked, failed): for each file and price check, the rows that
    have both prices, and those of them that fail. One grouping by file counts all checks."""
    counts = typed.groupBy("source_file").agg(
        *[F.expr(f"count_if({_both(c)}) AS {c}_checked") for c in PRICE_CHECKS], *[F.expr(f"count_if({_fails(c)}) AS {c}_failed") for c in PRICE_CHECKS])
    rows = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(f"{c}_checked").alias("checked"), F.col(f"{c}_failed").alias("failed")) for c in PRICE_CHECKS])
    return counts.select("source_file", F.inline(rows)).where("checked > 0")


def cash_price_advantage(typed: DataFrame) -> DataFrame:
    """(code, payer_match, compared, cash_lower, mean_saving): how often and by how much the cash
    price of a CPT code is below the rate that a payer negotiated."""
    cash, rate = F.col("standard_charge_discounted_cash"), F.col("standard_charge_negotiated_dollar")
    rows = typed.where((F.col("code_type") == "CPT") & F.col("code").isNotNull() & F.col("payer_match").isNotNull() & cash.isNotNull() & rate.isNotNull())
    return rows.groupBy("code", "payer_match").agg(
        F.count("*").alias("compared"), F.count_if(cash < rate).alias("cash_lower"), F.avg(F.when(cash < rate, rate - cash)).alias("mean_saving"))
