"""DuckDB SQL text for the cleaning and naming rules, used to state some jobs' results as
plain SQL over the same tables (an independent check of the Spark plans)."""

from __future__ import annotations

from chargegrid.schemas import CHARGE_COLUMNS, NA_TOKENS, PAYER_STOP_WORDS

# Python's whitespace set as an RE2 character class body.
WS_CLASS = "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"


def q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS_CLASS}]+|[{WS_CLASS}]+$', '', 'g')"


def normalize(x: str) -> str:
    t = strip(f"replace({x}, chr(65279), '')")
    na = ", ".join(q(v) for v in NA_TOKENS)
    return f"(CASE WHEN {x} IN ({na}) THEN NULL WHEN lower({t}) IN ('', 'nan', 'none') THEN NULL ELSE {t} END)"


def scrub(x: str) -> str:
    return f"replace(replace({x}, ',', ''), '%', '')"


def payer_key(x: str) -> str:
    s = f"translate(lower(coalesce({x}, '')), '_-', '  ')"
    s = f"regexp_replace({s}, '[^\\pL\\pN_{WS_CLASS}]', ' ', 'g')"
    toks = f"regexp_split_to_array({strip(s)}, '[{WS_CLASS}]+')"
    stops = ", ".join(q(w) for w in PAYER_STOP_WORDS)
    return f"array_to_string(list_sort(list_distinct(list_filter({toks}, lambda t: t <> '' AND t NOT IN ({stops})))), ' ')"


def charge_select(exprs: dict[str, str]) -> str:
    """SELECT list of the 19 charge columns, with expressions for some of them."""
    return ", ".join(f"{exprs.get(c, c)} AS {c}" for c in CHARGE_COLUMNS)
