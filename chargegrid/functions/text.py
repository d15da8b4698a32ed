"""SQL expressions for cell text: trimming, null-like tokens, amounts and title case.

Helpers take the SQL text of an input expression (a column name, ``cells[3]``, a lambda
variable) and return SQL text, so a whole cleaning projection is parsed by Spark in one
call and stays inside whole-stage generated code. :func:`col` turns text into a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargegrid.schemas import NA_TOKENS, NULL_WORDS

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus the four
# information separators U+001C..U+001F. WS is a regex class body, WS_CHARS the characters.
WS = "\\s\\x{1C}-\\x{1F}"
BOM = "\ufeff"
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def lit(s: str) -> str:
    """A Spark SQL string literal for any Python string."""
    out = []
    for ch in s:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif 32 <= ord(ch) < 127:
            out.append(ch)
        else:
            out.append("\\u%04x" % ord(ch))
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def col(sql: str) -> Column:
    return F.expr(sql)


def in_list(values) -> str:
    return ", ".join(lit(v) for v in values)


_WS_LIT = lit(WS_CHARS)
_NA_LIST = in_list(NA_TOKENS)
_NULL_WORDS = in_list(["", *NULL_WORDS])


def strip_ws(x: str) -> str:
    """Remove leading and trailing whitespace (Unicode, including no-break spaces)."""
    return f"btrim({x}, {_WS_LIT})"


def strip_text(x: str) -> str:
    """Remove every byte-order mark, then surrounding whitespace."""
    return f"btrim(replace({x}, {lit(BOM)}, ''), {_WS_LIT})"


def normalize_cell(x: str) -> str:
    """NULL for null-like text, otherwise the trimmed text.

    A value equal (with case, before trimming) to one of the NA tokens is NULL; else it is
    trimmed of whitespace and BOMs and is NULL when empty or 'nan' / 'none' in any case.
    """
    t = strip_text(x)
    return f"(CASE WHEN {x} IN ({_NA_LIST}) THEN NULL WHEN lower({t}) IN ({_NULL_WORDS}) THEN NULL ELSE {t} END)"


def is_nulllike(x: str) -> str:
    """True for a non-NULL value that :func:`normalize_cell` turns into NULL."""
    return f"({x} IS NOT NULL AND {normalize_cell(x)} IS NULL)"


def scrub(x: str) -> str:
    """Delete every ',' and '%'; nothing else changes."""
    return f"translate({x}, ',%', '')"


def clean_amount(x: str) -> str:
    """Amount text: normalized, without ',' and '%', normalized again (so a lone '%' is NULL)."""
    return normalize_cell(scrub(normalize_cell(x)))


def title_case(x: str) -> str:
    """Python-style title case: upper-case a letter that starts the text or follows a
    non-letter (digits included), lower-case the other letters."""
    chars = f"split({x}, '')"
    letter = lit("^\\p{L}$")
    return (
        f"array_join(transform({chars}, (ch, i) -> CASE WHEN i = 0 OR NOT coalesce(get({chars}, i - 1) RLIKE "
        f"{letter}, false) THEN upper(ch) ELSE lower(ch) END), '')"
    )


def decimal_text(x: str) -> str:
    """Amount text as a number: surrounding whitespace, '$' and ',' removed, kept only when it
    then reads as digits with an optional fraction; otherwise NULL."""
    s = f"translate({strip_ws(x)}, '$,', '')"
    pattern = lit("^[0-9]+(\\.[0-9]+)?$")
    return f"(CASE WHEN {s} RLIKE {pattern} THEN CAST({s} AS DOUBLE) END)"
