"""Personal data found by anchor expansion.

An automaton finds the characters and words that personal data cannot do without: at-signs,
plus signs, digits, URL schemes and account cues. A small parser then reads the text around
each anchor and checks what it finds. Text without anchors is only passed over once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account")
CUES = {"iban": "iban", "account": "account", "acct": "account", "konto": "account", "compte": "account", "cuenta": "account"}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'()*+,;=:-]++@[A-Za-z0-9.-]++")
_IBAN = re.compile(r"[ :#=.-]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?|#))?[ :#=.-]{0,3}([0-9](?:[ -]?[0-9]){5,19})(?![0-9])")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _iban_checks(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def build_anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    for word, kind in {"@": "at", "+": "plus", "://": "scheme"}.items():
        anchors.add_word(word, (kind, len(word)))
    for cue, kind in CUES.items():
        for spelling in (cue, cue.upper(), cue.capitalize()):
            anchors.add_word(spelling, (kind, len(spelling)))
    anchors.make_automaton()
    return anchors


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by kind and then start.

    Spans of one kind do not overlap: each search goes on where the last match ended, also
    when that match failed its check.
    """
    spans: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)
    for last, (anchor, _) in anchors.iter(text):
        if anchor == "digit":
            if last >= done["card"]:
                found = _DIGITS.match(text, last)
                done["card"] = found.end() if found else last + 1
                if found:
                    digits = found[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and luhn(digits):
                        spans.append(("card", last, found.end()))
            if last >= done["ip"]:
                found = _DOTTED.match(text, last)
                if found:
                    done["ip"] = found.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
                        spans.append(("ip", last, found.end()))
                else:
                    end = last + 1
                    while end < len(text) and "0" <= text[end] <= "9":
                        end += 1
                    done["ip"] = end
        elif anchor == "at":
            start = last
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            found = _DOMAIN.match(text, last + 1) if start < last else None
            if found:
                done["email"] = found.end()
                spans.append(("email", start, found.end()))
        elif anchor == "plus":
            found = _PHONE.match(text, last)
            if found and 8 <= sum("0" <= c <= "9" for c in found[0]) <= 15:
                spans.append(("phone", last, found.end()))
        elif anchor == "scheme":
            found = _LOGIN.match(text, last + 1)
            if found:
                spans.append(("login", last + 1, found.end()))
        elif last >= done[anchor]:
            found = (_IBAN if anchor == "iban" else _ACCOUNT).match(text, last + 1)
            if found and (anchor != "iban" or _iban_checks(found[1])):
                done[anchor] = found.end(1)
                spans.append((anchor, found.start(1), found.end(1)))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_spans(text: Column) -> Column:
    """Array of (kind, start, end) for a text column; NULL and empty texts have none."""

    @F.pandas_udf(T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = build_anchors()
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t or "", anchors)] for t in texts], dtype=object)

    return spans(text)


def redact(text: str | None, anchors: ahocorasick.Automaton) -> str | None:
    """The text with each personal span replaced by its kind in brackets, such as [EMAIL].
    Overlapping spans are replaced together, under the kind of the first."""
    spans = sorted(find_spans(text or "", anchors), key=lambda s: (s[1], -s[2]))
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redacted(text: Column) -> Column:
    """A text column without its personal data; NULL stays NULL."""

    @F.pandas_udf(T.StringType())
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = build_anchors()
        for texts in batches:
            yield pd.Series([redact(t, anchors) for t in texts], dtype=object)

    return clean(text)


def span_digests(docs: DataFrame) -> DataFrame:
    """Counts of emails, IPs, cards and phones per document, a digest of their places, and all
    spans as ``kind:start:end`` joined by commas."""
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    base = of(*BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(told(base).cast("binary"), 256).alias("base_sha256"), told(F.col("found")).alias("spans"))
