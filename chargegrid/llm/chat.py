"""Chat formatting: conversations rendered in a turn template that parses back exactly.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Each rendering is parsed again and
compared with its source; a conversation whose texts contain the template's own control
strings does not come back, and is rendered anew with those strings escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = r"<\|(\\*)(turn|text|end)\|>"
_ESCAPED = r"<\|\\(\\*)(turn|text|end)\|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, escaped ones included."""
    return F.regexp_replace(text, _CONTROL, r"<|$1\\$2|>")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, _ESCAPED, r"<|$1$2|>")


def parse_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from formatted conversations; a malformed turn is NULL."""

    def turn(segment: Column) -> Column:
        parts = F.split(segment, r"<\|text\|>|<\|end\|>")
        whole = (F.size(parts) == 3) & (F.get(parts, F.lit(2)) == "")
        return F.when(whole, F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(F.get(parts, F.lit(1))).alias("text")))

    segments = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(segments, F.lit(2), F.size(segments)), turn)


def _pieces(turns: Column, written) -> Column:
    """Consecutive pieces of the rendering, each marked as trained on or not."""

    def turn(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(TURN), written(t["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("in_loss")),
            F.struct(written(t["text"]).alias("text"), (t["role"] == "assistant").alias("in_loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("in_loss")),
        )

    return F.flatten(F.transform(turns, turn))


def _joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted and pieces.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered
    by turn number (NULL first), then role, then text, so repeated rows stay and ties have one
    order. NULL roles and texts are empty; rows without a conv_id form one conversation.
    ``pieces`` cuts ``formatted`` into consecutive parts; ``in_loss`` marks assistant texts,
    the only parts a model is trained to produce. A conversation is one output value, so its
    turns meet in one task; its size is that of the value returned.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    grouped = turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", source.alias("turns"))
    plain = grouped.withColumn("plain", _pieces(F.col("turns"), lambda x: x))
    kept = parse_turns(_joined(F.col("plain"))) == F.col("turns")
    chosen = plain.withColumn("pieces", F.when(kept, F.col("plain")).otherwise(_pieces(F.col("turns"), escape)))
    formatted = chosen.withColumn("formatted", _joined(F.col("pieces")))
    checked = F.when(parse_turns(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not parse back: "), F.col("conv_id").cast("string"))))
    return formatted.select("conv_id", F.size("turns").cast("long").alias("n_turns"), checked.alias("formatted"), "pieces")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from the formatted output.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per parsed turn),
    loss_chars and loss_sha256 (the unescaped text of the pieces in the loss, joined) and
    formatted_chars.
    """
    out = format_conversations(turns)
    parsed = parse_turns(F.col("formatted"))
    loss = F.array_join(F.transform(F.filter("pieces", lambda p: p["in_loss"]), lambda p: unescape(p["text"])), "")
    read = out.select("conv_id", "formatted", parsed.alias("parsed"), loss.alias("loss"))
    told = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("parsed").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
