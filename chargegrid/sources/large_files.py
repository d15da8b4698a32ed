"""Records of files too large for one task, parsed block by block.

A line may start inside a quoted cell, so a block alone does not tell where its records start. Files
are cut into blocks at line ends. Each block works out how it leaves the quotes, open or closed,
for either way of entering them; running through a file's blocks in order then gives every block's
true state. The bytes before a block's first record go to the block where that record began, and
each block is parsed by the tokenizer that also reads small files. Record numbers are the block's
own plus the sums of those before it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.schemas import RECORD_SCHEMA
from chargegrid.session import materialize
from chargegrid.sources.price_files import parse_records, profile_dialect, record_batches, rows_of

# Functions that run in Python workers ship by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 64 << 20
_DIALECT = "encoding string, has_bom boolean, delimiter string"


def read_quotes(data: bytes, delimiter: bytes, inside: bool) -> tuple[bool, int]:
    """Whether a block that begins with a line ends inside a quoted cell, and where its first
    record starts (-1: nowhere), given whether it begins inside one. A quote opens a cell only
    at its very start, and two quotes within a cell stand for one."""
    at, start, opens = 0, -1 if inside else 0, delimiter + b"\r\n"
    while True:
        quote = data.find(b'"', at)
        if inside:
            if quote < 0:
                return True, start
            if data[quote + 1 : quote + 2] == b'"':
                at = quote + 2
            else:
                inside, at, outside_from = False, quote + 1, quote + 1
            continue
        while quote > 0 and data[quote - 1] not in opens:
            quote = data.find(b'"', quote + 1)
        if start < 0:
            line_end = data.find(b"\n", outside_from, quote if quote >= 0 else len(data))
            if 0 <= line_end < len(data) - 1:
                start = line_end + 1
        if quote < 0:
            return False, start
        inside, at = True, quote + 1


def _cut(block_bytes: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            data, start, block = row.pop("content"), 0, 0
            while start < len(data):
                end = data.find(b"\n", min(start + block_bytes, len(data)) - 1) + 1 or len(data)
                yield pa.RecordBatch.from_pylist([row | {"block": block, "data": data[start:end]}])
                start, block = end, block + 1
    return emit


def _enter_and_leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in rows_of([batch]):
            delimiter = row["delimiter"].encode()
            closed, _ = read_quotes(row["data"], delimiter, False)
            opened, start = read_quotes(row["data"], delimiter, True)
            rows.append({"path": row["path"], "block": row["block"], "after_closed": closed, "after_open": opened, "start": start})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("path", pa.string()), ("block", pa.int64()), ("after_closed", pa.bool_()), ("after_open", pa.bool_()), ("start", pa.int64())]))


def _parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of blocks whose pieces arrive one after another."""

    def blocks():
        held = None
        for row in rows_of(batches):
            if held and (held["path"], held["owner"]) == (row["path"], row["owner"]):
                held["pieces"].append(row["data"])
            else:
                if held:
                    yield held
                held = row | {"pieces": [row["data"]]}
        if held:
            yield held

    for block in blocks():
        first = block["owner"] == 0
        content = b"".join(block["pieces"])
        for batch in record_batches(block["path"], content, block["encoding"], first and block["has_bom"], block["delimiter"], mark=first):
            yield batch.append_column("block", pa.array([block["owner"]] * len(batch), pa.int64()))


def parse_large(dialects: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows that :func:`chargegrid.sources.price_files.parse_records` gives, with many tasks
    for one file."""
    source = dialects.select("path", "content", "encoding", "has_bom", "delimiter")
    blocks = source.mapInArrow(_cut(block_bytes), f"path string, {_DIALECT}, block long, data binary")
    blocks = materialize(blocks.repartition("path", "block"))
    quotes = blocks.mapInArrow(_enter_and_leave, "path string, block long, after_closed boolean, after_open boolean, start long")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    states = quotes.withColumn("earlier", F.collect_list(F.struct("after_closed", "after_open")).over(before)).select(
        "path", "block", "start", F.expr("aggregate(earlier, false, (open, b) -> IF(open, b.after_open, b.after_closed))").alias("open"))
    states = states.select("path", "block", F.when(F.col("open"), F.col("start")).otherwise(0).cast("int").alias("start"))
    owner = F.max(F.when(F.col("start") >= 0, F.col("block"))).over(before)
    states = states.withColumn("owner", owner)
    # What comes before a block's first record, then the rest; a block without a start has no rest.
    pieces = F.array(F.struct("owner", F.expr("IF(start < 0, data, substring(data, 1, start))").alias("data")),
                     F.struct(F.col("block").alias("owner"), F.expr("IF(start < 0, X'', substring(data, start + 1))").alias("data")))
    dealt = blocks.join(states, ["path", "block"]).select("path", "block", "encoding", "has_bom", "delimiter", F.inline(pieces)).where("length(data) > 0")
    dealt = dealt.repartition("path", "owner").sortWithinPartitions("path", "owner", "block")
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA)
    parsed = materialize(dealt.select("path", "owner", "encoding", "has_bom", "delimiter", "data").mapInArrow(_parse_pieces, f"{names}, block long"))
    counts = parsed.groupBy("path", "block").agg(F.count("record_no").alias("records"), F.count("kept_no").alias("kept"))
    offsets = counts.select("path", "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("records", "kept")])
    return parsed.join(offsets, ["path", "block"]).select(
        "path", (F.col("record_no") + F.col("records")).alias("record_no"), (F.col("kept_no") + F.col("kept")).alias("kept_no"), "cells", "width")


def all_records(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Records and markers of all ``files``. Files of up to ``block_bytes`` are parsed where they are
    read, larger ones in blocks."""
    listing = files.select("path", "length", "content")
    if listing.where(F.col("length") > block_bytes).select("path").isEmpty():
        return parse_records(profile_dialect(listing))
    large = F.coalesce(F.col("length") > block_bytes, F.lit(False))
    return parse_records(profile_dialect(listing.where(~large))).unionByName(parse_large(profile_dialect(listing.where(large)), block_bytes))
