"""Raw price files: catalog, dialect profiling and positional record scans.

The landing folder arrives as a binary-file listing: one row per file with ``path``,
``modification_time``, ``length`` and ``content``. Everything here works on that
DataFrame, so the same code serves a Parquet snapshot of the listing, a
``spark.read.format("binaryFile")`` scan of a real folder, or a stream of arriving files.

Encoding and delimiter are profiled with column expressions over the first 8 KiB of
each file. Splitting a file's bytes into CSV records is the one step that runs in
Python: each file's content is already a single binary value in a single task, so a
``mapInArrow`` task decodes it and runs the standard library's C tokenizer over it,
streaming positional records out in Arrow batches. Every later step (validation,
header analysis, unpivots, cleaning) is plain Spark over the record table.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.schemas import RECORD_SCHEMA

# Functions that run in Python workers ship by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_BYTES = 8192
DELIMITERS = [",", ";", "\t", "|"]
PY_ENCODINGS = {"utf-8": "utf-8", "cp1252": "cp1252", "latin-1": "latin-1"}
# Arrow batches of records handed back to Spark.
_BATCH_ROWS = 4096
# Width of the per-file dialect marker row emitted by the parser; empty lines have width 0.
DIALECT_MARKER = -1


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a binary-file listing saved as Parquet (path, modification_time, length, content)."""
    return spark.read.parquet(path)


def read_landing_folder(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """List a real landing folder with Spark's binary-file source, recursively, as a listing
    (path, modification_time, length, content). Paths are the source's file URIs."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return listing.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def glob_to_regex(glob: str) -> str:
    """Case-sensitive glob on a file name: '*' any text, '?' one character."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E")
    return "(?s)\\A" + "".join(out) + "\\z"


def name_matches(path: Column, glob: str) -> Column:
    return file_name(path).rlike(glob_to_regex(glob))


def file_catalog(files: DataFrame, name_glob: str = "*.csv") -> DataFrame:
    """One row per file whose name matches the glob; contents are never read."""
    name = file_name(F.col("path"))
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    return files.filter(name_matches(F.col("path"), name_glob)).select(
        "path",
        name.alias("name"),
        ext.alias("extension"),
        F.col("length").cast("bigint").alias("length"),
        "modification_time",
    )


def _sample(content: Column) -> Column:
    return F.substring(content, 1, SAMPLE_BYTES)


def _trimmed_utf8_sample(content: Column, length: Column) -> Column:
    """First 8 KiB, less a UTF-8 character cut at the end when the file is longer."""
    hexed = F.hex(_sample(content))
    cut = F.regexp_replace(
        hexed,
        "(?:[C-F][0-9A-F]|[E-F][0-9A-F][89AB][0-9A-F]|F[0-7][89AB][0-9A-F][89AB][0-9A-F])$",
        "",
    )
    return F.when(length > SAMPLE_BYTES, F.unhex(cut)).otherwise(_sample(content))


def encoding_expr(content: Column, length: Column) -> Column:
    """'utf-8' if the sample decodes as UTF-8, else 'cp1252' unless it has a byte cp1252 leaves
    undefined, else 'latin-1'."""
    sample = _trimmed_utf8_sample(content, length)
    as_latin1 = F.decode(sample, "ISO-8859-1")
    return (
        F.when(F.is_valid_utf8(sample.cast("string")), F.lit("utf-8"))
        .when(~as_latin1.rlike("[\\x{81}\\x{8D}\\x{8F}\\x{90}\\x{9D}]"), F.lit("cp1252"))
        .otherwise(F.lit("latin-1"))
    )


def bom_expr(content: Column) -> Column:
    return F.coalesce(F.hex(F.substring(content, 1, 3)) == F.lit("EFBBBF"), F.lit(False))


def profile_encoding(files: DataFrame) -> DataFrame:
    """One row per file: its encoding and whether it starts with a UTF-8 byte-order mark."""
    return files.select(
        "path",
        encoding_expr(F.col("content"), F.col("length")).alias("encoding"),
        bom_expr(F.col("content")).alias("has_bom"),
    )


def delimiter_expr(content: Column, length: Column) -> Column:
    """Pick ',', ';', TAB or '|' from the first 8 KiB.

    Counting works on bytes read as ISO-8859-1: the four candidates, quotes and line feeds
    are ASCII, and no multi-byte UTF-8 or cp1252 character contains an ASCII byte, so the
    counts equal those on properly decoded text.
    """
    text = F.decode(_sample(content), "ISO-8859-1")
    # When the file is longer than the sample, its last line is cut: drop it.
    tail = F.substring_index(text, "\n", -1)
    whole_lines = F.when(
        length > SAMPLE_BYTES,
        F.substring(text, F.lit(1), F.length(text) - F.length(tail)),
    ).otherwise(text)
    unquoted = F.regexp_replace(whole_lines, '"[^"]*"', "")
    lines = F.split(unquoted, "\\n")

    def score(d: str) -> Column:
        counts = F.transform(lines, lambda ln: F.length(ln) - F.length(F.replace(ln, F.lit(d), F.lit(""))))
        nonzero = F.array_sort(F.filter(counts, lambda c: c > 0))
        # Longest run of equal values in the sorted counts = frequency of the most common count.
        runs = F.aggregate(
            nonzero,
            F.struct(F.lit(-1).alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("best")),
            lambda acc, c: F.struct(
                c.alias("prev"),
                F.when(c == acc["prev"], acc["run"] + 1).otherwise(F.lit(1)).alias("run"),
                F.greatest(acc["best"], F.when(c == acc["prev"], acc["run"] + 1).otherwise(F.lit(1))).alias("best"),
            ),
        )
        return runs["best"]

    scored = F.array(*[
        F.struct(score(d).alias("score"), F.lit(-i).alias("rank"), F.lit(d).alias("delimiter"))
        for i, d in enumerate(DELIMITERS)
    ])
    return F.array_max(scored)["delimiter"]


def profile_delimiter(files: DataFrame) -> DataFrame:
    """One row per file: the delimiter whose per-line count is most consistent."""
    return files.select("path", delimiter_expr(F.col("content"), F.col("length")).alias("delimiter"))


def profile_dialect(files: DataFrame) -> DataFrame:
    """Files with their encoding, BOM flag and delimiter added (content kept for parsing)."""
    return files.select(
        "path",
        "content",
        encoding_expr(F.col("content"), F.col("length")).alias("encoding"),
        bom_expr(F.col("content")).alias("has_bom"),
        delimiter_expr(F.col("content"), F.col("length")).alias("delimiter"),
    )


def _as_single_bytes(error: UnicodeError) -> tuple[str, int]:
    """Characters for bytes that the file's encoding does not have: cp1252's, else latin-1's."""
    bad = error.object[error.start : error.end]
    try:
        return bad.decode("cp1252"), error.end
    except UnicodeDecodeError:
        return bad.decode("latin-1"), error.end


def _records_of(content: bytes, encoding: str, has_bom: bool, delimiter: str, limit, kept_limit=None):
    """Yield (record_no, kept_no, cells, width) for one file, in file order; decoding goes no
    further than the records asked for.

    record_no numbers non-empty lines' records; kept_no numbers records that hold a
    non-whitespace character. Empty lines are yielded with width 0 and no numbers, so
    that callers can count them.
    """
    data = io.BytesIO(content)
    data.seek(3 if has_bom else 0)
    reader = csv.reader(
        io.TextIOWrapper(data, PY_ENCODINGS.get(encoding, "utf-8"), errors="single_bytes", newline=""),
        delimiter=delimiter,
        quotechar='"',
        doublequote=True,
        escapechar=None,
        skipinitialspace=False,
        strict=False,
    )
    record_no = 0
    kept_no = 0
    for row in reader:
        if not row:
            yield None, None, [], 0
            continue
        if record_no == limit or kept_no == kept_limit:
            return
        cells = [c if c != "" else None for c in row]
        blank = all(c is None or c.strip() == "" for c in cells)
        yield record_no, (None if blank else kept_no), cells, len(cells)
        record_no += 1
        if not blank:
            kept_no += 1


_ARROW_RECORDS = pa.schema([
    ("path", pa.string()), ("record_no", pa.int64()), ("kept_no", pa.int64()), ("cells", pa.list_(pa.string())), ("width", pa.int32()),
])


def _record_rows(path, content: bytes, encoding: str, has_bom: bool, delimiter: str, limit=None, kept_limit=None, mark=True):
    """Rows of one file: with ``mark`` first a dialect marker (width -1), so that one pass over the
    bytes serves both the per-file dialect table and the records."""
    if mark:
        yield path, None, None, [encoding, "true" if has_bom else "false", delimiter], DIALECT_MARKER
    for record in _records_of(content, encoding, has_bom, delimiter or ",", limit, kept_limit):
        yield path, *record


def _in_batches(rows):
    csv.field_size_limit(sys.maxsize)
    codecs.register_error("single_bytes", _as_single_bytes)
    while held := list(itertools.islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), _ARROW_RECORDS)], schema=_ARROW_RECORDS)


def record_batches(path: str, content: bytes, encoding: str, has_bom: bool, delimiter: str, mark: bool):
    """Arrow batches with the records of one file or part of a file."""
    return _in_batches(_record_rows(path, content, encoding, has_bom, delimiter, mark=mark))


def rows_of(batches):
    """Rows of Arrow batches as dictionaries, one at a time. Rows hold whole files, so a batch is never
    copied as a whole, and it is let go before the next one arrives."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]
        del batch


def _parse_batches(batches, limit, kept_limit):
    files = (row for row in rows_of(batches) if row["content"] is not None)
    return _in_batches(row for f in files for row in _record_rows(
        f["path"], f["content"], f["encoding"], bool(f["has_bom"]), f["delimiter"], limit, kept_limit))


def dialect_rows(records: DataFrame) -> DataFrame:
    """(path, encoding, has_bom, delimiter) from the parser's per-file marker rows."""
    marks = records.filter(F.col("width") == DIALECT_MARKER)
    return marks.selectExpr("path", "cells[0] AS encoding", "cells[1] = 'true' AS has_bom", "cells[2] AS delimiter")


def parse_records(dialects: DataFrame, limit: int | None = None, kept_limit: int | None = None) -> DataFrame:
    """Split every profiled file into positional records, keeping empty-line markers
    (width 0) and one dialect marker per file (width -1).

    ``dialects`` is the output of :func:`profile_dialect`. With ``limit``, parsing of a
    file stops after that many records, with ``kept_limit`` after that many that are not
    blank (bounded head reads).
    """
    src = dialects.select("path", "content", "encoding", "has_bom", "delimiter")
    return src.mapInArrow(lambda it: _parse_batches(it, limit, kept_limit), RECORD_SCHEMA)


def scan_records(files: DataFrame, name_glob: str = "*.csv", limit: int | None = None) -> DataFrame:
    """Records of the files whose name matches, including empty-line markers (width 0)."""
    return parse_records(profile_dialect(files.filter(name_matches(F.col("path"), name_glob))), limit)


def scan_csv(files: DataFrame, name_glob: str = "*.csv", positions: list[int] | None = None) -> DataFrame:
    """One row per CSV record: path, record_no, cells (empty field NULL, untrimmed), width.

    With ``positions``, cells keeps only those 0-based positions (NULL where a record is
    shorter); width stays the record's own field count.
    """
    return positional(scan_records(files, name_glob), positions)


def positional(records: DataFrame, positions: list[int] | None = None) -> DataFrame:
    """Records without markers, as :func:`scan_csv` gives them."""
    recs = records.filter(F.col("record_no").isNotNull())
    cells = F.col("cells")
    if positions is not None:
        cells = F.array(*[F.get(F.col("cells"), p) for p in positions])
    return recs.select("path", "record_no", cells.alias("cells"), "width")


def scan_head(files: DataFrame, n: int, name_glob: str = "*.csv") -> DataFrame:
    """The first ``n`` records of every matching file; parsing stops there."""
    recs = scan_records(files, name_glob, limit=n).filter(F.col("record_no").isNotNull())
    return recs.select("path", "record_no", "cells", "width")


# DuckDB statement of the '*.csv' catalog over ``price_files``.
CSV_CATALOG_SQL = (
    "SELECT path, regexp_extract(path, '[^/]*$') AS name, "
    "CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0 "
    "THEN lower(regexp_extract(path, '[^.]*$')) ELSE '' END AS extension, "
    "length, modification_time FROM price_files WHERE regexp_extract(path, '[^/]*$') LIKE '%.csv'"
)
