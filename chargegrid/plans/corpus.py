"""A landing folder and the per-file tables derived from it, built once per job.

Parsing a file into records is the expensive step, so a :class:`Corpus` parses every
file once and writes the records to a working folder; validation, header analysis and the
unpivots then read those records.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators import files as FO
from chargegrid.operators import headers as H
from chargegrid.operators import reshape as R
from chargegrid.session import new_run_dir, remove_run_dir, saved
from chargegrid.sources import price_files as PF
from chargegrid.sources.large_files import all_records

CSV_GLOB = "*.csv"
HEAD_RECORDS = 3  # two preamble records and the header


class Corpus:
    """Derived tables of one landing folder listing (path, modification_time, length, content).

    With ``heads_only``, each file is parsed as far as its third non-blank record: enough for
    headers, layouts, preambles and the gate's verdict, but not for row counts. With
    ``header_boundary``, wide files' own headers split payer and plan where they can.

    The tables live in a working folder of their own. Used as a context manager, a corpus
    deletes that folder at the end; results must have been written by then.
    """

    def __init__(self, spark: SparkSession, files: DataFrame, prefixes: list[str] | None = None, heads_only: bool = False,
                 header_boundary: bool = False):
        self.spark = spark
        self.files = files
        self.prefixes = prefixes or []
        self.heads_only = heads_only
        self.header_boundary = header_boundary
        self.folder = new_run_dir(spark, "working")
        self.tables = 0

    def __enter__(self) -> Corpus:
        return self

    def __exit__(self, *error) -> None:
        remove_run_dir(self.spark, self.folder)

    # ------------------------------------------------------------ parsing

    def _keep(self, df: DataFrame) -> DataFrame:
        """Work a table out once for all steps that read it."""
        self.tables += 1
        return saved(df, f"{self.folder}/table-{self.tables}")

    @cached_property
    def dialects(self) -> DataFrame:
        """(path, encoding, has_bom, delimiter) of every file; one small row per file, taken
        from the parser's marker rows so file bytes are read once."""
        return self._keep(PF.dialect_rows(self.records))

    @cached_property
    def records(self) -> DataFrame:
        """Records of every file, empty-line and dialect markers included.

        A file is parsed inside one task (its bytes are one value), in the same pass that
        profiles its encoding and delimiter, and where the listing has it: only the bytes of
        large files are shuffled, block by block. Whole files' records are then dealt out by
        (path, record_no), so a file holding a large share of all rows is spread over every
        task downstream.
        """
        dialects = PF.profile_dialect(self.files.select("path", "length", "content"))
        if self.heads_only:
            return self._keep(PF.parse_records(dialects, kept_limit=HEAD_RECORDS))
        return self._keep(all_records(self.files).repartition("path", "record_no"))

    def records_of(self, glob: str = CSV_GLOB) -> DataFrame:
        return self.records.filter(PF.name_matches(F.col("path"), glob))

    def kept_of(self, glob: str = CSV_GLOB) -> DataFrame:
        """Non-blank records of matching files."""
        return self.records_of(glob).filter(F.col("kept_no").isNotNull())

    def heads_of(self, glob: str = CSV_GLOB) -> DataFrame:
        return FO.file_heads(self.records_of(glob), self.files, glob)

    # ------------------------------------------------------------ gate

    @cached_property
    def gate(self) -> DataFrame:
        """(path, status, reason, blank_rows) of every '*.csv' file."""
        return self._keep(FO.gate_files(self.heads_of(CSV_GLOB)))

    @cached_property
    def accepted(self) -> DataFrame:
        return self.gate.filter(F.col("status") == FO.ACCEPTED).select("path")

    def accepted_kept(self) -> DataFrame:
        return self.kept_of(CSV_GLOB).join(self.accepted, "path", "left_semi")

    # ------------------------------------------------------------ headers and layouts

    def first_records(self, kept: DataFrame) -> DataFrame:
        """The first three kept records of every file: the only ones header detection needs.
        Kept, so the large record table is scanned once for all header work."""
        return self._keep(kept.filter(F.col("kept_no") < 3).select("path", "kept_no", "cells", "width"))

    def header_info(self, first: DataFrame, header_no) -> DataFrame:
        """(path, header_no, w, delimiter, cells); ``header_no`` is 2 or a per-file table
        (path, header_no)."""
        if isinstance(header_no, int):
            hdr = first.filter(F.col("kept_no") == header_no).select(
                "path", F.lit(header_no).alias("header_no"), F.col("width").alias("w"), "cells"
            )
        else:
            hdr = first.join(header_no, "path").filter(F.col("kept_no") == F.col("header_no")).select(
                "path", "header_no", F.col("width").alias("w"), "cells"
            )
        return hdr.join(self.dialects.select("path", "delimiter"), "path", "left")

    def header_names(self, info: DataFrame) -> DataFrame:
        """(path, pos, name, ...) loader names of each file's header record."""
        cells = info.select("path", F.posexplode("cells").alias("pos", "raw")).select(
            "path", F.col("pos").cast("int").alias("pos"), "raw"
        )
        return H.loader_names(cells)

    def _rows(self, kept: DataFrame, listing: DataFrame | None) -> DataFrame:
        """Repaired data rows joined to their layout; the header is record 2, or chosen by
        score between records 0 and 2 when ``listing`` is given."""
        first = self.first_records(kept)
        if listing is None:
            info = self.header_info(first, 2)
        else:
            chosen = H.detect_header_row(first, listing, "kept_no")
            info = self.header_info(first, chosen.select("path", F.col("header_record").alias("header_no")))
        info = self._keep(info)
        names = self._keep(self.header_names(info))
        layout = self._keep(R.build_layout(names, info.drop("cells"), self.prefixes, self.header_boundary))
        return R.data_rows(kept, layout)

    def accepted_names(self) -> DataFrame:
        return self.header_names(self.header_info(self.first_records(self.accepted_kept()), 2))

    def accepted_rows(self) -> DataFrame:
        """Repaired data rows of accepted files, header at the third kept record."""
        return self._rows(self.accepted_kept(), None)

    def load_rows(self) -> DataFrame:
        """Repaired data rows of every '*.csv' file, header at record 0 or 2 by score."""
        listing = self.files.filter(PF.name_matches(F.col("path"), CSV_GLOB)).select("path")
        return self._rows(self.kept_of(CSV_GLOB), listing)

    def load_charges(self, keep_path: bool = False) -> DataFrame:
        return R.charges_from_rows(self.load_rows(), keep=("path",) if keep_path else ())

    def ingest_charges(self, keep_path: bool = False) -> DataFrame:
        """Charges of accepted files only (gated ingest)."""
        return R.charges_from_rows(self._rows(self.accepted_kept(), self.accepted), keep=("path",) if keep_path else ())

    # ------------------------------------------------------------ classification and metadata

    def classification(self) -> DataFrame:
        glob = "*"
        kept = self.kept_of(glob)
        heads = FO.file_heads(self.records_of(glob), self.files, glob)
        return H.classify(kept, heads)

    def metadata(self, glob: str = CSV_GLOB) -> DataFrame:
        return R.extract_metadata(self.heads_of(glob))
