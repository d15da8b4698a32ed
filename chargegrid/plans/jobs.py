"""Runnable jobs over a folder of tables, one per query.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the landing listing
``price_files``, the warehouse tables ``loaded_charges`` and ``hospital_meta``, and the
payer dictionaries ``payer_canonical``, ``payer_rules`` and ``payer_prefixes``, each as
``<name>.parquet``. Jobs return a DataFrame; jobs that also write tables or files put them
in a fresh folder under the session's output root (see :mod:`chargegrid.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.text import decimal_text
from chargegrid.operators import cleaning as C
from chargegrid.operators import files as FO
from chargegrid.operators import headers as H
from chargegrid.operators import hospitals as HO
from chargegrid.operators import payers as P
from chargegrid.operators import price_index as PI
from chargegrid.operators import reconcile as RC
from chargegrid.operators import reports as RP
from chargegrid.operators import reshape as R
from chargegrid.operators import shared_prices as SP
from chargegrid.operators import typed as TY
from chargegrid.plans import editions as E
from chargegrid.plans import loads as L
from chargegrid.plans.corpus import CSV_GLOB, Corpus
from chargegrid.schemas import CHARGE_COLUMNS, META_COLUMNS
from chargegrid.session import new_run_dir, saved, table_path
from chargegrid.sources import price_files as PF
from chargegrid.sources import sinks as S
from chargegrid.sources.large_files import all_records
from chargegrid.streaming import ingest as ST


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _prefixes(spark: SparkSession, tables_dir: str) -> list[str]:
    return R.bounded_values(_table(spark, tables_dir, "payer_prefixes"), "prefix")


def corpus(spark: SparkSession, tables_dir: str, with_prefixes: bool = False, glob: str = CSV_GLOB, heads_only: bool = False) -> Corpus:
    """The landing listing's files whose names match, read no further than the job needs."""
    files = _table(spark, tables_dir, "price_files").where(PF.name_matches(F.col("path"), glob))
    return Corpus(spark, files, _prefixes(spark, tables_dir) if with_prefixes else None, heads_only)


# ---------------------------------------------------------------- sources


def file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files named '*.csv' across the landing tree, without contents."""
    return PF.file_catalog(_table(spark, tables_dir, "price_files"), CSV_GLOB)


def profile_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.profile_encoding(_table(spark, tables_dir, "price_files"))


def profile_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.profile_delimiter(_table(spark, tables_dir, "price_files"))


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.positional(all_records(corpus(spark, tables_dir).files))


def scan_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three records of every '*.csv' file (the validation read)."""
    return PF.scan_head(_table(spark, tables_dir, "price_files"), 3, CSV_GLOB)


# ---------------------------------------------------------------- file analysis


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(spark, tables_dir)
    return FO.drop_blank_rows(c.records_of(CSV_GLOB)).select("path", "record_no", "cells")


def validate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FO.validate_files(corpus(spark, tables_dir).heads_of(CSV_GLOB))


def gate_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's verdict on every '*.csv' file. Copies of rejected files are written with their
    reasons, and the accepted files' records without blank ones."""
    c = corpus(spark, tables_dir)
    run = new_run_dir(spark, "gate_price_files")
    L.write_quarantine(c.gate, c.files, f"{run}/quarantine")
    c.accepted_kept().select("path", F.col("kept_no").alias("record_no"), "cells").write.parquet(f"{run}/accepted")
    return c.gate


def strip_preamble(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(spark, tables_dir)
    return FO.strip_preamble(c.kept_of(CSV_GLOB), c.accepted)


def repair_ragged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(spark, tables_dir)
    kept = c.accepted_kept()
    data = FO.strip_preamble(kept, c.accepted)
    return FO.repair_ragged_rows(data, FO.header_widths(kept, c.dialects))


def strip_and_repair_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-first repaired records of every accepted file, written per file with a per-file
    count of repaired rows."""
    c = corpus(spark, tables_dir)
    kept = c.accepted_kept()
    widths = FO.header_widths(kept, c.dialects)
    rows = FO.repair_ragged_rows(FO.strip_preamble(kept, c.accepted), widths)
    run = new_run_dir(spark, "strip_and_repair_files")
    header = kept.filter(F.col("kept_no") == 2).select("path", F.lit(-1).cast("bigint").alias("data_no"), "cells",
                                                       F.lit(False).alias("repaired"))
    S.write_partitioned(header.unionByName(rows).withColumn("file_id", F.sha1("path")), f"{run}/records", ["file_id"], order_by=("data_no",))
    written = spark.read.parquet(f"{run}/records")
    counts = written.groupBy("path").agg(F.count_if("repaired").alias("repaired_rows"))
    counts.write.parquet(f"{run}/repaired_counts")
    return written.filter(F.col("data_no") >= 0).select(
        "path", F.col("data_no").alias("record_no"), "cells", "repaired"
    )


def detect_header_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(spark, tables_dir, heads_only=True)
    listing = c.files.filter(PF.name_matches(F.col("path"), CSV_GLOB))
    return H.detect_header_row(FO.csv_records(c.records_of(CSV_GLOB)), listing, "record_no")


def standardize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(spark, tables_dir, heads_only=True)
    return H.standardize_headers(FO.csv_records(c.records_of(CSV_GLOB)))


def standardize_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader names of every accepted file's header. The files are written with those names and
    without their notes columns; copies of files without a readable header go to ``failed``."""
    c = corpus(spark, tables_dir)
    run = new_run_dir(spark, "standardize_file_headers")
    names = saved(c.accepted_names().select("path", "pos", "name"), f"{run}/names")
    S.write_renamed_files(c.accepted_kept(), names, f"{run}/renamed")
    L.write_quarantine(c.gate, c.files, f"{run}/failed")
    return names


def detect_code_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.detect_code_families(corpus(spark, tables_dir, heads_only=True).accepted_names())


def detect_payer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.detect_payer_groups(corpus(spark, tables_dir, heads_only=True).accepted_names())


def slug_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.slug_headers(corpus(spark, tables_dir, glob="*", heads_only=True).kept_of("*"))


def match_headers_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.match_headers_fuzzy(H.slug_headers(corpus(spark, tables_dir, glob="*", heads_only=True).kept_of("*")))


def classify_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus(spark, tables_dir, glob="*", heads_only=True).classification().select("path", "layout")


def canonicalize_meta_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.canonicalize_meta_keys(corpus(spark, tables_dir, heads_only=True).kept_of(CSV_GLOB))


def extract_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus(spark, tables_dir, glob="*", heads_only=True).metadata("*")


# ---------------------------------------------------------------- reshaping


def unpivot_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unpivot_codes(corpus(spark, tables_dir, True).accepted_rows())


def unpivot_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unpivot_payers(corpus(spark, tables_dir, True).accepted_rows())


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = corpus(spark, tables_dir, True).accepted_rows()
    cols = [F.get(F.col("cells"), F.col(f"pos_{c}")).alias(c) for c in CHARGE_COLUMNS[:-1]]
    return rows.select(
        "path", F.col("data_no").cast("bigint"), *cols, F.substring_index("path", "/", -1).alias("source_file")
    )


def load_charges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Charge rows of every '*.csv' file, written to ``target`` partitioned by file and read
    back, with each file's row counts in ``counts``. A re-run on one target replaces every
    file's rows."""
    target = target or new_run_dir(spark, "load_charges")
    load = L.new_load_id()
    with corpus(spark, tables_dir, True) as c:
        rows = c.load_rows()
        L.write_charges(R.charges_from_rows(rows, keep=("path", "data_no")), target, load)
        written = spark.read.schema("path string, data_no long").parquet(f"{target}/charges/load={load}")
        L.file_counts(rows, written).write.parquet(f"{target}/counts/{load}")
        L.mark_loaded(c.files, target, load)
    return L.current_charges(spark, target).select(*CHARGE_COLUMNS)


def payer_plan_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge rows as :func:`load_charges` gives them, but with payer and plan split where a wide
    file's own headers split them."""
    files = _table(spark, tables_dir, "price_files").where(PF.name_matches(F.col("path"), CSV_GLOB))
    run = new_run_dir(spark, "payer_plan_boundary")
    with Corpus(spark, files, _prefixes(spark, tables_dir), header_boundary=True) as c:
        return saved(c.load_charges(), run)


def _files_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _table(spark, tables_dir, "price_files").where(PF.name_matches(F.col("path"), CSV_GLOB))
    return files.join(HO.one_file_per_content(files), "path", "left_semi")


def hospital_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitals compared by their negotiated rates for each CPT code, from the raw files that the
    gate accepts. Copies of a file count once."""
    files = _files_once(spark, tables_dir)
    run = new_run_dir(spark, "hospital_price_comparison")
    with Corpus(spark, files, _prefixes(spark, tables_dir)) as c:
        return saved(HO.hospital_price_comparison(c.ingest_charges(keep_path=True), c.metadata()), run)


def hospital_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expensive each hospital is overall, allowing for the codes and payers it has rates for.
    Copies of a file count once."""
    rules, canon = _payer_dictionaries(spark, tables_dir)
    run = new_run_dir(spark, "hospital_price_index")
    rate = F.expr(decimal_text("standard_charge_negotiated_dollar")).alias("rate")
    with Corpus(spark, _files_once(spark, tables_dir), _prefixes(spark, tables_dir)) as c:
        charges = saved(c.ingest_charges(keep_path=True).select("path", "code", "payer_name", rate), f"{run}/rates")
        return saved(PI.hospital_price_index(P.standardize_payers(charges, rules, canon), c.metadata()), f"{run}/index")


def shared_price_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accepted files that publish largely the same prices."""
    with corpus(spark, tables_dir, True) as c:
        prices = saved(SP.file_prices(c.ingest_charges(keep_path=True)), new_run_dir(spark, "shared_price_lists"))
    return SP.shared_price_lists(prices)


def priced_cpt_codes_by_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which priced CPT codes each payer and plan has in each file, from the raw files."""
    charges = corpus(spark, tables_dir, True).load_charges()
    return charges.groupBy("source_file", "payer_name", "plan_name", "code").agg(
        F.count("*").alias("charge_rows")
    )


# ---------------------------------------------------------------- charges table


def _charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "loaded_charges").select(*CHARGE_COLUMNS)


def normalize_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_cells(_charges(spark, tables_dir))


def clean_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_numeric(C.normalize_cells(_charges(spark, tables_dir)))


def scrub_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.scrub_values(_charges(spark, tables_dir))


def filter_has_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.filter_has_code(C.normalize_cells(_charges(spark, tables_dir)))


def filter_priced_cpt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.filter_priced_cpt(C.clean_charges(_charges(spark, tables_dir)))


def select_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.select_codes(_charges(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_values(_charges(spark, tables_dir), "payer_name")


def retry_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.retry_duplicate_report(_charges(spark, tables_dir))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.missing_value_profile(_charges(spark, tables_dir))


def export_watchlist_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the watch-list rows as CSV with a header and read them back."""
    out = new_run_dir(spark, "export_watchlist_codes")
    rows = C.select_codes(_charges(spark, tables_dir))
    S.write_csv(rows, out)
    return S.read_csv(spark, out, ["description", "code", "code_type", "payer_name"])


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole charges table as gzip CSV with a header and read it back."""
    out = new_run_dir(spark, "export_csv")
    S.write_csv(_charges(spark, tables_dir), out, compression="gzip")
    return S.read_csv(spark, out, CHARGE_COLUMNS)


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the charges to a new warehouse table and read the table back."""
    name = "charges_" + new_run_dir(spark, "append_table").rsplit("-", 1)[-1]
    return S.append_table(spark, _charges(spark, tables_dir), name, CHARGE_COLUMNS)


# ---------------------------------------------------------------- payers


def _payer_dictionaries(spark: SparkSession, tables_dir: str):
    rules = _table(spark, tables_dir, "payer_rules")
    canon = P.canonical_keys(_table(spark, tables_dir, "payer_canonical"))
    return rules, canon


def normalize_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_payer(_charges(spark, tables_dir))


def split_payer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.split_payer_plan(_charges(spark, tables_dir), _prefixes(spark, tables_dir), "payer_name")


def match_payer_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.match_payer_rules(_charges(spark, tables_dir), _table(spark, tables_dir, "payer_rules"))


def match_payer_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, canon = _payer_dictionaries(spark, tables_dir)
    return P.match_payer_fuzzy(_charges(spark, tables_dir), rules, canon)


def build_payer_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every distinct raw payer name once and save the mapping for later loads."""
    rules, canon = _payer_dictionaries(spark, tables_dir)
    out = new_run_dir(spark, "payer_mapping")
    P.build_payer_mapping(_charges(spark, tables_dir), rules, canon).write.parquet(out)
    return spark.read.parquet(out)


def apply_payer_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, canon = _payer_dictionaries(spark, tables_dir)
    charges = _charges(spark, tables_dir)
    mapping = saved(P.build_payer_mapping(charges, rules, canon), new_run_dir(spark, "payer_mapping"))
    out = P.apply_payer_mapping(charges, mapping)
    return out.select("description", "code", "code_type", "payer_name", "plan_name", "source_file",
                      "payer_match", "match_score")


def _standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, canon = _payer_dictionaries(spark, tables_dir)
    return P.standardize_payers(_charges(spark, tables_dir), rules, canon)


def standardize_payer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize every charge row's payer and write the result as CSV with a header."""
    run = new_run_dir(spark, "standardize_payer_names")
    std = saved(_standardized(spark, tables_dir), f"{run}/table")
    S.write_csv(std, f"{run}/export")
    return std


def standardize_payers_two_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass 1 maps distinct names (saved as a table); pass 2 rewrites every row; the result
    is exported as gzip CSV."""
    rules, canon = _payer_dictionaries(spark, tables_dir)
    charges = _charges(spark, tables_dir)
    run = new_run_dir(spark, "standardize_payers_two_pass")
    P.build_payer_mapping(charges, rules, canon).write.parquet(f"{run}/mapping")
    mapping = spark.read.parquet(f"{run}/mapping")
    result = saved(P.standardize_two_pass(charges, mapping), f"{run}/table")
    S.write_csv(result, f"{run}/export", compression="gzip")
    return result


def learn_canonical_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.learn_canonical_payers(_charges(spark, tables_dir))


def standardize_payers_auto_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    charges = _charges(spark, tables_dir)
    learned = P.learn_canonical_payers(charges)
    canon = P.canonical_keys(learned.select("name", F.col("rank").alias("ord")))
    std = P.standardize_payers(charges, _table(spark, tables_dir, "payer_rules"), canon)
    return std.select("description", "code", "payer_name", "source_file", "payer_clean", "payer_match", "match_score")


def unmatched_payer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.unmatched_payer_report(_standardized(spark, tables_dir))


def payer_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, canon = _payer_dictionaries(spark, tables_dir)
    charges = _charges(spark, tables_dir)
    return RP.payer_match_summary(charges, P.name_mapping(charges, rules, canon))


def payer_coverage_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.payer_coverage_by_file(_standardized(spark, tables_dir))


def negotiated_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.negotiated_rate_summary(_standardized(spark, tables_dir))


def negotiated_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.negotiated_rate_quantiles(_standardized(spark, tables_dir))


def rate_outliers_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negotiated rates far (3x) from the median of the same CPT code and canonical payer."""
    return RP.rate_outliers(_standardized(spark, tables_dir))


def build_typed_charges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The charges table with types and without repeated rows, kept at ``target``. A later run on
    one target adds only rows that it does not have."""
    return _typed(spark, tables_dir, target or new_run_dir(spark, "typed_charges")).drop("row_key")


def _typed(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    return L.add_new_rows(TY.typed_charges(_standardized(spark, tables_dir)), target)


def charge_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each loaded file whose prices contradict each other, counted by check. The rows
    are set aside in ``failing``, with the names of the checks they fail."""
    run = new_run_dir(spark, "charge_consistency_audit")
    typed = _typed(spark, tables_dir, f"{run}/typed")
    TY.contradicting_rows(typed).write.parquet(f"{run}/failing")
    return TY.charge_consistency(typed)


def cash_price_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where paying cash costs less than the rate a payer negotiated, how often and by how much."""
    return TY.cash_price_advantage(TY.typed_charges(_standardized(spark, tables_dir)))


# ---------------------------------------------------------------- reconciliation


def _meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "hospital_meta").select(*META_COLUMNS)


def missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.missing_files(_meta(spark, tables_dir), _charges(spark, tables_dir))


def dedupe_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.dedupe_catalog(file_catalog(spark, tables_dir))


def locate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.locate_files(missing_files(spark, tables_dir), dedupe_catalog(spark, tables_dir))


def _reconciled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.reconcile(missing_files(spark, tables_dir), dedupe_catalog(spark, tables_dir))


def reconcile_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate missing files, copy the found ones into a recovery area under unique flat names,
    and write a report named with the run date."""
    rec = _reconciled(spark, tables_dir)
    run = new_run_dir(spark, "reconcile_missing_files")
    found = rec.filter(F.col("status") == RC.FOUND).select("path")
    files = _table(spark, tables_dir, "price_files").join(found, "path", "left_semi")
    targets = RC.disambiguate_names(files.select("path"))
    files.join(targets, "path").select("target", "path", "content").write.parquet(f"{run}/recovered")
    day = spark.range(1).select(F.date_format(F.current_date(), "yyyyMMdd")).first()[0]
    S.write_csv(rec, f"{run}/missing_files_report_{day}")
    return rec


def backfill_missing_charges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the files that have hospital metadata but no charges, and return the rows added.

    New rows go to ``target``, which extends the charges table; they count from the moment the
    load is marked. Rejected files are copied to its ``quarantine`` with their reasons. Names
    count as loaded whatever their case. A later run on one target skips what it holds.
    """
    target = target or new_run_dir(spark, "backfill_missing_charges")
    charges = _charges(spark, tables_dir).select("source_file").unionByName(L.current_charges(spark, target).select("source_file"))
    missing = RC.reconcile(RC.missing_files(_meta(spark, tables_dir), charges), dedupe_catalog(spark, tables_dir))
    paths = RC.never_loaded(missing.where(F.col("status") == RC.FOUND).select("path").distinct(), charges)
    files = _table(spark, tables_dir, "price_files").join(paths, "path", "left_semi")
    load = L.ingest(spark, files, target, _prefixes(spark, tables_dir))
    return L.current_charges(spark, target, load).select(*CHARGE_COLUMNS)


def hospital_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hospital of the metadata table once, whatever its files and load runs call it."""
    return HO.hospital_directory(_meta(spark, tables_dir))


def charges_with_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded charge row with the hospital behind its file, where only one has that file."""
    return HO.charges_with_hospital(_charges(spark, tables_dir), _meta(spark, tables_dir))


def disambiguate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RC.disambiguate_names(_table(spark, tables_dir, "price_files").select("path"))


def reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Found, missing and rejected files in one table, also written as a dated CSV."""
    report = RC.reconciliation_report(_reconciled(spark, tables_dir), corpus(spark, tables_dir).gate)
    run = new_run_dir(spark, "reconciliation_report")
    day = spark.range(1).select(F.date_format(F.current_date(), "yyyyMMdd")).first()[0]
    S.write_csv(report, f"{run}/reconciliation_{day}")
    return report


# ---------------------------------------------------------------- ingest


def ingest_hospital_metadata(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Metadata of every '*.csv' file. A re-run on one target replaces every file's row."""
    target = target or new_run_dir(spark, "hospital_metadata")
    load = L.new_load_id()
    with corpus(spark, tables_dir, heads_only=True) as c:
        L.write_metadata(c.metadata(CSV_GLOB), target, load)
        L.mark_loaded(c.files, target, load)
    return L.current_metadata(spark, target)


def code_type_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.code_type_census(R.unpivot_codes(corpus(spark, tables_dir, True).accepted_rows()))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(spark, tables_dir, True)
    rows = c.load_rows()
    repaired = rows.withColumn("repaired", F.col("width") != F.col("w"))
    unpivoted = R.unpivot_rows(rows)
    listing = c.files.filter(PF.name_matches(F.col("path"), CSV_GLOB))
    return RC.load_audit(listing, c.records_of(CSV_GLOB), repaired, unpivoted)


def ingest_price_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Whole ingest into ``target``: metadata for every '*.csv' file, the gate with quarantine,
    charges of accepted files, and the run's summary. A re-run on one target skips the files
    that it holds, and replaces the rows of those that have changed."""
    target = target or new_run_dir(spark, "ingest_price_files")
    load = L.ingest(spark, _table(spark, tables_dir, "price_files"), target, _prefixes(spark, tables_dir))
    gate = spark.read.parquet(f"{target}/gate").where(F.col("load") == load)
    charges = L.current_charges(spark, target)
    RC.run_summary(gate, charges.select("path"), _reconciled(spark, tables_dir)).write.parquet(f"{target}/summary/{load}")
    return charges.select(*CHARGE_COLUMNS)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(spark, tables_dir, True)
    return RC.run_summary(c.gate, c.ingest_charges(keep_path=True).select("path"), _reconciled(spark, tables_dir))


def classify_and_route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every text file's layout and write the files into folders named by label, with
    repeated names in a folder suffixed '__N'."""
    c = corpus(spark, tables_dir, glob="*", heads_only=True)
    labels = c.classification()
    run = new_run_dir(spark, "classify_and_route_files")
    S.route_files(labels, c.files, f"{run}/routed")
    return labels


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every '*.csv' file's records partitioned by gate status and layout; read back."""
    c = corpus(spark, tables_dir)
    recs = FO.csv_records(c.records_of(CSV_GLOB)).select("path", "record_no", "cells")
    labels = c.classification().select("path", "layout")
    tagged = (
        recs.join(c.gate.select("path", "status", "reason"), "path", "left")
        .join(labels, "path", "left")
        .withColumn("layout", F.when(F.col("status") == FO.ACCEPTED, F.col("layout")))
    )
    run = new_run_dir(spark, "route_records")
    tagged.write.partitionBy("status", "layout").parquet(run)
    return spark.read.parquet(run).select("path", "record_no", "status", "layout")


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(spark, tables_dir, glob="*", heads_only=True)
    return RP.corpus_profile(
        PF.file_catalog(c.files, "*"), c.dialects, c.dialects, c.classification(), c.gate
    )


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landing listing as a stream (available-now trigger) and return the charges
    of all files loaded."""
    run = new_run_dir(spark, "incremental_ingest")
    stream = ST.listing_stream(spark, tables_dir, "price_file[s].parquet")
    ST.run_ingest(spark, stream, f"{run}/out", f"{run}/checkpoint", _prefixes(spark, tables_dir))
    return L.current_charges(spark, f"{run}/out").select(*CHARGE_COLUMNS)


def current_charges(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Charges of each hospital's current price list, from the landing listing read as a stream. A
    later run on one target reads only files that are new."""
    target = target or new_run_dir(spark, "current_charges")
    stream = ST.listing_stream(spark, tables_dir, "price_file[s].parquet")
    ST.run_ingest(spark, stream, f"{target}/out", f"{target}/checkpoint", _prefixes(spark, tables_dir), load=E.ingest_editions)
    current = saved(E.current_price_lists(spark, f"{target}/out"), new_run_dir(spark, "current_price_lists"))
    return current.select(*CHARGE_COLUMNS, "path")


def price_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the negotiated-rate model on standardized charges and score every rate row."""
    from chargegrid.operators.model import price_prediction

    return price_prediction(_standardized(spark, tables_dir))
