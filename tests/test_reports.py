"""Reports and payer joins on a few charge rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from conftest import make_files
from test_fixture_files import TALL, WIDE
from chargegrid.operators import files as FO
from chargegrid.operators import headers as H
from chargegrid.operators import model as M
from chargegrid.operators import payers as P
from chargegrid.operators import reports as RP
from chargegrid.plans.corpus import Corpus
from chargegrid.schemas import CHARGE_COLUMNS
from chargegrid.sources import price_files as PF

FIELDS = ["payer_name", "payer_clean", "payer_match", "source_file", "code", "code_type", "standard_charge_negotiated_dollar", "setting"]
ROWS = [
    ("Aetna PPO", "aetna ppo", "Aetna", "a.csv", "70010", "CPT", "$100.00", "inpatient"),
    ("AETNA", "aetna", "Aetna", "b.csv", "70010", "CPT", "1,300", "inpatient"),
    ("AETNA", "aetna", "Aetna", "b.csv", "70010", "CPT", "200", None),
    ("AETNA", "aetna", "Aetna", "b.csv", "70020", "CPT", "n/a", None),
    ("Acme, Inc.", "acme", None, "a.csv", "70010", "CPT", "50", None),
    ("ACME", "acme", None, "b.csv", "J1", "HCPCS", "5", None),
    (None, "", None, "a.csv", "70010", "CPT", "9", None),
]


@pytest.fixture(scope="module")
def charges(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in FIELDS))


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_payer_reports(spark, charges):
    assert _rows(RP.unmatched_payer_report(charges)) == {("acme", 2, 2, "ACME")}
    mapping = spark.createDataFrame(
        [("Aetna PPO", False, "Aetna"), ("AETNA", True, "Aetna"), ("Acme, Inc.", False, None), ("ACME", False, None)],
        "payer_name string, is_rule boolean, payer_canonical string")
    assert _rows(RP.payer_match_summary(charges, mapping)) == {("fuzzy", 1, 1), ("rule", 3, 1), ("none", 2, 2), ("no_name", 1, 0)}
    assert _rows(RP.payer_coverage_by_file(charges)) == {("a.csv", "Aetna", 1, 1), ("b.csv", "Aetna", 3, 2)}


def test_rate_reports(charges):
    summary = [tuple(r) for r in RP.negotiated_rate_summary(charges).collect()]
    assert summary == [("70010", "Aetna", 3, 2, 100.0, 1300.0, pytest.approx(1600 / 3))]
    assert _rows(RP.negotiated_rate_quantiles(charges)) == {("70010", "Aetna", 3, 200.0, 1300.0)}
    assert _rows(RP.rate_outliers(charges)) == {("b.csv", "70010", "Aetna", 1300.0, 200.0, 6.5)}


def test_mappings_join_back_to_every_row(spark, charges):
    mapping = spark.createDataFrame([("AETNA", "aetna", "Aetna", 100), ("ACME", "acme", None, 0)],
                                    "payer_name string, payer_norm string, payer_canonical string, match_score int")
    applied = P.apply_payer_mapping(charges.select("payer_name", "code"), mapping)
    assert sorted(map(str, (tuple(r) for r in applied.collect()))) == sorted(map(str, [
        ("Aetna PPO", "70010", None, 0), *[("Aetna", "70010", "Aetna", 100)] * 2, ("Aetna", "70020", "Aetna", 100),
        ("Acme, Inc.", "70010", None, 0), ("ACME", "J1", None, 0), (None, "70010", None, 0)]))
    wide = charges.select(*[F.col(c) if c in FIELDS else F.lit(None).cast("string").alias(c) for c in CHARGE_COLUMNS])
    passed = P.standardize_two_pass(wide, mapping).select("payer_name", "payer_norm", "payer_canonical", "match_score")
    assert passed.count() == len(ROWS)
    assert {("Aetna", "aetna", "Aetna", 100), (None, "", None, 0), ("ACME", "acme", None, 0)} <= _rows(passed)


def test_file_reports(spark):
    files = make_files(spark, [("/l/wide.csv", WIDE), ("/l/tall.csv", TALL)])
    assert PF.scan_head(files, 2).groupBy("path").count().where("count = 2").count() == 2
    corpus = Corpus(spark, files, ["aetna"])
    kept = FO.drop_blank_rows(corpus.records_of("*.csv")).groupBy("path").count()
    assert _rows(kept) == {("/l/wide.csv", 8), ("/l/tall.csv", 6)}
    families = H.detect_code_families(corpus.accepted_names()).select("path", "code_index", "code_pos", "type_pos")
    assert _rows(families) == {("/l/wide.csv", 1, 1, 2), ("/l/wide.csv", 2, 3, 4), ("/l/tall.csv", 1, 1, 2)}
    groups = {(r["path"], r["label"].lower()): (r["measures"], r["columns"]) for r in H.detect_payer_groups(corpus.accepted_names()).collect()}
    assert {path for path, _ in groups} == {"/l/wide.csv"} and len(groups) == 2
    assert sorted(columns for _, columns in groups.values()) == [1, 2]
    keys = {r["raw"]: (r["field"], r["files"]) for r in H.canonicalize_meta_keys(corpus.kept_of("*.csv")).collect()}
    assert keys["Facility Name"] == ("hospital_name", 1) and keys["license_number|FL"] == ("license_number", 1)
    assert keys["State License"] == ("license_number", 1)


def test_code_types_are_counted(spark):
    codes = spark.createDataFrame([("a", "CPT"), ("b", "CPT"), ("a", "cpt"), ("a", None)], "path string, code_type string")
    assert _rows(RP.code_type_census(codes)) == {("CPT", 2, 2, True), ("cpt", 1, 1, False), (None, 1, 1, False)}


def test_rate_model_beats_the_mean_where_codes_tell_the_rate(spark):
    made = spark.range(2000).select(
        F.concat(F.lit("7"), (F.col("id") % 5).cast("string")).alias("code"), F.lit("CPT").alias("code_type"),
        F.when(F.col("id") % 3 > 0, "Aetna").alias("payer_match"), F.lit("a.csv").alias("source_file"), F.lit(None).cast("string").alias("setting"),
        (F.pow(F.lit(4.0), F.col("id") % 5) * 10 + F.col("id") % 7).cast("string").alias("standard_charge_negotiated_dollar"))
    scored = M.price_prediction(made)
    error = M.held_out_error(scored).first()
    assert scored.count() == 2000 and error["rows"] > 200
    assert error["model_error"] < 0.5 * error["mean_error"]
