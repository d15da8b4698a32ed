"""Laws the jobs promise, checked on the small table folders."""

import os

from pyspark.sql import functions as F

from conftest import make_files
from test_fixture_files import PREFIXES, TALL, WIDE
from chargegrid.functions.text import title_case
from chargegrid.plans import jobs
from chargegrid.plans.corpus import Corpus


def test_load_audit_adds_up(spark, sf001):
    rows = jobs.load_audit(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["unpivoted_rows"] == r["no_code_rows"] + r["unpriced_rows"] + r["emitted_rows"]
    emitted = sum(r["emitted_rows"] for r in rows)
    assert emitted == jobs.load_charges(spark, sf001).count()


def test_gate_counts_add_up_to_csv_files(spark, sf001):
    summary = {(r["stage"], r["status"]): r["files"] for r in jobs.run_summary(spark, sf001).collect()}
    csv_files = jobs.file_catalog(spark, sf001).count()
    assert summary.get(("gate", "accepted"), 0) + summary.get(("gate", "rejected"), 0) == csv_files


def test_retry_report_rows_sum_to_table(spark, odd):
    total = jobs.retry_duplicate_report(spark, odd).agg(F.sum("rows")).first()[0]
    assert total == jobs._charges(spark, odd).count()


def test_missing_value_profile_adds_up(spark, odd):
    n = jobs._charges(spark, odd).count()
    for r in jobs.missing_value_profile(spark, odd).collect():
        assert r["null_cells"] + r["nulllike_cells"] + r["filled_cells"] == n


def test_learned_names_are_title_cased(spark, sf001):
    for r in jobs.learn_canonical_payers(spark, sf001).collect():
        assert r["name"] == r["payer_key"].title()
        assert r["payer_key"] != ""
    df = spark.createDataFrame([("3m health",), ("o'neil care",), ("élan",)], "x string")
    assert [r[0] for r in df.select(F.expr(title_case("x"))).collect()] == ["3M Health", "O'Neil Care", "Élan"]


def test_layout_ignores_header_case_and_order(spark):
    lines = TALL.split(b"\n")
    header = lines[2].split(b",")
    shuffled = b",".join(h.upper() for h in reversed(header))
    variant = b"\n".join(lines[:2] + [shuffled]) + b"\n"
    c = Corpus(spark, make_files(spark, [("/l/a.csv", TALL), ("/l/b.csv", variant)]), PREFIXES)
    layouts = {r["path"]: r["layout"] for r in c.classification().collect()}
    assert layouts["/l/a.csv"] == layouts["/l/b.csv"] == "single_payer_multi_code"


def test_adding_a_rejected_file_keeps_charges(spark):
    base = [("/l/wide.csv", WIDE)]
    more = base + [("/l/bad.csv", b"a,b\n1,2\n")]
    a = sorted(tuple(r) for r in Corpus(spark, make_files(spark, base), PREFIXES).ingest_charges().collect())
    b = sorted(tuple(r) for r in Corpus(spark, make_files(spark, more), PREFIXES).ingest_charges().collect())
    assert a == b


def test_names_with_equal_keys_get_equal_matches(spark, odd):
    groups = jobs.build_payer_mapping(spark, odd).groupBy("payer_norm").agg(
        F.count_distinct("payer_canonical", "match_score").alias("n"), F.count("*").alias("names")
    )
    assert groups.filter("n > 1").count() == 0


def test_disambiguated_targets_are_unique(spark, data_root):
    for sf in ["sf0.01", "sf0.1", "odd"]:
        df = jobs.disambiguate_names(spark, os.path.join(data_root, sf))
        assert df.select("target").distinct().count() == df.count()


def test_rate_outliers_match_brute(spark, sf001):
    import math
    import re
    from collections import defaultdict

    std = jobs._standardized(spark, sf001).select(
        "code", "code_type", "payer_match", "source_file", "standard_charge_negotiated_dollar"
    ).collect()
    groups = defaultdict(list)
    rows = []
    for r in std:
        v = r["standard_charge_negotiated_dollar"]
        if r["code_type"] != "CPT" or r["code"] is None or r["payer_match"] is None or v is None:
            continue
        t = v.strip().replace("$", "").replace(",", "")
        if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", t):
            continue
        rows.append((r["source_file"], r["code"], r["payer_match"], float(t)))
        groups[(r["code"], r["payer_match"])].append(float(t))
    medians = {k: sorted(v)[math.ceil(0.5 * len(v)) - 1] for k, v in groups.items()}
    from collections import Counter

    want = Counter(
        (f, c, p, x) for f, c, p, x in rows
        if medians[(c, p)] > 0 and (x / medians[(c, p)] > 3 or x / medians[(c, p)] < 1 / 3)
    )
    got = Counter((r[0], r[1], r[2], r[3]) for r in jobs.rate_outliers_by_code(spark, sf001).collect())
    assert got == want
