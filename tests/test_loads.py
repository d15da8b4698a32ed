"""Loads into one target folder, files written by the gate and header jobs, and join plans."""

import os

from conftest import make_files
from test_fixture_files import PREFIXES, WIDE
from chargegrid.plans import jobs
from chargegrid.plans.corpus import Corpus

REJECTED = b"a,b\n1,2\n"


def _tables(spark, folder, files):
    """A tables folder with a landing listing and prefixes, made up for the test."""
    make_files(spark, files).write.mode("overwrite").parquet(f"{folder}/price_files.parquet")
    spark.createDataFrame([(p,) for p in PREFIXES], "prefix string").write.mode("overwrite").parquet(f"{folder}/payer_prefixes.parquet")
    return folder


def test_load_replaces_rows_and_counts_them(spark, scratch):
    tables = _tables(spark, f"{scratch}/load-tables", [("/l/wide.csv", WIDE)])
    target = f"{scratch}/load-target"
    jobs.load_charges(spark, tables, target)
    assert jobs.load_charges(spark, tables, target).count() == 3
    counts = spark.read.parquet(*[f"{target}/counts/{name}" for name in os.listdir(f"{target}/counts")]).distinct().collect()
    # Hip has no price, gauze and finger no code of type CPT.
    assert [tuple(r) for r in counts] == [("/l/wide.csv", 5, 0, 3, 3)]


def test_files_are_written_with_renamed_headers(spark, scratch):
    from chargegrid.sources.sinks import write_renamed_files

    data = b"hospital_name,version,license_number\nA,1,2\nDescription,my notes,CODE|1\na,b,c\n"
    with Corpus(spark, make_files(spark, [("/l/r.csv", data)]), PREFIXES) as c:
        write_renamed_files(c.accepted_kept(), c.accepted_names(), f"{scratch}/renamed")
        working = c.folder
        assert os.path.exists(working)
    assert not os.path.exists(working)
    rows = spark.read.parquet(f"{scratch}/renamed").orderBy("record_no").collect()
    assert [r["cells"] for r in rows] == [["description", "code : 1"], ["a", "c"]]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_tables_stay_in_place_in_joins(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    payers = _plan(jobs._standardized(spark, sf))
    assert "BroadcastHashJoin" in payers and "BuildRight" in payers and "hashpartitioning" not in payers
    rows = _plan(jobs.corpus(spark, sf, True).load_rows())
    assert "BuildRight" in rows and "BuildLeft" not in rows and "hashpartitioning" not in rows


def test_wide_layout_of_repeated_labels(spark):
    # Two columns of one label and measure belong to two groups.
    head = WIDE.split(b"\n")
    header = b"description,code|1,code|1|type,standard_charge|Aetna|PPO|negotiated_dollar,standard_charge|Aetna|PPO|negotiated_dollar,estimated_amount|Aetna|PPO"
    data = b"\n".join([*head[:2], header, b"x,1,CPT,10,20,30", b""])
    c = Corpus(spark, make_files(spark, [("/l/twice.csv", data)]), PREFIXES)
    got = {(r["payer_name"], r["plan_name"], r["standard_charge_negotiated_dollar"], r["estimated_amount"]) for r in c.load_charges().collect()}
    assert got == {("aetna", "ppo", "10", "30"), ("aetna", "ppo", "20", None)}
