"""Sinks and the incremental ingest: round trips, appends, restarts."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import make_files
from test_fixture_files import PREFIXES, TALL, WIDE
from chargegrid.plans.corpus import Corpus
from chargegrid.sources import sinks as S
from chargegrid.plans import jobs


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_quotes_spaces_and_nulls(spark):
    # Values made up for the test.
    rows = [("a, \"quoted\"", "  padded  ", None), ("line\nbreak", "x", "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = os.path.join(_scratch(), "csv")
    S.write_csv(df, out, compression="gzip")
    back = S.read_csv(spark, out, ["a", "b", "c"])
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_append_table_twice_doubles(spark):
    df = spark.createDataFrame([("1", None), ("1", None)], "a string, b string")
    name = "append_check_" + os.path.basename(_scratch()).replace("-", "_")
    S.append_table(spark, df, name)
    out = S.append_table(spark, df, name)
    assert out.count() == 4
    assert [f.dataType.simpleString() for f in out.schema] == ["string", "string"]


def test_write_partitioned_replaces_only_touched_partitions(spark):
    out = os.path.join(_scratch(), "t")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    S.write_partitioned(df, out, ["k"])
    S.write_partitioned(spark.createDataFrame([("a", 3)], "k string, v int"), out, ["k"])
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("k", "v").collect())
    assert got == [("a", 3), ("b", 2)]


def test_write_partitioned_gathers_and_sorts_each_partition(spark):
    out = os.path.join(_scratch(), "t")
    df = spark.range(0, 400, 1, 8).selectExpr("CAST(id % 5 AS STRING) AS k", "400 - id AS v")
    S.write_partitioned(df, out, ["k"], order_by=("v",))
    for k in range(5):
        parts = [f for f in os.listdir(os.path.join(out, f"k={k}")) if f.endswith(".parquet")]
        assert len(parts) == 1
        values = pq.read_table(os.path.join(out, f"k={k}", parts[0]), partitioning=None)["v"].to_pylist()
        assert values == sorted(values) and len(values) == 80


def test_landing_folder_listing_loads_like_the_table(spark):
    folder = os.path.join(_scratch(), "landing", "FL")
    os.makedirs(folder)
    for name, data in [("wide.csv", WIDE), ("tall.csv", TALL)]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    from chargegrid.sources.price_files import read_landing_folder

    listing = read_landing_folder(spark, os.path.dirname(folder))
    got = Corpus(spark, listing, PREFIXES).load_charges().drop("source_file")
    want = Corpus(spark, make_files(spark, [("/x/wide.csv", WIDE), ("/x/tall.csv", TALL)]), PREFIXES).load_charges()
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.drop("source_file").collect())


def test_stream_reads_a_table_of_many_files(spark, sf001, scratch):
    folder = f"{scratch}/tables"
    for name in ("price_files", "payer_prefixes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    streamed = sorted(map(str, jobs.incremental_ingest(spark, folder).collect()))
    assert streamed == sorted(map(str, jobs.ingest_price_files(spark, sf001).collect()))
