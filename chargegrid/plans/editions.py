"""A charges table that shows only each hospital's current price list.

Hospitals publish their list again and again, and files arrive late, twice or out of order. Every
file is loaded once, as :mod:`chargegrid.plans.loads` does it; which edition of a list is current
follows from the loaded files alone. So the order of arrival cannot matter: rows of a replaced
edition stop counting with the load that replaces them, and an older edition never counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.text import lit, strip_ws
from chargegrid.operators import files as FO
from chargegrid.plans import loads as L

MONTHS = "january february march april may june july august september october november december"
CONTENTS = "path string, modification_time timestamp, length long, digest string"


def edition_day(x: str) -> str:
    """SQL: the day that text such as '2025-01-31', '1/31/2025', '31.1.2025' or 'January 31, 2025'
    names, else NULL."""
    day = f"lower({strip_ws(x)})"

    def part(pattern: str, year: int, month: int, of_month: int) -> str:
        def piece(i: int) -> str:
            return f"regexp_extract({day}, {lit(pattern)}, {i})"

        number = f"array_position(split('{MONTHS}', ' '), {piece(month)})" if "a-z" in pattern else piece(month)
        return f"WHEN {day} RLIKE {lit(pattern)} THEN try_cast(concat_ws('-', {piece(year)}, {number}, {piece(of_month)}) AS DATE)"

    return "(CASE " + " ".join([
        part("^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 1, 2, 3), part("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 1, 2),
        part("^([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{4})$", 3, 2, 1), part("^([a-z]+) +([0-9]{1,2}), *([0-9]{4})$", 3, 1, 2)]) + " END)"


def ingest_editions(spark: SparkSession, files: DataFrame, target: str, prefixes: list[str]) -> str:
    """Load arrived files into ``target`` with a digest of each file's content."""
    digests = L.not_loaded(files, target).select("path", "modification_time", "length", F.sha2("content", 256).alias("digest"))
    digests.write.mode("append").parquet(f"{target}/contents")
    return L.ingest(spark, files, target, prefixes)


def current_editions(spark: SparkSession, target: str) -> DataFrame:
    """Paths of the accepted files that are their list's latest edition.

    Files with equal content are one list, and so are files that agree on hospital name, location
    and address in any case. The latest date of update counts, then the latest change of the file,
    then the smallest path; a missing or unreadable date is older than any other.
    """
    gate = L.written(spark, f"{target}/gate", "path string, load string, status string").where(F.col("status") == FO.ACCEPTED)
    files = L.loaded_files(spark, target).join(gate, ["path", "load"], "left_semi").withColumn("changed", F.coalesce(F.unix_micros("modification_time"), F.lit(-(2**62))))
    changed = F.coalesce(F.unix_micros("modification_time"), F.lit(-(2**62))).alias("changed")
    contents = L.written(spark, f"{target}/contents", CONTENTS).groupBy("path", changed, "length").agg(F.max("digest").alias("digest"))
    hospital = [F.lower(c) for c in ("hospital_name", "hospital_location", "hospital_address")]
    known = F.expr("hospital_name IS NOT NULL AND hospital_location IS NOT NULL AND hospital_address IS NOT NULL")
    price_list = F.when(known, F.to_json(F.array(*hospital))).otherwise(F.col("digest"))
    age = F.coalesce(-F.unix_date(F.expr(edition_day("last_updated_on"))), F.lit(2**31 - 1))
    editions = files.join(contents, ["path", "changed", "length"]).join(L.current_metadata(spark, target), "path")
    latest = editions.groupBy(price_list.alias("list")).agg(F.min(F.struct(age.alias("age"), (-F.col("changed")).alias("since"), "path")).alias("edition"))
    return latest.select("edition.path")


def current_price_lists(spark: SparkSession, target: str) -> DataFrame:
    """(path, 19 charge columns) of every current edition."""
    return L.current_charges(spark, target).join(current_editions(spark, target), "path", "left_semi")
