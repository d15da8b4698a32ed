"""Hospitals behind the files: a directory from the metadata table, and a comparison of rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.functions.text import decimal_text, strip_ws
from chargegrid.operators.components import connected_components
from chargegrid.schemas import META_COLUMNS
from chargegrid.session import materialize

DIRECTORY_FIELDS = ["hospital_name", "hospital_location", "hospital_address", "license_number"]


def _filled(column: str) -> Column:
    """The trimmed text, NULL where nothing is left."""
    return F.expr(f"nullif({strip_ws(column)}, '')")


def _matching_keys() -> tuple[Column, Column]:
    """What two rows of one hospital share, ignoring case: the address, or licence and location.
    NULL where a part is missing."""
    address = F.concat(F.lit("address "), F.lower(_filled("hospital_address")))
    licence = F.when(_filled("license_number").isNotNull() & _filled("hospital_location").isNotNull(), F.concat(
        F.lit("license "), F.to_json(F.array(F.lower(_filled("license_number")), F.lower(_filled("hospital_location"))))))
    return address, licence


def hospital_rows(meta: DataFrame) -> DataFrame:
    """Distinct metadata rows that name a hospital, with ``hospital``, a key that all rows of one
    hospital have.

    Rows are the same hospital if they share a matching key, directly or through other rows. The
    graph's nodes are the keys, and a row that has two of them is a link; so an address with
    very many rows is one node, and no two rows are ever compared.
    """
    address, licence = _matching_keys()
    named = F.coalesce(*[_filled(c) for c in DIRECTORY_FIELDS]).isNotNull()
    rows = meta.select(*META_COLUMNS).distinct().where(named).withColumns({"by_address": address, "by_licence": licence})
    links = rows.select(F.col("by_address").alias("a"), F.col("by_licence").alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    parts = connected_components(links)
    # A row without any key is a hospital of its own.
    key = F.coalesce("by_address", "by_licence", F.concat(F.lit("row "), F.to_json(F.array(*META_COLUMNS))))
    joined = rows.withColumn("key", key).join(parts, F.col("key") == F.col("node"), "left")
    return joined.select(*META_COLUMNS, F.coalesce("component", "key").alias("hospital"))


def hospital_directory(meta: DataFrame) -> DataFrame:
    """One row for each hospital of the metadata table: its most frequent name, location, address
    and licence number (trimmed; ties to the smallest), its distinct rows and files.

    Values are counted per hospital before they are compared, so a hospital with very many rows
    costs one task no more than its distinct values.
    """
    return _shown(hospital_rows(meta)).drop("hospital")


def _shown(rows: DataFrame) -> DataFrame:
    """The directory's row of each ``hospital`` in ``rows``."""
    values = F.array(
        *[F.struct(F.lit(c).alias("field"), _filled(c).alias("value")) for c in DIRECTORY_FIELDS],
        F.struct(F.lit("source_file").alias("field"), F.lower(_filled("source_file")).alias("value")),
        F.struct(F.lit("row").alias("field"), F.lit("").alias("value")))
    counts = rows.select("hospital", F.inline(values)).where("value IS NOT NULL").groupBy("hospital", "field", "value").agg(F.count("*").alias("n"))

    def most_frequent(field: str) -> Column:
        return F.min(F.when(F.col("field") == field, F.struct((-F.col("n")).alias("n"), "value")))["value"].alias(field)

    return counts.groupBy("hospital").agg(
        *[most_frequent(c) for c in DIRECTORY_FIELDS],
        F.sum(F.when(F.col("field") == "row", F.col("n"))).alias("meta_rows"),
        F.count_if(F.col("field") == "source_file").alias("files"))


def charges_with_hospital(charges: DataFrame, meta: DataFrame) -> DataFrame:
    """Every charge row with ``hospitals``, the number of hospitals whose metadata names its file
    (trimmed, ignoring case), and the directory's fields of the hospital where there is just one.

    Hospitals are first counted per file name, so the charges meet one small row for each name.
    """
    rows = materialize(hospital_rows(meta))
    owners = rows.select(F.lower(_filled("source_file")).alias("file"), "hospital").where("file IS NOT NULL").distinct()
    files = owners.groupBy("file").agg(F.count("*").alias("hospitals"), F.min("hospital").alias("hospital"))
    only = F.when(F.col("hospitals") == 1, F.col("hospital"))
    files = files.withColumn("hospital", only).join(_shown(rows).select("hospital", *DIRECTORY_FIELDS), "hospital", "left").drop("hospital")
    named = charges.withColumn("file", F.lower(_filled("source_file"))).join(files, "file", "left")
    return named.select(*charges.columns, F.coalesce("hospitals", F.lit(0)).cast("long").alias("hospitals"), *DIRECTORY_FIELDS)


def one_file_per_content(files: DataFrame) -> DataFrame:
    """Paths of ``files``, the smallest for each distinct content."""
    return files.groupBy(F.sha2("content", 256).alias("digest")).agg(F.min("path").alias("path")).select("path")


def hospital_price_comparison(charges: DataFrame, metadata: DataFrame) -> DataFrame:
    """(code, hospital_name, hospital_location, rates, min_rate, median_rate, max_rate, price_rank).

    ``charges`` and ``metadata`` belong together by ``path``. Rows without a code, a readable
    negotiated dollar amount or a hospital name are left out. The median is exact, the lower of
    two middle rates: rates are first counted per distinct value, and the counts summed up in
    order, so the rows of a group are never held together. Hospitals of a code are ranked by
    median, from the lowest; equal medians share a rank.
    """
    rated = charges.select("path", "code", F.expr(decimal_text("standard_charge_negotiated_dollar")).alias("rate"))
    names = metadata.where("hospital_name IS NOT NULL").select("path", "hospital_name", "hospital_location")
    group = ["code", "hospital_name", "hospital_location"]
    counts = rated.where("code IS NOT NULL AND rate IS NOT NULL").join(names, "path").groupBy(*group, "rate").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    sums = counts.withColumns({"rates": F.sum("n").over(whole), "up_to": F.sum("n").over(whole.orderBy("rate"))})
    compared = sums.groupBy(*group).agg(
        F.first("rates").alias("rates"), F.min("rate").alias("min_rate"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("rates"), F.col("rate"))).alias("median_rate"), F.max("rate").alias("max_rate"))
    return compared.withColumn("price_rank", F.rank().over(Window.partitionBy("code").orderBy("median_rate")).cast("long"))
