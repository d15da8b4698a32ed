"""Sinks: warehouse tables, CSV exports, partitioned record areas and JDBC.

Writes are idempotent where the data has a natural key: per-file tables are written with
dynamic partition overwrite by file, so a re-run or a retried task replaces a file's rows
instead of adding them again. Plain appends carry no key and are at-least-once by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def append_table(spark: SparkSession, df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Append rows to a warehouse table, creating it (all text columns, in order) when absent.

    Appends never replace rows; two runs hold every row twice. Returns the table.
    """
    cols = columns or df.columns
    rows = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], text_schema(cols)).write.format("parquet").saveAsTable(table)
    rows.write.insertInto(table, overwrite=False)
    return spark.table(table)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append rows to a relational table over JDBC in batches; the table is created with text
    columns when it does not exist."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode("append").jdbc(url, table, properties=props)


def scan_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, predicates: list[str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a table or a ``(SELECT ...) q`` subquery in parallel slices: by a numeric column's
    range, or by a list of WHERE predicates (one slice each)."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table_or_query, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url, table_or_query, column=partition_column, lowerBound=lower, upperBound=upper,
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(url, table_or_query, properties=props)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """CSV part files, each with a header line, double-quote quoting (inner quotes doubled), cell
    whitespace kept and NULL as an empty field."""
    writer = df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by :func:`write_csv` back as text columns, empty fields as NULL."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(text_schema(columns)).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", order_by: tuple[str, ...] = ()) -> None:
    """Write with dynamic partition overwrite: only the partitions present are replaced.

    Rows of a partition are gathered first, and those of a very large one split again; otherwise
    every task would leave a file in every partition. Each file is sorted by ``order_by``.
    """
    gathered = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *order_by)
    (
        gathered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def route_files(labels: DataFrame, files: DataFrame, out: str, dry_run: bool = False) -> DataFrame:
    """Write each labelled file's bytes under a folder named by its layout, names made unique
    per folder ('__N' suffixes). Returns the plan (path, layout, target); a dry run writes
    nothing."""
    from chargegrid.operators.reconcile import disambiguate_names

    routed = labels.filter(F.col("layout").isNotNull()).select("path", "layout")
    targets = disambiguate_names(routed, by=["layout"])
    planned = routed.join(targets, "path")
    if not dry_run:
        planned.join(files.select("path", "content"), "path").write.partitionBy("layout").parquet(out)
    return planned


def write_renamed_files(kept: DataFrame, names: DataFrame, out: str, header_no: int = 2) -> None:
    """Write files from their header on, with new header names: (path, record_no, cells).

    ``names`` is (path, pos, name) of the columns to keep; ``kept`` the files' records.
    """
    columns = names.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("columns"))
    rows = kept.where(F.col("kept_no") >= header_no).join(columns, "path")
    cells = F.when(F.col("kept_no") == header_no, F.col("columns.name")).otherwise(
        F.transform("columns", lambda c: F.get("cells", c["pos"])))
    rows.select("path", (F.col("kept_no") - header_no).alias("record_no"), cells.alias("cells")).write.parquet(out)
