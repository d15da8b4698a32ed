"""Incremental ingest of arriving price files with Structured Streaming.

Each micro-batch of newly listed files runs the batch ingest of :mod:`chargegrid.plans.loads`
inside ``foreachBatch``. The stream's checkpoint records which listings have been consumed, so a
restart resumes where it stopped. The output folder's own marks tell which files are loaded, so a
micro-batch that runs again replaces what its failed try left, and neither a file listed twice
nor a stream that starts anew loads anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.plans.loads import ingest

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

PRICE_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])


def listing_stream(spark: SparkSession, folder: str, name_glob: str = "*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landing listings saved as Parquet (path, modification_time, length, content)
    in ``folder``; each new listing file is a new set of arrived files, however old it is.
    ``name_glob`` may also match a folder, whose files are then read."""
    reader = spark.readStream.format("parquet").schema(PRICE_FILE_SCHEMA).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(f"{folder}/{name_glob}")


def landing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw files arriving in a landing folder (binary-file source). Files that
    arrive with an older modification time than ones already seen are still picked up."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.load(folder)
    return stream.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def run_ingest(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str, prefixes: list[str],
               available_now: bool = True, processing_time: str = "30 seconds", load=ingest):
    """Start the ingest stream, which hands each batch of files to ``load``. With ``available_now`` it drains what is there and stops;
    otherwise it keeps watching at the given interval and the running query is returned."""
    writer = (
        stream.writeStream.foreachBatch(lambda files, _: load(spark, files, out_dir, prefixes))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
