"""Session settings and shared locations."""

from __future__ import annotations

import gc
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE re-plans joins at run time (broadcasting only sides whose
# measured size is under the threshold, splitting skewed partitions of a hot file).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Raw files are handed to the record parser a few at a time, whatever their size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}

OUTPUT_DIR_KEY = "spark.chargegrid.output.dir"


def build_session(master: str = "local[*]", app: str = "chargegrid", **extra: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for k, v in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def output_root(spark: SparkSession) -> str:
    """Shared folder for the tables and files that jobs write.

    Taken from ``spark.chargegrid.output.dir``, else the cluster's ``spark.checkpoint.dir``, else
    the checkpoint folder set on the context, else the SQL warehouse folder. The last always has
    a value, by default a folder of the local machine, which only a local session can use.
    """
    value = _conf(spark, OUTPUT_DIR_KEY) or _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not value:
        value = _conf(spark, "spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and (not value or value.startswith("file:")):
            raise RuntimeError(f"no shared output folder: set {OUTPUT_DIR_KEY} or spark.checkpoint.dir")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the output root for one run of one job."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set one under the output root only where it is unset."""
    current = spark.sparkContext.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    folder = f"{output_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps. It does so once the driver's garbage
    collection finds that no table refers to them, and a driver with memory to spare collects so
    rarely that all steps of a long job would lie on the executors' disks together."""
    gc.collect()
    time.sleep(1.2)  # PySpark passes on once a second what Python has let go
    spark._jvm.System.gc()


def saved(df: DataFrame, folder: str) -> DataFrame:
    """Write a table to a new folder and read it back. Later steps share the one result, lost
    executors lose nothing of it, and joins are planned by its real size."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`new_run_dir` named earlier in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
