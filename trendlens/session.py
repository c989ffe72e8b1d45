"""Session-level helpers: the shared checkpoint folder and written intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and job state.

    Taken from ``spark.checkpoint.dir``. A local-mode session without that
    setting (a test or a laptop run) gets a fresh private temporary folder;
    a cluster session without it is an error, because a machine-local
    folder is not visible to other executors.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="trendlens-checkpoint-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder and read it back.

    The result is a plain scan with no history: every later use sees
    exactly the same rows, a lost executor only costs re-reading files, and
    iterative jobs do not drag a growing plan from one round to the next.
    Nothing reads the shuffle files of the write afterwards, so Spark deletes
    them at its end instead of keeping those of all steps until the job is over.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "trendlens-tables", f"{label}-{uuid.uuid4().hex}")
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(path)


def table_location(df: DataFrame) -> str | None:
    """The folder a DataFrame made by ``materialize`` was read from."""
    files = df.inputFiles()
    return os.path.dirname(files[0]) if files else None


def drop_table(spark: SparkSession, path: str | None) -> None:
    """Delete a folder this run wrote with ``materialize`` and no longer needs."""
    if not path or "trendlens-tables" not in path:
        return
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, empty-named folder path for one run's outputs under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "trendlens-work", f"{label}-{uuid.uuid4().hex[:12]}")
