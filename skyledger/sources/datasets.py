"""Published datasets: whole-dataset overwrite with a completion marker, and
reading back every committed dataset under a root.

A dataset is committed when its folder holds the ``_SUCCESS`` marker that
Spark's file committer writes once every task's output is in place.  Readers
that only trust marked folders never see a half-written dataset.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import glob

SUCCESS_MARKER = "_SUCCESS"


def write_dataset(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the dataset at ``path`` as a whole, partitioned by ``partition_by``.

    Static overwrite removes every old partition, so a rewrite with fewer rows
    leaves none of the previous ones; the committer writes ``_SUCCESS`` last.
    Rows are rebalanced on the partition columns first: adaptive execution
    then splits a large partition value over several files and merges small
    ones, instead of sending each value to a single task.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write rows to a fresh folder and read them back: fixed, and of a size that Spark knows when it plans joins."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def _partition_values_as_text(spark: SparkSession):
    """Read partition values as strings (``2024-01-01`` must stay text)."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """A dataset written by :func:`write_dataset`, partition values as text."""
    with _partition_values_as_text(spark):
        return spark.read.parquet(path)


def committed_datasets(spark: SparkSession, root: str) -> list[str]:
    """Folders directly under ``root`` that hold a completion marker."""
    markers = glob(spark, f"{root.rstrip('/')}/*/{SUCCESS_MARKER}")
    return [m[: -len(SUCCESS_MARKER) - 1] for m in markers]


def read_committed(spark: SparkSession, root: str) -> DataFrame | None:
    """Every committed dataset under ``root``, unioned by column name.

    Datasets without their marker are skipped.  Each dataset is read on its own
    (one read over several partitioned roots would fail) and the frames are
    stacked by name, missing columns as NULL.  Returns None when none is
    committed.
    """
    frames = [read_dataset(spark, path) for path in committed_datasets(spark, root)]
    if not frames:
        return None
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
