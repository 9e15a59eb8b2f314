"""File system checks through Hadoop's FileSystem API (any scheme Spark can read)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath) or []
    return sorted(str(status.getPath().toString()) for status in found)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never a given path)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
