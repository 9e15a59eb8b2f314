"""Tables that an operator computes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import new_run_dir
from skyledger.sources.files import remove_own

_written: list[str] = []


def stored(frame: DataFrame) -> DataFrame:
    """The frame, written once as Parquet to the cluster's shared folder and read back.

    Later steps survive lost executors without computing it again.  The files stay as
    long as a result may read them; ``remove_stored`` deletes them.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, "stored")
    _written.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def remove_stored(spark: SparkSession) -> None:
    """Delete what ``stored`` wrote in this process, once all results are written."""
    while _written:
        remove_own(spark, _written.pop())
