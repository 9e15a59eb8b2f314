"""Publishing the reports as partitioned Parquet datasets.

Each publish replaces its dataset whole (static overwrite) and leaves the
completion marker, then returns the dataset read back.  The specified reports
are partitioned by UTC year and month; the two legacy reports keep the
partitioning the job always gave them (by ``date`` and by ``locationtime``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import reports
from skyledger.operators.readings import exact_dedup
from skyledger.session import new_run_dir
from skyledger.sources.datasets import read_dataset, write_dataset
from skyledger.sources.tables import read_table


def publish(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` as a dataset replacing earlier output and read it back."""
    write_dataset(df, path, partition_by)
    return read_dataset(df.sparkSession, path).select(*df.columns)


def publish_monthly_peaks(landed: DataFrame, path: str) -> DataFrame:
    peaks = reports.monthly_peaks(landed).withColumn("year_month", F.substring("date", 1, 7))
    return publish(peaks, path, ["year_month"]).drop("year_month")


def publish_daily_stats(landed: DataFrame, path: str) -> DataFrame:
    stats = reports.daily_stats(landed).withColumn("year_month", F.substring("day", 1, 7))
    return publish(stats, path, ["year_month"]).drop("year_month")


def publish_peak_value_matches(readings: DataFrame, path: str) -> DataFrame:
    """The legacy peak report over the run's deduplicated readings, by ``date``."""
    return publish(reports.peak_value_matches(exact_dedup(readings)), path, ["date"])


def publish_slot_stats(readings: DataFrame, path: str) -> DataFrame:
    """The legacy slot report over the run's deduplicated readings, by ``locationtime``."""
    return publish(reports.slot_stats(exact_dedup(readings)), path, ["locationtime"])


def publish_monthly_peaks_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_monthly_peaks(read_table(spark, root, "landed_readings"),
                                 new_run_dir(spark, "monthly_peaks"))


def publish_daily_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_daily_stats(read_table(spark, root, "landed_readings"),
                               new_run_dir(spark, "daily_stats"))


def publish_peak_value_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_peak_value_matches(read_table(spark, root, "hourly_readings"),
                                      new_run_dir(spark, "peak_value_matches"))


def publish_slot_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_slot_stats(read_table(spark, root, "hourly_readings"),
                              new_run_dir(spark, "slot_stats"))
