"""Report jobs over the stored and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import utc_time_string
from skyledger.functions.values import nan_to_null
from skyledger.operators import reports
from skyledger.operators.sql import packaged_sql, run_sql
from skyledger.sources.tables import read_table


def monthly_peaks_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly peaks per time zone over the landing table."""
    return reports.monthly_peaks(read_table(spark, root, "landed_readings"))


def monthly_peaks_by_city_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly peaks per city, so cities sharing a zone get their own peaks."""
    return reports.monthly_peaks(read_table(spark, root, "landed_readings"), location="location")


def daily_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily cross-location statistics naming the zone of each extreme."""
    return reports.daily_stats(read_table(spark, root, "landed_readings"))


def daily_stats_by_city_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics naming the city of each extreme."""
    return reports.daily_stats(read_table(spark, root, "landed_readings"), location="location")


def peak_value_matches_report(spark: SparkSession, root: str) -> DataFrame:
    """The legacy peak report over every staged reading."""
    return reports.peak_value_matches(read_table(spark, root, "hourly_readings"))


def slot_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """The legacy per-slot report over every staged reading."""
    return reports.slot_stats(read_table(spark, root, "hourly_readings"))


def slot_extremes_report(spark: SparkSession, root: str) -> DataFrame:
    """Extremes, mean and row count per (hour, zone) of the staged readings."""
    return reports.slot_extremes(read_table(spark, root, "hourly_readings"))


def peaks_by_month_name_report(spark: SparkSession, root: str) -> DataFrame:
    """Peak per zone and month name over all years of the landing table."""
    return reports.peaks_by_month_name(read_table(spark, root, "landed_readings"))


def zone_hour_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """The slot extremes computed by the packaged SQL file over staged readings."""
    staged = read_table(spark, root, "hourly_readings").select(
        utc_time_string("dt").alias("locationtime"), "timezoneloc", nan_to_null("temp").alias("temp"))
    return run_sql(staged, packaged_sql("zone_hour_summary.sql"))


ZONE_HOUR_SUMMARY_SQL = """
SELECT strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime, timezoneloc,
       max(t) AS max_temp, min(t) AS min_temp, avg(t) AS avg_temp
FROM (SELECT dt, timezoneloc, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS t
      FROM hourly_readings WHERE timezoneloc IS NOT NULL)
GROUP BY 1, 2
"""
