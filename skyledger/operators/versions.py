"""What was known when: the temperatures reported for a city and hour, with the span in which each was the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day_string, utc_time_string
from skyledger.functions.values import to_landing_decimal

REPORT_KEY = ("locationtime", "location", "fetched_at")


def temperature_reports(staged: DataFrame) -> DataFrame:
    """One report per city, hour and fetch: readings without a temperature are left out, the last ``seq`` counts."""
    told = staged.select("location", "dt", "fetched_at", "seq", to_landing_decimal("temp").alias("temp"), "job_id")
    return (told.where("temp IS NOT NULL").groupBy("location", "dt", "fetched_at")
            .agg(F.max(F.struct("seq", "temp", "job_id")).alias("last"))
            .select(utc_time_string("dt").alias("locationtime"), "location", "dt", "fetched_at", "last.*",
                    utc_day_string("dt").alias("day")))


def merge_reports(known: DataFrame, told: DataFrame) -> DataFrame:
    """Known and new reports in one, marked.  Those of an hour meet in one task once, for merging and for marking."""
    return mark_versions(temperature_reports(known.select(*told.columns).unionByName(told).repartition("location", "dt")))


def mark_versions(reports: DataFrame) -> DataFrame:
    """Reports with ``is_new``, whether the temperature differs from the one before, and for those ``valid_to``.

    A group in the windows is the fetches made of one hour in one city.
    """
    fetches = Window.partitionBy("location", "dt").orderBy("fetched_at")
    marked = reports.withColumn("is_new", ~F.lag("temp").over(fetches).eqNullSafe(F.col("temp")))
    following = fetches.rowsBetween(1, Window.unboundedFollowing)
    next_change = F.first(F.when(F.col("is_new"), F.col("fetched_at")), ignorenulls=True).over(following)
    return marked.withColumn("valid_to", F.when(F.col("is_new"), next_change))


def versions(marked: DataFrame) -> DataFrame:
    """The versions among marked reports: each from the report that began it until the next one."""
    return marked.where("is_new").select("location", "dt", "temp", F.col("fetched_at").alias("valid_from"), "valid_to", "job_id")


TEMPERATURE_VERSIONS_SQL = """
WITH r AS (
  SELECT location, dt, fetched_at, job_id, round(temp, 10)::DECIMAL(38,10) AS temp FROM hourly_readings WHERE isfinite(temp)
  QUALIFY row_number() OVER (PARTITION BY location, dt, fetched_at ORDER BY seq DESC) = 1),
v AS (SELECT * FROM r QUALIFY lag(temp) OVER (PARTITION BY location, dt ORDER BY fetched_at) IS DISTINCT FROM temp)
SELECT location, dt, temp, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY location, dt ORDER BY fetched_at) AS valid_to, job_id
FROM v
"""
