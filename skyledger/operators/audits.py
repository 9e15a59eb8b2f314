"""Checks over the staged and landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import month_name, utc_day_string, utc_time_string
from skyledger.functions.values import to_landing_decimal
from skyledger.operators.landing import ZONE_KEY, with_locationtime

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
DERIVED_MISMATCH = "derived_mismatch"


def landing_key_audit(landed: DataFrame, key=ZONE_KEY) -> DataFrame:
    """One row per offending key and problem; a sound table gives none.

    ``null_key``: a key part is null.  ``repeated_key``: the key has several rows.
    ``derived_mismatch``: a row's ``locationtime``, ``month`` or ``day`` differs
    from what its ``dt`` gives.  ``rows`` is the key's row count.
    """
    key = list(key)
    mismatch = (~F.col("locationtime").eqNullSafe(utc_time_string("dt"))
                | ~F.col("month").eqNullSafe(month_name("dt"))
                | ~F.col("day").eqNullSafe(utc_day_string("dt")))
    null_key = F.lit(False)
    for part in key:
        null_key = null_key | F.col(part).isNull()
    per_key = landed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(mismatch.cast("int")).alias("_mismatch"),
        F.max(null_key.cast("int")).alias("_null"))
    problems = F.array_compact(F.array(
        F.when(F.col("_null") == 1, F.lit(NULL_KEY)),
        F.when(F.col("rows") > 1, F.lit(REPEATED_KEY)),
        F.when(F.col("_mismatch") == 1, F.lit(DERIVED_MISMATCH))))
    return (per_key.select(*key, F.explode(problems).alias("problem"), "rows")
            .select(*key, "problem", "rows"))


def zone_key_collisions(staged: DataFrame) -> DataFrame:
    """Staged (hour, zone) keys carried by two or more distinct cities.

    Keying such readings by zone would keep one city and drop the others.
    ``locations`` lists the cities once each in code point order.  Distinct
    (key, city) pairs are formed first, so a hot key is collapsed before any
    list is built.
    """
    pairs = (staged.where(F.col("timezoneloc").isNotNull())
             .select("dt", "timezoneloc", "location").distinct())
    grouped = pairs.groupBy("dt", "timezoneloc").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("location")).alias("locations"))
    return (grouped.where(F.col("_n") > 1)
            .select(utc_time_string("dt").alias("locationtime"), "timezoneloc", "locations"))


def unfinished_loads(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loads that wrote landing rows but never their ledger row."""
    per_job = landed.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return per_job.join(ledger.select("job_id"), "job_id", "left_anti")


def revised_readings(landed: DataFrame, staged: DataFrame) -> DataFrame:
    """Landed temperatures that the latest fetch of the same city and hour contradicts or fills in.

    The latest staged reading with a temperature counts (by ``fetched_at``, then ``seq``);
    earlier ones that differed don't.  Latest readings are picked before the join, so an
    hour that was fetched very often is one row there.
    """
    city = [*ZONE_KEY, "location"]
    candidates = with_locationtime(staged).withColumn("temp", to_landing_decimal("temp")).where("temp IS NOT NULL")
    latest = candidates.groupBy(*city).agg(F.max(F.struct("fetched_at", "seq", "temp", "job_id")).alias("latest"))
    return (landed.select(*city, F.col("temp").alias("landed_temp")).join(latest, city)
            .where(~F.col("landed_temp").eqNullSafe(F.col("latest.temp")))
            .select(*city, "landed_temp", F.col("latest.temp").alias("latest_temp"),
                    F.col("latest.job_id").alias("latest_job_id"), F.col("latest.fetched_at").alias("latest_fetched_at")))


REVISED_READINGS_SQL = """
WITH latest AS (
  SELECT strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime, timezoneloc, location,
         round(temp, 10)::DECIMAL(38,10) AS latest_temp, job_id AS latest_job_id, fetched_at AS latest_fetched_at
  FROM hourly_readings WHERE isfinite(temp)
  QUALIFY row_number() OVER (PARTITION BY dt, timezoneloc, location ORDER BY fetched_at DESC, seq DESC) = 1)
SELECT l.locationtime, l.timezoneloc, l.location, l.temp AS landed_temp, latest_temp, latest_job_id, latest_fetched_at
FROM landed_readings l JOIN latest USING (locationtime, timezoneloc, location)
WHERE l.temp IS DISTINCT FROM latest_temp
"""

LANDING_KEY_AUDIT_SQL = """
WITH k AS (
  SELECT locationtime, timezoneloc, count(*) AS rows,
    bool_or(dt IS NULL
            OR locationtime IS DISTINCT FROM strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S')
            OR month IS DISTINCT FROM monthname(make_timestamp(dt * 1000000))
            OR day IS DISTINCT FROM strftime(make_timestamp(dt * 1000000), '%Y-%m-%d')) AS mismatch
  FROM landed_readings GROUP BY 1, 2)
SELECT locationtime, timezoneloc, 'null_key' AS problem, rows FROM k
  WHERE locationtime IS NULL OR timezoneloc IS NULL
UNION ALL SELECT locationtime, timezoneloc, 'repeated_key', rows FROM k WHERE rows > 1
UNION ALL SELECT locationtime, timezoneloc, 'derived_mismatch', rows FROM k WHERE mismatch
"""

ZONE_KEY_COLLISIONS_SQL = """
SELECT strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime, timezoneloc,
       list_sort(list(DISTINCT location)) AS locations
FROM hourly_readings WHERE timezoneloc IS NOT NULL
GROUP BY dt, timezoneloc HAVING count(DISTINCT location) > 1
"""

UNFINISHED_LOADS_SQL = """
SELECT job_id, count(*) AS rows, min(day) AS first_day, max(day) AS last_day
FROM landed_readings WHERE job_id NOT IN (SELECT job_id FROM load_ledger)
GROUP BY job_id
"""


def daily_coverage(landed: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Landed hours per zone and UTC day, with the hours still missing.

    A complete day holds one reading per hour; fewer point at failed fetches
    worth refetching, more at readings off the hour.
    """
    per_day = landed.where(F.col("timezoneloc").isNotNull()).groupBy(
        "timezoneloc", utc_day_string("dt").alias("day")).agg(F.countDistinct("dt").alias("hours"))
    return per_day.select("timezoneloc", "day", "hours",
                          F.greatest(F.lit(hours_per_day) - F.col("hours"), F.lit(0)).alias("missing_hours"))


DAILY_COVERAGE_SQL = """
SELECT timezoneloc, strftime(make_timestamp(dt * 1000000), '%Y-%m-%d') AS day, count(DISTINCT dt) AS hours,
       greatest(24 - count(DISTINCT dt), 0) AS missing_hours
FROM landed_readings WHERE timezoneloc IS NOT NULL GROUP BY 1, 2
"""
