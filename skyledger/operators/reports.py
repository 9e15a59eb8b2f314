"""The weather reports.

Two reports are specified for the stored data:

* :func:`monthly_peaks` -- place, time and value of the highest temperature per
  location and calendar month (ties kept);
* :func:`daily_stats` -- per day across locations, the mean and minimum
  temperature and where the maximum and minimum occurred.

Two more reproduce the legacy SQL reports, which compute something else and are
kept for parity with earlier published output:

* :func:`peak_value_matches` -- rows whose temperature equals *any* month's peak
  of their zone (the month is grouped on but not joined on);
* :func:`slot_stats` -- each row with the mean and minimum of its own hour and
  zone.

All of them aggregate first and join or expand afterwards, so a hot location or
hour never lands in one task: partial aggregation shrinks it before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import month_name, utc_date, utc_month_start, utc_time_string
from skyledger.functions.values import nan_to_null

def _clean_temp(df: DataFrame) -> DataFrame:
    return df.withColumn("temp", nan_to_null("temp"))


def peak_value_matches(readings: DataFrame, zone: str = "timezoneloc") -> DataFrame:
    """The monthly-peak report as the legacy SQL computes it.

    A peak is the largest non-null temperature per (English month name, zone),
    so every year's January is one group.  A row is returned once for every
    month whose peak in its zone equals its temperature, whatever its own month.
    Columns: ``date`` (UTC ``yyyy-MM-dd HH:mm:ss``), ``timezoneloc``,
    ``max_temperature``.
    """
    rows = (_clean_temp(readings)
            .where(F.col(zone).isNotNull() & F.col("temp").isNotNull())
            .select("dt", F.col(zone).alias("_zone"), "temp"))
    peaks = (rows.groupBy(month_name("dt").alias("_month"), "_zone")
             .agg(F.max("temp").alias("_peak"))
             .select(F.col("_zone").alias("_peak_zone"), "_peak"))
    # Several months may share one peak value; the join repeats the row for each.
    matched = rows.join(peaks, (F.col("_zone") == F.col("_peak_zone")) & (F.col("temp") == F.col("_peak")))
    return matched.select(utc_time_string("dt").alias("date"),
                          F.col("_zone").alias("timezoneloc"),
                          F.col("temp").alias("max_temperature"))


def slot_stats(readings: DataFrame, zone: str = "timezoneloc") -> DataFrame:
    """The per-day report as the legacy SQL computes it.

    One row per input row with a non-null zone, carrying the mean and minimum of
    the non-null temperatures of its (hour, zone) slot; ``max_location`` and
    ``min_loc`` repeat the row's own zone.  The slots are aggregated once (with
    map-side combining) and joined back to the rows on the narrow (dt, zone)
    key; adaptive execution broadcasts the slot side when it is small and
    splits a hot slot's rows over several tasks when it is not.
    """
    rows = _clean_temp(readings).where(F.col(zone).isNotNull()).select("dt", F.col(zone).alias("_zone"), "temp")
    slots = rows.groupBy("dt", "_zone").agg(F.avg("temp").alias("avg"), F.min("temp").alias("min_tmp"))
    joined = rows.select("dt", "_zone").join(slots, ["dt", "_zone"])
    return joined.select(utc_time_string("dt").alias("locationtime"), "avg", "min_tmp",
                         F.col("_zone").alias("max_location"), F.col("_zone").alias("min_loc"))


def monthly_peaks(landed: DataFrame, location: str = "timezoneloc") -> DataFrame:
    """Every row holding the highest temperature of its location and calendar month.

    Groups are (location, UTC year and month of ``dt``); ties are all kept and
    null temperatures ignored.  ``date`` is the row's ``locationtime``.  The
    peak per group is aggregated first and joined back on (group, temperature),
    so the join is keyed on the value too and no group is a hot key.
    """
    rows = (_clean_temp(landed).where(F.col("temp").isNotNull() & F.col(location).isNotNull())
            .select("locationtime", "timezoneloc", *([location] if location != "timezoneloc" else []),
                    utc_month_start("dt").alias("_month"), "temp"))
    peaks = rows.groupBy(location, "_month").agg(F.max("temp").alias("temp"))
    top = rows.join(peaks, [location, "_month", "temp"], "left_semi")
    extra = [location] if location != "timezoneloc" else []
    return top.select(F.col("locationtime").alias("date"), *extra, "timezoneloc",
                      F.col("temp").alias("max_temperature"))


def daily_stats(landed: DataFrame, location: str = "timezoneloc") -> DataFrame:
    """Per UTC day: mean and minimum temperature and where the extremes occurred.

    ``max_location`` and ``min_loc`` name the location of the day's largest and
    smallest temperature; among tied locations the smallest by code point wins
    (Spark compares strings by their UTF-8 bytes, which is code point order).
    Days whose temperatures are all null give no row.  Readings are first summed up
    per day and location by hashing; only these few rows are ordered.
    """
    rows = (_clean_temp(landed).where(F.col("temp").isNotNull())
            .select(utc_date("dt").alias("_day"), "temp", F.col(location).alias("_loc")))
    places = rows.groupBy("_day", "_loc").agg(F.max("temp").alias("max"), F.min("temp").alias("min"),
                                              F.sum("temp").alias("sum"), F.count("temp").alias("n"))
    stats = places.groupBy("_day").agg(
        (F.sum("sum") / F.sum("n")).alias("avg"),
        F.min("min").alias("min_tmp"),
        F.min(F.struct((-F.col("max")).alias("t"), F.col("_loc").alias("l"))).alias("_hi"),
        F.min(F.struct(F.col("min").alias("t"), F.col("_loc").alias("l"))).alias("_lo"))
    return stats.select(F.date_format("_day", "yyyy-MM-dd").alias("day"), "avg", "min_tmp",
                        F.col("_hi.l").alias("max_location"), F.col("_lo.l").alias("min_loc"))


def slot_extremes(readings: DataFrame, zone: str = "timezoneloc") -> DataFrame:
    """Highest, lowest and mean temperature and row count per (hour, zone) slot."""
    rows = _clean_temp(readings).where(F.col(zone).isNotNull())
    out = rows.groupBy("dt", F.col(zone).alias("timezoneloc")).agg(
        F.max("temp").alias("max_temp"), F.min("temp").alias("min_temp"),
        F.avg("temp").alias("avg_temp"), F.count(F.lit(1)).alias("rows"))
    return out.select(utc_time_string("dt").alias("locationtime"), "timezoneloc",
                      "max_temp", "min_temp", "avg_temp", "rows")


def peaks_by_month_name(landed: DataFrame) -> DataFrame:
    """Largest temperature per (stored month name, zone) over all years."""
    rows = _clean_temp(landed)
    return rows.groupBy("month", "timezoneloc").agg(F.max("temp").alias("max_temp"))


# DuckDB statements over the tables (registered as views under their names)
# stating what the reports above return.

MONTHLY_PEAKS_SQL = """
WITH r AS (
  SELECT locationtime, timezoneloc, CAST(temp AS DOUBLE) AS temp,
         date_trunc('month', make_timestamp(dt * 1000000)) AS m
  FROM landed_readings WHERE temp IS NOT NULL)
SELECT locationtime AS date, timezoneloc, temp AS max_temperature
FROM r QUALIFY temp = max(temp) OVER (PARTITION BY timezoneloc, m)
"""

MONTHLY_PEAKS_BY_CITY_SQL = """
WITH r AS (
  SELECT locationtime, location, timezoneloc, CAST(temp AS DOUBLE) AS temp,
         date_trunc('month', make_timestamp(dt * 1000000)) AS m
  FROM landed_readings WHERE temp IS NOT NULL)
SELECT locationtime AS date, location, timezoneloc, temp AS max_temperature
FROM r QUALIFY temp = max(temp) OVER (PARTITION BY location, m)
"""

DAILY_STATS_SQL = """
WITH r AS (
  SELECT strftime(make_timestamp(dt * 1000000), '%Y-%m-%d') AS day,
         CAST(temp AS DOUBLE) AS temp, timezoneloc AS loc
  FROM landed_readings WHERE temp IS NOT NULL)
SELECT day, avg(temp) AS avg, min(temp) AS min_tmp,
       arg_min(loc, (-temp, loc)) AS max_location,
       arg_min(loc, (temp, loc)) AS min_loc
FROM r GROUP BY day
"""

DAILY_STATS_BY_CITY_SQL = DAILY_STATS_SQL.replace("timezoneloc AS loc", "location AS loc")

PEAK_VALUE_MATCHES_SQL = """
WITH r AS (
  SELECT dt, timezoneloc, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp
  FROM hourly_readings),
p AS (
  SELECT monthname(make_timestamp(dt * 1000000)) AS month, timezoneloc, max(temp) AS peak
  FROM r WHERE timezoneloc IS NOT NULL GROUP BY 1, 2)
SELECT strftime(make_timestamp(r.dt * 1000000), '%Y-%m-%d %H:%M:%S') AS date,
       r.timezoneloc, r.temp AS max_temperature
FROM r JOIN p ON r.timezoneloc = p.timezoneloc AND r.temp = p.peak
"""

SLOT_STATS_SQL = """
WITH r AS (
  SELECT strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime,
         timezoneloc, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp
  FROM hourly_readings WHERE timezoneloc IS NOT NULL)
SELECT locationtime,
       avg(temp) OVER (PARTITION BY locationtime, timezoneloc) AS avg,
       min(temp) OVER (PARTITION BY locationtime, timezoneloc) AS min_tmp,
       timezoneloc AS max_location, timezoneloc AS min_loc
FROM r
"""

SLOT_EXTREMES_SQL = """
SELECT strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime, timezoneloc,
       max(t) AS max_temp, min(t) AS min_temp, avg(t) AS avg_temp, count(*) AS rows
FROM (SELECT dt, timezoneloc, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS t
      FROM hourly_readings WHERE timezoneloc IS NOT NULL)
GROUP BY 1, 2
"""

PEAKS_BY_MONTH_NAME_SQL = """
SELECT month, timezoneloc, max(CAST(temp AS DOUBLE)) AS max_temp
FROM landed_readings GROUP BY month, timezoneloc
"""

# The legacy reports over the job's frame: the staged readings after exact
# deduplication (earliest arrival of each class of equal readings).
_DEDUPED_READINGS = """
deduped AS (
  SELECT * FROM hourly_readings QUALIFY row_number() OVER (
    PARTITION BY location, lat, lon, timezoneloc, dt, temp, feels_like, pressure, humidity,
                 dew_point, uvi, clouds, visibility, wind_speed, wind_deg, wind_gust, weather_id,
                 weather_main, weather_description, weather_icon, rain_1h, snow_1h
    ORDER BY seq) = 1)"""

PUBLISHED_PEAK_VALUE_MATCHES_SQL = (
    "WITH" + _DEDUPED_READINGS + "," + PEAK_VALUE_MATCHES_SQL.strip()[len("WITH"):].replace(
        "FROM hourly_readings", "FROM deduped"))

PUBLISHED_SLOT_STATS_SQL = (
    "WITH" + _DEDUPED_READINGS + "," + SLOT_STATS_SQL.strip()[len("WITH"):].replace(
        "FROM hourly_readings", "FROM deduped"))
