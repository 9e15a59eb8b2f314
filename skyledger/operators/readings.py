"""Reshaping and cleaning staged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.times import last_month_label, month_name, today_label, utc_time_string
from skyledger.functions.values import blank_empty, prune_value, to_landing_decimal

# Columns that identify an arrival rather than a reading; two readings are the
# same reading when everything else is equal.
ARRIVAL_COLUMNS = ("seq", "job_id", "fetched_at")


def time_columns(readings: DataFrame) -> DataFrame:
    """``locationtime`` (UTC ``yyyy-MM-dd HH:mm:ss``) and English ``month`` of each row."""
    return readings.select("seq", "dt", utc_time_string("dt").alias("locationtime"),
                           month_name("dt").alias("month"))


def exact_dedup(readings: DataFrame, arrival_columns=ARRIVAL_COLUMNS, order: str = "seq") -> DataFrame:
    """Drop readings that repeat another reading exactly, keeping the earliest arrival.

    Rows are equal when they agree in every column but the arrival columns;
    nulls equal nulls and NaN equals NaN (Spark's grouping semantics).  The
    winner of each class is taken whole, so its values stay exactly as stored.
    Grouping combines partially before the shuffle, which collapses a hot
    group of copies on the map side.
    """
    value_cols = [c for c in readings.columns if c not in arrival_columns]
    winner = F.min_by(F.struct(*[F.col(c) for c in readings.columns]), F.col(order))
    return (readings.groupBy(*value_cols).agg(winner.alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in readings.columns]))


def prune_empty(readings: DataFrame, keep=("seq",)) -> DataFrame:
    """Blank the values a stored item would drop: null, empty text, numeric zero, false.

    NaN and strings of spaces are kept.  Columns in ``keep`` are untouched.
    """
    return readings.select(*[
        F.col(f.name) if f.name in keep else blank_empty(f.name, f.dataType).alias(f.name)
        for f in readings.schema.fields])


def nested_items(readings: DataFrame) -> DataFrame:
    """Readings as nested items: seq, wind, a list of weather conditions and precipitation by kind."""
    return readings.select(
        "seq",
        F.struct(F.col("wind_speed").alias("speed"), F.col("wind_deg").alias("deg"), F.col("wind_gust").alias("gust")).alias("wind"),
        F.array(F.struct(*[F.col(f"weather_{name}").alias(name) for name in ("id", "main", "description", "icon")])).alias("weather"),
        F.struct(F.struct(F.col("rain_1h").alias("amount")).alias("rain"),
                 F.struct(F.col("snow_1h").alias("amount")).alias("snow")).alias("precipitation"))


def prune_nested(items: DataFrame, keep=("seq",)) -> DataFrame:
    """Remove empty values at every depth, and the objects and lists that this leaves empty.

    Empty are null, the empty string, zero and false; NaN and strings of spaces stay.
    Columns in ``keep`` are untouched.  Pruning again changes nothing.
    """
    return items.select(*[
        F.col(f.name) if f.name in keep else prune_value(f.name, f.dataType).alias(f.name) for f in items.schema.fields])


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def to_decimals(readings: DataFrame, keep=("seq",)) -> DataFrame:
    """The ``keep`` columns and every floating column as ``decimal(38,10)``."""
    return readings.select(*keep, *[to_landing_decimal(c).alias(c) for c in double_columns(readings)])


def union_batches(*frames: DataFrame) -> DataFrame:
    """Stack frames whose columns differ, matching by name; missing columns are NULL.

    Nothing is deduplicated.
    """
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def period_labels(landed: DataFrame) -> DataFrame:
    """Each distinct landed ``day`` with its ``yyyy/MM/dd`` label and previous month's ``yyyy/MM``."""
    days = landed.select("day").distinct()
    return days.select("day", today_label("day").alias("today"), last_month_label("day").alias("last_month"))


TIME_COLUMNS_SQL = """
SELECT seq, dt, strftime(make_timestamp(dt * 1000000), '%Y-%m-%d %H:%M:%S') AS locationtime,
       monthname(make_timestamp(dt * 1000000)) AS month
FROM hourly_readings
"""

EXACT_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location, lat, lon, timezoneloc, dt, temp, feels_like, pressure, humidity,
                 dew_point, uvi, clouds, visibility, wind_speed, wind_deg, wind_gust, weather_id,
                 weather_main, weather_description, weather_icon, rain_1h, snow_1h
    ORDER BY seq) AS rn
  FROM hourly_readings) WHERE rn = 1
"""

PRUNE_EMPTY_SQL = """
SELECT seq,
  nullif(job_id, '') AS job_id, nullif(location, '') AS location,
  CASE WHEN lat = 0 THEN NULL ELSE lat END AS lat,
  CASE WHEN lon = 0 THEN NULL ELSE lon END AS lon,
  nullif(timezoneloc, '') AS timezoneloc,
  CASE WHEN dt = 0 THEN NULL ELSE dt END AS dt,
  CASE WHEN temp = 0 THEN NULL ELSE temp END AS temp,
  CASE WHEN feels_like = 0 THEN NULL ELSE feels_like END AS feels_like,
  CASE WHEN pressure = 0 THEN NULL ELSE pressure END AS pressure,
  CASE WHEN humidity = 0 THEN NULL ELSE humidity END AS humidity,
  CASE WHEN dew_point = 0 THEN NULL ELSE dew_point END AS dew_point,
  CASE WHEN uvi = 0 THEN NULL ELSE uvi END AS uvi,
  CASE WHEN clouds = 0 THEN NULL ELSE clouds END AS clouds,
  CASE WHEN visibility = 0 THEN NULL ELSE visibility END AS visibility,
  CASE WHEN wind_speed = 0 THEN NULL ELSE wind_speed END AS wind_speed,
  CASE WHEN wind_deg = 0 THEN NULL ELSE wind_deg END AS wind_deg,
  CASE WHEN wind_gust = 0 THEN NULL ELSE wind_gust END AS wind_gust,
  CASE WHEN weather_id = 0 THEN NULL ELSE weather_id END AS weather_id,
  nullif(weather_main, '') AS weather_main,
  nullif(weather_description, '') AS weather_description,
  nullif(weather_icon, '') AS weather_icon,
  CASE WHEN rain_1h = 0 THEN NULL ELSE rain_1h END AS rain_1h,
  CASE WHEN snow_1h = 0 THEN NULL ELSE snow_1h END AS snow_1h,
  fetched_at
FROM hourly_readings
"""

TO_DECIMALS_SQL = """
SELECT seq,
  CASE WHEN isfinite(lat) THEN round(lat, 10)::DECIMAL(38,10) END AS lat,
  CASE WHEN isfinite(lon) THEN round(lon, 10)::DECIMAL(38,10) END AS lon,
  CASE WHEN isfinite(temp) THEN round(temp, 10)::DECIMAL(38,10) END AS temp,
  CASE WHEN isfinite(feels_like) THEN round(feels_like, 10)::DECIMAL(38,10) END AS feels_like,
  CASE WHEN isfinite(dew_point) THEN round(dew_point, 10)::DECIMAL(38,10) END AS dew_point,
  CASE WHEN isfinite(uvi) THEN round(uvi, 10)::DECIMAL(38,10) END AS uvi,
  CASE WHEN isfinite(wind_speed) THEN round(wind_speed, 10)::DECIMAL(38,10) END AS wind_speed,
  CASE WHEN isfinite(wind_gust) THEN round(wind_gust, 10)::DECIMAL(38,10) END AS wind_gust,
  CASE WHEN isfinite(rain_1h) THEN round(rain_1h, 10)::DECIMAL(38,10) END AS rain_1h,
  CASE WHEN isfinite(snow_1h) THEN round(snow_1h, 10)::DECIMAL(38,10) END AS snow_1h
FROM hourly_readings
"""

PERIOD_LABELS_SQL = """
SELECT day, strftime(CAST(day AS DATE), '%Y/%m/%d') AS today,
       strftime(CAST(day AS DATE) - INTERVAL 1 MONTH, '%Y/%m') AS last_month
FROM (SELECT DISTINCT day FROM landed_readings)
"""
