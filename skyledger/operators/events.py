"""Events that span hours: rain, and weather warnings held against the wind then measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_time_string
from skyledger.sources.responses import body_member, parse_responses

DRY_GAP_SECONDS = 6 * 3600
DAY_SECONDS = 86400
# Epoch seconds after the year 9999 or as far before 1970 aren't calendar times that can be written.
LAST_SECOND = 253402300799


def _numbered(rows: DataFrame, group: list[str], order: list[str], starts: Column) -> DataFrame:
    """Number each group's runs of rows; ``starts`` says which rows begin one."""
    return rows.withColumn("starts", starts.cast("int")).withColumn(
        "run", F.sum("starts").over(Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))


def rain_events(landed: DataFrame, dry_gap: int = DRY_GAP_SECONDS) -> DataFrame:
    """Join each city's rainy hours into events that ``dry_gap`` seconds without rain separate.

    An hour is rainy when its ``rain_1h`` is above 0; hours that aren't landed count as dry.
    A city with several rows for one hour counts the wettest.  Those are merged before the
    rows are put in order, so a city's part is bounded by the hours of the calendar.
    """
    hours = landed.where("rain_1h > 0").groupBy("location", "dt").agg(F.max("rain_1h").alias("rain"))
    before = F.lag("dt").over(Window.partitionBy("location").orderBy("dt"))
    events = _numbered(hours, ["location"], ["dt"], F.coalesce(F.col("dt") - before > dry_gap, F.lit(True)))
    totals = events.groupBy("location", "run").agg(
        F.min("dt").alias("first"), F.max("dt").alias("last"), F.count("*").alias("rainy_hours"),
        F.sum("rain").cast("decimal(38,10)").alias("total_mm"), F.max("rain").alias("peak_mm"),
        F.max_by("dt", F.struct("rain", -F.col("dt"))).alias("peak"))
    return totals.select("location", utc_time_string("first").alias("start_time"), utc_time_string("last").alias("end_time"),
                         "rainy_hours", "total_mm", "peak_mm", utc_time_string("peak").alias("peak_time"))


def _typed(value: Column, member: str, json_types: str, type_: str) -> Column:
    """A member of a JSON object, null unless its JSON type is one of those that the pattern names."""
    found = F.try_variant_get(value, f"$.{member}", "variant")
    return F.when(F.schema_of_variant(found).rlike(json_types), F.try_variant_get(found, "$", type_))


def _warnings_and_winds(responses: DataFrame) -> DataFrame:
    """(location, event, first, last, wind): warnings with their span, and hours (event null) with their wind.

    Both come from one parse of each body, and equal ones are merged at once, so archived
    copies and repeated warnings change nothing.
    """
    decoded = parse_responses(responses, distinct=False).where("reason IS NULL").select(
        "location", F.coalesce(body_member("alerts", "array<variant>"), F.array().cast("array<variant>")).alias("alerts"), "hourly")
    number = "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
    alert = lambda x: F.struct(_typed(x, "event", "^STRING", "string").alias("event"), _typed(x, "start", "^BIGINT", "bigint").alias("first"),
                               _typed(x, "end", "^BIGINT", "bigint").alias("last"), F.lit(None).cast("double").alias("wind"))
    hour = lambda x: F.struct(F.lit(None).cast("string").alias("event"), F.try_variant_get(x, "$.dt", "bigint").alias("first"),
                              F.try_variant_get(x, "$.dt", "bigint").alias("last"),
                              F.greatest(_typed(x, "wind_speed", number, "double"), _typed(x, "wind_gust", number, "double")).alias("wind"))
    warnings = F.filter(F.transform("alerts", alert), lambda x: x["event"].isNotNull() & (x["first"] <= x["last"])
                        & (x["first"] >= -LAST_SECOND) & (x["last"] <= LAST_SECOND))
    hours = F.filter(F.transform("hourly", hour), lambda x: x["first"].isNotNull())
    return (decoded.select("location", F.inline(F.concat(warnings, hours)))
            .groupBy("location", "event", "first", "last").agg(F.max("wind").alias("wind")))


def warning_outcomes(responses: DataFrame) -> DataFrame:
    """Each warned period of a place with the hours measured in it and their strongest wind.

    A body's ``alerts`` name an event and its span.  Spans of one place and event that
    overlap or touch are one period.  Hours of all the place's responses count.  They meet
    the periods day by day, so no place's hours are compared with all its periods.

    Alerts without a text ``event`` or whole-number ``start`` and ``end`` in order are
    ignored, as are spans outside the years that a time label can hold.
    """
    found = _warnings_and_winds(responses).checkpoint()
    hours = found.where("event IS NULL").select("location", F.col("first").alias("dt"), "wind",
                                                F.floor(F.col("first") / DAY_SECONDS).alias("day"))
    earlier = Window.partitionBy("location", "event").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    warnings = found.where("event IS NOT NULL").withColumn("reach", F.max("last").over(earlier))
    periods = (_numbered(warnings, ["location", "event"], ["first", "last"], F.coalesce(F.col("first") > F.col("reach"), F.lit(True)))
               .groupBy("location", "event", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))
    # Only days with readings of the place are looked up, however long a warning claims to last.
    known = hours.groupBy("location").agg(F.min("day").alias("from_day"), F.max("day").alias("to_day"))
    low = F.greatest(F.floor(F.col("first") / DAY_SECONDS), "from_day")
    high = F.least(F.floor(F.col("last") / DAY_SECONDS), "to_day")
    days = periods.join(known, "location", "left").select(
        "location", "event", "first", "last", F.explode_outer(F.when(low <= high, F.sequence(low, high))).alias("day"))
    inside = F.col("dt").between(F.col("first"), F.col("last"))
    return (days.join(hours, ["location", "day"], "left").groupBy("location", "event", "first", "last")
            .agg(F.count(F.when(inside, 1)).alias("hours"), F.max(F.when(inside, F.col("wind"))).alias("max_wind"))
            .select("location", "event", utc_time_string("first").alias("start_time"), utc_time_string("last").alias("end_time"),
                    "hours", "max_wind"))


RAIN_EVENTS_SQL = """
WITH h AS (SELECT location, dt, max(rain_1h) AS rain FROM landed_readings WHERE rain_1h > 0 GROUP BY 1, 2),
s AS (SELECT *, coalesce(dt - lag(dt) OVER w > 21600, true)::INT AS starts FROM h WINDOW w AS (PARTITION BY location ORDER BY dt)),
e AS (SELECT *, sum(starts) OVER (PARTITION BY location ORDER BY dt) AS run FROM s)
SELECT location, strftime(make_timestamp(min(dt) * 1000000), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(make_timestamp(max(dt) * 1000000), '%Y-%m-%d %H:%M:%S') AS end_time, count(*) AS rainy_hours,
       sum(rain) AS total_mm, max(rain) AS peak_mm,
       strftime(make_timestamp(first(dt ORDER BY rain DESC, dt) * 1000000), '%Y-%m-%d %H:%M:%S') AS peak_time
FROM e GROUP BY location, run
"""
