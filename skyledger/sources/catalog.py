"""Location catalogs and the request plan built from them.

A catalog file is a JSON object: city -> label -> ``{"Latitude": x, "Longitude": y}``.
Files arrive as rows of text (one per file) and are exploded on the executors;
the city and label names are kept exactly as written.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.responses import is_single, parsed_once

# The public history endpoint the requests are addressed to; the transport
# appends the access key, so it is never stored in a column.
HISTORY_ENDPOINT = "https://api.openweathermap.org/data/2.5/onecall/timemachine"


def _object_members(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _coordinate(v: Column, member: str) -> Column:
    """A member as a double when it is a JSON number or numeric string, else NULL."""
    value = F.try_variant_get(v, f"$['{member}']", "variant")
    kind = F.schema_of_variant(value)
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT", "STRING") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(value, "$", "double"))


def parse_catalogs(catalogs: DataFrame) -> DataFrame:
    """Catalog files with ``_doc``: the body's single JSON value, or NULL."""
    wrapped = catalogs.select("*", parsed_once(F.col("body")).alias("_wrapped"))
    return wrapped.withColumn("_doc", F.when(is_single(F.col("_wrapped")), F.try_variant_get(F.col("_wrapped"), "$[0]", "variant")))


def read_location_catalog(catalogs: DataFrame):
    """One row per (file, city, label) whose city and label values are objects.

    Returns ``(entries, bad_files)``: entries have ``catalog_id``, ``location``,
    ``label``, ``latitude``, ``longitude``; ``bad_files`` lists the files whose
    body is not one valid JSON object.
    """
    parsed = parse_catalogs(catalogs)
    members = _object_members(F.col("_doc"))
    bad = parsed.where(members.isNull()).select("catalog_id", "source", F.lit("corrupt").alias("reason"))
    cities = parsed.select("catalog_id", F.explode(members).alias("location", "_city"))
    labels = cities.select("catalog_id", "location",
                           F.explode(_object_members(F.col("_city"))).alias("label", "_entry"))
    entries = labels.where(_object_members(F.col("_entry")).isNotNull()).select(
        "catalog_id", "location", "label",
        _coordinate(F.col("_entry"), "Latitude").alias("latitude"),
        _coordinate(F.col("_entry"), "Longitude").alias("longitude"))
    return entries, bad


def history_url(latitude: Column, longitude: Column, dt: Column, endpoint: str = HISTORY_ENDPOINT) -> Column:
    """The address of one day's history at a place, without the access key."""
    return F.format_string("%s?lat=%.6f&lon=%.6f&dt=%d", F.lit(endpoint), latitude, longitude, dt)


def plan_requests(spark: SparkSession, entries: DataFrame, days: int, as_of: datetime,
                  endpoint: str = HISTORY_ENDPOINT) -> DataFrame:
    """One history request per catalog entry with coordinates and day offset.

    ``day_offset`` runs over ``0 .. days-1`` (0 is the run day); ``dt`` is the
    run clock ``as_of`` minus whole days.  The day offsets are a table of
    ``days`` rows, a size fixed by the caller, so it is broadcast.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    run_clock = int(as_of.timestamp())
    offsets = spark.range(max(days, 0)).select(F.col("id").alias("day_offset"))
    located = entries.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    planned = located.crossJoin(F.broadcast(offsets))
    dt = (F.lit(run_clock) - F.col("day_offset") * F.lit(86400)).cast("long")
    url = history_url(F.col("latitude"), F.col("longitude"), dt, endpoint)
    return planned.select("catalog_id", "location", "label",
                          F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                          "day_offset", dt.alias("dt"), url.alias("url"))
