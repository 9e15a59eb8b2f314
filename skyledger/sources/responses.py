"""Archived API responses: decoding, quarantine, unnesting and flattening.

A response body is decoded once into Spark's ``VARIANT`` type, which keeps the
open, drifting JSON schema intact (members come and go per element) and lets
each field be read with a typed path lookup on the executors.

A body *decodes* when, after surrounding white space, it is exactly one valid
JSON object whose ``hourly`` member is an array (possibly empty).  JSON parsers
stop after the first value, so the body is put in an array with an end mark after
it: text trailing the object makes the array invalid or moves or hides the mark.  Repeated member names keep the last value
(``spark.sql.variant.allowDuplicateKeys``, set by :func:`skyledger.session.configure`).
Each body is parsed exactly once (see :func:`parsed_once`).

Archived copies of one attempt share a ``response_id`` and are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Follows the body in the array it is parsed in.
END_MARK = "#end"

# Quarantine reasons.
NO_BODY = "no_body"
CORRUPT = "corrupt"
NO_HOURLY = "no_hourly"

# Leaves taken from the list or object members of an hourly element, as
# (output column, member, leaf, Spark type).
NESTED_LEAVES = (
    ("weather_id", "weather", "id", "bigint"),
    ("weather_main", "weather", "main", "string"),
    ("weather_description", "weather", "description", "string"),
    ("weather_icon", "weather", "icon", "string"),
    ("rain_1h", "rain", "1h", "double"),
    ("snow_1h", "snow", "1h", "double"),
)

# Flat members of an hourly element, as (column, Spark type).
FLAT_MEMBERS = (
    ("temp", "double"),
    ("feels_like", "double"),
    ("pressure", "bigint"),
    ("humidity", "bigint"),
    ("dew_point", "double"),
    ("uvi", "double"),
    ("clouds", "bigint"),
    ("visibility", "bigint"),
    ("wind_speed", "double"),
    ("wind_deg", "bigint"),
    ("wind_gust", "double"),
)


def _member(v: Column, name: str, type_: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", type_)


def _is_object(v: Column) -> Column:
    """True for a JSON object (reading it as a map succeeds only for objects)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def evaluated_once(value: Column) -> Column:
    """``value`` produced by a one-element generator, so it is computed once per row.

    Filters on anything derived from a generator's output stay above the
    generator.  Through a plain projection the optimizer would push them down
    with the expression inlined, computing it again for every use.
    """
    return F.explode(F.array(value))


def parsed_once(text: Column) -> Column:
    """``text`` and an end mark in a JSON array, parsed into a VARIANT exactly once."""
    return evaluated_once(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))))


def is_single(wrapped: Column) -> Column:
    """Whether the text given to :func:`parsed_once` was one JSON value and nothing else."""
    return (wrapped.isNotNull() & F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(END_MARK)
            & F.try_variant_get(wrapped, "$[2]", "variant").isNull())


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


def body_member(name: str, type_: str) -> Column:
    """A top-level member of a parsed body (see :func:`parse_responses`)."""
    return F.try_variant_get(F.col("_wrapped"), f"$[0]['{name}']", type_)


def parse_responses(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """Responses with their parsed body and decode outcome.

    Adds ``_wrapped`` (the body and an end mark in a JSON array, as VARIANT;
    read members with :func:`body_member`), ``hourly`` (array of VARIANT, NULL
    unless the body decodes) and ``reason`` (NULL when the body decodes).  Each
    body is parsed once: the single-value test looks up the end mark, and a valid
    single value is an object exactly when its text starts with ``{``.

    With ``distinct``, archived copies (equal ``response_id``) are read once.
    Jobs that only need narrow results leave it off and drop the copies from
    their narrow output, so the raw bodies are never shuffled.
    """
    source = responses.dropDuplicates(["response_id"]) if distinct else responses
    parsed = source.select("*", parsed_once(F.col("body")).alias("_wrapped"))
    single_object = is_single(F.col("_wrapped")) & F.col("body").rlike(r"^\s*\{")
    # The hourly array holds most of the body; it is extracted once as well.
    hourly = F.when(single_object, F.try_variant_get(F.col("_wrapped"), "$[0].hourly", "array<variant>"))
    parsed = parsed.select("*", evaluated_once(hourly).alias("hourly"))
    reason = (F.when(is_blank(F.col("body")), F.lit(NO_BODY))
              .when(~single_object, F.lit(CORRUPT))
              .when(F.col("hourly").isNull(), F.lit(NO_HOURLY)))
    return parsed.withColumn("reason", reason)


def _decoded_columns():
    return ["response_id", "job_id", "location", "label", "day_offset", "fetched_at", "status",
            body_member("lat", "double").alias("lat"),
            body_member("lon", "double").alias("lon"),
            body_member("timezone", "string").alias("timezone"),
            F.size("hourly").alias("hourly_count"),
            "hourly"]


def decode_responses(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """Responses whose body decodes, with the body's coordinates and zone.

    ``lat``, ``lon`` and ``timezone`` are the body's top-level members (they
    may differ from the requested coordinates); ``hourly_count`` is the number
    of elements of ``hourly``.  The ``hourly`` array stays on the frame for
    :func:`unnest_readings`.
    """
    parsed = parse_responses(responses, distinct).where(F.col("reason").isNull())
    return parsed.select(*_decoded_columns())


def reject_bad_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot feed the landing table, with the reason.

    ``no_body`` for a missing or blank body, ``corrupt`` when it is not one valid
    JSON object, ``no_hourly`` when the object's ``hourly`` is absent, null or
    not an array.  The HTTP status does not decide either way.
    """
    parsed = parse_responses(responses, distinct=False).where(F.col("reason").isNotNull())
    return (parsed.select("response_id", "job_id", "location", "status", "reason")
            .dropDuplicates(["response_id"]))


def unnest_readings(decoded: DataFrame) -> DataFrame:
    """One row per object element of each decoded response's ``hourly`` array.

    ``position`` is the 0-based index; the response's ``lat``, ``lon`` and
    ``timezone`` (as ``timezoneloc``) repeat on every row; ``element`` keeps the
    element itself (VARIANT) for :func:`flatten_elements`.
    """
    rows = decoded.select(
        "response_id", "job_id", "location", "fetched_at", "lat", "lon",
        F.col("timezone").alias("timezoneloc"),
        F.posexplode("hourly").alias("position", "element"))
    rows = rows.where(_is_object(F.col("element")))
    return rows.select(
        "response_id", "position", "job_id", "location", "fetched_at", "lat", "lon", "timezoneloc",
        _member(F.col("element"), "dt", "bigint").alias("dt"),
        _member(F.col("element"), "temp", "double").alias("temp"),
        "element")


def _collapsed_leaf(items: Column, obj: Column, leaf: str, type_: str) -> Column:
    """A leaf of a list or object member.

    For a list (``items``), the value comes from the last element in which the
    leaf is not null; for an object (``obj``) it is the object's own leaf.
    Empty or absent gives NULL.
    """
    from_list = F.try_element_at(
        F.filter(F.transform(items, lambda x: F.try_variant_get(x, f"$['{leaf}']", type_)),
                 lambda v: v.isNotNull()),
        F.lit(-1))
    from_object = F.try_variant_get(obj, f"$['{leaf}']", type_)
    return F.coalesce(from_list, from_object)


def flatten_elements(readings: DataFrame, keep_element: bool = False) -> DataFrame:
    """Replace each hourly ``element`` with flat leaf columns; one row per element.

    Object members become ``parent_child`` columns (``rain.1h`` -> ``rain_1h``)
    and lists of objects are collapsed leaf by leaf (see :func:`_collapsed_leaf`).
    Flat members are read with their declared type; absent members give NULL.
    Each nested member is looked up once, then all its leaves read from it.
    """
    el = F.col("element")
    members = sorted({member for _name, member, _leaf, _type in NESTED_LEAVES})
    with_members = readings.select(
        "*",
        *[F.try_variant_get(el, f"$['{m}']", "array<variant>").alias(f"_list_{m}") for m in members],
        *[F.try_variant_get(el, f"$['{m}']", "variant").alias(f"_obj_{m}") for m in members])
    flat = [_member(el, name, type_).alias(name) for name, type_ in FLAT_MEMBERS if name not in readings.columns]
    nested = [_collapsed_leaf(F.col(f"_list_{member}"), F.col(f"_obj_{member}"), leaf, type_).alias(name)
              for name, member, leaf, type_ in NESTED_LEAVES]
    out = with_members.select(*readings.columns, *flat, *nested)
    return out if keep_element else out.drop("element")


def hourly_field_inventory(responses: DataFrame) -> DataFrame:
    """Members of hourly elements with their JSON type and how many elements have them.

    Archived copies of a response are counted once without shuffling bodies:
    copies are identical, so the count per (response, field, type) over all
    copies is the response's own count times its number of copies.
    """
    decoded = decode_responses(responses, distinct=False)
    elements = decoded.select("response_id", F.explode("hourly").alias("element"))
    members = elements.select(
        "response_id",
        F.explode(F.try_variant_get("element", "$", "map<string,variant>")).alias("field", "value"))
    type_name = F.schema_of_variant("value")
    json_type = (F.when(F.is_variant_null("value"), F.lit("null"))
                 .when(type_name.startswith("OBJECT"), F.lit("object"))
                 .when(type_name.startswith("ARRAY"), F.lit("array"))
                 .when(type_name == "STRING", F.lit("string"))
                 .when(type_name == "BOOLEAN", F.lit("boolean"))
                 .otherwise(F.lit("number")))
    typed = members.select("response_id", "field", json_type.alias("json_type"))
    per_response = (typed.groupBy("response_id", "field", "json_type").agg(F.count(F.lit(1)).alias("_n"))
                    .join(decoded.groupBy("response_id").agg(F.count(F.lit(1)).alias("_copies")), "response_id")
                    .select("field", "json_type", (F.col("_n") / F.col("_copies")).cast("long").alias("_n")))
    return per_response.groupBy("field", "json_type").agg(F.sum("_n").alias("elements"))


def refetch_failed_requests(responses: DataFrame) -> DataFrame:
    """Requests of each run none of whose attempts decodes, with the attempt count."""
    request = ["job_id", "location", "label", "day_offset"]
    attempts = (parse_responses(responses, distinct=False)
                .select("response_id", *request, F.col("reason").isNull().cast("int").alias("_decoded"))
                .dropDuplicates(["response_id"]))
    per_request = attempts.groupBy(*request).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("_decoded").alias("_decoded"))
    return per_request.where(F.col("_decoded") == 0).drop("_decoded")


def quarantine_summary(responses: DataFrame) -> DataFrame:
    """Quarantined responses per job and reason, with the HTTP statuses seen."""
    rejected = reject_bad_responses(responses)
    return rejected.groupBy("job_id", "reason").agg(
        F.count(F.lit(1)).alias("responses"),
        F.array_sort(F.collect_set(F.coalesce(F.col("status").cast("string"), F.lit("none")))).alias("statuses"))
