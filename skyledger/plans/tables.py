"""Jobs over the staged and landed tables that return a DataFrame.

They change no table.  Rows that a job leaves out are stored aside for whoever runs it.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import audits, events, landing, readings
from skyledger.session import checkpoint_root, configure, new_run_dir
from skyledger.sources import catalog, responses
from skyledger.sources.tables import read_table

LOG = logging.getLogger(__name__)

# The run clock and window of the standard five-day request plan.
PLAN_DAYS = 5
PLAN_AS_OF = datetime(2025, 12, 31, 18, 0, 0, tzinfo=timezone.utc)


def set_aside(rows: DataFrame, label: str) -> str:
    """Store rows that a job leaves out in the shared folder, and log where they are."""
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    LOG.warning("%s are in %s", label, path)
    return path


def time_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return readings.time_columns(read_table(spark, root, "hourly_readings"))


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return readings.exact_dedup(read_table(spark, root, "hourly_readings"))


def prune_empty_job(spark: SparkSession, root: str) -> DataFrame:
    return readings.prune_empty(read_table(spark, root, "hourly_readings"))


def prune_nested_items_job(spark: SparkSession, root: str) -> DataFrame:
    return readings.prune_nested(readings.nested_items(read_table(spark, root, "hourly_readings")))


def revised_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.revised_readings(read_table(spark, root, "landed_readings"), read_table(spark, root, "hourly_readings"))


def to_decimals_job(spark: SparkSession, root: str) -> DataFrame:
    return readings.to_decimals(read_table(spark, root, "hourly_readings"))


def period_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return readings.period_labels(read_table(spark, root, "landed_readings"))


def union_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings stacked with freshly unnested response rows, by column name."""
    configure(spark)
    staged = read_table(spark, root, "hourly_readings").select(
        "location", "lat", "lon", "timezoneloc", "dt", "temp", "seq")
    unnested = responses.unnest_readings(
        responses.decode_responses(read_table(spark, root, "api_responses"))).select(
        "location", "lat", "lon", "timezoneloc", "dt", "temp", "response_id")
    return readings.union_batches(staged, unnested).select(
        "location", "lat", "lon", "timezoneloc", "dt", "temp", "seq", "response_id")


def insert_if_absent_job(spark: SparkSession, root: str) -> DataFrame:
    return landing.insert_if_absent_rows(read_table(spark, root, "hourly_readings"),
                                         read_table(spark, root, "landed_readings"))


def insert_if_absent_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return landing.insert_if_absent_rows(read_table(spark, root, "hourly_readings"),
                                         read_table(spark, root, "landed_readings"), key=landing.CITY_KEY)


def admit_batches_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    admitted, rejected = landing.admit_batches(read_table(spark, root, "hourly_readings"),
                                               read_table(spark, root, "landed_readings"))
    set_aside(rejected, "rejected-batches")
    return admitted


def rejected_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the staged batches that all-or-nothing admission rejects."""
    checkpoint_root(spark)
    _admitted, rejected = landing.admit_batches(read_table(spark, root, "hourly_readings"),
                                                read_table(spark, root, "landed_readings"))
    return rejected


def load_once_job(spark: SparkSession, root: str) -> DataFrame:
    return landing.unapplied_loads(read_table(spark, root, "hourly_readings"),
                                   read_table(spark, root, "load_ledger"))


def lookup_readings_job(spark: SparkSession, root: str) -> DataFrame:
    found = landing.lookup(read_table(spark, root, "landed_readings"),
                           read_table(spark, root, "reading_corrections"))
    return found.select("locationtime", "timezoneloc", "location", "seq", "temp")


def update_field_job(spark: SparkSession, root: str) -> DataFrame:
    table, ignored = landing.apply_corrections(read_table(spark, root, "landed_readings"),
                                               read_table(spark, root, "reading_corrections"))
    set_aside(ignored, "ignored-corrections")
    return table.select("locationtime", "timezoneloc", "seq", "temp", "feels_like", "humidity",
                        "pressure", "weather_main", "rain_1h")


def ignored_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Corrections that do not apply to the landing table, with the reason."""
    _table, ignored = landing.apply_corrections(read_table(spark, root, "landed_readings"),
                                                read_table(spark, root, "reading_corrections"))
    return ignored


def landing_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.landing_key_audit(read_table(spark, root, "landed_readings"))


def zone_key_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.zone_key_collisions(read_table(spark, root, "hourly_readings"))


def unfinished_loads_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.unfinished_loads(read_table(spark, root, "landed_readings"),
                                   read_table(spark, root, "load_ledger"))


def decode_responses_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    decoded = responses.decode_responses(read_table(spark, root, "api_responses"), distinct=False)
    return (decoded.select("response_id", "job_id", "location", "lat", "lon", "timezone", "hourly_count")
            .dropDuplicates(["response_id"]))


def reject_bad_responses_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return responses.reject_bad_responses(read_table(spark, root, "api_responses"))


def unnest_readings_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    rows = responses.unnest_readings(
        responses.decode_responses(read_table(spark, root, "api_responses"), distinct=False))
    return (rows.select("response_id", "position", "location", "lat", "lon", "timezoneloc", "dt", "temp")
            .dropDuplicates(["response_id", "position"]))


def flatten_nested_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    rows = responses.unnest_readings(
        responses.decode_responses(read_table(spark, root, "api_responses"), distinct=False))
    flat = responses.flatten_elements(rows.select("response_id", "position", "element"))
    return (flat.select("response_id", "position", "weather_id", "weather_main", "weather_description",
                        "weather_icon", "rain_1h", "snow_1h", "wind_gust", "visibility")
            .dropDuplicates(["response_id", "position"]))


def hourly_field_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return responses.hourly_field_inventory(read_table(spark, root, "api_responses"))


def refetch_failed_requests_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return responses.refetch_failed_requests(read_table(spark, root, "api_responses"))


def read_location_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    entries, bad_files = catalog.read_location_catalog(read_table(spark, root, "location_catalogs"))
    set_aside(bad_files, "unreadable-catalogs")
    return entries


def request_plan_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    entries, _bad = catalog.read_location_catalog(read_table(spark, root, "location_catalogs"))
    return catalog.plan_requests(spark, entries, PLAN_DAYS, PLAN_AS_OF)


def daily_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.daily_coverage(read_table(spark, root, "landed_readings"))


def quarantine_summary_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return responses.quarantine_summary(read_table(spark, root, "api_responses"))


def rain_events_job(spark: SparkSession, root: str) -> DataFrame:
    return events.rain_events(read_table(spark, root, "landed_readings"))


def warning_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    checkpoint_root(spark)
    return events.warning_outcomes(read_table(spark, root, "api_responses"))
