"""Keeping the history of reported temperatures, so that past reports can be reproduced.

The history is stored like the landing table, in day partitions.  It keeps every report,
not only those that changed a temperature: a fetch that arrives late may turn a report that
only confirmed the value before it into a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyledger.functions.values import LANDING_DECIMAL
from skyledger.operators.versions import REPORT_KEY, merge_reports, temperature_reports, versions
from skyledger.session import checkpoint_root
from skyledger.sources.rewrites import finish_rewrites, replace_rows
from skyledger.sources.store import LandingTable

HISTORY_SCHEMA = T.StructType([
    T.StructField("locationtime", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("dt", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("temp", LANDING_DECIMAL),
    T.StructField("job_id", T.StringType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("day", T.StringType()),
])


def temperature_history(path: str) -> LandingTable:
    return LandingTable(path, key=REPORT_KEY, schema=HISTORY_SCHEMA)


def extend_history(spark: SparkSession, staged: DataFrame, history: LandingTable, staging_path: str) -> DataFrame:
    """Add staged readings to the stored history, late fetches included; returns all versions.

    Only the hours that the readings report are looked up and marked again, and only their
    days rewritten.  Readings that the history has change nothing, so a stopped run is repeated.
    """
    history.create(spark)
    finish_rewrites(spark, history)
    checkpoint_root(spark)
    told = temperature_reports(staged).checkpoint()
    hours = told.select("locationtime", "location").distinct()
    known = history.rows_of_keys(spark, hours).join(hours, ["locationtime", "location"], "left_semi")
    replace_rows(spark, history, merge_reports(known, told), staging_path)
    return versions(history.read(spark))
