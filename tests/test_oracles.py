"""Queries over the real tables compared with their DuckDB statements."""

import duckdb
import pytest

from skyledger.operators import audits, events, landing, readings, reports
from skyledger.plans import reports as report_jobs
from skyledger.plans import tables as table_jobs
from tests.conftest import collect, rows_of

CASES = {
    "monthly_peaks": (report_jobs.monthly_peaks_report, reports.MONTHLY_PEAKS_SQL),
    "monthly_peaks_by_city": (report_jobs.monthly_peaks_by_city_report, reports.MONTHLY_PEAKS_BY_CITY_SQL),
    "daily_stats": (report_jobs.daily_stats_report, reports.DAILY_STATS_SQL),
    "daily_stats_by_city": (report_jobs.daily_stats_by_city_report, reports.DAILY_STATS_BY_CITY_SQL),
    "peak_value_matches": (report_jobs.peak_value_matches_report, reports.PEAK_VALUE_MATCHES_SQL),
    "slot_stats": (report_jobs.slot_stats_report, reports.SLOT_STATS_SQL),
    "slot_extremes": (report_jobs.slot_extremes_report, reports.SLOT_EXTREMES_SQL),
    "peaks_by_month_name": (report_jobs.peaks_by_month_name_report, reports.PEAKS_BY_MONTH_NAME_SQL),
    "time_columns": (table_jobs.time_columns_job, readings.TIME_COLUMNS_SQL),
    "exact_dedup": (table_jobs.exact_dedup_job, readings.EXACT_DEDUP_SQL),
    "prune_empty": (table_jobs.prune_empty_job, readings.PRUNE_EMPTY_SQL),
    "to_decimals": (table_jobs.to_decimals_job, readings.TO_DECIMALS_SQL),
    "period_labels": (table_jobs.period_labels_job, readings.PERIOD_LABELS_SQL),
    "insert_if_absent": (table_jobs.insert_if_absent_job, landing.INSERT_IF_ABSENT_SQL),
    "insert_if_absent_by_city": (table_jobs.insert_if_absent_by_city_job, landing.INSERT_IF_ABSENT_BY_CITY_SQL),
    "load_once": (table_jobs.load_once_job, landing.LOAD_ONCE_SQL),
    "lookup_readings": (table_jobs.lookup_readings_job, landing.LOOKUP_READINGS_SQL),
    "update_field": (table_jobs.update_field_job, landing.UPDATE_FIELD_SQL),
    "ignored_corrections": (table_jobs.ignored_corrections_job, landing.IGNORED_CORRECTIONS_SQL),
    "landing_key_audit": (table_jobs.landing_key_audit_job, audits.LANDING_KEY_AUDIT_SQL),
    "zone_key_collisions": (table_jobs.zone_key_collisions_job, audits.ZONE_KEY_COLLISIONS_SQL),
    "unfinished_loads": (table_jobs.unfinished_loads_job, audits.UNFINISHED_LOADS_SQL),
    "daily_coverage": (table_jobs.daily_coverage_job, audits.DAILY_COVERAGE_SQL),
    "rain_events": (table_jobs.rain_events_job, events.RAIN_EVENTS_SQL),
    "zone_hour_summary": (report_jobs.zone_hour_summary_report, report_jobs.ZONE_HOUR_SUMMARY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for name in ("hourly_readings", "landed_readings", "load_ledger", "reading_corrections"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    root, con = tables
    job, sql = CASES[name]
    df = job(spark, root)
    result = con.execute(sql)
    assert df.columns == [d[0] for d in result.description]
    assert collect(df) == rows_of(result.fetchall())
