"""The reports on hand-computed observations: ties, nulls, month and year edges,
two cities in one zone, an exact copy."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators import reports
from skyledger.operators.readings import exact_dedup

# (seq, location, zone, UTC time, temp)
OBSERVATIONS = [
    (1, "a", "Z/A", "2024-01-31 22:00:00", 10.0),
    (2, "a", "Z/A", "2024-01-31 23:00:00", 20.0),
    (3, "a", "Z/A", "2024-02-01 00:00:00", 20.0),
    (4, "a", "Z/A", "2024-02-01 01:00:00", 25.0),
    (5, "b", "Z/B", "2024-01-31 22:00:00", 30.0),
    (6, "c", "Z/B", "2024-01-31 22:00:00", 10.0),
    (7, "b", "Z/B", "2024-02-01 00:00:00", 30.0),
    (8, "b", "Z/B", "2024-02-01 01:00:00", None),
    (9, "a", "Z/A", "2025-01-15 12:00:00", 15.0),
    (10, "a", "Z/A", "2024-01-31 22:00:00", 10.0),
    (11, "a", "Z/A", "2024-02-01 02:00:00", 25.0),
]


@pytest.fixture
def observations(spark):
    df = spark.createDataFrame(OBSERVATIONS, "seq long, location string, timezoneloc string, t string, temp double")
    df = df.withColumn("dt", F.unix_timestamp(F.to_timestamp("t", "yyyy-MM-dd HH:mm:ss"))).drop("t")
    df = df.withColumn("locationtime", F.date_format(F.timestamp_seconds("dt"), "yyyy-MM-dd HH:mm:ss"))
    return exact_dedup(df)


def seqs_of(result, observations, time_col):
    """The observation behind each result row, found by time, zone and temperature."""
    by_key = {(r.locationtime, r.timezoneloc, r.temp): r.seq for r in observations.collect()}
    return sorted(by_key[(getattr(r, time_col), r.timezoneloc, r.max_temperature)] for r in result.collect())


def test_dedup_drops_only_the_copy(observations):
    assert sorted(r.seq for r in observations.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]


def test_peak_value_matches(observations):
    out = reports.peak_value_matches(observations)
    assert out.columns == ["date", "timezoneloc", "max_temperature"]
    assert seqs_of(out, observations, "date") == [2, 3, 4, 5, 5, 7, 7, 11]


def test_monthly_peaks(observations):
    out = reports.monthly_peaks(observations)
    assert seqs_of(out, observations, "date") == [2, 4, 5, 7, 9, 11]


def test_monthly_peaks_by_city_separates_cities(observations):
    out = reports.monthly_peaks(observations, location="location")
    assert out.columns == ["date", "location", "timezoneloc", "max_temperature"]
    cities = sorted((r.location, r.max_temperature) for r in out.collect())
    assert ("c", 10.0) in cities


def test_slot_stats(observations):
    out = reports.slot_stats(observations).collect()
    assert len(out) == 10
    shared = [r for r in out if r.locationtime == "2024-01-31 22:00:00" and r.max_location == "Z/B"]
    assert [(r.avg, r.min_tmp) for r in shared] == [(20.0, 10.0), (20.0, 10.0)]
    missing = [r for r in out if r.locationtime == "2024-02-01 01:00:00" and r.max_location == "Z/B"]
    assert [(r.avg, r.min_tmp) for r in missing] == [(None, None)]


def test_daily_stats(observations):
    out = {r.day: r for r in reports.daily_stats(observations).collect()}
    assert sorted(out) == ["2024-01-31", "2024-02-01", "2025-01-15"]
    assert (out["2024-01-31"].avg, out["2024-01-31"].min_tmp) == (17.5, 10.0)
    assert (out["2024-01-31"].max_location, out["2024-01-31"].min_loc) == ("Z/B", "Z/A")
    assert (out["2024-02-01"].avg, out["2024-02-01"].min_tmp) == (25.0, 20.0)
    assert (out["2024-02-01"].max_location, out["2024-02-01"].min_loc) == ("Z/B", "Z/A")
    assert (out["2025-01-15"].max_location, out["2025-01-15"].min_loc) == ("Z/A", "Z/A")


def test_ties_go_to_smallest_code_point(spark):
    rows = [("Zeta", 1704067200, 5.0), ("alpha", 1704070800, 5.0), ("Ärlo", 1704074400, 1.0),
            ("Beta", 1704078000, 1.0)]
    df = spark.createDataFrame(rows, "timezoneloc string, dt long, temp double")
    (row,) = reports.daily_stats(df).collect()
    assert (row.max_location, row.min_loc) == ("Zeta", "Beta")


def test_nan_is_ignored(spark):
    df = spark.createDataFrame([("Z", 1704067200, float("nan")), ("Z", 1704070800, 3.0)],
                               "timezoneloc string, dt long, temp double")
    (row,) = reports.daily_stats(df).collect()
    assert (row.avg, row.min_tmp) == (3.0, 3.0)
    assert reports.slot_extremes(df).where("max_temp IS NULL").count() == 1


def test_results_do_not_depend_on_partitioning(observations):
    one = sorted(map(tuple, reports.monthly_peaks(observations.coalesce(1)).collect()))
    many = sorted(map(tuple, reports.monthly_peaks(observations.repartition(7)).collect()))
    assert one == many


def test_peak_reports_agree_within_one_month(observations):
    january = observations.where("locationtime < '2024-02-01' AND locationtime >= '2024-01-01'")
    q1 = sorted(map(tuple, reports.peak_value_matches(january).collect()))
    q3 = sorted(map(tuple, reports.monthly_peaks(january).collect()))
    assert q1 == q3


def test_first_writer_landing_on_the_observations(spark):
    from skyledger.operators.landing import CITY_KEY, insert_if_absent, to_landing_rows

    rows = spark.createDataFrame(OBSERVATIONS, "seq long, location string, timezoneloc string, t string, temp double")
    rows = rows.withColumn("dt", F.unix_timestamp(F.to_timestamp("t", "yyyy-MM-dd HH:mm:ss"))).drop("t")
    empty = spark.createDataFrame([], "locationtime string, timezoneloc string, location string")
    by_zone = insert_if_absent(rows, empty)
    assert sorted(r.seq for r in by_zone.collect()) == [1, 2, 3, 4, 5, 7, 8, 9, 11]
    by_city = insert_if_absent(rows, empty, key=CITY_KEY)
    assert sorted(r.seq for r in by_city.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]
    assert insert_if_absent(rows, to_landing_rows(by_zone)).count() == 0
