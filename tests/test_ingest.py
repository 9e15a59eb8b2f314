"""The ingestion protocol on built responses: winners, idempotence, recovery.

The response bodies are made up for the test.
"""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skyledger.plans.ingest import ingest_weather_history, readings_from_responses, run_weather_job
from skyledger.sources.responses import decode_responses
from skyledger.sources.store import LandingTable, Ledger

T0 = datetime(2024, 5, 1, 6, tzinfo=timezone.utc)
BASE = 1714521600  # 2024-05-01 00:00:00 UTC


def body(zone, hours, temp0):
    hourly = [{"dt": BASE + 3600 * h, "temp": temp0 + h, "weather": [{"id": 800 + h, "main": "Clear"}]}
              for h in hours]
    return json.dumps({"lat": 1.0, "lon": 2.0, "timezone": zone, "hourly": hourly})


def responses(spark):
    rows = [
        (1, "job-a", "a", T0 + timedelta(minutes=5), body("Z/A", range(3), 280.0)),
        (2, "job-a", "b", T0 + timedelta(minutes=1), body("Z/A", range(1, 4), 290.0)),  # earlier rival at hours 1-2
        (3, "job-b", "c", T0, body("Z/C", range(2), 270.0)),
        (3, "job-b", "c", T0, body("Z/C", range(2), 270.0)),  # archived twice
        (4, "job-b", "c", T0, "<html>gateway</html>"),
        (5, "job-old", "d", T0, body("Z/D", range(2), 260.0)),  # its job is in the ledger
        (6, "job-b", "e", T0, json.dumps({"timezone": None, "hourly": [{"dt": BASE, "temp": 1}]})),
    ]
    return spark.createDataFrame(
        [(rid, job, loc, "Position", 0, ts, 200, b) for rid, job, loc, ts, b in rows],
        "response_id long, job_id string, location string, label string, day_offset long, "
        "fetched_at timestamp, status int, body string")


def setup(spark, scratch):
    table = LandingTable(f"{scratch}/landing")
    table.create(spark)
    ledger = Ledger(f"{scratch}/ledger")
    ledger.append(spark.createDataFrame([("job-old", T0, T0, 1)], "job_id string, started_at timestamp, "
                                                                  "finished_at timestamp, days long"))
    return table, ledger


def table_rows(spark, table):
    return sorted((r.locationtime, r.timezoneloc, r.location, float(r.temp)) for r in table.read(spark).collect())


EXPECTED = [
    ("2024-05-01 00:00:00", "Z/A", "a", 280.0),
    ("2024-05-01 00:00:00", "Z/C", "c", 270.0),
    ("2024-05-01 01:00:00", "Z/A", "b", 291.0),
    ("2024-05-01 01:00:00", "Z/C", "c", 271.0),
    ("2024-05-01 02:00:00", "Z/A", "b", 292.0),
    ("2024-05-01 03:00:00", "Z/A", "b", 293.0),
]


def test_ingest_lands_earliest_reading_per_key(spark, scratch):
    table, ledger = setup(spark, scratch)
    result = ingest_weather_history(spark, responses(spark), table, ledger, f"{scratch}/q", f"{scratch}/s1")
    assert table_rows(spark, table) == EXPECTED
    assert result.added.count() == len(EXPECTED)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/q").select("response_id", "reason").collect()] == \
        [(4, "corrupt")]
    assert sorted(r.job_id for r in ledger.read(spark).collect()) == ["job-a", "job-b", "job-old"]
    row = table.read(spark).where("location = 'a'").first()
    assert (row.weather_id, row.month, row.day, row.job_id) == (800, "May", "2024-05-01", "job-a")


def test_second_run_changes_nothing(spark, scratch):
    table, ledger = setup(spark, scratch)
    for attempt in (1, 2):
        ingest_weather_history(spark, responses(spark), table, ledger, f"{scratch}/q", f"{scratch}/s{attempt}")
    assert table_rows(spark, table) == EXPECTED
    assert ledger.read(spark).groupBy("job_id").count().where("count > 1").count() == 0


def test_resume_after_partial_append(spark, scratch):
    table, ledger = setup(spark, scratch)
    with pytest.raises(InterruptedError):
        ingest_weather_history(spark, responses(spark), table, ledger, f"{scratch}/q", f"{scratch}/s1",
                               stop_after_rows=lambda staged: staged.where(F.col("timezoneloc") == "Z/A"))
    assert ledger.read(spark).count() == 1
    ingest_weather_history(spark, responses(spark), table, ledger, f"{scratch}/q", f"{scratch}/s2")
    assert table_rows(spark, table) == EXPECTED
    assert ledger.read(spark).count() == 3


def test_whole_run_publishes_reports(spark, scratch):
    table, ledger = setup(spark, scratch)
    stats = run_weather_job(spark, responses(spark), table, ledger, f"{scratch}/q", f"{scratch}/s",
                            f"{scratch}/peaks", f"{scratch}/stats")
    (row,) = stats.collect()
    assert (row.day, row.min_tmp, row.max_location, row.min_loc) == ("2024-05-01", 270.0, "Z/A", "Z/C")
    assert spark.read.parquet(f"{scratch}/peaks").count() == 2


class ReplayTransport:
    """Answers every request with a fixed day of readings; made up for the test."""

    def __call__(self, url):
        dt = int(url.rsplit("dt=", 1)[1])
        start = dt - dt % 86400
        zone = "Z/" + url.split("lat=")[1].split("&")[0]
        return 200, json.dumps({"timezone": zone, "hourly": [{"dt": start + 3600 * h, "temp": 280.0 + h}
                                                             for h in range(3)]}), None


def test_catalog_to_reports(spark, scratch):
    from skyledger.plans.ingest import fetch_to_archive

    catalogs = spark.createDataFrame(
        [(1, "a.json", '{"A": {"Position": {"Latitude": 1.0, "Longitude": 2.0}}, '
                       '"B": {"Position": {"Latitude": 3.0, "Longitude": 4.0}}}')],
        "catalog_id long, source string, body string")
    archived = fetch_to_archive(spark, catalogs, ReplayTransport(), "job-new", 2,
                                datetime(2024, 5, 2, 12, tzinfo=timezone.utc), f"{scratch}/archive")
    assert archived.count() == 4
    table, ledger = setup(spark, scratch)
    stats = run_weather_job(spark, archived, table, ledger, f"{scratch}/q", f"{scratch}/s",
                            f"{scratch}/peaks", f"{scratch}/stats")
    assert sorted(r.day for r in stats.collect()) == ["2024-05-01", "2024-05-02"]
    assert table.read(spark).count() == 2 * 2 * 3


def test_response_without_room_for_its_numbers_stops_the_load(spark):
    row = [(2**62, "job", "a", "Position", 0, T0, 200, body("Z/A", range(2), 280.0))]
    archived = spark.createDataFrame(row, "response_id long, job_id string, location string, label string, "
                                          "day_offset long, fetched_at timestamp, status int, body string")
    with pytest.raises(Exception, match="no seq for response"):
        readings_from_responses(decode_responses(archived)).select("seq").collect()
