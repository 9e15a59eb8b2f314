"""Writers that change the landing table in place: only touched days are rewritten."""

import os
import shutil
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.operators.landing import LANDING_SCHEMA
from skyledger.plans.maintenance import (correct_and_publish, correct_landing, fold_delta, land_first_arrivals,
                                         load_staged_jobs, upsert_landing, widen_landing)
from skyledger.sources import rewrites
from skyledger.sources.store import LandingTable, Ledger

DAY1, DAY2 = 1709251200, 1709337600  # 2024-03-01 and 2024-03-02, 00:00 UTC
T0 = datetime(2024, 3, 3)


def seeded(spark, scratch):
    rows = []
    for i, dt in enumerate([DAY1, DAY1 + 3600, DAY2]):
        values = {f.name: None for f in LANDING_SCHEMA.fields}
        stamp = datetime(1970, 1, 1) + timedelta(seconds=dt)
        values.update(locationtime=stamp.strftime("%Y-%m-%d %H:%M:%S"), timezoneloc="Z", location="a", seq=i,
                      dt=dt, temp=Decimal("280.0"), job_id="old", month="March", day=stamp.strftime("%Y-%m-%d"))
        rows.append(tuple(values[f.name] for f in LANDING_SCHEMA.fields))
    table = LandingTable(f"{scratch}/landing")
    table.append(spark.createDataFrame(rows, LANDING_SCHEMA))
    return table


def day_files(table, day):
    folder = f"{table.path}/day={day}"
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def staged(spark, rows):
    return spark.createDataFrame(rows, "seq long, job_id string, location string, timezoneloc string, dt long, "
                                       "temp double, fetched_at timestamp, clouds long")


def test_corrections_rewrite_only_their_day(spark, scratch):
    table = seeded(spark, scratch)
    untouched = day_files(table, "2024-03-02")
    corr = spark.createDataFrame(
        [(1, "2024-03-01 01:00:00", "Z", "temp", "281.25", T0), (2, "2024-03-01 00:00:00", "Z", "Temp", "1", T0)],
        "correction_id long, locationtime string, timezoneloc string, field string, new_value string, "
        "corrected_at timestamp")
    ignored = correct_landing(spark, corr, table, f"{scratch}/staging")
    assert [r.correction_id for r in ignored.collect()] == [2]
    got = {r.locationtime: r.temp for r in table.read(spark).collect()}
    assert got == {"2024-03-01 00:00:00": Decimal("280.0000000000"), "2024-03-01 01:00:00": Decimal("281.2500000000"),
                   "2024-03-02 00:00:00": Decimal("280.0000000000")}
    assert day_files(table, "2024-03-02") == untouched
    created = spark.createDataFrame([(3, "2024-03-05 00:00:00", "Z", "pressure", "1000", T0)],
                                    "correction_id long, locationtime string, timezoneloc string, field string, "
                                    "new_value string, corrected_at timestamp")
    correct_landing(spark, created, table, f"{scratch}/staging-2")
    (row,) = table.read(spark).where("locationtime = '2024-03-05 00:00:00'").collect()
    assert (row.pressure, row.day, row.seq) == (1000, "2024-03-05", None)


CORRECTIONS = ("correction_id long, locationtime string, timezoneloc string, field string, new_value string, "
               "corrected_at timestamp")


def test_a_correction_of_the_day_moves_the_row(spark, scratch):
    table = seeded(spark, scratch)
    moves = [(1, "2024-03-02 00:00:00", "Z", "day", "2024-03-09", T0), (2, "2024-03-02 00:00:00", "Z", "temp", "281", T0),
             (3, "2024-03-01 01:00:00", "Z", "day", None, T0)]
    for attempt in (1, 2):
        assert correct_landing(spark, spark.createDataFrame(moves, CORRECTIONS), table, f"{scratch}/s{attempt}").count() == 0
        got = sorted((r.locationtime, r.day or "", r.temp) for r in table.read(spark).collect())
        assert got == [("2024-03-01 00:00:00", "2024-03-01", Decimal("280")), ("2024-03-01 01:00:00", "", Decimal("280")),
                       ("2024-03-02 00:00:00", "2024-03-09", Decimal("281"))]
    # The moved row is still found by its key: nothing lands beside it, and an upsert takes its place.
    again = staged(spark, [(9, "new", "a", "Z", DAY2, 290.0, T0, 0)])
    assert land_first_arrivals(spark, again, table, f"{scratch}/s3").count() == 0
    rows = upsert_landing(spark, again, table, f"{scratch}/s4").where("locationtime = '2024-03-02 00:00:00'").collect()
    assert [(r.day, r.seq) for r in rows] == [("2024-03-02", 9)]
    assert table.read(spark).count() == 3


@pytest.mark.parametrize("stop", ["replace_partitions", "empty_partition"])
def test_a_stopped_rewrite_is_finished_by_the_next_writer(spark, scratch, monkeypatch, stop):
    table = seeded(spark, scratch)
    moves = spark.createDataFrame([(1, "2024-03-02 00:00:00", "Z", "day", "2024-03-01", T0)], CORRECTIONS)

    def stop_after_removal(self, *args):
        shutil.rmtree(f"{self.path}/day=2024-03-01")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(LandingTable, stop, stop_after_removal)
        with pytest.raises(RuntimeError, match="stopped"):
            correct_landing(spark, moves, table, f"{scratch}/s1")
    assert table.read(spark).count() < 3
    nothing = staged(spark, [])
    for attempt in (2, 3):
        land_first_arrivals(spark, nothing, table, f"{scratch}/s{attempt}")
        got = sorted((r.locationtime, r.day) for r in table.read(spark).collect())
        assert got == [(t, "2024-03-01") for t in ("2024-03-01 00:00:00", "2024-03-01 01:00:00", "2024-03-02 00:00:00")]


def test_a_rewrite_stopped_before_its_mark_changes_nothing(spark, scratch, monkeypatch):
    table = seeded(spark, scratch)
    before = sorted(table.read(spark).collect())

    def stopped(spark, path):
        raise RuntimeError("stopped")

    change = spark.createDataFrame([(1, "2024-03-02 00:00:00", "Z", "temp", "1", T0)], CORRECTIONS)
    with monkeypatch.context() as patch:
        patch.setattr(rewrites, "_mark", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            correct_landing(spark, change, table, f"{scratch}/s1")
    rewrites.finish_rewrites(spark, table)
    assert sorted(table.read(spark).collect()) == before
    correct_landing(spark, change, table, f"{scratch}/s2")
    assert table.read(spark).where("temp = 1").count() == 1


def test_correcting_publishes_both_reports(spark, scratch):
    table = seeded(spark, scratch)
    rows = [(1, "2024-03-01 01:00:00", "Z", "temp", "301.5", T0), (2, "2024-03-01 01:00:00", "Z", "Temp", "1", T0),
            (3, "2024-03-07 00:00:00", "Z", "temp", "999", T0)]
    paths = [f"{scratch}/{name}" for name in ("s1", "ignored", "peaks", "stats")]
    out = correct_and_publish(spark, spark.createDataFrame(rows, CORRECTIONS), table, *paths)
    assert out.count() == 4
    assert [(r.correction_id, r.reason) for r in spark.read.parquet(paths[1]).collect()] == [(2, "unknown_field")]
    assert [(r.date, float(r.max_temperature)) for r in spark.read.parquet(paths[2]).collect()] == [("2024-03-01 01:00:00", 301.5)]
    assert sorted(r.day for r in spark.read.parquet(paths[3]).collect()) == ["2024-03-01", "2024-03-02"]


def test_a_delta_is_folded_in_once(spark, scratch, monkeypatch):
    table = seeded(spark, scratch)
    untouched = day_files(table, "2024-03-01")
    rows = [(7, "j", "a", "Z", DAY2 + 3600, 2.0, T0, 1), (6, "j", "b", "Z", DAY2 + 3600, 3.0, T0, 1),
            (6, "j", "b", "Z", DAY2 + 3600, 3.0, T0, 1), (5, "j", "a", "Z", DAY2, 4.0, T0, 1)]
    staged(spark, rows).write.parquet(f"{scratch}/delta")
    append = LandingTable.append

    def stop_after_append(self, rows):
        append(self, rows)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(LandingTable, "append", stop_after_append)
        with pytest.raises(RuntimeError, match="stopped"):
            fold_delta(spark, table, f"{scratch}/delta", f"{scratch}/s1")
    assert spark.read.parquet(f"{scratch}/delta").count() == 4
    for attempt in (2, 3):
        fold_delta(spark, table, f"{scratch}/delta", f"{scratch}/s{attempt}")
        assert spark.read.parquet(f"{scratch}/delta").count() == 0
        got = sorted((r.locationtime, r.seq) for r in table.read(spark).collect())
        assert got == [("2024-03-01 00:00:00", 0), ("2024-03-01 01:00:00", 1), ("2024-03-02 00:00:00", 2), ("2024-03-02 01:00:00", 6)]
    assert day_files(table, "2024-03-01") == untouched


def test_new_fields_are_filled_from_one_reading_of_the_same_city(spark, scratch):
    table = seeded(spark, scratch)
    untouched = day_files(table, "2024-03-02")
    rows = [(12, "a", "Z", DAY1, 5.0, "late"), (11, "a", "Z", DAY1, float("nan"), None), (10, "b", "Z", DAY1, 7.0, "other"),
            (13, "a", "Z", DAY1 + 3600, 0.0, ""), (14, "b", "Z", DAY2, 1.0, "x")]
    readings = spark.createDataFrame(rows, "seq long, location string, timezoneloc string, dt long, uvi double, weather_icon string")
    before = sorted(table.read(spark).collect())
    for attempt in (1, 2):
        wide = widen_landing(spark, readings, table, ("uvi", "weather_icon"), f"{scratch}/s{attempt}")
        got = sorted((r.locationtime, r.uvi, r.weather_icon) for r in wide.read(spark).collect())
        assert got == [("2024-03-01 00:00:00", None, None), ("2024-03-01 01:00:00", 0, ""), ("2024-03-02 00:00:00", None, None)]
        assert sorted(table.read(spark).collect()) == before
        table = wide if attempt == 1 else table
        before = sorted(table.read(spark).collect())
    assert day_files(table, "2024-03-02") == untouched


def test_upsert_rewrites_only_touched_days(spark, scratch):
    table = seeded(spark, scratch)
    untouched = day_files(table, "2024-03-02")
    out = upsert_landing(spark, staged(spark, [(9, "new", "a", "Z", DAY1, 290.0, T0, 0)]), table, f"{scratch}/staging")
    got = {r.locationtime: (r.seq, r.temp, r.clouds, r.job_id) for r in out.collect()}
    assert got["2024-03-01 00:00:00"] == (9, Decimal("290.0000000000"), None, "new")
    assert got["2024-03-01 01:00:00"][0] == 1 and len(got) == 3
    assert day_files(table, "2024-03-02") == untouched


def test_staged_jobs_load_once(spark, scratch):
    table = seeded(spark, scratch)
    ledger = Ledger(f"{scratch}/ledger")
    rows = staged(spark, [(20, "j1", "a", "Z", DAY1, 1.0, T0, 5), (21, "j1", "a", "Z", DAY2 + 3600, 2.0, T0, 5),
                          (22, "j2", "b", "Z", DAY2 + 3600, 3.0, T0, 5)])
    first = load_staged_jobs(spark, rows, table, ledger, f"{scratch}/s1")
    assert sorted((r.job_id, r.rows) for r in first.collect()) == [("j1", 2), ("j2", 1)]
    assert table.read(spark).where(F.col("dt") == DAY2 + 3600).select("seq").first().seq == 21
    second = load_staged_jobs(spark, rows, table, ledger, f"{scratch}/s2")
    assert second.count() == 0
    assert table.read(spark).count() == 4
    assert sorted(r.job_id for r in ledger.read(spark).collect()) == ["j1", "j2"]


def test_first_arrivals_keep_staged_values(spark, scratch):
    table = seeded(spark, scratch)
    chosen = land_first_arrivals(spark, staged(spark, [(30, "j", "a", "Z", DAY2 + 7200, float("nan"), T0, 1)]),
                                 table, f"{scratch}/s")
    (row,) = chosen.collect()
    assert row.temp != row.temp
    assert table.read(spark).where(F.col("seq") == 30).first().temp is None
