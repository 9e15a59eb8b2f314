"""Streaming jobs: late arrivals, restarts and equality with the batch results."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.operators import reports
from skyledger.operators.landing import insert_if_absent_rows
from skyledger.streaming import jobs, sinks

STAGED = pa.schema([("seq", pa.int64()), ("location", pa.string()), ("timezoneloc", pa.string()),
                    ("dt", pa.int64()), ("temp", pa.float64())])


def drop_file(folder, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=STAGED), f"{folder}/{name}.parquet")


def test_late_smaller_seq_wins_across_a_restart(spark, scratch):
    src = f"{scratch}/in"
    import os
    os.makedirs(src)
    h = 1709251200
    drop_file(src, "a", [dict(seq=5, location="x", timezoneloc="Z", dt=h, temp=1.0),
                         dict(seq=6, location="x", timezoneloc="Z", dt=h + 3600, temp=2.0)])
    landed = spark.createDataFrame([("2024-03-01 02:00:00", "Z")], "locationtime string, timezoneloc string")
    schema = spark.read.parquet(f"{src}/a.parquet").schema

    def leg():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        jobs.stream_land_readings(stream, f"{scratch}/delta", f"{scratch}/ckpt")

    leg()
    drop_file(src, "b", [dict(seq=1, location="y", timezoneloc="Z", dt=h, temp=9.0),
                         dict(seq=2, location="y", timezoneloc="Z", dt=h + 7200, temp=3.0),
                         dict(seq=3, location="y", timezoneloc=None, dt=h, temp=3.0)])
    leg()
    got = sorted((r.locationtime, r.seq) for r in jobs.landing_delta(spark, f"{scratch}/delta", landed).collect())
    assert got == [("2024-03-01 00:00:00", 1), ("2024-03-01 01:00:00", 6)]
    batch = spark.read.parquet(f"{src}/*.parquet")
    assert sorted((r.locationtime, r.seq) for r in insert_if_absent_rows(batch, landed).collect()) == got


def test_stream_reports_equal_batch_reports(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    landed = spark.read.parquet(f"{root}/landed_readings.parquet")
    src = f"{scratch}/landed"
    landed.repartition(6).write.parquet(src)
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 2).parquet(src)
    jobs.stream_daily_stats(stream, f"{scratch}/daily", f"{scratch}/c1")
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 2).parquet(src)
    jobs.stream_monthly_peaks(stream, f"{scratch}/peaks", f"{scratch}/c2")
    daily = spark.read.parquet(f"{scratch}/daily").select("day", "avg", "min_tmp", "max_location", "min_loc")
    want = reports.daily_stats(landed)
    assert sorted((r.day, round(r.avg, 6), r.min_tmp, r.max_location, r.min_loc) for r in daily.collect()) == \
        sorted((r.day, round(r.avg, 6), r.min_tmp, r.max_location, r.min_loc) for r in want.collect())
    peaks = spark.read.parquet(f"{scratch}/peaks").select("date", "timezoneloc", "max_temperature")
    assert sorted(map(tuple, peaks.collect())) == sorted(map(tuple, reports.monthly_peaks(landed).collect()))


def test_stream_delta_folds_into_landing(spark, scratch):
    import os

    from skyledger.plans.maintenance import fold_delta
    from skyledger.sources.store import LandingTable

    src = f"{scratch}/in"
    os.makedirs(src)
    h = 1709251200
    table = LandingTable(f"{scratch}/landing")
    table.create(spark)
    for attempt, seq in enumerate((5, 3)):
        drop_file(src, f"f{attempt}", [dict(seq=seq, location="x", timezoneloc="Z", dt=h, temp=1.0),
                                       dict(seq=seq + 1, location="x", timezoneloc="Z", dt=h + 86400 * (attempt + 1), temp=2.0)])
        stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(src)
        jobs.stream_land_readings(stream, f"{scratch}/delta", f"{scratch}/ckpt")
        fold_delta(spark, table, f"{scratch}/delta", f"{scratch}/s{attempt}")
    got = sorted((r.locationtime, r.seq, r.day) for r in table.read(spark).collect())
    assert got == [("2024-03-01 00:00:00", 5, "2024-03-01"), ("2024-03-02 00:00:00", 6, "2024-03-02"),
                   ("2024-03-03 00:00:00", 4, "2024-03-03")]


def test_a_stopped_overwrite_is_finished_by_the_next_merge(spark, scratch, monkeypatch):
    sink, columns = f"{scratch}/sink", "k string, seq long, day string"
    sinks.merge_first_rows(spark.createDataFrame([("a", 5, "d1"), ("b", 5, "d1"), ("c", 5, "d2")], columns),
                           sink, ["k"], ["seq"], "day")

    def stop_after_removal(spark, staging, sink_path, partition_by):
        shutil.rmtree(f"{sink_path}/day=d1")
        raise RuntimeError("stopped")

    better = spark.createDataFrame([("a", 1, "d1")], columns)
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "_overwrite", stop_after_removal)
        with pytest.raises(RuntimeError, match="stopped"):
            sinks.merge_first_rows(better, sink, ["k"], ["seq"], "day")
    for _ in range(2):
        sinks.merge_first_rows(better, sink, ["k"], ["seq"], "day")
        rows = spark.read.schema(columns).parquet(sink).collect()
        assert sorted((r.k, r.seq, r.day) for r in rows) == [("a", 1, "d1"), ("b", 5, "d1"), ("c", 5, "d2")]
