"""Publishing reports: layout, whole replacement and read-back."""

import os

from pyspark.sql import functions as F

from skyledger.plans import publish


def readings(spark, temps):
    rows = [(i, "j", "c", "Z", 1704067200 + 3600 * i, t) for i, t in enumerate(temps)]
    return spark.createDataFrame(rows, "seq long, job_id string, location string, timezoneloc string, "
                                       "dt long, temp double")


def test_peak_matches_by_date_replaced_whole(spark, scratch):
    path = f"{scratch}/peaks"
    first = publish.publish_peak_value_matches(readings(spark, [1.0, 5.0, 5.0]), path)
    assert sorted(r.date for r in first.collect()) == ["2024-01-01 01:00:00", "2024-01-01 02:00:00"]
    assert "_SUCCESS" in os.listdir(path)
    second = publish.publish_peak_value_matches(readings(spark, [7.0]), path)
    assert [(r.date, r.max_temperature) for r in second.collect()] == [("2024-01-01 00:00:00", 7.0)]
    assert len([d for d in os.listdir(path) if d.startswith("date=")]) == 1


def test_slot_stats_by_locationtime(spark, scratch):
    path = f"{scratch}/slots"
    df = readings(spark, [1.0, 2.0]).union(readings(spark, [1.0, 2.0]).withColumn("seq", F.col("seq") + 10))
    out = publish.publish_slot_stats(df, path)
    assert out.count() == 2
    assert dict(out.dtypes)["locationtime"] == "string"


def test_specified_reports_by_month(spark, scratch):
    landed = readings(spark, [3.0, 4.0]).withColumn(
        "locationtime", F.date_format(F.timestamp_seconds("dt"), "yyyy-MM-dd HH:mm:ss"))
    peaks = publish.publish_monthly_peaks(landed, f"{scratch}/m")
    stats = publish.publish_daily_stats(landed, f"{scratch}/d")
    assert [r.max_temperature for r in peaks.collect()] == [4.0]
    assert [(r.day, r.avg) for r in stats.collect()] == [("2024-01-01", 3.5)]
    assert os.listdir(f"{scratch}/m").count("year_month=2024-01") == 1
