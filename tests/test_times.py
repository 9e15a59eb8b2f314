"""Time labels are UTC whatever the session time zone."""

import pytest

from skyledger.functions.times import (last_month_label, month_name, today_label, utc_day_string,
                                       utc_time_string)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_labels_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1706742000,), (1706745600,), (-1,)], "dt long")
        got = [tuple(r) for r in df.select(utc_time_string("dt"), month_name("dt"), utc_day_string("dt")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2024-01-31 23:00:00", "January", "2024-01-31"),
                   ("2024-02-01 00:00:00", "February", "2024-02-01"),
                   ("1969-12-31 23:59:59", "December", "1969-12-31")]


def test_period_labels(spark):
    df = spark.createDataFrame([("2024-01-15",), ("2025-03-31",)], "day string")
    got = [tuple(r) for r in df.select("day", today_label("day"), last_month_label("day")).collect()]
    assert got == [("2024-01-15", "2024/01/15", "2023/12"), ("2025-03-31", "2025/03/31", "2025/02")]
