"""Time columns derived from epoch seconds, independent of the session time zone.

The readings carry ``dt`` in epoch seconds.  Every label is UTC: the stored
``locationtime`` says "local" but holds the UTC time, as the landing table always
has.  The expressions go through ``TIMESTAMP_NTZ`` so no zone conversion happens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import as_column

# Formats of the stored labels.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"
MONTH_NAME_FORMAT = "MMMM"
TODAY_LABEL_FORMAT = "yyyy/MM/dd"
MONTH_LABEL_FORMAT = "yyyy/MM"

def utc_wall_clock(dt) -> Column:
    """Epoch seconds as a ``TIMESTAMP_NTZ`` holding the UTC wall-clock time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", as_column(dt), epoch)


def utc_date(dt) -> Column:
    """Epoch seconds as the UTC calendar date (a ``DATE``)."""
    return F.date_from_unix_date(F.floor(as_column(dt) / 86400).cast("int"))


def utc_time_string(dt) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, the landing table's ``locationtime``."""
    return F.date_format(utc_wall_clock(dt), TIME_FORMAT)


def utc_day_string(dt) -> Column:
    """``yyyy-MM-dd`` of the UTC day, the landing table's ``day`` partition."""
    return F.date_format(utc_date(dt), DAY_FORMAT)


def month_name(dt) -> Column:
    """Full English name of the UTC month, with no year (``January``)."""
    return F.date_format(utc_date(dt), MONTH_NAME_FORMAT)


def utc_month_start(dt) -> Column:
    """First day of the UTC calendar month: a grouping key that keeps the year."""
    return F.trunc(utc_date(dt), "month")


def today_label(day) -> Column:
    """A ``yyyy-MM-dd`` day string written as ``yyyy/MM/dd``."""
    return F.date_format(F.to_date(as_column(day), DAY_FORMAT), TODAY_LABEL_FORMAT)


def last_month_label(day) -> Column:
    """The calendar month before the day's month, written ``yyyy/MM``."""
    return F.date_format(F.add_months(F.to_date(as_column(day), DAY_FORMAT), -1),
                         MONTH_LABEL_FORMAT)


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp (zone-aware or not)."""
    col = as_column(ts)
    return F.unix_seconds(col.cast("timestamp"))
