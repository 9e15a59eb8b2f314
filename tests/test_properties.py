"""Reports on seeded random readings against plain-Python versions, and partitioning laws."""

import calendar
import collections
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skyledger.operators import reports
from skyledger.operators.landing import insert_if_absent

ZONES = ["Z/A", "Z/B", "Z/C"]
CITIES = {"Z/A": ["a", "A"], "Z/B": ["b"], "Z/C": ["c", "c ", "ç"]}
START = datetime(2024, 12, 30, tzinfo=timezone.utc)


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        zone = rnd.choice(ZONES + [None] * (1 if rnd.random() < 0.05 else 0))
        city = rnd.choice(CITIES[zone]) if zone else "x"
        hour = rnd.randrange(24 * 70)
        temp = rnd.choice([None, float("nan")] + [float(t) for t in range(270, 276)])
        rows.append((seq, city, zone, int((START + timedelta(hours=hour)).timestamp()), temp))
    rows += rows[:20]  # exact repeats
    return rows


def clean(t):
    return None if t is None or math.isnan(t) else t


def stamp(dt):
    return datetime.fromtimestamp(dt, timezone.utc)


@pytest.fixture(scope="module", params=[1, 2])
def data(request, spark):
    rows = random_rows(request.param)
    df = spark.createDataFrame(rows, "seq long, location string, timezoneloc string, dt long, temp double")
    df = df.withColumn("locationtime", F.date_format(F.timestamp_seconds("dt"), "yyyy-MM-dd HH:mm:ss"))
    return rows, df


def test_daily_stats(data):
    rows, df = data
    # Landed rows always carry a zone.
    df = df.where("timezoneloc IS NOT NULL")
    days = collections.defaultdict(list)
    for _seq, _city, zone, dt, temp in rows:
        if clean(temp) is not None and zone is not None:
            days[stamp(dt).strftime("%Y-%m-%d")].append((clean(temp), zone))
    want = {}
    for day, vals in days.items():
        temps = [t for t, _z in vals]
        hi, lo = max(temps), min(temps)
        want[day] = (round(sum(temps) / len(temps), 9), lo, min(z for t, z in vals if t == hi),
                     min(z for t, z in vals if t == lo))
    got = {r.day: (round(r.avg, 9), r.min_tmp, r.max_location, r.min_loc)
           for r in reports.daily_stats(df).collect()}
    assert got == want


def test_monthly_peaks_and_partitioning(data):
    rows, df = data
    groups = collections.defaultdict(list)
    for _seq, _city, zone, dt, temp in rows:
        if clean(temp) is not None and zone is not None:
            groups[(zone, stamp(dt).strftime("%Y-%m"))].append((stamp(dt).strftime("%Y-%m-%d %H:%M:%S"), clean(temp)))
    want = collections.Counter()
    for (zone, _m), vals in groups.items():
        peak = max(t for _d, t in vals)
        for d, t in vals:
            if t == peak:
                want[(d, zone, t)] += 1
    got = collections.Counter(tuple(r) for r in reports.monthly_peaks(df).collect())
    assert got == want
    again = collections.Counter(tuple(r) for r in reports.monthly_peaks(df.repartition(5)).collect())
    assert again == got


def test_peak_value_matches(data):
    rows, df = data
    peaks = collections.defaultdict(lambda: None)
    for _seq, _city, zone, dt, temp in rows:
        t = clean(temp)
        if zone is not None and t is not None:
            key = (calendar.month_name[stamp(dt).month], zone)
            peaks[key] = t if peaks[key] is None else max(peaks[key], t)
    want = collections.Counter()
    for _seq, _city, zone, dt, temp in rows:
        t = clean(temp)
        if zone is None or t is None:
            continue
        k = sum(1 for (m, z), p in peaks.items() if z == zone and p == t)
        if k:
            want[(stamp(dt).strftime("%Y-%m-%d %H:%M:%S"), zone, t)] += k
    got = collections.Counter(tuple(r) for r in reports.peak_value_matches(df).collect())
    assert got == want


def test_slot_stats_one_row_per_input_row(data):
    rows, df = data
    slots = collections.defaultdict(list)
    for _seq, _city, zone, dt, temp in rows:
        if zone is not None:
            slots[(dt, zone)].append(clean(temp))
    want = collections.Counter()
    for (dt, zone), temps in slots.items():
        vals = [t for t in temps if t is not None]
        avg = round(sum(vals) / len(vals), 9) if vals else None
        want[(stamp(dt).strftime("%Y-%m-%d %H:%M:%S"), avg, min(vals) if vals else None, zone, zone)] += len(temps)
    got = collections.Counter((r.locationtime, None if r.avg is None else round(r.avg, 9), r.min_tmp,
                               r.max_location, r.min_loc) for r in reports.slot_stats(df).collect())
    assert got == want


def test_first_arrival_does_not_depend_on_order(data, spark):
    _rows, df = data
    empty = spark.createDataFrame([], "locationtime string, timezoneloc string")
    one = sorted((r.locationtime, r.timezoneloc, r.seq) for r in insert_if_absent(df, empty).collect())
    other = sorted((r.locationtime, r.timezoneloc, r.seq)
                   for r in insert_if_absent(df.repartition(7).orderBy("temp"), empty).collect())
    assert one == other
