"""Landing-table operators on small built tables, with brute-force checks."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from skyledger.operators import audits, landing, readings
from skyledger.operators.landing import LANDING_SCHEMA

STAGED_SCHEMA = "seq long, job_id string, location string, timezoneloc string, dt long, temp double, fetched_at timestamp"
T0 = datetime(2024, 3, 1)


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def landed(spark, rows=()):
    """Landing rows from (locationtime, timezoneloc, location, seq, dt, temp)."""
    full = []
    for lt, zone, city, seq, dt, temp in rows:
        values = {f.name: None for f in LANDING_SCHEMA.fields}
        values.update(locationtime=lt, timezoneloc=zone, location=city, seq=seq, dt=dt,
                      temp=None if temp is None else Decimal(str(temp)), job_id="old", month="March",
                      day=lt[:10] if lt else None)
        full.append(tuple(values[f.name] for f in LANDING_SCHEMA.fields))
    return spark.createDataFrame(full, LANDING_SCHEMA)


def test_insert_if_absent_first_writer_wins(spark):
    h = 3600
    rows = [(1, "j", "a", "Z/A", 1709251200, 1.0, T0), (2, "j", "b", "Z/A", 1709251200, 2.0, T0),
            (3, "j", "a", "Z/A", 1709251200 + h, float("nan"), T0), (3, "j", "a", "Z/A", 1709251200 + h, float("nan"), T0),
            (4, "j", "c", None, 1709251200, 9.0, T0), (5, "j", "a", "Z/A", 1709251200 + 2 * h, 5.0, T0)]
    old = landed(spark, [("2024-03-01 02:00:00", "Z/A", "a", 99, 1709251200 + 2 * h, 7.0)])
    out = sorted(tuple(r) for r in landing.insert_if_absent_rows(staged(spark, rows), old).collect())
    assert [r[3] for r in out] == [1, 3]
    assert math.isnan(out[1][5])
    by_city = landing.insert_if_absent_rows(staged(spark, rows), old, key=landing.CITY_KEY)
    assert sorted(r.seq for r in by_city.collect()) == [1, 2, 3, 4]


def test_second_load_adds_nothing(spark):
    rows = [(i, "j", f"c{i % 3}", f"Z{i % 2}", 1709251200 + 3600 * (i % 5), float(i), T0) for i in range(40)]
    first = landing.insert_if_absent(staged(spark, rows), landed(spark))
    table = landing.to_landing_rows(first)
    assert landing.insert_if_absent(staged(spark, rows), table).count() == 0


def brute_force_admission(rows, landed_keys, size):
    batches = {}
    for seq, zone, dt in rows:
        batches.setdefault(seq // size, []).append((seq, zone, dt))
    taken, admitted = set(landed_keys), []
    for bid in sorted(batches):
        keys = [(dt, zone) for _seq, zone, dt in batches[bid]]
        ok = all(z is not None for _d, z in keys) and len(set(keys)) == len(keys) and not set(keys) & taken
        if ok:
            taken |= set(keys)
            admitted.append(bid)
    return admitted


def test_admit_batches_matches_sequential_rule(spark):
    rnd = random.Random(7)
    for trial in range(3):
        rows = []
        for seq in range(0, 400):
            zone = rnd.choice(["Z1", "Z2", "Z3", None if rnd.random() < 0.02 else "Z4"])
            rows.append((seq, zone, 1709251200 + 3600 * rnd.randrange(60)))
        rows.append(rows[5])  # a repeated row counts twice in its batch
        landed_rows = [(1709251200 + 3600 * h, "Z1") for h in range(0, 60, 17)]
        want = brute_force_admission(rows, landed_rows, 8)
        df = staged(spark, [(s, "j", "c", z, dt, 1.0, T0) for s, z, dt in rows])
        lt = lambda dt: (datetime(1970, 1, 1) + timedelta(seconds=dt)).strftime("%Y-%m-%d %H:%M:%S")
        old = landed(spark, [(lt(dt), z, "c", 1000 + i, dt, 1.0) for i, (dt, z) in enumerate(landed_rows)])
        admitted, rejected = landing.admit_batches(df, old, batch_size=8)
        assert sorted({r.batch_id for r in admitted.collect()}) == want
        all_ids = {s // 8 for s, _z, _d in rows}
        assert sorted(r.batch_id for r in rejected.collect()) == sorted(all_ids - set(want))


def test_upsert_latest_replaces_whole_item_and_blanks_empty(spark):
    rows = [(1, "j1", "a", "Z", 1709251200, 1.0, T0), (2, "j2", "a", "Z", 1709251200, 0.0, T0 + timedelta(hours=1)),
            (3, "j1", "b", "Z", 1709254800, 3.0, T0)]
    old = landed(spark, [("2024-03-01 00:00:00", "Z", "a", 50, 1709251200, 8.0),
                         ("2024-03-05 00:00:00", "Z", "a", 51, 1709596800, 9.0)])
    df = staged(spark, rows).withColumn("clouds", F.lit(0).cast("long"))
    table, _changed = landing.upsert(old, df)
    got = {r.locationtime: (r.seq, r.temp, r.clouds, r.job_id) for r in table.collect()}
    assert got == {"2024-03-01 00:00:00": (2, None, None, "j2"), "2024-03-01 01:00:00": (3, Decimal("3.0000000000"), None, "j1"),
                   "2024-03-05 00:00:00": (51, Decimal("9.0000000000"), None, "old")}


def test_corrections(spark):
    old = landed(spark, [("2024-03-01 00:00:00", "Z", "a", 1, 1709251200, 8.0)])
    t = datetime(2024, 4, 1)
    fixes = [(1, "2024-03-01 00:00:00", "Z", "temp", "281.5", t), (2, "2024-03-01 00:00:00", "Z", "temp", "290", t),
             (3, "2024-03-01 00:00:00", "Z", "temp", "n/a", t + timedelta(days=1)),
             (4, "2024-03-01 00:00:00", "Z", "Temp", "1", t), (5, "2024-03-01 00:00:00", "Z", "weather_main", None, t),
             (6, "2024-03-01 00:00:00", "Z", "humidity", "", t), (7, "2024-03-02 00:00:00", "Z", "pressure", "1000", t)]
    corr = spark.createDataFrame(fixes, "correction_id long, locationtime string, timezoneloc string, field string, "
                                        "new_value string, corrected_at timestamp")
    table, ignored = landing.apply_corrections(old, corr)
    got = {r.locationtime: r for r in table.collect()}
    assert got["2024-03-01 00:00:00"].temp == Decimal("290.0000000000")
    assert got["2024-03-01 00:00:00"].weather_main is None and got["2024-03-01 00:00:00"].seq == 1
    assert got["2024-03-02 00:00:00"].pressure == 1000 and got["2024-03-02 00:00:00"].seq is None
    assert sorted((r.correction_id, r.reason) for r in ignored.collect()) == [
        (3, "unparsable_value"), (4, "unknown_field"), (6, "unparsable_value")]


def test_lookup_returns_each_wanted_row_once(spark):
    old = landed(spark, [("2024-03-01 00:00:00", "Z", "a", 1, 1709251200, 8.0),
                         ("2024-03-01 01:00:00", "Z", "a", 2, 1709254800, 8.0)])
    wanted = spark.createDataFrame([("2024-03-01 00:00:00", "Z")] * 3 + [("2024-03-01 00:00:00", "z")],
                                   "locationtime string, timezoneloc string")
    assert [r.seq for r in landing.lookup(old, wanted).collect()] == [1]


def test_prune_dedup_and_decimals(spark):
    rows = [(1, "j", "", "Z", 1709251200, 0.0, T0), (2, "j", " ", "Z", 1709251200, float("nan"), T0),
            (3, "j2", " ", "Z", 1709251200, float("nan"), T0 + timedelta(1)), (4, "j", "a", "Z", 1709251200, -0.0, T0)]
    df = staged(spark, rows)
    pruned = {r.seq: r for r in readings.prune_empty(df).collect()}
    assert pruned[1].location is None and pruned[1].temp is None
    assert pruned[2].location == " " and math.isnan(pruned[2].temp)
    assert pruned[4].temp is None
    assert sorted(r.seq for r in readings.exact_dedup(df).collect()) == [1, 2, 4]
    dec = spark.createDataFrame([(1, 280.15), (2, -17.3821), (3, float("inf")), (4, float("nan")), (5, 1e30)],
                                "seq long, temp double")
    got = {r.seq: r.temp for r in readings.to_decimals(dec).collect()}
    assert got == {1: Decimal("280.1500000000"), 2: Decimal("-17.3821000000"), 3: None, 4: None, 5: None}


def test_audits(spark):
    old = landed(spark, [("2024-03-01 00:00:00", "Z", "a", 1, 1709251200, 8.0),
                         ("2024-03-01 00:00:00", "Z", "b", 2, 1709251200, 8.0),
                         ("2024-03-01 05:00:00", "Z", "a", 3, 1709251200, 8.0),
                         (None, "Z", "a", 4, 1709251200, 8.0)])
    got = sorted((str(r.locationtime), r.problem, r.rows) for r in audits.landing_key_audit(old).collect())
    assert got == [("2024-03-01 00:00:00", "repeated_key", 2), ("2024-03-01 05:00:00", "derived_mismatch", 1),
                   ("None", "derived_mismatch", 1), ("None", "null_key", 1)]
    rows = [(1, "j", "DORVAKEL", "Z", 1709251200, 1.0, T0), (2, "j", "Dorvakel", "Z", 1709251200, 1.0, T0),
            (3, "j", "Dorvakel", "Z", 1709251200, 1.0, T0), (4, "j", "x", None, 1709251200, 1.0, T0)]
    (hit,) = audits.zone_key_collisions(staged(spark, rows)).collect()
    assert hit.locations == ["DORVAKEL", "Dorvakel"]
