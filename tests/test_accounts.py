"""Replaying an archive, accounting for a load and finding revised temperatures, against plain Python."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from skyledger.operators.audits import revised_readings
from skyledger.plans.ingest import ingest_reconciliation, ingest_weather_history, replay_requests
from skyledger.session import configure
from skyledger.sources.store import LandingTable, Ledger

T0 = datetime(2024, 5, 1)
RESPONSES = ("response_id long, job_id string, location string, label string, lat double, lon double, day_offset long, dt long, "
             "fetched_at timestamp, status int, body string, error string")


def responses():
    """Made-up attempts: several per request, some failed, some archived twice."""
    rng, rows = random.Random(1), []
    for i in range(160):
        hours = [{"dt": 3600 * rng.randint(0, 30), "temp": float(i)} for _ in range(rng.randint(0, 4))] + rng.choice([[], [7], [{"temp": 1}]])
        body = rng.choice([json.dumps({"timezone": rng.choice(["Z/A", "Z/B", None]), "hourly": hours}, indent=1, ensure_ascii=False)] * 4
                          + [None, "", "{cut", "é\n  ", '{"hourly": 3}'])
        rows.append((i, f"job{rng.randint(0, 4)}", rng.choice(["Åby", "a ", "a"]), rng.choice(["P", "Q"]), 1.0, 2.0, rng.randint(0, 2), 86400,
                     T0 + timedelta(hours=rng.randint(0, 3)), rng.choice([200, 500, None]), body, rng.choice([None, "Timeout: slow"])))
    return rows + rows[:20]


def hourly(body):
    try:
        found = json.loads(body or "")
    except ValueError:
        return None
    return found["hourly"] if isinstance(found, dict) and isinstance(found.get("hourly"), list) else None


def test_replayed_requests(spark, scratch):
    places = {"Åby": {"P": {"Latitude": 1, "Longitude": 2}, "Q": {"Latitude": 1}}, "a": {"P": {"Latitude": 3, "Longitude": 4}}}
    catalogs = spark.createDataFrame([(i, "f", json.dumps(places)) for i in range(3)] + [(9, "g", "broken")], "catalog_id long, source string, body string")
    rows = responses()
    last = {}
    for r in rows:
        if (r[2], r[3]) in {("Åby", "P"), ("a", "P")}:
            request = (r[1], r[2], r[3], r[6])
            last[request] = max(last.get(request, r), r, key=lambda x: (x[8], x[0]))
    expected = {(*request, r[9], r[10], r[11], None if hourly(r[10]) is None else len(hourly(r[10]))) for request, r in last.items()}
    got = replay_requests(spark, spark.createDataFrame(rows, RESPONSES), catalogs, f"{scratch}/archive").collect()
    assert len(got) == len(expected) > 8 and {tuple(r) for r in got} == expected


def test_every_reading_has_one_fate(spark, scratch):
    configure(spark)
    table, ledger = LandingTable(f"{scratch}/landing"), Ledger(f"{scratch}/ledger")
    table.create(spark)
    first = spark.createDataFrame([r for r in responses() if r[1] == "job0"], RESPONSES)
    ingest_weather_history(spark, first, table, ledger, f"{scratch}/q", f"{scratch}/s1")
    rows = responses() + [(900, "failed", "a", "P", 1.0, 2.0, 0, 0, T0, 500, None, None)]
    archive = spark.createDataFrame(rows, RESPONSES)
    landed = spark.createDataFrame(table.read(spark).collect(), table.schema)
    got = {r.job_id: r for r in ingest_reconciliation(archive, landed, ledger.read(spark)).collect()}
    added = ingest_weather_history(spark, archive, table, ledger, f"{scratch}/q", f"{scratch}/s2").added
    counts = {r.job_id: r["count"] for r in added.groupBy("job_id").count().collect()}
    assert set(got) == {"job1", "job2", "job3", "job4", "failed"}
    keys = {(r.locationtime, r.timezoneloc) for r in landed.collect()}
    for job, r in got.items():
        own = {x[0]: x for x in rows if x[1] == job}.values()
        readings = [(e.get("dt"), json.loads(x[10]).get("timezone")) for x in own for e in hourly(x[10]) or () if isinstance(e, dict)]
        keyed = [((datetime(1970, 1, 1) + timedelta(seconds=dt)).strftime("%Y-%m-%d %H:%M:%S"), zone) for dt, zone in readings if dt is not None and zone]
        assert (r.responses, r.quarantined) == (len(own), sum(hourly(x[10]) is None for x in own))
        assert (r.readings, r.keyless) == (len(readings), len(readings) - len(keyed))
        assert r.stored_before == sum(key in keys for key in keyed) and r.landed == counts.get(job, 0)
        assert r.readings == r.landed + r.stored_before + r.outrun + r.keyless
    assert sum(r.stored_before for r in got.values()) and sum(r.outrun for r in got.values())


def test_reconciled_keys_are_not_broadcast(spark, scratch, capsys):
    """Their number grows with the archive, so they must not be gathered in the driver."""
    configure(spark)
    spark.createDataFrame(responses(), RESPONSES).write.parquet(f"{scratch}/archive")
    spark.createDataFrame([("1970-01-01 00:00:00", "Z/A")], "locationtime string, timezoneloc string").write.parquet(f"{scratch}/landed")
    spark.createDataFrame([("job0",)], "job_id string").write.parquet(f"{scratch}/ledger")
    ingest_reconciliation(*[spark.read.parquet(f"{scratch}/{name}") for name in ("archive", "landed", "ledger")]).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "timezoneloc" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)


def test_revised_temperatures(spark):
    rng = random.Random(3)
    values = [None, float("nan"), 280.0, 281.5]
    staged = [(i, f"j{i}", rng.choice(["a", "b"]), rng.choice(["Z", None]), 3600 * rng.randint(0, 9), rng.choice(values), T0 + timedelta(hours=rng.randint(0, 2)))
              for i in range(150)]
    landed = [(f"1970-01-01 0{h}:00:00", "Z", rng.choice(["a", "b"]), rng.choice([None, Decimal(280)])) for h in range(10)]
    got = revised_readings(spark.createDataFrame(landed, "locationtime string, timezoneloc string, location string, temp decimal(38,10)"),
                           spark.createDataFrame(staged, "seq long, job_id string, location string, timezoneloc string, dt long, temp double, fetched_at timestamp"))
    expected = set()
    for time, zone, city, temp in landed:
        own = [r for r in staged if (r[2], r[3], r[4]) == (city, zone, 3600 * int(time[12])) and r[5] is not None and r[5] == r[5]]
        if own and (latest := max(own, key=lambda r: (r[6], r[0])))[5] != temp:
            expected.add((time, zone, city, temp, Decimal(latest[5]), latest[1], latest[6]))
    assert len(expected) > 2 and {tuple(r) for r in got.collect()} == expected
