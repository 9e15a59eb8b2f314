"""Warning periods, temperature versions, rollbacks and the city key, against plain Python."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from skyledger.operators.events import warning_outcomes
from skyledger.operators.landing import CITY_KEY, LANDING_SCHEMA
from skyledger.plans.history import extend_history, temperature_history
from skyledger.plans.maintenance import rekey_landing, roll_back_unfinished
from skyledger.session import checkpoint_root, configure
from skyledger.sources.store import LandingTable, Ledger

T0 = datetime(2024, 5, 1)
DAY1 = 1714521600  # 2024-05-01, 00:00 UTC
STAGED = "seq long, job_id string, location string, timezoneloc string, dt long, temp double, fetched_at timestamp"


def label(dt):
    return (datetime(1970, 1, 1) + timedelta(seconds=dt)).strftime("%Y-%m-%d %H:%M:%S")


def landed(spark, path, rows):
    """A landing table of (dt, zone, city, seq, job) rows."""
    table, items = LandingTable(path), []
    for dt, zone, city, seq, job in rows:
        values = dict.fromkeys(LANDING_SCHEMA.names) | {
            "locationtime": label(dt), "timezoneloc": zone, "location": city, "seq": seq, "dt": dt,
            "temp": Decimal(seq), "job_id": job, "month": "May", "day": label(dt)[:10]}
        items.append(tuple(values[name] for name in LANDING_SCHEMA.names))
    table.append(spark.createDataFrame(items, LANDING_SCHEMA))
    return table


def test_warning_outcomes(spark):
    """Made-up bodies with odd alerts and winds."""
    configure(spark)
    checkpoint_root(spark)
    rng, rows, hours, spans = random.Random(5), [], {}, {}
    for i in range(60):
        city = rng.choice(["a", "A", "é"])
        alerts = [{"event": rng.choice(["Gale", "gale"]), "start": DAY1 + 3600 * (s := rng.randint(0, 400)),
                   "end": DAY1 + 3600 * (s + rng.randint(0, 30))} for _ in range(rng.randint(0, 2))]
        odd = [7, None, {"event": "Gale", "start": 5, "end": 4}, {"event": 3, "start": 1, "end": 2},
               {"event": "Gale", "start": "1", "end": 2}, {"event": "Gale", "start": 1, "end": 10**17}]
        winds = [{"dt": DAY1 + 3600 * rng.randint(0, 300), "wind_speed": rng.choice([1, 2.5, "99", None, rng.random() * 9]),
                  **rng.choice([{}, {"wind_gust": rng.random() * 20}])} for _ in range(3)]
        body = {"hourly": winds + [3], "alerts": alerts + odd} if i % 9 else {"hourly": winds}
        rows.append((i, city, json.dumps(body)))
        for x in winds:
            seen = [v for v in (x["wind_speed"], x.get("wind_gust")) if isinstance(v, (int, float))]
            hours.setdefault(city, {}).setdefault(x["dt"], []).extend(seen)
        for x in alerts if i % 9 else []:
            spans.setdefault((city, x["event"]), []).append((x["start"], x["end"]))
    expected = set()
    for (city, event), found in spans.items():
        periods = []
        for start, end in sorted(found):
            if periods and start <= periods[-1][1]:
                periods[-1][1] = max(end, periods[-1][1])
            else:
                periods.append([start, end])
        for start, end in periods:
            inside = [w for dt, w in hours[city].items() if start <= dt <= end]
            expected.add((city, event, label(start), label(end), len(inside), max(sum(inside, []), default=None)))
    frame = spark.createDataFrame(rows + rows[:9], "response_id long, location string, body string")
    got = warning_outcomes(frame).collect()
    assert len(got) == len(expected) > 10 and {tuple(r) for r in got} == expected


def test_history_with_late_fetches(spark, scratch):
    """A late fetch splits a span; readings told twice change nothing."""
    history = temperature_history(f"{scratch}/history")
    at = lambda hour: T0 + timedelta(hours=hour)
    told = lambda seq, hour, temp: (seq, f"j{seq}", "a", "Z", DAY1, temp, at(hour))
    first = [told(1, 1, 5.0), told(2, 3, 5.0), told(3, 3, float("nan")), told(4, 9, 7.0)]
    spans = lambda rows: sorted((float(r.temp), r.valid_from, r.valid_to, r.job_id) for r in rows.collect())
    got = spans(extend_history(spark, spark.createDataFrame(first, STAGED), history, f"{scratch}/s1"))
    assert got == [(5.0, at(1), at(9), "j1"), (7.0, at(9), None, "j4")]
    late = spark.createDataFrame([told(5, 2, 6.0), told(6, 9, 8.0), first[0]], STAGED)
    for attempt in (2, 3):
        got = spans(extend_history(spark, late, history, f"{scratch}/s{attempt}"))
        assert got == [(5.0, at(1), at(2), "j1"), (5.0, at(3), at(9), "j2"), (6.0, at(2), at(3), "j5"), (8.0, at(9), None, "j6")]


def test_roll_back_unfinished_loads(spark, scratch):
    day2 = DAY1 + 86400
    table = landed(spark, f"{scratch}/landing", [(DAY1, "Z", "a", 1, "done"), (DAY1 + 3600, "Z", "a", 2, "cut"), (DAY1 + 7200, "Z", "a", 3, "cut"),
                                                 (DAY1 + 7200, "Y", "a", 4, None), (day2, "Z", "a", 5, "cut")])
    ledger = Ledger(f"{scratch}/ledger")
    ledger.append(spark.createDataFrame([("done", T0, T0, 1), ("later", T0, T0, 1)], "job_id string, started_at timestamp, finished_at timestamp, days long"))
    staged = spark.createDataFrame([(7, "later", "b", "Z", DAY1 + 3600, 1.5, T0), (6, "cut", "b", "Z", DAY1 + 3600, 1.0, T0), (8, "done", "b", "Z", DAY1 + 3600, 2.0, T0),
                                    (9, "done", "b", "Z", DAY1, 2.0, T0), (10, "done", "b", "X", DAY1, 2.0, T0)], STAGED)
    for attempt in (1, 2):
        got = roll_back_unfinished(spark, staged, table, ledger, f"{scratch}/s{attempt}").collect()
        assert {(r.dt, r.timezoneloc, r.seq) for r in got} == {(DAY1, "Z", 1), (DAY1 + 3600, "Z", 7), (DAY1 + 7200, "Y", 4)} and len(got) == 3


def test_rekeyed_by_city(spark, scratch):
    table = landed(spark, f"{scratch}/landing", [(DAY1, "Z", "a", 1, "j"), (DAY1, "Y", "a", 2, "j"), (DAY1 + 3600, "Z", "a", 3, "j")])
    staged = spark.createDataFrame([(9, "j", "b", "Z", DAY1, 1.0, T0), (8, "j", "b", "Z", DAY1, 2.0, T0), (7, "j", "b", "X", DAY1, 1.0, T0),
                                    (6, "j", "b", None, DAY1, 1.0, T0), (5, "j", "a", "Z", DAY1, 1.0, T0), (4, "j", "A", "Z", DAY1 + 3600, 1.0, T0)], STAGED)
    target = LandingTable(f"{scratch}/by_city", key=CITY_KEY)
    for _ in range(2):
        got = rekey_landing(spark, staged, table, target).collect()
        assert sorted((r.dt, r.location, r.seq) for r in got) == [(DAY1, "a", 2), (DAY1, "b", 8), (DAY1 + 3600, "A", 4), (DAY1 + 3600, "a", 3)]
