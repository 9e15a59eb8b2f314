"""Decoding, quarantine, unnesting and flattening of response bodies.

The bodies below are made up for the test; some are deliberately broken.
"""

import json

import pytest

from skyledger.sources import responses as R

GOOD = ('{"lat":1.5,"lon":2.5,"timezone":"Z/A","hourly":[{"dt":1706742000,"temp":280,'
        '"weather":[{"id":1,"main":"x"},{"id":2}],"rain":{"1h":0.5}},{"dt":1706745600,"temp":1.5,"weather":[]}]}')

BODIES = [
    GOOD,
    '{"lat":3.0,"lon":4.0,"timezone":"Z/B","hourly":[]}',
    '{"cod":401,"message":"Invalid API key"}',
    "<html><body>502 Bad Gateway</body></html>",
    '{"lat":1.0,"lon":2.0,"timezone":"Z/C","hourly":[{"dt":1,"temp":2}',
    None,
    "   \n\t ",
    '{"hourly":null}',
    '{"hourly":{"dt":1}}',
    '[{"hourly":[]}]',
    '"just text"',
    '  {"timezone":"Z/D","hourly":[{"dt":5,"temp":null},{"dt":6}]}  \n',
    '{"timezone":"Z/E","hourly":[]} trailing',
    '{"timezone":"first","timezone":"last","hourly":[{"dt":7,"temp":1}]}',
    '{"a":1},{"hourly":[]}',
    '{"lat":"7.5","timezone":"Z/F","hourly":[{"dt":8,"temp":"301.5"}]}',
    '{"hourly":[]},null',
    '{"timezone":"Z/G","hourly":[]}]',
    '{"timezone":"Z/H","hourly":[]}] junk',
    '{"timezone":"Z/I","hourly":[]}],[1',
]


def expected_reason(body):
    """What a strict JSON decoder says about a body."""
    if body is None or not body.strip():
        return R.NO_BODY
    try:
        doc = json.loads(body)
    except ValueError:
        return R.CORRUPT
    if not isinstance(doc, dict):
        return R.CORRUPT
    if not isinstance(doc.get("hourly"), list):
        return R.NO_HOURLY
    return None


@pytest.fixture
def archived(spark):
    rows = [(i, f"job-{i % 3}", f"city-{i}", "Position", 0.0, 0.0, 0, 0, None, 200, body, None)
            for i, body in enumerate(BODIES)]
    rows.append(rows[0])  # the same record archived twice
    schema = ("response_id long, job_id string, location string, label string, lat double, lon double, "
              "day_offset long, dt long, fetched_at timestamp, status int, body string, error string")
    return spark.createDataFrame(rows, schema)


def test_decode_and_reject_split_the_responses(archived):
    decoded = {r.response_id: r for r in R.decode_responses(archived).collect()}
    rejected = {r.response_id: r.reason for r in R.reject_bad_responses(archived).collect()}
    assert not set(decoded) & set(rejected)
    for i, body in enumerate(BODIES):
        reason = expected_reason(body)
        if reason is None:
            doc = json.loads(body)
            assert decoded[i].hourly_count == len(doc["hourly"])
            assert decoded[i].timezone == doc.get("timezone")
        else:
            assert rejected[i] == reason, body


def test_repeated_member_keeps_the_last(archived):
    (row,) = R.decode_responses(archived).where("response_id = 13").collect()
    assert row.timezone == "last"


def test_unnest_rows_match_hourly_count(archived):
    decoded = R.decode_responses(archived)
    rows = R.unnest_readings(decoded)
    counts = {r.response_id: r["count"] for r in rows.groupBy("response_id").count().collect()}
    for r in decoded.collect():
        assert counts.get(r.response_id, 0) == r.hourly_count
    good = rows.where("response_id = 0").orderBy("position").collect()
    assert [(r.position, r.dt, r.temp, r.timezoneloc, r.lat) for r in good] == [
        (0, 1706742000, 280.0, "Z/A", 1.5), (1, 1706745600, 1.5, "Z/A", 1.5)]
    nulls = rows.where("response_id = 11").orderBy("position").collect()
    assert [r.temp for r in nulls] == [None, None]


def test_flatten_collapses_lists_leaf_by_leaf(archived):
    rows = R.flatten_elements(R.unnest_readings(R.decode_responses(archived).where("response_id = 0")))
    first, second = rows.orderBy("position").collect()
    assert (first.weather_id, first.weather_main, first.rain_1h) == (2, "x", 0.5)
    assert (second.weather_id, second.weather_main, second.rain_1h, second.wind_gust) == (None, None, None, None)


def test_flatten_object_member_and_single_object_list(spark):
    body = '{"hourly":[{"dt":1,"weather":{"id":9,"main":"Rain"},"snow":{"1h":2.25},"visibility":100}]}'
    df = spark.createDataFrame([(1, "j", "c", "l", 0, None, 200, body)],
                               "response_id long, job_id string, location string, label string, "
                               "day_offset long, fetched_at timestamp, status int, body string")
    (row,) = R.flatten_elements(R.unnest_readings(R.decode_responses(df))).collect()
    assert (row.weather_id, row.weather_main, row.snow_1h, row.visibility) == (9, "Rain", 2.25, 100)


def test_field_inventory_counts_types(archived):
    inv = {(r.field, r.json_type): r.elements for r in R.hourly_field_inventory(archived).collect()}
    assert inv[("temp", "null")] == 1
    assert inv[("temp", "string")] == 1
    assert inv[("weather", "array")] == 2
    assert inv[("rain", "object")] == 1


def test_refetch_lists_requests_without_a_decoding_attempt(spark):
    rows = [(1, "j", "a", "P", 0, "<html>"), (2, "j", "a", "P", 0, '{"hourly":[]}'),
            (3, "j", "b", "P", 0, None), (4, "j", "b", "P", 0, '{"cod":429}'), (4, "j", "b", "P", 0, '{"cod":429}')]
    df = spark.createDataFrame(rows, "response_id long, job_id string, location string, label string, "
                                     "day_offset long, body string")
    out = [tuple(r) for r in R.refetch_failed_requests(df).collect()]
    assert out == [("j", "b", "P", 0, 2)]


def test_quarantine_summary(archived):
    got = {(r.job_id, r.reason): (r.responses, r.statuses) for r in R.quarantine_summary(archived).collect()}
    want = {}
    for i, body in enumerate(BODIES):
        reason = expected_reason(body)
        if reason is not None:
            n, _ = want.get((f"job-{i % 3}", reason), (0, None))
            want[(f"job-{i % 3}", reason)] = (n + 1, ["200"])
    assert got == want
