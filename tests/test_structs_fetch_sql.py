"""Generic struct flattening, the HTTP fetch source with a fake transport, and SQL files."""

import json

import pytest

from skyledger.operators.sql import packaged_sql, run_sql
from skyledger.operators.structs import flatten_columns
from skyledger.sources.fetch import fetch_responses
from skyledger.sources.responses import decode_responses


def test_flatten_columns_cases(spark):
    schema = ("id int, obj struct<k:int, inner:struct<j:int>>, items array<struct<k:int, j:int>>, "
              "nums array<int>, tagged struct<k:array<int>>")
    rows = [(1, (1, (2,)), [(1, 2), (3, None)], [1, 2], ([1, 2],)),
            (2, None, [], None, None),
            (3, (None, None), [(1, None), (None, None)], [None, 4, None], ([],))]
    out = flatten_columns(spark.createDataFrame(rows, schema)).orderBy("id")
    assert out.columns == ["id", "obj_k", "obj_inner_j", "items_k", "items_j", "nums", "tagged_k"]
    assert [tuple(r) for r in out.collect()] == [(1, 1, 2, 3, 2, 2, 2), (2, None, None, None, None, None, None),
                                                 (3, None, None, 1, None, 4, None)]


def test_flatten_columns_rejects_name_clash(spark):
    df = spark.createDataFrame([(1, (2,))], "a_k int, a struct<k:int>")
    with pytest.raises(ValueError):
        flatten_columns(df)


class FakeTransport:
    """Answers from a formula of the request; made up for the test."""

    def __call__(self, url):
        if "lat=9.000000" in url:
            return None, None, "ConnectTimeout: no answer"
        dt = int(url.rsplit("dt=", 1)[1])
        return 200, json.dumps({"timezone": "Z", "hourly": [{"dt": dt, "temp": 1.0}]}), None


def test_fetch_source_with_injected_transport(spark):
    requests = spark.createDataFrame(
        [(1, "a", "P", 1.0, 2.0, 0, 100, "http://h/x?lat=1.000000&lon=2.000000&dt=100"),
         (1, "b", "P", 9.0, 2.0, 0, 100, "http://h/x?lat=9.000000&lon=2.000000&dt=100")],
        "catalog_id long, location string, label string, lat double, lon double, day_offset long, dt long, url string")
    fetched = fetch_responses(requests, FakeTransport(), job_id="job-1", partitions=2).cache()
    got = {r.location: (r.status, r.error is None) for r in fetched.collect()}
    assert got == {"a": (200, True), "b": (None, False)}
    assert [r.hourly_count for r in decode_responses(fetched).collect()] == [1]
    assert sorted(r.response_id for r in fetched.collect()) == [1, 2]


def test_packaged_sql_file(spark):
    df = spark.createDataFrame([("t1", "Z", 1.0), ("t1", "Z", 3.0), ("t1", None, 9.0)],
                               "locationtime string, timezoneloc string, temp double")
    (row,) = run_sql(df, packaged_sql("zone_hour_summary.sql")).collect()
    assert (row.max_temp, row.min_temp, row.avg_temp) == (3.0, 1.0, 2.0)


def test_dense_ids_are_contiguous(spark):
    from skyledger.sources.fetch import with_dense_ids

    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    ids = sorted(r.rid for r in with_dense_ids(df, "rid", 500).collect())
    assert ids == list(range(500, 1500))
