"""Catalog parsing and request planning.  The catalog files are made up for the test."""

from datetime import datetime, timezone

from skyledger.sources.catalog import plan_requests, read_location_catalog

CATALOG = ('{"Dorvakel": {"Position": {"Latitude": 1.25, "Longitude": "2.5"}, "Notes": "checked"},'
           ' "Dorvakel ": {"Harbor": {"Latitude": 3, "Longitude": -4.0}},'
           ' "Ñandu": {"Position": {"Latitude": 5.0}},'
           ' "Tavren": {"Position": {"Latitude": "n/a", "Longitude": 1.0}, "Position": {"Latitude": 9.0, "Longitude": 8.0}},'
           ' "Bad": "not an object"}')


def catalogs(spark):
    rows = [(1, "a.json", CATALOG), (2, "b.json", '{"Dorvakel": {"Position": {"Latitude": 1.0, "Longitude": 2.0}}}'),
            (3, "c.json", '{"Broken": {"Position": {"Latitude": 1')]
    return spark.createDataFrame(rows, "catalog_id long, source string, body string")


def test_catalog_entries(spark):
    entries, bad = read_location_catalog(catalogs(spark))
    got = sorted(tuple(r) for r in entries.collect())
    assert got == [
        (1, "Dorvakel", "Position", 1.25, 2.5),
        (1, "Dorvakel ", "Harbor", 3.0, -4.0),
        (1, "Tavren", "Position", 9.0, 8.0),
        (1, "Ñandu", "Position", 5.0, None),
        (2, "Dorvakel", "Position", 1.0, 2.0),
    ]
    assert [r.catalog_id for r in bad.collect()] == [3]


def test_request_plan(spark):
    entries, _ = read_location_catalog(catalogs(spark))
    as_of = datetime(2025, 12, 31, 18, 0, tzinfo=timezone.utc)
    plan = plan_requests(spark, entries, 5, as_of)
    assert plan.count() == 4 * 5
    row = plan.where("catalog_id = 2 AND day_offset = 2").first()
    assert row.dt == int(as_of.timestamp()) - 2 * 86400
    assert "lat=1.000000" in row.url and "appid" not in row.url
    assert plan_requests(spark, entries, 0, as_of).count() == 0


def test_catalog_with_text_after_the_object_gives_no_rows(spark):
    good = '{"Dorvakel": {"Position": {"Latitude": 1.0, "Longitude": 2.0}}}'
    rows = [(i, "x.json", good + end) for i, end in enumerate(["", "]", "] junk", "],[1", ",2"])]
    entries, bad = read_location_catalog(spark.createDataFrame(rows, "catalog_id long, source string, body string"))
    assert [r.catalog_id for r in entries.collect()] == [0]
    assert sorted(r.catalog_id for r in bad.collect()) == [1, 2, 3, 4]
