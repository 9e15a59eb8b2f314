"""How much the jobs move: plans and files that must not grow faster than the tables."""

import glob
import os
from datetime import datetime

from skyledger.operators import landing
from skyledger.operators.versions import merge_reports, temperature_reports
from skyledger.plans.ingest import ingest_weather_history
from skyledger.plans.maintenance import load_staged_jobs, roll_back_unfinished
from skyledger.sources.fetch import archive_responses, fetch_answers
from skyledger.sources.store import LEDGER_SCHEMA, LandingTable, Ledger
from tests.conftest import collect

T0 = datetime(2024, 5, 1)
STAGED = "seq long, job_id string, location string, timezoneloc string, dt long, temp double, fetched_at timestamp"


def staged(spark, scratch, count=60):
    """Made-up readings of two zones, from jobs j0 to j2."""
    rows = [(i, f"j{i % 3}", f"c{i % 4}", f"Z{i % 2}", 3600 * (i % 5), float(i), T0) for i in range(count)]
    spark.createDataFrame(rows, STAGED).write.parquet(f"{scratch}/staged")
    return spark.read.parquet(f"{scratch}/staged")


def exchanges(df, capsys):
    """The plan's lines from its first shuffle by columns on, innermost last."""
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line or "SortAggregate" in line]


def test_stored_winners_equal_the_combined_ones(spark, scratch, monkeypatch):
    rows = staged(spark, scratch).unionByName(spark.read.parquet(f"{scratch}/staged").where("timezoneloc = 'Z1' AND dt = 0"))
    for crowded in (3, 6, 100_000):
        monkeypatch.setattr(landing, "CROWDED", crowded)
        for pick in (min, max):
            got = landing.first_stored_per_key(rows, ["dt", "timezoneloc"], ("seq",), pick)
            assert got.columns == rows.columns
            assert collect(got) == collect(landing.first_per_key(rows, ["dt", "timezoneloc"], ("seq",), pick))


def _whole_rows_go_unsorted(df, capsys):
    lines = exchanges(df, capsys)
    return any("REPARTITION_BY_COL" in line and (i + 1 == len(lines) or "SortAggregate" not in lines[i + 1]) for i, line in enumerate(lines))


def test_staged_rows_are_not_sorted_before_the_shuffle(spark, scratch, capsys):
    rows, landed = staged(spark, scratch), spark.createDataFrame([], landing.LANDING_SCHEMA)
    assert _whole_rows_go_unsorted(landing.insert_if_absent(rows, landed), capsys)
    assert _whole_rows_go_unsorted(landing.upsert(landed, rows)[1], capsys)
    assert _whole_rows_go_unsorted(landing.rekey(landed, rows), capsys)


def test_first_arrivals_are_compared_where_they_were_chosen(spark, scratch, capsys):
    rows = staged(spark, scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        added = landing.insert_if_absent(rows, landing.to_landing_rows(rows.where("seq < 4")))
        assert "SortAggregate" in exchanges(added, capsys)[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r.seq for r in added.collect()) == [4, 5, 6, 7, 8, 9]


def test_reports_are_merged_and_marked_in_one_shuffle(spark, scratch, capsys):
    told = temperature_reports(staged(spark, scratch)).checkpoint()
    assert len([line for line in exchanges(merge_reports(told, told), capsys) if "Exchange" in line]) == 1


def test_pending_jobs_are_stored_before_staged_rows_move(spark, scratch):
    table = LandingTable(f"{scratch}/landing")
    table.create(spark)
    load_staged_jobs(spark, staged(spark, scratch), table, Ledger(f"{scratch}/ledger"), f"{scratch}/s1")
    assert spark.read.parquet(f"{scratch}/s1__jobs").count() == 3


def test_heirs_are_stored_before_staged_rows_move(spark, scratch):
    rows, table, ledger = staged(spark, scratch), LandingTable(f"{scratch}/landing"), Ledger(f"{scratch}/ledger")
    table.append(landing.to_landing_rows(landing.insert_if_absent(rows, spark.createDataFrame([], landing.LANDING_SCHEMA))))
    ledger.append(spark.createDataFrame([("j1", T0, T0, 1), ("j2", T0, T0, 1)], LEDGER_SCHEMA))
    lost = table.read(spark).where("job_id = 'j0'").count()
    assert {r.job_id for r in roll_back_unfinished(spark, rows, table, ledger, f"{scratch}/s2").collect()} == {"j1", "j2"}
    assert 0 < spark.read.parquet(f"{scratch}/s2__heirs").count() <= lost


def test_an_archive_has_few_files_per_job(spark, scratch):
    requests = spark.createDataFrame([(f"j{i % 40}", i, f"u{i}") for i in range(2000)], "job_id string, response_id long, url string")
    archive_responses(fetch_answers(requests, lambda url: (200, url, None), partitions=4), f"{scratch}/archive")
    assert len(glob.glob(f"{scratch}/archive/*/*.parquet")) <= 40 + 3
    assert spark.read.parquet(f"{scratch}/archive").where("body = url").count() == 2000


def test_the_quarantine_is_written_by_several_tasks(spark, scratch):
    rows = [(i, f"j{i}", "a", "P", 1.0, 2.0, 0, 0, T0, 500, None, None) for i in range(40)]
    responses = spark.createDataFrame(rows, "response_id long, job_id string, location string, label string, lat double, lon double, "
                                            "day_offset long, dt long, fetched_at timestamp, status int, body string, error string")
    table = LandingTable(f"{scratch}/landing")
    table.create(spark)
    ingest_weather_history(spark, responses, table, Ledger(f"{scratch}/ledger"), f"{scratch}/q", f"{scratch}/s")
    files = glob.glob(f"{scratch}/q/*/*.parquet")
    assert len(files) == 40 and len({os.path.basename(f)[:10] for f in files}) > 1
