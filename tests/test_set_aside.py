"""Rows that a job leaves out are stored where its log says."""

from skyledger.plans import tables


def test_left_out_rows_are_stored(spark, data_dir, caplog):
    root = f"{data_dir}/sf0.001"
    jobs = {"rejected-batches": (tables.admit_batches_job, tables.rejected_batches_job),
            "ignored-corrections": (tables.update_field_job, tables.ignored_corrections_job)}
    for label, (job, report) in jobs.items():
        caplog.clear()
        job(spark, root)
        (path,) = [r.args[1] for r in caplog.records if r.args and r.args[0] == label]
        stored = spark.read.parquet(path)
        assert stored.count() > 0 and sorted(map(str, stored.collect())) == sorted(map(str, report(spark, root).collect()))
