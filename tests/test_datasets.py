"""Whole-dataset overwrite, completion markers and committed reads."""

import os

from pyspark.sql import functions as F

from skyledger.sources.datasets import read_committed, read_dataset, write_dataset
from skyledger.sources.store import LandingTable


def frame(spark, days):
    return spark.createDataFrame([(f"{d} 00:00:00", "Z", float(i), d) for i, d in enumerate(days)],
                                 "locationtime string, timezoneloc string, temp double, day string")


def test_overwrite_replaces_every_partition(spark, scratch):
    path = f"{scratch}/ds"
    write_dataset(frame(spark, ["2025-05-01", "2025-06-01", "2025-06-02"]), path, ["day"])
    write_dataset(frame(spark, ["2025-06-02"]), path, ["day"])
    back = read_dataset(spark, path)
    assert [(r.day, r.locationtime) for r in back.collect()] == [("2025-06-02", "2025-06-02 00:00:00")]
    assert dict(back.dtypes)["day"] == "string"
    assert os.path.exists(f"{path}/_SUCCESS")


def test_read_committed_skips_unmarked(spark, scratch):
    write_dataset(frame(spark, ["2024-01-01"]), f"{scratch}/root/a", ["day"])
    write_dataset(frame(spark, ["2025-01-01"]).drop("timezoneloc"), f"{scratch}/root/b", ["day"])
    (frame(spark, ["2025-12-01"]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("day").parquet(f"{scratch}/root/c"))
    back = read_committed(spark, f"{scratch}/root")
    assert sorted((r.day, r.timezoneloc) for r in back.collect()) == [("2024-01-01", "Z"), ("2025-01-01", None)]


def test_create_landing_table_only_when_absent(spark, scratch):
    table = LandingTable(f"{scratch}/landing")
    assert table.create(spark, name="landing_test") is True
    assert table.read(spark).count() == 0
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES landing_test").collect()}
    assert props["skyledger.key"] == "locationtime,timezoneloc"
    rows = spark.createDataFrame([], table.schema).unionByName(
        spark.sql("SELECT '2024-01-01 00:00:00' AS locationtime, 'Z' AS timezoneloc, 1L AS seq, 1704067200L AS dt, "
                  "'2024-01-01' AS day, 'January' AS month"), allowMissingColumns=True)
    table.append(rows)
    assert table.create(spark) is False
    assert table.read(spark).count() == 1
    assert spark.table("landing_test").count() == 1
    table.replace_partitions(rows.withColumn("month", F.lit("Changed")))
    assert [r.month for r in spark.table("landing_test").collect()] == ["Changed"]
    assert "day" in spark.sql("DESCRIBE TABLE landing_test").toPandas().col_name.tolist()
