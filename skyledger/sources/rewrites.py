"""Replacing rows of the landing table in place, so that a stop at any point loses nothing.

Parquet can't update rows, so every day partition that a change touches is rewritten.
Spark removes a partition's old files before it moves the new ones in; a run that stops in
between would leave its rows nowhere.  Each rewrite is therefore first written down beside
the table, in ``<table>__rewrites/<id>``:

* ``rows``: the whole new content of the touched days,
* ``days``: the touched days, some of which may now be empty,
* ``ready``: an end mark, written last.

Without the mark the table hasn't been touched and the entry means nothing.  With it, the
rewrite can be repeated until it is complete: every writer first finishes what it finds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.files import glob, remove_own
from skyledger.sources.store import LandingTable

READY, DONE = "ready", "done"


def _entries(table: LandingTable) -> str:
    return f"{table.path.rstrip('/')}__rewrites"


def _mark(spark: SparkSession, path: str) -> None:
    spark.range(0).write.mode("overwrite").parquet(path)


def _apply(spark: SparkSession, table: LandingTable, entry: str) -> None:
    """Bring the touched days to the content an entry gives them."""
    rows = spark.read.schema(table.schema).parquet(f"{entry}/rows")
    table.replace_partitions(rows)
    days = spark.read.schema(f"{table.partition_by} string").parquet(f"{entry}/days")
    filled = rows.select(F.col(table.partition_by).alias("filled")).distinct()
    # Days are few; only those left without a row come to the driver.
    for row in days.join(filled, days[table.partition_by].eqNullSafe(F.col("filled")), "left_anti").collect():
        table.empty_partition(spark, row[0])


def finish_rewrites(spark: SparkSession, table: LandingTable) -> None:
    """Complete the rewrites that an earlier run wrote down but may not have finished."""
    done = {path.removesuffix(f"/{DONE}/_SUCCESS") for path in glob(spark, f"{_entries(table)}/*/{DONE}/_SUCCESS")}
    for mark in glob(spark, f"{_entries(table)}/*/{READY}/_SUCCESS"):
        entry = mark.removesuffix(f"/{READY}/_SUCCESS")
        if entry not in done:
            _apply(spark, table, entry)
            _mark(spark, f"{entry}/{DONE}")


def replace_rows(spark: SparkSession, table: LandingTable, changed: DataFrame, staging_path: str,
                 removed: DataFrame | None = None) -> None:
    """Put each changed row in place of the stored one at its key, or add it.

    A row whose day changed leaves its old partition.  Only the days that lose or gain a
    row are read and written.  ``changed`` holds one row per key and is computed once,
    into ``staging_path``, a fresh folder.  Stored rows at ``removed`` keys go, whether or
    not a changed row takes their place.
    """
    finish_rewrites(spark, table)
    key, part = list(table.key), table.partition_by
    changed.select(*table.schema.fieldNames()).write.mode("errorifexists").parquet(staging_path)
    changed = spark.read.schema(table.schema).parquet(staging_path)
    table.note_moved_days(changed)
    keys = changed.select(*key)
    if removed is not None:
        keys = keys.union(removed.select(*key)).distinct()
    left = table.rows_of_keys(spark, keys).select(*key, part).join(keys, key, "left_semi").select(part)
    days = [row[0] for row in left.union(changed.select(part)).distinct().collect()]
    if not days:
        return
    entry = f"{_entries(table)}/{uuid.uuid4().hex}"
    touched = F.col(part).isin([day for day in days if day is not None])
    if None in days:
        touched = touched | F.col(part).isNull()
    kept = table.read(spark).where(touched).join(keys, key, "left_anti")
    kept.unionByName(changed).write.parquet(f"{entry}/rows")
    spark.createDataFrame([(day,) for day in days], f"{part} string").write.parquet(f"{entry}/days")
    _mark(spark, f"{entry}/{READY}")
    _apply(spark, table, entry)
    # This call made the entry.  Its mark goes first: with it, a half-removed entry would be applied again.
    remove_own(spark, f"{entry}/{READY}")
    remove_own(spark, entry)
