"""Changing the landing table in place: first-writer appends, staged job loads,
folding in a stream's delta, new fields, upserts, field corrections, rollbacks and a
new key.

Changes of stored rows rewrite whole day partitions through
:mod:`skyledger.sources.rewrites`, which survives a stop at any point.  Untouched
days are never read or written.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.times import utc_time_string
from skyledger.functions.values import LANDING_DECIMAL, to_landing_decimal
from skyledger.operators import landing as ops
from skyledger.operators.readings import double_columns
from skyledger.plans.publish import publish_daily_stats, publish_monthly_peaks
from skyledger.session import checkpoint_root
from skyledger.sources.datasets import stored, write_dataset
from skyledger.sources.rewrites import finish_rewrites, replace_rows
from skyledger.sources.store import LandingTable, Ledger


def land_first_arrivals(spark: SparkSession, staged: DataFrame, table: LandingTable,
                        staging_path: str) -> DataFrame:
    """Append the first arrival of every staged key the table lacks.

    Only the table's partitions of the staged days are compared.  Returns the
    chosen rows as staged (NaN temperatures kept), read from the staging folder
    written before the append, so they do not change once the table holds them.
    """
    finish_rewrites(spark, table)
    keys = staged.select(utc_time_string("dt").alias(table.key[0]))
    chosen = ops.insert_if_absent(staged, table.rows_of_keys(spark, keys), table.key)
    chosen.write.mode("errorifexists").parquet(staging_path)
    chosen = spark.read.schema(chosen.schema).parquet(staging_path)
    table.append(ops.to_landing_rows(chosen))
    return chosen


def fold_delta(spark: SparkSession, table: LandingTable, delta_path: str, staging_path: str) -> DataFrame:
    """Move what a landing stream has gathered into the table's day partitions; returns the rows added.

    Run it while the stream is stopped.  A key that the table has keeps its row, so a run
    that stopped part-way is simply repeated.  The delta is emptied last, when the table
    holds its rows; days without new rows aren't touched.
    """
    delta = spark.read.parquet(delta_path)
    added = land_first_arrivals(spark, delta, table, staging_path)
    spark.createDataFrame([], delta.schema).write.mode("overwrite").parquet(delta_path)
    return added


def widen_landing(spark: SparkSession, staged: DataFrame, table: LandingTable, fields: tuple[str, ...],
                  staging_path: str) -> LandingTable:
    """Add fields of staged readings to the table and fill them for rows already landed.

    A landed row takes all the fields from one staged reading: the first that arrived
    for its key and its city.  Days without such readings keep their files, in which the
    new columns read as null.  Returns the table with its wider schema; later writers
    must use that one, since a rewrite through the old schema drops the new fields.
    """
    types = {name: LANDING_DECIMAL if name in double_columns(staged) else staged.schema[name].dataType for name in fields}
    columns = table.schema.fields + [T.StructField(name, types[name]) for name in fields if name not in table.schema.names]
    wide = replace(table, schema=T.StructType(columns))
    finish_rewrites(spark, wide)
    city = list(dict.fromkeys([*table.key, "location"]))
    values = [(to_landing_decimal(name) if types[name] == LANDING_DECIMAL else F.col(name)).alias(f"new_{name}") for name in fields]
    donors = ops.first_per_key(ops.with_locationtime(staged).select(*city, "seq", *values), city, ("seq",)).drop("seq")
    filled = wide.read(spark).join(donors, city).select(
        *(F.col(f"new_{name}" if name in fields else name).alias(name) for name in wide.schema.names))
    replace_rows(spark, wide, filled, staging_path)
    return wide


def load_staged_jobs(spark: SparkSession, staged: DataFrame, table: LandingTable, ledger: Ledger,
                     staging_path: str) -> DataFrame:
    """Land the staged jobs the ledger lacks, then record them; returns the jobs loaded."""
    checkpoint_root(spark)
    started_at = datetime.now(timezone.utc)
    # Fixed before anything is written: afterwards the ledger lists these jobs.
    pending = stored(ops.unapplied_loads(staged, ledger.read(spark)), f"{staging_path}__jobs")
    rows = staged.join(pending.select("job_id"), "job_id", "left_semi")
    land_first_arrivals(spark, rows, table, staging_path)
    jobs = pending.select("job_id", F.lit(started_at).alias("started_at"),
                          F.lit(datetime.now(timezone.utc)).alias("finished_at"),
                          F.lit(None).cast("long").alias("days"))
    ledger.append(jobs)
    return pending


def roll_back_unfinished(spark: SparkSession, staged: DataFrame, table: LandingTable, ledger: Ledger,
                         staging_path: str) -> DataFrame:
    """Undo the loads that never reached the ledger, as if they hadn't run; returns the table.

    Their rows go.  A key that this frees takes the first staged reading of a finished load,
    which the removed row had kept out; without one it stays absent.  Days without unfinished
    loads aren't touched, and a run that stopped is simply repeated.  Rows without a job id,
    such as items that a correction made, belong to no load and stay.
    """
    checkpoint_root(spark)
    finish_rewrites(spark, table)
    key, finished = list(table.key), ledger.read(spark).select("job_id").distinct()
    # Fixed before the table changes, and read by several steps.
    freed = stored(table.read(spark).where("job_id IS NOT NULL").join(finished, "job_id", "left_anti").select(*key),
                   f"{staging_path}__freed")
    # The heirs are found by their keys alone, so that the other staged readings aren't moved whole.
    readings = ops.with_locationtime(staged)
    heirs = stored(readings.select(*key, "seq", "job_id").join(freed, key, "left_semi").join(finished, "job_id", "left_semi")
                   .groupBy(*key, "job_id").agg(F.min("seq").alias("seq"))
                   .groupBy(*key).agg(F.min(F.struct("seq", "job_id")).alias("first")).select(*key, "first.*"),
                   f"{staging_path}__heirs")
    blocked = readings.join(heirs, [*key, "seq", "job_id"], "left_semi")
    replace_rows(spark, table, ops.to_landing_rows(ops.first_per_key(blocked, key, ("seq",))), staging_path, freed)
    return table.read(spark)


def rekey_landing(spark: SparkSession, staged: DataFrame, table: LandingTable, target: LandingTable) -> DataFrame:
    """Build ``target``, the table keyed on the city, from one keyed on the time zone; returns it.

    Readings that another city of their zone had kept out come back: the first staged one of
    each new key whose old key is taken.  The old table stays as it is.  A run that stopped
    is repeated into the same target, whose days it writes again.
    """
    finish_rewrites(spark, table)
    target.create(spark, target.name)
    rows = ops.rekey(table.read(spark), staged, table.key, target.key)
    target.replace_partitions(rows)
    target.note_moved_days(target.read(spark))
    return target.read(spark)


def upsert_landing(spark: SparkSession, staged: DataFrame, table: LandingTable, staging_path: str) -> DataFrame:
    """Replace or add the latest staged reading of every staged key; returns the table."""
    _table, changed = ops.upsert(table.read(spark), staged, table.key)
    replace_rows(spark, table, changed, staging_path)
    return table.read(spark)


def correct_landing(spark: SparkSession, corrections: DataFrame, table: LandingTable,
                    staging_path: str) -> DataFrame:
    """Apply field corrections, rewriting only the days they touch; returns the ignored ones.

    Only the rows at corrected keys are read (their days pruned first), so the
    work follows the corrections, not the size of the table.  A correction of the
    partition column moves the row.  An item that a correction creates without
    one goes to the day of its key's time.
    """
    finish_rewrites(spark, table)
    key, day = list(table.key), F.col(table.partition_by)
    wanted = corrections.select(*key).distinct()
    current = table.rows_of_keys(spark, wanted).join(wanted, key, "left_semi")
    changed, ignored = ops.apply_corrections(current, corrections, table.key)
    stored = current.select(*key, F.lit(True).alias("stored"))
    changed = (changed.join(stored, key, "left").withColumn(
        table.partition_by, F.when(F.col("stored") | day.isNotNull(), day).otherwise(F.substring(key[0], 1, 10)))
        .drop("stored"))
    replace_rows(spark, table, changed, staging_path)
    return ignored


def correct_and_publish(spark: SparkSession, corrections: DataFrame, table: LandingTable, staging_path: str,
                        ignored_path: str, peaks_path: str, stats_path: str) -> DataFrame:
    """Correct the stored table, then publish both reports again from it; returns the table.

    Corrections that don't apply are written to ``ignored_path`` with the reason.  A run
    that stopped is repeated as a whole: corrections set values, so doing it twice
    changes nothing.
    """
    write_dataset(correct_landing(spark, corrections, table, staging_path), ignored_path)
    dated = table.read(spark).where("dt IS NOT NULL")
    publish_monthly_peaks(dated, peaks_path)
    publish_daily_stats(dated, stats_path)
    return table.read(spark)
