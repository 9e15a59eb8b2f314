"""Merging micro-batches into partitioned Parquet sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.landing import first_per_key
from skyledger.sources.files import exists, glob, remove_own

DONE = "__done"


def _touched(spark: SparkSession, sink_path: str, rows: DataFrame, partition_by: str) -> DataFrame | None:
    if not exists(spark, sink_path):
        return None
    current = spark.read.schema(rows.schema).parquet(sink_path)
    return current.join(rows.select(partition_by).distinct(), partition_by, "left_semi")


def _first_write(content: DataFrame, sink_path: str, partition_by: str) -> None:
    """Create the sink from a first batch.

    Nothing is read from the sink, so no staging is needed; if the run stops
    half-way, the replayed batch finds the sink and merges into it instead.
    """
    content.write.mode("append").partitionBy(partition_by).parquet(sink_path)


def _overwrite(spark: SparkSession, staging: str, sink_path: str, partition_by: str) -> None:
    """Replace the partitions that a staged folder holds, then mark the folder as done."""
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(sink_path))
    spark.range(0).write.parquet(staging + DONE)


def _swap_in(spark: SparkSession, content: DataFrame, sink_path: str, partition_by: str) -> None:
    """Stage the new content of the touched partitions, then overwrite just those."""
    staging = f"{sink_path.rstrip('/')}__staging/{uuid.uuid4().hex}"
    content.write.mode("errorifexists").parquet(staging)
    _overwrite(spark, staging, sink_path, partition_by)
    # Both folders were made by this call, with a fresh name; nothing reads them any more.
    # The mark goes last: without it, a half-removed folder would be swapped in again.
    remove_own(spark, staging)
    remove_own(spark, staging + DONE)


def finish_swap(spark: SparkSession, sink_path: str, partition_by: str) -> None:
    """Repeat an overwrite that an earlier run began and did not finish.

    An overwrite removes old partitions before it moves the new ones in, so a run
    that stops in between leaves their rows in the staged folder only.  A sink has
    one writer, which calls this before it reads the sink.
    """
    root = f"{sink_path.rstrip('/')}__staging"
    done = {path.removesuffix("/_SUCCESS").removesuffix(DONE) for path in glob(spark, f"{root}/*{DONE}/_SUCCESS")}
    for marker in glob(spark, f"{root}/*/_SUCCESS"):
        staging = marker.removesuffix("/_SUCCESS")
        if not staging.endswith(DONE) and staging not in done:
            _overwrite(spark, staging, sink_path, partition_by)


def merge_first_rows(rows: DataFrame, sink_path: str, key, order, partition_by: str) -> None:
    """Keep, per key, the row with the smallest ``order`` among the sink and ``rows``.

    Only rows that are new keys or beat the sink's row are written, and only
    the partitions holding them are rewritten; a replayed batch writes nothing.
    The comparison with the sink joins on the partition column too, so the
    sink scan is pruned to the batch's partitions.
    """
    spark = rows.sparkSession
    finish_swap(spark, sink_path, partition_by)
    key, order = list(key), list(order)
    batch = first_per_key(rows, key, order)
    if not exists(spark, sink_path):
        _first_write(batch, sink_path, partition_by)
        return
    current = spark.read.schema(rows.schema).parquet(sink_path)
    current_order = current.select(*key, partition_by, F.struct(*order).alias("_current"))
    better = (batch.join(current_order, key + [partition_by], "left")
              .where(F.col("_current").isNull() | (F.struct(*order) < F.col("_current")))
              .drop("_current").checkpoint())
    if better.isEmpty():
        return
    kept = (current.join(better.select(partition_by).distinct(), partition_by, "left_semi")
            .join(better.select(*key), key, "left_anti"))
    _swap_in(spark, kept.unionByName(better.select(*kept.columns)), sink_path, partition_by)


def replace_rows(rows: DataFrame, sink_path: str, key, partition_by: str) -> None:
    """Replace the sink rows at ``rows``'s keys (or add them)."""
    spark = rows.sparkSession
    finish_swap(spark, sink_path, partition_by)
    current = _touched(spark, sink_path, rows, partition_by)
    if current is None:
        _first_write(rows, sink_path, partition_by)
        return
    content = current.join(rows.select(*key), list(key), "left_anti").unionByName(rows.select(*current.columns))
    _swap_in(spark, content, sink_path, partition_by)


def merge_peak_rows(rows: DataFrame, sink_path: str, group, value: str, row_key, partition_by: str) -> None:
    """Keep, per group, every row holding the group's largest ``value``.

    ``rows`` are a micro-batch's candidate rows; rows already in the sink are
    the peaks so far.  A higher new value removes the group's earlier rows, an
    equal one joins them.  Candidates below their group's peak, or already in
    the sink, change nothing; when none is left the sink is not touched, and
    otherwise only the partitions of the changed groups are rewritten.
    """
    spark = rows.sparkSession
    finish_swap(spark, sink_path, partition_by)
    group, row_key = list(group), list(row_key)
    if not exists(spark, sink_path):
        peaks = rows.groupBy(*group).agg(F.max(value).alias(value))
        top = rows.join(peaks, group + [value], "left_semi").dropDuplicates(row_key)
        _first_write(top.select(*rows.columns), sink_path, partition_by)
        return
    current = spark.read.schema(rows.schema).parquet(sink_path)
    current = current.join(rows.select(partition_by).distinct(), partition_by, "left_semi")
    best = current.groupBy(*group).agg(F.max(value).alias("_best"))
    fresh = (rows.join(current.select(*row_key), row_key, "left_anti")
             .join(best, group, "left")
             .where(F.col("_best").isNull() | (F.col(value) >= F.col("_best")))
             .drop("_best").checkpoint())
    if fresh.isEmpty():
        return
    changed_groups = fresh.select(*group).distinct()
    kept = current.join(fresh.select(partition_by).distinct(), partition_by, "left_semi")
    combined = kept.unionByName(fresh.select(*kept.columns))
    peaks = combined.join(changed_groups, group, "left_semi").groupBy(*group).agg(F.max(value).alias(value))
    top = combined.join(changed_groups, group, "left_semi").join(peaks, group + [value], "left_semi")
    unchanged = combined.join(changed_groups, group, "left_anti")
    _swap_in(spark, unchanged.unionByName(top.dropDuplicates(row_key)), sink_path, partition_by)


def run_to_end(stream_writer, checkpoint_path: str, available_now: bool = True):
    """Start a stream with its checkpoint and wait until the available input is processed."""
    writer = stream_writer.option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
