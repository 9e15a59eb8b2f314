"""Streaming jobs over landed rows, staged readings and archived responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import month_name, utc_date, utc_month_start
from skyledger.functions.values import nan_to_null
from skyledger.operators.landing import ZONE_KEY, first_per_key, insert_if_absent
from skyledger.plans.ingest import WINNER_ORDER, decode_once, quarantine_rows, readings_from_responses
from skyledger.session import checkpoint_root, configure
from skyledger.streaming.sinks import merge_first_rows, merge_peak_rows, replace_rows, run_to_end


def stream_daily_stats(landed_stream: DataFrame, sink_path: str, checkpoint_path: str,
                       location: str = "timezoneloc") -> None:
    """Keep per-day statistics current as landed rows arrive, late ones included.

    The aggregation is Spark's own streaming aggregation without a watermark;
    each micro-batch's changed days replace their rows in the sink.
    """
    rows = (landed_stream.withColumn("temp", nan_to_null("temp")).where(F.col("temp").isNotNull())
            .select(utc_date("dt").alias("_day"), "temp", F.col(location).alias("_loc")))
    stats = rows.groupBy("_day").agg(
        F.avg("temp").alias("avg"), F.min("temp").alias("min_tmp"),
        F.min(F.struct((-F.col("temp")).alias("t"), F.col("_loc").alias("l"))).alias("_hi"),
        F.min(F.struct(F.col("temp").alias("t"), F.col("_loc").alias("l"))).alias("_lo"))
    out = stats.select(F.date_format("_day", "yyyy-MM-dd").alias("day"), "avg", "min_tmp",
                       F.col("_hi.l").alias("max_location"), F.col("_lo.l").alias("min_loc"),
                       F.date_format("_day", "yyyy-MM").alias("year_month"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        replace_rows(batch, sink_path, ["day"], "year_month")

    run_to_end(out.writeStream.outputMode("update").foreachBatch(write), checkpoint_path)


def stream_monthly_peaks(landed_stream: DataFrame, sink_path: str, checkpoint_path: str) -> None:
    """Keep the rows holding each zone's monthly peak current as landed rows arrive."""
    rows = (landed_stream.withColumn("temp", nan_to_null("temp")).where(F.col("temp").isNotNull())
            .select(F.col("locationtime").alias("date"), "timezoneloc",
                    F.col("temp").alias("max_temperature"),
                    F.date_format(utc_month_start("dt"), "yyyy-MM").alias("year_month")))

    def write(batch: DataFrame, _batch_id: int) -> None:
        group = ["timezoneloc", "year_month"]
        best = batch.groupBy(*group).agg(F.max("max_temperature").alias("max_temperature"))
        candidates = batch.join(best, group + ["max_temperature"], "left_semi")
        merge_peak_rows(candidates, sink_path, group, "max_temperature", ["date", "timezoneloc"], "year_month")

    run_to_end(rows.writeStream.foreachBatch(write), checkpoint_path)


def stream_land_readings(staged_stream: DataFrame, delta_path: str, checkpoint_path: str) -> None:
    """Gather staged readings as they arrive in a delta of the landing table.

    Each micro-batch is appended as it is: nothing is shuffled, looked up or rewritten.
    Which readings win is settled when the delta is read (:func:`landing_delta`) or folded
    into the table (:func:`skyledger.plans.maintenance.fold_delta`), so a batch written
    twice after a restart does no harm.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("append").parquet(delta_path)

    keyed = staged_stream.where(F.col("timezoneloc").isNotNull())
    run_to_end(keyed.writeStream.foreachBatch(write), checkpoint_path)


def landing_delta(spark: SparkSession, delta_path: str, landed: DataFrame) -> DataFrame:
    """The rows that a stream's delta adds to ``landed``: per new key, the smallest ``seq``."""
    return insert_if_absent(spark.read.parquet(delta_path), landed)


def stream_ingest_responses(spark: SparkSession, response_stream: DataFrame, landed: DataFrame,
                            ledger: DataFrame, sink_path: str, quarantine_path: str,
                            checkpoint_path: str) -> None:
    """Land archived responses continuously; the final rows equal the batch ingestion's.

    Per micro-batch: jobs in the ledger are skipped, undecodable bodies go to
    the quarantine (one partition per micro-batch, so a replay replaces it),
    and the readings' winners per key, by (``fetched_at``, ``response_id``,
    ``position``), are merged into the sink, so a winner arriving after a rival
    still wins and a record archived twice is read once.
    """
    configure(spark)
    checkpoint_root(spark)
    pending = response_stream.join(ledger.select("job_id"), "job_id", "left_anti")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = decode_once(batch)
        (quarantine_rows(parsed).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(quarantine_path))
        decoded = parsed.where(F.col("reason").isNull())
        readings = readings_from_responses(decoded)
        fresh = readings.join(landed.select(*ZONE_KEY), list(ZONE_KEY), "left_anti")
        rows = fresh.select("locationtime", "timezoneloc", "location", "dt",
                            F.col("temp").try_cast("decimal(38,10)").alias("temp"),
                            month_name("dt").alias("month"), "day", "job_id",
                            "fetched_at", "response_id", "position")
        winners = first_per_key(rows, list(ZONE_KEY), list(WINNER_ORDER))
        merge_first_rows(winners, sink_path, ZONE_KEY, WINNER_ORDER, "day")

    run_to_end(pending.writeStream.foreachBatch(write), checkpoint_path)
