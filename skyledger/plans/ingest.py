"""Loading archived API responses into the keyed landing table, once per job.

The protocol survives a crash at any point:

1. Jobs already in the ledger are skipped.
2. Undecodable responses go to the quarantine, one partition per job, replaced
   whole when a job is retried.
3. Readings are unnested, flattened and keyed; per key the earliest reading
   (``fetched_at``, ``response_id``, ``position``) wins, and keys already landed
   are dropped.
4. The new rows are written once to a staging folder (cutting lineage, so the
   responses are not decoded twice), then appended to the landing table.
5. Only then is one ledger row per loaded job appended.

A run stopped after part of step 4 is simply run again: the rows it appended
are now landed keys, step 3 leaves them out, and the rest are added, so the
table ends exactly as after one uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day_string, utc_time_string
from skyledger.operators.landing import ZONE_KEY, first_per_key, to_landing_rows
from skyledger.plans.publish import publish_daily_stats, publish_monthly_peaks
from skyledger.session import checkpoint_root, configure, new_run_dir
from skyledger.sources.catalog import history_url, plan_requests, read_location_catalog
from skyledger.sources.fetch import archive_responses, fetch_answers, fetch_responses, replayed_answer
from skyledger.sources.responses import body_member, flatten_elements, parse_responses, unnest_readings
from skyledger.sources.rewrites import finish_rewrites
from skyledger.sources.store import LandingTable, Ledger
from skyledger.sources.tables import read_table

# Readings of one response get ``seq = response_id * SEQ_STRIDE + position``.  A response
# with more hourly elements (a day has 24 hours), or an id too large for the product,
# stops the load: another rule for it could repeat a number already given.
SEQ_STRIDE = 100_000

WINNER_ORDER = ("fetched_at", "response_id", "position")

ARCHIVED_ANSWERS = ("response_id long, job_id string, location string, label string, day_offset long, url string, "
                    "fetched_at timestamp, status int, body string, error string")


@dataclass
class IngestResult:
    added: DataFrame
    quarantined: DataFrame
    loaded_jobs: DataFrame


def pending_responses(spark: SparkSession, responses: DataFrame, ledger: Ledger) -> DataFrame:
    """Responses of jobs that the ledger does not list yet."""
    return responses.join(ledger.read(spark).select("job_id"), "job_id", "left_anti")


def decode_once(responses: DataFrame) -> DataFrame:
    """Parse the responses once and keep only what later steps read, checkpointed.

    Archived copies are not removed here: identical copies give identical
    readings, which the per-key winner collapses, so the bodies are never
    shuffled.  The checkpoint keeps the decoded fields, not the raw bodies, and
    cuts the lineage so quarantine and readings do not parse twice.
    """
    return parse_responses(responses, distinct=False).select(
        "response_id", "job_id", "location", "label", "day_offset", "fetched_at", "status", "reason",
        body_member("lat", "double").alias("lat"),
        body_member("lon", "double").alias("lon"),
        body_member("timezone", "string").alias("timezone"),
        "hourly").checkpoint()


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reason").isNotNull())
            .select("response_id", "job_id", "location", "status", "reason")
            .dropDuplicates(["response_id"]))


def readings_from_responses(decoded: DataFrame) -> DataFrame:
    """Flat, keyed readings of decoded responses (null zones and times dropped)."""
    flat = flatten_elements(unnest_readings(decoded))
    flat = flat.where(F.col("timezoneloc").isNotNull() & F.col("dt").isNotNull())
    return flat.withColumns({
        "locationtime": utc_time_string("dt"),
        "day": utc_day_string("dt"),
        "seq": F.coalesce(
            F.when(F.col("position") < SEQ_STRIDE, F.try_add(
                F.try_multiply(F.col("response_id"), F.lit(SEQ_STRIDE)), F.col("position").cast("long"))),
            F.raise_error(F.concat(F.lit("no seq for response "), F.col("response_id"), F.lit(", position "),
                                   F.col("position"))).cast("long")),
    })


def new_landing_rows(spark: SparkSession, readings: DataFrame, landing: LandingTable) -> DataFrame:
    """The winning reading of every key that the landing table lacks, in its layout.

    Only the landing partitions that can hold the loaded keys are compared.
    """
    key = list(landing.key)
    winners = first_per_key(readings, key, WINNER_ORDER)
    landed_keys = landing.rows_of_keys(spark, readings).select(*key)
    fresh = winners.join(landed_keys, key, "left_anti")
    return to_landing_rows(fresh)


def ingest_weather_history(spark: SparkSession, responses: DataFrame, landing: LandingTable,
                           ledger: Ledger, quarantine_path: str, staging_path: str,
                           stop_after_rows=None) -> IngestResult:
    """Load archived responses into the landing table; see the module docstring.

    ``staging_path`` must be a fresh folder for this run.  ``stop_after_rows``
    is a hook for recovery drills: given the staged rows it returns the part to
    append before the run stops without writing the ledger.
    """
    configure(spark)
    checkpoint_root(spark)
    finish_rewrites(spark, landing)
    started_at = datetime.now(timezone.utc)
    todo = pending_responses(spark, responses, ledger)
    parsed = decode_once(todo)
    quarantined = quarantine_rows(parsed)
    # The rows are few but the jobs' folders many, so the tasks share the jobs.
    (quarantined.repartition(max(spark.sparkContext.defaultParallelism, 1), "job_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("job_id").parquet(quarantine_path))

    decoded = parsed.where(F.col("reason").isNull())
    added = new_landing_rows(spark, readings_from_responses(decoded), landing)
    added.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.schema(landing.schema).parquet(staging_path)

    if stop_after_rows is not None:
        landing.append(stop_after_rows(staged))
        raise InterruptedError("load stopped before its ledger rows")
    landing.append(staged)

    loaded_jobs = parsed.groupBy("job_id").agg(F.countDistinct("day_offset").alias("days")).select(
        "job_id", F.lit(started_at).alias("started_at"),
        F.lit(datetime.now(timezone.utc)).alias("finished_at"), "days")
    ledger.append(loaded_jobs)
    return IngestResult(added=staged, quarantined=quarantined, loaded_jobs=loaded_jobs)


def run_weather_job(spark: SparkSession, responses: DataFrame, landing: LandingTable, ledger: Ledger,
                    quarantine_path: str, staging_path: str, peaks_path: str, stats_path: str) -> DataFrame:
    """The whole run: land the responses, then publish both reports over the stored data.

    Returns the published daily statistics, read back.
    """
    ingest_weather_history(spark, responses, landing, ledger, quarantine_path, staging_path)
    stored = landing.read(spark)
    publish_monthly_peaks(stored, peaks_path)
    return publish_daily_stats(stored, stats_path)


def ingest_reconciliation(responses: DataFrame, landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """What became of every response and reading of the jobs that the ledger lacks, one row per job.

    A reading is ``keyless`` (no zone or time), ``stored_before`` (its key was landed
    already), ``landed`` (the first of its key) or ``outrun`` by the first one.  Readings
    are counted per key and job before they meet the landing table, so copies and hot
    keys shrink first.
    """
    pending = responses.join(ledger.select("job_id"), "job_id", "left_anti")
    parsed = decode_once(pending)
    per_job = (parsed.groupBy("job_id", "response_id").agg(F.max(F.col("reason").isNotNull().cast("long")).alias("bad"))
               .groupBy("job_id").agg(F.count("*").alias("responses"), F.sum("bad").alias("quarantined")))
    readings = (unnest_readings(parsed.where("reason IS NULL"))
                .select("job_id", "fetched_at", "response_id", "position", "timezoneloc", utc_time_string("dt").alias("locationtime"))
                .dropDuplicates(["response_id", "position"]))
    order = F.struct("fetched_at", "response_id", "position")
    per_key = readings.groupBy("job_id", *ZONE_KEY).agg(F.count("*").alias("readings"), F.min(order).alias("first"))
    winners = per_key.where("timezoneloc IS NOT NULL AND locationtime IS NOT NULL").groupBy(*ZONE_KEY).agg(F.min("first").alias("winner"))
    # Merge joins: Spark takes the keys for few, since it can't tell how many readings a response
    # unfolds into, and would gather them all in the driver to broadcast them.
    keys = winners.join(landed.select(*ZONE_KEY, F.lit(True).alias("was_landed")).hint("merge"), list(ZONE_KEY), "left")
    keyless, before = F.col("winner").isNull(), F.col("was_landed").isNotNull()
    won = (~keyless & ~before & (F.col("first") == F.col("winner"))).cast("long")
    fates = per_key.join(keys.hint("merge"), list(ZONE_KEY), "left").groupBy("job_id").agg(
        F.sum("readings").alias("readings"), F.sum(F.coalesce(won, F.lit(0))).alias("landed"),
        F.sum(F.when(before, F.col("readings")).otherwise(0)).alias("stored_before"),
        F.sum(F.when(keyless | before, 0).otherwise(F.col("readings") - won)).alias("outrun"),
        F.sum(F.when(keyless, F.col("readings")).otherwise(0)).alias("keyless"))
    counts = ["responses", "quarantined", "readings", "landed", "stored_before", "outrun", "keyless"]
    return (per_job.join(fates, "job_id", "left")
            .select("job_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts]))


def fetch_to_archive(spark: SparkSession, catalogs: DataFrame, transport, job_id: str, days: int,
                     as_of: datetime, archive_path: str, partitions: int | None = None,
                     first_response_id: int = 1) -> DataFrame:
    """Plan one request per catalog entry and day, fetch them and archive the answers.

    The fetch runs once: the answers are appended to the archive (one folder
    per job) and the archived rows are returned, so later steps never call the
    transport again.  Entries without coordinates are not requested.
    """
    configure(spark)
    entries, _bad_files = read_location_catalog(catalogs)
    requests = plan_requests(spark, entries, days, as_of)
    archive_responses(fetch_responses(requests, transport, job_id, partitions, first_response_id), archive_path)
    return spark.read.parquet(archive_path).where(F.col("job_id") == job_id)


def replay_requests(spark: SparkSession, responses: DataFrame, catalogs: DataFrame, archive_path: str) -> DataFrame:
    """Send every archived request again, answered from the archive, and archive the answers anew.

    This runs the whole fetch without a network: to try out a change, or to condense an
    archive to the last answer of each request.  A request is a distinct job, place and
    day whose place a catalog lists with both coordinates.  Returns a row per request,
    read back from the new archive: its answer and, if that decodes, its ``hourly_count``.
    """
    configure(spark)
    request = ["job_id", "location", "label", "day_offset"]
    entries, _bad_files = read_location_catalog(catalogs)
    places = (entries.where("latitude IS NOT NULL AND longitude IS NOT NULL")
              .groupBy("location", "label").agg(F.min(F.struct("latitude", "longitude")).alias("place")))
    # Which attempt counts is settled without the bodies.
    latest = responses.groupBy(*request).agg(
        F.max(F.struct("fetched_at", "response_id")).alias("attempt"), F.max_by("dt", F.struct("fetched_at", "response_id")).alias("dt"))
    requests = latest.join(places, ["location", "label"]).select(
        *request, "attempt.response_id", "attempt.fetched_at",
        history_url(F.col("place.latitude"), F.col("place.longitude"), F.col("dt")).alias("url"))
    answers = (responses.join(requests, [*request, "response_id", "fetched_at"])
               .select(*request, "response_id", "fetched_at", "url", F.struct("status", "body", "error").alias("answer"))
               .dropDuplicates([*request, "response_id", "fetched_at"]).drop("fetched_at"))
    archive_responses(fetch_answers(answers, replayed_answer, "answer").drop("answer"), archive_path)
    archived = parse_responses(spark.read.schema(ARCHIVED_ANSWERS).parquet(archive_path), distinct=False)
    return archived.select(*request, "status", "body", "error",
                           F.when(F.col("reason").isNull(), F.size("hourly")).alias("hourly_count"))


def replay_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the requests of the whole archive into a fresh one."""
    return replay_requests(spark, read_table(spark, root, "api_responses"), read_table(spark, root, "location_catalogs"),
                           f"{new_run_dir(spark, 'replay')}/archive")


def ingest_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Account for the jobs that an ingestion of the archive would load."""
    configure(spark)
    checkpoint_root(spark)
    return ingest_reconciliation(read_table(spark, root, "api_responses"), read_table(spark, root, "landed_readings"),
                                 read_table(spark, root, "load_ledger"))
