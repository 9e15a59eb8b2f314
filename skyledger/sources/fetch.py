"""Fetching history responses over HTTP on the executors.

Requests are spread over ``partitions`` tasks and fetched by ``mapInPandas``,
one call of the transport per request.  The transport is any picklable
callable ``url -> (status, body, error)``; :class:`HttpTransport` is the real
one and adds the access key, so the key never appears in a column.

A DataFrame over this source fetches again on every action, so a run writes
the responses once with :func:`archive_responses` and reads the archive back.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.session import checkpoint_root

RESPONSE_FIELDS = [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


class HttpTransport:
    """Blocking GET with a timeout and a few retries on connection errors."""

    def __init__(self, api_key: str, timeout: float = 30.0, retries: int = 2, key_param: str = "appid"):
        self.api_key = api_key
        self.timeout = timeout
        self.retries = retries
        self.key_param = key_param

    def __call__(self, url: str):
        sep = "&" if "?" in url else "?"
        full = f"{url}{sep}{self.key_param}={self.api_key}"
        last_error = None
        for _ in range(self.retries + 1):
            try:
                with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace"), None
            except urllib.error.HTTPError as exc:
                return exc.code, exc.read().decode("utf-8", "replace"), None
            except (urllib.error.URLError, TimeoutError, OSError) as exc:
                last_error = f"{type(exc).__name__}: {exc}"
        return None, None, last_error


def with_dense_ids(df: DataFrame, name: str, first: int) -> DataFrame:
    """Number the rows ``first, first + 1, ...`` without moving them to one task.

    Each partition's row count is taken first; the offsets are a table of one
    row per partition (bounded by the partition count, so it is broadcast),
    and every row adds its position inside its partition.  ``df`` must be
    deterministic, because it is evaluated twice.
    """
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first_mono"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.drop("_rows")), "_part")
    ids = F.lit(first) + F.col("_offset") + F.col("_mono") - F.col("_first_mono")
    return numbered.withColumn(name, ids.cast("long")).drop("_part", "_mono", "_first_mono", "_offset")


def replayed_answer(answer: dict) -> tuple:
    """A transport that gives the archived answer which a request carries."""
    return answer["status"], answer["body"], answer["error"]


def fetch_answers(requests: DataFrame, transport, argument: str = "url", partitions: int | None = None) -> DataFrame:
    """Call the transport with each request's ``argument`` column and add the answer to the row.

    A failed answer is a row like any other.  A task takes neighbouring requests of one job or a
    few, so that an archive with a folder per job gets few files.
    """
    spark = requests.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = T.StructType(requests.schema.fields + RESPONSE_FIELDS)

    def fetch(batches):
        for pdf in batches:
            answers = [transport(value) for value in pdf[argument]]
            out = pdf.copy()
            out["fetched_at"] = pd.Timestamp(datetime.now(timezone.utc))
            out["status"] = pd.array([a[0] for a in answers], dtype="Int32")
            out["body"] = [a[1] for a in answers]
            out["error"] = [a[2] for a in answers]
            yield out

    return requests.repartitionByRange(parts, "job_id", "response_id").mapInPandas(fetch, schema)


def fetch_responses(requests: DataFrame, transport, job_id: str, partitions: int | None = None,
                    first_response_id: int = 1) -> DataFrame:
    """One response row per request: the request columns plus the answer.

    ``response_id`` numbers the job's requests densely from
    ``first_response_id`` (callers give each job its own range).  The planned
    requests are stored before they are numbered, and no call is made until the
    result is read.
    """
    checkpoint_root(requests.sparkSession)
    planned = requests.withColumn("job_id", F.lit(job_id)).checkpoint()
    return fetch_answers(with_dense_ids(planned, "response_id", first_response_id), transport, partitions=partitions)


def archive_responses(responses: DataFrame, path: str) -> None:
    """Append fetched responses to the archive, one folder per job."""
    responses.write.mode("append").partitionBy("job_id").parquet(path)
