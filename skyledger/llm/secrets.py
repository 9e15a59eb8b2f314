"""Credentials in documents, told apart by how many owners a value appears with."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.storage import stored
from skyledger.llm.words import hashed_words
from skyledger.sources.tables import read_table

KINDS = ("assign", "access", "hex", "opaque")
ASSIGNED = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
LEAST_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LEAST_ACCESS = 20
HEX = re.compile(r"[0-9a-f]{24,}")
# Further candidates: long runs that mix letters and digits as evenly as random ones do.
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LEAST_ENTROPY = 3.5
# A value that this many owners have is a copied example, not a credential in use.
WIDESPREAD_OWNERS = 5

# Every kind but the assignments lies in a run of these bytes of at least LEAST_ACCESS.
RUN_KINDS = np.zeros(256, np.uint8)
RUN_KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")] = 1

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value_start", pa.int32()),
                   ("value", pa.binary())])
FOUND = ("row long, doc_id long, text_hash long, owner string, repository string, n_assign long, n_access long, "
         "n_hex long, base_sha256 string, "
         "spans array<struct<start: int, end: int, kind: int, value_start: int, value: binary>>")


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def base_spans(text: str, long_runs: bool = True) -> list[tuple[int, int, int, int]]:
    """(start, end, kind, value's start) of every assignment, access key and hex value, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), 0, m.start(2)) for m in ASSIGNED.finditer(text)
                  if m.end() - m.start(2) >= LEAST_ASSIGNED]
    if long_runs:
        found += [(m.start(), m.end(), 1, m.start()) for m in ACCESS_KEY.finditer(text)
                  if m.end() - m.start() >= LEAST_ACCESS]
        found += [(m.start(), m.end(), 2, m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], span[2]))


def opaque_spans(text: str, known: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Random-looking values outside the known spans."""
    starts = [start for start, *_ in known]
    # How far the spans up to each one reach.
    reach = [0, *accumulate((end for _, end, *_ in known), max)]
    return [(m.start(), m.end(), 3, m.start()) for m in OPAQUE.finditer(text)
            if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and _entropy(m[0]) >= LEAST_ENTROPY
            and reach[bisect_left(starts, m.end())] <= m.start()]


def written(spans: list[tuple[int, int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind, _ in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for first, last, runs in hashed_words(batch.column("text"), kinds=RUN_KINDS):
            long_run = np.zeros(last - first, bool)
            long_run[np.searchsorted(runs.offsets, np.flatnonzero(runs.ends - runs.starts >= LEAST_ACCESS), "right") - 1] = True
            part, rows = batch.slice(first, last - first), []
            for text, has_run in zip(part.column("text").to_pylist(), long_run.tolist()):
                text = text or ""
                base = base_spans(text, has_run)
                spans = sorted(base + opaque_spans(text, base), key=lambda s: (s[0], s[2])) if has_run else base
                kinds = Counter(kind for _, _, kind, _ in base)
                rows.append((kinds[0], kinds[1], kinds[2], hashlib.sha256(written(base).encode()).hexdigest(),
                             [{"start": start, "end": end, "kind": kind, "value_start": value,
                               "value": hashlib.sha256(text[value:end].encode()).digest()[:16]}
                              for start, end, kind, value in spans]))
            assign, access, hexes, digests, spans = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(rows))),
                 *(part.column(c) for c in ("doc_id", "text_hash", "owner", "repository")),
                 pa.array(assign, pa.int64()), pa.array(access, pa.int64()), pa.array(hexes, pa.int64()),
                 pa.array(digests), pa.array(spans, pa.list_(_SPAN))],
                ["row", "doc_id", "text_hash", "owner", "repository", "n_assign", "n_access", "n_hex", "base_sha256",
                 "spans"])
            row += len(rows)


def find_secrets(documents: DataFrame, owner: str = "source", repository: str = "lang") -> DataFrame:
    """Find credentials in whole texts and judge each value by its ownership in the corpus.

    Returns a row per document: doc_id, text_hash, n_assign, n_access, n_hex, base_sha256
    (of the pattern spans as kind:start:end), and ``spans``: structs of start, end, kind,
    value_start, owners, repositories and widespread.  Positions count code points.

    Three patterns find assignments, access keys and hex values, which are always
    reported.  Other random-looking values are reported only when few owners have them.
    Values are compared by hash; a repository is a value of ``repository`` within one
    ``owner``.  Counts are taken over distinct (value, owner) pairs that combine before
    the shuffle, so a value copied into very many documents isn't gathered.

    Null and empty texts have no spans.  A null owner counts as one owner.  Repeated
    rows give repeated results.  Extra columns are ignored.
    """
    found = stored(documents.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository")).mapInArrow(_scan, FOUND))
    spans = found.select("row", "owner", "repository", F.explode("spans").alias("span"))
    ownership = (spans.select(F.col("span.value").alias("value"), "owner", "repository").distinct()
                 .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
                 .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (spans.withColumn("value", F.col("span.value")).join(ownership, "value")
              .withColumn("widespread", F.col("owners") >= WIDESPREAD_OWNERS)
              .where((F.col("span.kind") < 3) | ~F.col("widespread"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.end", "span.value_start", "owners", "repositories", "widespread")))
                  .alias("spans")))
    return (found.drop("spans", "owner", "repository").join(judged, "row", "left").drop("row")
            .withColumn("spans", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType))))


@F.arrow_udf(T.StringType())
def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text with asterisks in place of the values in its spans, which go by their start."""
    masked = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for span in own or ():
            start = max(at, span["value_start"])
            if start < span["end"]:
                parts += [text[at:start], "*" * (span["end"] - start)]
                at = span["end"]
        masked.append(None if text is None else "".join([*parts, text[at:]]))
    return pa.array(masked, pa.string())


def without_live_secrets(documents: DataFrame) -> DataFrame:
    """The documents with asterisks in place of every credential that isn't a widely copied example."""
    live = (find_secrets(documents).withColumn("live", F.filter("spans", lambda span: ~span.widespread))
            .where(F.size("live") > 0).select("doc_id", "text_hash", F.array_sort(F.transform(
                "live", lambda span: F.struct(span.value_start.alias("value_start"), span.end.alias("end")))).alias("live"))
            .dropDuplicates(["doc_id", "text_hash"]))
    rows = documents.select(F.struct("*").alias("document"))
    same = (F.col("document.doc_id").eqNullSafe(live["doc_id"])
            & (F.xxhash64("document.text") == live["text_hash"]))
    # Only texts with credentials in use go through Python.
    masked = _masked(F.when(F.col("live").isNotNull(), F.col("document.text")), F.col("live"))
    return (rows.join(live, same, "left").withColumn("masked", masked)
            .select(F.col("document").withField("text", F.coalesce("masked", "document.text")).alias("document"))
            .select("document.*"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """The credentials of every document of the ``documents`` table, with how many are in use or copied."""
    found = find_secrets(read_table(spark, root, "documents"))
    names = F.array(*map(F.lit, KINDS))
    text = F.transform("spans", lambda s: F.concat_ws(":", names[s.kind], s.start.cast("string"), s.end.cast("string")))
    widespread = F.size(F.filter("spans", lambda s: s.widespread)).cast("long")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
                        F.array_join(text, ",").alias("spans"), (F.size("spans") - widespread).alias("n_live"),
                        widespread.alias("n_widespread"))
