"""Token ids of a corpus as ORC files in document order."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.tokens import encoder, read_vocabulary
from skyledger.session import new_run_dir
from skyledger.sources.tables import read_table

END_ID = 0
# Stripes are what readers split files by; each row group of the index has its own
# minima, maxima and Bloom filter of document ids.
ORC_OPTIONS = {"orc.stripe.size": str(64 * 2**20), "orc.row.index.stride": "1000",
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "compression": "snappy"}
# Texts encoded at a time.
TEXTS_AT_ONCE = 1000

FILE_COLUMNS = "part int, place long, doc_id long, n_tokens long, ids array<int>"


def _encode(vocabulary: str, end_id: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, place = encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                ids = [x + end for x in own.encode(rows.column("text"))]
                sizes = np.array([len(x) // 4 for x in ids])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                    pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part, np.int32)), pa.array(np.arange(place, place + len(sizes))),
                     rows.column("doc_id"), pa.array(sizes), lists],
                    ["part", "place", "doc_id", "n_tokens", "ids"])
                place += len(sizes)
    return encode


def write_token_files(documents: DataFrame, path: str, vocabulary_path: str | None = None,
                      end_id: int = END_ID) -> None:
    """Write each document's token ids, with an end id, to ORC files in ascending doc_id order.

    Files hold neighbouring ranges of ids: ``part`` numbers the files and ``place`` the
    rows in a file, both in doc_id order (a null doc_id first, repeated ones together).
    Ids are stored as run-length-encoded integers.  Stripes can be read in parallel, and
    a filter on doc_id skips stripes and row groups by their minima and Bloom filters.
    Null and empty texts give the end id alone.  Extra columns are not written.
    """
    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(read_vocabulary(vocabulary_path), end_id), FILE_COLUMNS)
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files: part, place, doc_id, n_tokens, ids."""
    return spark.read.schema(FILE_COLUMNS).orc(path)


def with_starts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before a row's, to rows read from ``files``.

    ``rows`` should leave out the ids: they are sorted within each part, and only one
    total per part is summed over all parts.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start")))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("part_place", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return (placed.join(parts, "part").withColumn("start", F.col("part_start") + F.col("part_place"))
            .drop("part_start", "part_place"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, bounds = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("part", "place", "doc_id")), pa.array(np.diff(bounds), pa.int64()),
             pa.array(sums, pa.int64())], ["part", "place", "doc_id", "n_tokens", "ids_crc32"])


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole ``documents`` table as token files, read them back and digest each document's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path)
    files = read_token_files(spark, path)
    digests = files.mapInArrow(_checksums, "part int, place long, doc_id long, n_tokens long, ids_crc32 long")
    return with_starts(digests, files).select("doc_id", "start", "n_tokens", "ids_crc32")
