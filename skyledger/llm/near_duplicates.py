"""Groups of near-duplicate documents: MinHash bands, exact confirmation, components."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.graphs import connected_components
from skyledger.llm.storage import stored
from skyledger.llm.words import Words, hashed_words, mix
from skyledger.sources.tables import read_table

SHINGLE_WORDS = 5
# Least similarity of linked documents: in reported groups, and where only one of a group stays.
REPORTED_PERCENT, DROPPED_PERCENT = 85, 80
# With 24 bands of 5 minima, two sets at similarity 0.85 share no band once in a million pairs,
# and at 0.8 once in 14,000.
BANDS, ROWS = 24, 5
# Documents and characters that one confirming task compares with as many others.
BLOCK_DOCUMENTS, BLOCK_CHARS = 512, 8_000_000

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)

SIGNATURES = "doc_id long, n_chars long, n_shingles long, content binary, bands array<long>"


def shingle_sets(words: Words, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's set of word shingles as sorted hashes; a shorter text is one shingle."""
    hashes, first = words.windows(length)
    bounds = np.searchsorted(first, words.offsets)
    sets = []
    for text in range(len(words.offsets) - 1):
        begin, end = bounds[text], bounds[text + 1]
        if end > begin:
            sets.append(np.unique(hashes[begin:end]))
        else:
            own = words.of(text)
            whole = hashlib.blake2b(own.tobytes(), digest_size=8).digest() if len(own) else b""
            sets.append(np.frombuffer(whole, np.uint64))
    return sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, one key per band: a hash of the band's universal-hash minima."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for row in range(band * ROWS, (band + 1) * ROWS):
            key = mix(key + np.minimum.reduceat(mix(values * FACTORS[row] + SHIFTS[row]), starts))
        keys[:, band] = key
    return keys


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, words in hashed_words(batch.column("text"), fold_case=True):
            sets = shingle_sets(words)
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(full).view(np.int64).tolist() if full else ())
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("n_chars"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_chars", "n_shingles", "content", "bands"])


def _confirm(least_percent: int) -> Callable:
    """Links between the documents of two blocks (or within one) that a spanning forest needs."""
    def confirm(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        table = table.combine_chunks()
        ids, blocks = table.column("doc_id").to_pylist(), table.column("block").to_numpy()
        sets: list[np.ndarray] = []
        for column in table.column("text").chunks:
            for _, _, words in hashed_words(column, fold_case=True):
                sets += shingle_sets(words)
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1] if sets else np.zeros(0, np.int64)
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(len(numbers) + 1, np.int64)
        group = np.arange(len(ids))
        links = []
        for i in np.flatnonzero(blocks == low):
            own = numbers[starts[i]: starts[i + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[numbers], starts[:-1])
            marked[own] = 0
            near = 100 * common >= least_percent * (sizes + sizes[i] - common)
            near &= (blocks == high) & (group != group[i])
            for j in np.flatnonzero(near):
                if group[j] != group[i]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return confirm


def _candidate_links(texts: DataFrame) -> DataFrame:
    """(doc_id, pivot): documents of each band's bucket tied to the bucket's smallest id."""
    rows = texts.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = rows.groupBy("band", "bucket").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    return (rows.join(buckets.where("pivot < last"), ["band", "bucket"])
            .where("doc_id > pivot").select("doc_id", "pivot").distinct())


def _confirmed_links(documents: DataFrame, texts: DataFrame, clusters: DataFrame, least_percent: int) -> DataFrame:
    """Compare all documents of each candidate cluster on their full shingle sets, in blocks."""
    members = clusters.join(texts.select(F.col("doc_id").alias("node"), "n_chars"), "node")
    sizes = members.groupBy("component").agg(F.count("*").alias("documents"), F.sum("n_chars").alias("chars"))
    blocks = F.ceil(F.greatest(F.col("documents") / BLOCK_DOCUMENTS, F.col("chars") / BLOCK_CHARS, F.lit(1))).cast("int")
    members = (members.join(sizes, "component")
               .select(F.col("node").alias("doc_id"), "component", blocks.alias("blocks"))
               .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")))
    placed = (documents.join(members, "doc_id")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("doc_id", "text", "component", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    return placed.groupBy("component", "low", "high").applyInArrow(_confirm(least_percent), "a long, b long")


def near_duplicate_groups(documents: DataFrame, least_percent: int = REPORTED_PERCENT) -> DataFrame:
    """Group documents whose sets of 5-word shingles overlap by ``least_percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a
    text of fewer than five words counts as one shingle.  Returns (doc_id, n_shingles,
    component_id, kept): the size of the document's set, the smallest doc_id reachable
    over links, and whether that is the document itself.

    Each text gets 120 universal-hash minima in 24 bands.  Equal sets collapse to one
    representative first; representatives that share a band form candidate clusters,
    and inside these every pair is confirmed on the full sets, in blocks of bounded
    size.  Candidate and confirmed links both go through large-star and small-star.

    Null and empty texts have no shingles and stay alone.  A repeated doc_id is linked
    like any other copy.  A row without doc_id can't be named: it stays alone and is
    kept.  Extra columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    texts = stored(documents.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
                   .mapInArrow(_signatures, SIGNATURES))
    shingled = texts.where("doc_id IS NOT NULL AND n_shingles > 0")
    contents = shingled.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = stored(shingled.join(contents, "content").select("doc_id", "first").distinct())
    distinct = shingled.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    clusters = stored(connected_components(_candidate_links(distinct)))
    links = _confirmed_links(documents, texts, clusters, least_percent)
    groups = connected_components(links.unionAll(copies.where("doc_id > first")))
    component = F.coalesce("component", "doc_id")
    return (texts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, root, "documents"), REPORTED_PERCENT)


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one row left of every group that overlaps by 80 % or more, columns unchanged.

    Rows are told apart by their place in the input, so unlike texts under one doc_id, or
    under none, all stay.  Of repeated rows one stays.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("document")))
    groups = near_duplicate_groups(rows.select("doc_id", "document.text"), DROPPED_PERCENT)
    return rows.join(groups.where("NOT kept"), "doc_id", "left_anti").select("document.*")
