"""Removal of passages that stand in a corpus more than once, found by equal hashes of word windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import hashed_words
from skyledger.sources.tables import read_table

WINDOW_WORDS = 35
# A suffix, cut off at window length, belongs to the group of its first word, or of its first
# eight words where the one word heads too many suffixes, or else of its whole window.
PREFIX_WORDS = (1, 8)
# Suffixes that one task holds of a group, and characters of text that one task reads.
GROUP_SUFFIXES, BLOCK_CHARS = 4_000_000, 16_000_000


def _suffixes(column: pa.ChunkedArray | pa.Array, window: int) -> Iterator[tuple]:
    """Per piece of text: its words, each window's hash and first word, hashes of its prefixes."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        for _, _, words in hashed_words(chunk):
            paths, first = words.windows(window)
            prefixes = []
            for length in PREFIX_WORDS:
                if length < window:
                    hashes, starts = words.windows(length)
                    prefixes.append(hashes[np.searchsorted(starts, first)])
            yield words, paths, first, prefixes


def _prefix_counts(window: int, buckets: int) -> Callable:
    """Count the suffixes under each hashed prefix, for every prefix length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(PREFIX_WORDS), buckets), np.int64)
        for batch in batches:
            for *_, prefixes in _suffixes(batch.column("text"), window):
                for level, hashes in enumerate(prefixes):
                    totals[level] += np.bincount((hashes % np.uint64(buckets)).view(np.int64), minlength=buckets)
        levels, places = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(levels, pa.int32()), pa.array(places, pa.int64()), pa.array(totals[levels, places])],
            ["level", "bucket", "suffixes"])
    return count


class _Block:
    """The suffixes of one block of texts, equal ones merged, dealt to their groups."""

    def __init__(self, column: pa.ChunkedArray, window: int, crowded: list[np.ndarray]):
        parts = list(_suffixes(column, window))
        paths = np.concatenate([p[1] for p in parts] or [np.zeros(0, np.uint64)])
        before = np.cumsum([0, *(len(p[0].hashes) for p in parts)])
        self.first = np.concatenate([p[2] + n for p, n in zip(parts, before)] or [np.zeros(0, np.int64)])
        self.n_words = int(before[-1])
        buckets = len(crowded[0])
        group = np.full(len(paths), -1, np.int64)
        for level in range(len(PREFIX_WORDS) + 1):
            hashes = paths if level == len(PREFIX_WORDS) or PREFIX_WORDS[level] >= window else \
                np.concatenate([p[3][level] for p in parts] or [paths])
            bucket = (hashes % np.uint64(buckets)).view(np.int64)
            free = group < 0
            if level < len(PREFIX_WORDS) and PREFIX_WORDS[level] < window:
                free &= ~crowded[level][bucket]
            group[free] = bucket[free] + level * buckets
        order = np.argsort(paths)
        ordered = paths[order]
        new = np.ones(len(ordered), bool)
        np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
        self.order, self.run = order, np.cumsum(new) - 1
        self.repeated = np.bincount(self.run, minlength=int(new.sum())) > 1
        self.paths = ordered[new]
        groups = group[order][new]
        self.dealt = np.argsort(groups, kind="stable")
        self.groups, starts = np.unique(groups[self.dealt], return_index=True)
        self.bounds = np.append(starts, len(groups))

    def members(self, index: int) -> np.ndarray:
        """Places in ``paths`` of one group's suffixes, in the order of their hashes."""
        return self.dealt[self.bounds[index]: self.bounds[index + 1]]

    def repeated_windows(self) -> np.ndarray:
        """The first words of the windows whose hash more than one suffix has."""
        return self.first[self.order[self.repeated[self.run]]]


def _deal(window: int, crowded: list[np.ndarray]) -> Callable:
    def deal(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table.column("text"), window, crowded)
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(block.groups), pa.int32()),
            "subtree": pa.array(block.groups, pa.int64()),
            "suffixes": pa.array([block.paths[block.members(i)].tobytes() for i in range(len(block.groups))],
                                 pa.binary())})
    return deal


def _branching(key: tuple, table: pa.Table) -> pa.Table:
    """Mark the suffixes of one group whose window hash another block has too."""
    blocks = [np.frombuffer(x, np.uint64) for x in table.column("suffixes").to_pylist()]
    leaves = np.sort(np.concatenate(blocks))
    nodes = np.unique(leaves[1:][leaves[1:] == leaves[:-1]])
    marks = []
    for own in blocks:
        at = np.searchsorted(nodes, own)
        shared = at < len(nodes)
        shared[shared] = nodes[at[shared]] == own[shared]
        marks.append(np.packbits(shared).tobytes())
    return pa.table({"block": table.column("block"), "subtree": table.column("subtree"),
                     "shared": pa.array(marks, pa.binary())})


def _remove(window: int, crowded: list[np.ndarray]) -> Callable:
    def remove(key: tuple, texts: pa.Table, marks: pa.Table) -> pa.Table:
        block = _Block(texts.column("text"), window, crowded)
        shared = dict(zip(marks.column("subtree").to_pylist(), marks.column("shared").to_pylist()))
        for i, group in enumerate(block.groups.tolist()):
            own = block.members(i)
            block.repeated[own] |= np.unpackbits(np.frombuffer(shared[group], np.uint8), count=len(own)).view(bool)
        edges = np.zeros(block.n_words + 1, np.int32)
        first = block.repeated_windows()
        edges[first] += 1
        edges[first + window] -= 1
        kept = np.cumsum(edges[:-1]) == 0
        rows, at = [], 0
        for text in texts.column("text").to_pylist():
            words = (text or "").encode().split()
            keep = kept[at: at + len(words)]
            at += len(words)
            rows.append((len(words), int(len(words) - keep.sum()), b" ".join(compress(words, keep.tolist())).decode()))
        counts, removed, left = zip(*rows) if rows else ((), (), ())
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(left, pa.string())})
    return remove


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words standing anywhere else too.

    Words are runs of characters other than ASCII white space.  Returns (doc_id, n_words,
    n_removed, text), the kept words joined by one space.  All copies of a passage go,
    also within one document; runs are judged on the input.

    Each word starts a suffix, cut off at ``window`` words and kept as a 64-bit hash of
    them.  Suffixes are dealt to groups by prefixes just long enough for a group to fit
    a task's memory; a hash that stands more than once in a group is a repeated run.  A
    block of texts merges its own equal suffixes before the shuffle, so a passage that
    very many documents share sends one hash per block.

    Null and empty texts have no words and give an empty text.  A repeated row counts as
    a copy.  Extra columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 2 ** max(0, (chars // GROUP_SUFFIXES).bit_length())
    counts = (documents.select("text").mapInArrow(_prefix_counts(window, buckets), "level int, bucket long, suffixes long")
              .groupBy("level", "bucket").agg(F.sum("suffixes").alias("suffixes"))
              .where(F.col("suffixes") > GROUP_SUFFIXES).collect())
    crowded = [np.zeros(buckets, bool) for _ in PREFIX_WORDS]
    for row in counts:
        crowded[row.level][row.bucket] = True
    blocks = int(chars // BLOCK_CHARS + 1)
    texts = documents.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    marks = (texts.groupBy("block").applyInArrow(_deal(window, crowded), "block int, subtree long, suffixes binary")
             .groupBy("subtree").applyInArrow(_branching, "block int, subtree long, shared binary"))
    return (texts.groupBy("block").cogroup(marks.groupBy("block"))
            .applyInArrow(_remove(window, crowded), "doc_id long, n_words long, n_removed long, text string"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages leaves of each document, with a digest of the kept words."""
    left = remove_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
