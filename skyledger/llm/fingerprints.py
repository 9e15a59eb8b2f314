"""SimHash fingerprints of documents, and the search for all within a Hamming radius."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.storage import stored
from skyledger.llm.words import BASE, hashed_words, mix
from skyledger.sources.tables import read_table

BITS = 256
# A term that occurs c times votes with a weight of floor(VOTE_STEPS * (1 + ln c)).
VOTE_STEPS = 8
# Fingerprints this close come from texts that differ in a few words of a thousand.
RADIUS = 6
TEXTS_AT_ONCE = 1000

# The votes of each byte value on its eight bits: +1 for a set bit, -1 for an unset one.
BYTE_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1

COMPARED = ("part int, doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double, first string, last string")


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text as a row of BITS / 8 bytes.

    Terms are pairs of neighbouring words, the first word paired with the text's start.
    Each term's hash votes for its set bits and against the others; the sign of the sum
    is the fingerprint's bit.  Texts without words get only unset bits.
    """
    found = np.zeros((len(texts), BITS // 8), np.uint8)
    for first, last, words in hashed_words(texts):
        hashes, count = words.hashes, last - first
        text = np.repeat(np.arange(count), np.diff(words.offsets))
        before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])[: len(hashes)]
        before[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
        terms = mix(before * np.uint64(BASE) + hashes)
        _, places, counts = np.unique(terms ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
        terms, rows = terms[places], text[places] * 256
        weights = np.floor(VOTE_STEPS * (1 + np.log(counts)))
        votes = np.empty((count, BITS))
        for part in range(BITS // 64):
            own = mix(terms + np.uint64(part + 1)).view(np.uint8).reshape(-1, 8)
            for byte in range(8):
                sums = np.bincount(rows + own[:, byte], weights, 256 * count).reshape(count, 256)
                votes[:, (8 * part + byte) * 8: (8 * part + byte + 1) * 8] = sums @ BYTE_VOTES
        found[first:last] = np.packbits(votes > 0, axis=1)
    return found


def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The cosine of two texts' weighted terms, as estimated from their fingerprints; 0 at least."""
    return np.maximum(np.cos(np.pi / BITS * np.bitwise_count(one ^ two).sum(axis=1)), 0.0)


@F.arrow_udf(T.StringType())
def _written_fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in fingerprints(texts)], pa.string())


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Each document's doc_id and fingerprint, written as hexadecimal digits.

    Equal texts have equal fingerprints.  Null and empty texts, and those of white space
    alone, have only zeros.  Repeated rows give repeated results; extra columns are ignored.
    """
    return documents.select("doc_id", _written_fingerprint("text").alias("fingerprint"))


def _numbers(fingerprint: Column) -> Column:
    """The fingerprint as integers of 32 bits."""
    return F.array(*(F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("long") for at in range(1, BITS // 4, 8)))


def _block_keys(fingerprint: Column, radius: int, shared_blocks: int) -> Column:
    """A key for each choice of ``shared_blocks`` of the fingerprint's radius + shared_blocks blocks."""
    digits, count = BITS // 4, radius + shared_blocks
    edges = [digits * block // count for block in range(count + 1)]
    blocks = [F.substring(fingerprint, start + 1, end - start) for start, end in zip(edges, edges[1:])]
    return F.array(*(F.concat(*chosen) for chosen in combinations(blocks, shared_blocks)))


def fingerprints_within(queries: DataFrame, others: DataFrame, radius: int = RADIUS, shared_blocks: int = 1) -> DataFrame:
    """Find all fingerprints that differ from a query's in at most ``radius`` bits.

    Both frames need a ``fingerprint`` column.  Returns pairs of different texts' or equal
    fingerprints, each once: query_fingerprint, fingerprint, distance.  Documents with one
    fingerprint share its rows; join them back on it.  Nulls match nothing.

    Fingerprints are cut into radius + shared_blocks blocks.  Two that are close enough
    agree in at least ``shared_blocks`` of them, so a table for every choice of that many
    blocks finds each pair.  A pair counts in the first table that has it.  More shared
    blocks mean more tables with fewer candidates, which suits larger corpora.
    """
    def tables(frame: DataFrame, name: str) -> DataFrame:
        own = frame.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = _block_keys(F.col(name), radius, shared_blocks)
        return (own.select(name, keys.alias(f"{name}_keys"), _numbers(F.col(name)).alias(f"{name}_numbers"))
                .select("*", F.posexplode(f"{name}_keys").alias("table", "key")))

    found = tables(queries, "query_fingerprint").join(tables(others, "fingerprint"), ["table", "key"])
    differing = F.zip_with("query_fingerprint_numbers", "fingerprint_numbers", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    agrees = F.zip_with("query_fingerprint_keys", "fingerprint_keys", lambda a, b: a == b)
    return (found.where(F.array_position(agrees, True) == F.col("table") + 1)
            .select("query_fingerprint", "fingerprint", F.aggregate(differing, F.lit(0), lambda a, b: a + b).alias("distance"))
            .where(F.col("distance") <= radius))


def _compare(part: int, ids: list, texts: list[str], first: str | None = None, last: str | None = None) -> pa.RecordBatch:
    """Compare each text but the last with its edited text and with the next one."""
    edited = []
    for text, following in zip(texts, texts[1:]):
        replaced = len(text) // 3
        edited.append(text[: len(text) - replaced] + following[:replaced])
    own, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
    columns = {
        "part": pa.array([part] * len(ids), pa.int32()), "doc_id": pa.array(ids, pa.int64()),
        "n_chars": pa.array(list(map(len, texts[:-1])), pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        "fingerprint": pa.array([row.tobytes().hex() for row in own[:-1]], pa.string()),
        "edited_fingerprint": pa.array([row.tobytes().hex() for row in changed], pa.string()),
        "near_edited": pa.array(likeness(own[:-1], changed)), "near_next": pa.array(likeness(own[:-1], own[1:])),
        "first": pa.array([first] + [None] * (len(ids) - 1) if ids else [], pa.string()),
        "last": pa.array([None] * (len(ids) - 1) + [last] if ids else [], pa.string())}
    return pa.RecordBatch.from_pydict(columns)


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours within a partition; its first and last text are handed on for the one across its ends."""
    part, ids, texts, first = TaskContext.get().partitionId(), [], [], None
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            rows = batch.slice(start, TEXTS_AT_ONCE)
            ids += rows.column("doc_id").to_pylist()
            texts += [text or "" for text in rows.column("text").to_pylist()]
            if len(ids) > 1:
                yield _compare(part, ids[:-1], texts, texts[0] if first is None else None)
                first = ""
                ids, texts = ids[-1:], texts[-1:]
    if ids:
        yield _compare(part, ids, texts * 2, texts[0] if first is None else None, texts[0])


def _compare_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _compare(row["part"], [row["doc_id"]], [row["last"], row["first"]])


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint each document, the next one and a text edited from both, to show how likeness falls.

    Documents go by descending doc_id, null last, and the first follows the last.  The
    edited text is the document's with its last third replaced by as much of the next
    one's beginning.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the two likenesses from 0 to 1.

    Null texts count as empty.  Repeated ids go by their texts' hashes.  A document alone
    in its table is its own next one.  Extra columns are ignored.

    Texts are sorted once by range.  Of each partition only the first and last text are
    needed again, to compare across its ends.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text").asc()]
    rows = stored(documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order)
                  .sortWithinPartitions(*order).mapInArrow(_compare_in_order, COMPARED))
    firsts = rows.where("first IS NOT NULL").select(F.col("part").alias("next_part"), "first")
    # One row per partition, without texts.
    parts = rows.where("first IS NOT NULL").select("part")
    following = parts.select("part", F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("next_part"))
    ends = (rows.where("last IS NOT NULL").select("part", "doc_id", "last").join(following, "part")
            .join(firsts, "next_part").mapInArrow(_compare_across, COMPARED))
    return rows.where("last IS NULL").unionAll(ends).drop("part", "first", "last")


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, each compared with an edited text's and the next document's."""
    return compare_with_edited(read_table(spark, root, "documents"))
