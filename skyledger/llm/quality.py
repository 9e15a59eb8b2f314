"""Importance resampling of documents towards labelled good text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.words import BASE, Words, hashed_words, mix
from skyledger.sources.tables import read_table

# Labelled documents that describe the target; they are chosen by a hash of their ids.
LABELLED_DOCUMENTS = 20_000
# Hashed features: single tokens, then pairs of neighbours; the first pair stands for a token twice in a row.
TOKEN_BUCKETS, PAIR_BUCKETS = 1 << 17, 1 << 15
BUCKETS = TOKEN_BUCKETS + PAIR_BUCKETS
CHUNKS = 16
# Occurrences that both models are taken to have seen of each feature.
PRIOR_COUNT = 20.0
# Losing a good labelled document counts as much as keeping this many bad ones.
LOSS_OF_GOOD = 5.0
SEED = 3

# Tokens are runs of letters and digits or of other visible characters.
TOKEN_KINDS = np.full(256, 2, np.uint8)
TOKEN_KINDS[[32, 9, 10, 11, 12, 13]] = 0
TOKEN_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram's bucket and text, for n = 1 and 2."""
    hashes = words.hashes
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    inside = text[1:] == text[:-1]
    pairs = mix(hashes[:-1] * np.uint64(BASE) + hashes[1:]) % np.uint64(PAIR_BUCKETS - 1) + np.uint64(1)
    pairs[hashes[:-1] == hashes[1:]] = 0
    buckets = np.concatenate([hashes % np.uint64(TOKEN_BUCKETS), pairs[inside] + np.uint64(TOKEN_BUCKETS)])
    return buckets.view(np.int64), np.concatenate([text, text[1:][inside]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
        for first, _, words in hashed_words(batch.column("text"), kinds=TOKEN_KINDS):
            buckets, text = _features(words)
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[good[first + text]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(CHUNKS), pa.int32()), pa.array([x.tobytes() for x in np.split(raw, CHUNKS)]),
         pa.array([x.tobytes() for x in np.split(target, CHUNKS)])], ["chunk", "raw", "target"])


def _add(table: pa.Table) -> pa.Table:
    sums = [sum(np.frombuffer(x, np.int64) for x in table.column(c).to_pylist()).tobytes() for c in ("raw", "target")]
    return pa.table({"chunk": table.column("chunk")[:1], "raw": pa.array(sums[:1]), "target": pa.array(sums[1:])})


@dataclass
class ImportanceModel:
    """Log ratios of two n-gram models, and the mean one that target text has."""

    weights: np.ndarray
    mean: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Each text's log ratio beyond what its length explains, in standard units."""
        found = np.zeros(len(column))
        for first, last, words in hashed_words(column, kinds=TOKEN_KINDS):
            buckets, text = _features(words)
            total = np.bincount(text, self.weights[buckets] - self.mean, minlength=last - first)
            found[first:last] = total / np.sqrt(np.bincount(text, minlength=last - first) + 1)
        return found


def _good_labels(labels: DataFrame) -> DataFrame:
    """The labelled sample: _id and whether the document is good."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
            .groupBy(F.col("doc_id").cast("long").alias("_id")).agg(F.min(good).alias("_good"), F.max("quality").alias("_quality"))
            .orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_DOCUMENTS))


def fit_importance(documents: DataFrame, labelled: DataFrame) -> ImportanceModel:
    """Fit both n-gram models: the raw one to all documents, the target one to the good labelled ones."""
    documents = documents.select("doc_id", "text")
    marked = documents.join(F.broadcast(labelled), documents["doc_id"] == labelled["_id"], "left").select(
        "text", F.coalesce("_good", F.lit(False)).alias("good"))
    parts = (marked.mapInArrow(_count, "chunk int, raw binary, target binary")
             .groupBy("chunk").applyInArrow(_add, "chunk int, raw binary, target binary").orderBy("chunk").collect())
    if not parts:
        return ImportanceModel(np.zeros(BUCKETS), 0.0)
    raw, target = (np.frombuffer(b"".join(part[c] for part in parts), np.int64) for c in ("raw", "target"))
    expected = raw * (target.sum() / max(1, raw.sum()))
    weights = np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    return ImportanceModel(weights, float(weights @ target / max(1, target.sum())))


def _cut(scores: list[float], good: list[bool]) -> float:
    """The score that tells good from bad labelled documents best; none rejected if there are no bad ones."""
    order = np.argsort(scores)
    ranked, is_good = np.array(scores)[order], np.array(good, bool)[order]
    if is_good.all() or not is_good.any():
        return float("-inf")
    lost = np.concatenate([[0], np.cumsum(is_good)]) / is_good.sum()
    kept = 1 - np.concatenate([[0], np.cumsum(~is_good)]) / (~is_good).sum()
    least = int(np.argmin(LOSS_OF_GOOD * lost + kept))
    return float(ranked[least]) if least in (0, len(ranked)) else float(ranked[least - 1: least + 1].mean())


def _threshold(keys: DataFrame, count: int) -> float:
    """The ``count``-th highest key; only the range of keys around it is sorted."""
    keys = keys.select("key", F.floor(F.greatest(F.least("key", F.lit(100.0)), F.lit(-100.0)) * 100).alias("range"))
    above = Window.orderBy(F.desc("range"))
    ranges = keys.groupBy("range").agg(F.count("*").alias("n")).withColumn("total", F.sum("n").over(above))
    at = ranges.where(F.col("total") >= count).orderBy(F.desc("range")).first()
    if at is None:
        return float("-inf")
    place = count - (at["total"] - at["n"])
    rank = F.row_number().over(Window.partitionBy("range").orderBy(F.desc("key")))
    return keys.where(F.col("range") == at["range"]).withColumn("place", rank).where(F.col("place") == place).first()["key"]


def _gumbel() -> Column:
    """Gumbel noise that depends on the document and the seed only."""
    uniform = (F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(SEED)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def _score(model: ImportanceModel) -> Callable:
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text))
    return score


def _resample(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, Callable, float]:
    labelled = _good_labels(labels)
    model = fit_importance(documents, labelled)
    score = _score(model)
    scores = stored(documents.select(F.col("doc_id").cast("long"), score("text").alias("score"))
                    .withColumn("key", F.col("score") + _gumbel()))
    sample = scores.join(F.broadcast(labelled), scores["doc_id"] == labelled["_id"]).select("score", "_quality").collect()
    cut = _cut([row["score"] for row in sample], [row["_quality"] == 1 for row in sample])
    count = scores.where(F.col("score") >= cut).count()
    return scores, score, _threshold(scores, count) if count else float("inf")


def resample_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Draw the documents that look like labelled good text: doc_id, score, key.

    Two generative models over hashed single tokens and pairs are compared: one of all
    documents, one of the labelled documents with quality 1 and toxic 0.  A text's score
    is its log ratio beyond what target text of its length has, over the root of the
    length.  With Gumbel noise added, the documents of the k highest keys are drawn
    without replacement; k is the number of documents on the good side of the score that
    best separates the labels.

    At most 20,000 labelled documents are used; counts cover all texts.  Null and empty
    texts score 0, like ordinary text.  Without labels of both kinds every document is
    drawn.  Repeated rows are drawn alike.  Extra columns are ignored.
    """
    scores, _, threshold = _resample(documents, labels)
    return scores.where(F.col("key") >= threshold)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents themselves, columns unchanged."""
    _, score, threshold = _resample(documents, labels)
    key = score("text") + _gumbel()
    return documents.where(key >= threshold)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the whole ``documents`` table that the quality model draws."""
    return resample_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
