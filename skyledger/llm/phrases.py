"""Phrases whose words stand together far more often than by chance, per language."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.words import BASE, Words, cut, mix, pieces, text_bytes
from skyledger.sources.tables import read_table

MOST_WORDS = 5
LEAST_COUNT = 100
REPORTED_PHRASES = 2000
NO_LANGUAGE = "und"

# Phrases don't reach across these; spaces and tabs part words.
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\v\f\r")] = True
WORD_KINDS = np.where(BREAKS, 0, 1).astype(np.uint8)
WORD_KINDS[[32, 9]] = 0

# One pair of neighbouring words in so many begins a chunk.
CHUNK_WORDS = 48
# Phrases that are frequent enough set one of so many bits: 8 MB, whatever the corpus.
FILTER_BITS = 26
# Counts that a task gathers before it adds them up, and how they are handed on.
COUNTED_AT_ONCE = 4_000_000
COUNTS = "phrase_key long, count long, part int"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts where the words say so, hence repeated passages into the same chunks.

    A chunk ends with the first words of the next one, so that every phrase lies whole in
    the chunk in which it begins; ``own`` counts the words before those.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for begin, end in pieces(offsets):
            own = data[offsets[begin]: offsets[end]]
            own = np.where((own >= 65) & (own <= 90), own + np.uint8(32), own).astype(np.uint8)
            words = cut(own, offsets[begin: end + 1] - offsets[begin], WORD_KINDS)
            if not len(words.hashes):
                continue
            pairs = mix(words.hashes[:-1] * np.uint64(BASE) + words.hashes[1:])
            opens = np.concatenate([[True], pairs % np.uint64(CHUNK_WORDS) == 0])
            opens[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
            firsts = np.flatnonzero(opens)
            nexts = np.append(firsts[1:], len(opens))
            text = np.searchsorted(words.offsets, firsts, "right") - 1
            lasts = np.minimum(nexts + MOST_WORDS - 1, words.offsets[text + 1]) - 1
            whole = own.tobytes()
            chunks = [whole[a:b] for a, b in zip(words.starts[firsts].tolist(), words.ends[lasts].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(text + begin)), pa.array(chunks, pa.binary()).cast(pa.string()),
                 pa.array(nexts - firsts)], ["lang", "chunk", "own"])


def chunk_dictionary(documents: DataFrame) -> DataFrame:
    """The different chunks of all texts and how often each occurs: lang, chunk, own, count, part.

    ``part`` numbers the partitions in which the chunks are first written.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return (texts.mapInArrow(_chunks, "lang string, chunk string, own long")
            .groupBy("lang", "chunk", "own").agg(F.count("*").alias("count"))
            .withColumn("part", F.spark_partition_id()))


def _phrases(batch: pa.RecordBatch, longest: int, passes: Callable[[np.ndarray, int], np.ndarray]
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, Words, np.ndarray]]:
    """The phrases that begin in each chunk's own words, by length: keys, first words and chunks.

    A phrase is left out if ``passes`` refuses one of the two that are a word shorter.
    """
    data, offsets = text_bytes(batch.column("chunk"))
    own, languages = batch.column("own").to_numpy(), batch.column("lang_key").to_numpy().view(np.uint64)
    for begin, end in pieces(offsets):
        piece = data[offsets[begin]: offsets[end]]
        words = cut(piece, offsets[begin: end + 1] - offsets[begin], WORD_KINDS)
        chunk = np.repeat(np.arange(begin, end), np.diff(words.offsets))
        place = np.arange(len(chunk)) - words.offsets[chunk - begin]
        breaks = np.cumsum(BREAKS[piece], dtype=np.int32)[words.starts]
        single = mix(words.hashes ^ languages[chunk])
        keys, alive = single, np.ones(len(single), bool)
        for length in range(1, longest + 1):
            if length > 1:
                count = max(len(single) - length + 1, 0)
                last = slice(length - 1, length - 1 + count)
                passed = alive & passes(keys, length - 1)
                alive = (passed[:count] & passed[1: count + 1] & (chunk[:count] == chunk[last]) & (breaks[:count] == breaks[last]))
                keys = mix(keys[:count] * np.uint64(BASE) + single[last])
            at = np.flatnonzero(alive & (place[: len(alive)] < own[chunk[: len(alive)]]))
            yield length, keys[at], at, chunk[at], words, piece


def _summed(keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """The sum of each key's counts, with one of its parts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[first].view(np.int64)), pa.array(np.add.reduceat(counts, first)), pa.array(parts[order[first]])],
        ["phrase_key", "count", "part"])


def _has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _passing(filters: dict[int, Broadcast]) -> Callable[[np.ndarray, int], np.ndarray]:
    """Whether phrases of a length may be frequent; every one may without a filter for the length."""
    return lambda keys, length: _has_bit(filters[length].value, keys) if length in filters else np.ones(len(keys), bool)


def _count(shortest: int, longest: int, filters: dict[int, Broadcast]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            times, parts = batch.column("count").to_numpy(), batch.column("part").to_numpy()
            for length, keys, _, chunk, _, _ in _phrases(batch, longest, _passing(filters)):
                if length >= shortest and len(keys):
                    found.append((keys, times[chunk], parts[chunk]))
            if sum(len(keys) for keys, *_ in found) > COUNTED_AT_ONCE:
                yield _summed(*map(np.concatenate, zip(*found)))
                found = []
        if found:
            yield _summed(*map(np.concatenate, zip(*found)))
    return count


def _in_part(keys: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """A key for a phrase within one part of the chunks."""
    return mix(keys ^ mix(parts.astype(np.uint64) + np.uint64(1)))


def _keys_in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _in_part(batch.column("phrase_key").to_numpy().view(np.uint64), batch.column("part").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["phrase_key"])


def _name(filters: dict[int, Broadcast], places: Broadcast) -> Callable:
    """Write out the frequent phrases, each in the one part of the chunks that was noted for it."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes, named = _passing(filters), set()
        for batch in batches:
            rows = []
            languages, parts = batch.column("lang"), batch.column("part").to_numpy()
            for length, keys, at, chunk, words, piece in _phrases(batch, MOST_WORDS, passes):
                noted = np.flatnonzero(passes(keys, length) & _has_bit(places.value, _in_part(keys, parts[chunk])))
                different = noted[np.unique(keys[noted], return_index=True)[1]]
                for key, first, of in zip(keys[different].tolist(), at[different].tolist(), chunk[different].tolist()):
                    if key not in named:
                        named.add(key)
                        spans = zip(words.starts[first: first + length].tolist(), words.ends[first: first + length].tolist())
                        rows.append((key, languages[of].as_py(), [piece[a:b].tobytes().decode() for a, b in spans]))
            keys, langs, phrases = zip(*rows) if rows else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(langs, pa.string()),
                 pa.array(phrases, pa.list_(pa.string()))], ["phrase_key", "lang", "words"])
    return name


def _filter(frequent: DataFrame) -> Broadcast:
    """A bit for each frequent phrase, at the place that the first bits of its key give."""
    place = F.shiftrightunsigned("phrase_key", 64 - FILTER_BITS) + 1
    blocks = (frequent.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in blocks:
        own = np.frombuffer(row["bits"], np.uint8)
        bits[(row["block"] - 1) * len(own): row["block"] * len(own)] = own
    return frequent.sparkSession.sparkContext.broadcast(bits)


def frequent_phrases(chunks: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every phrase of up to five words that occurs ``least_count`` times in its language: lang, words, count.

    Words are counted first, then pairs of frequent words, then longer phrases made of
    frequent pairs.  A filter of fixed size tells frequent ones; it may let others pass,
    which only costs time, since the sums decide.  Phrases are told apart by 64-bit hashes,
    and each count carries one place where the phrase stands, to read its words there.
    """
    keyed = chunks.withColumn("lang_key", F.xxhash64("lang"))
    filters: dict[int, Broadcast] = {}
    counts = []
    for shortest, longest in ((1, 1), (2, 2), (3, MOST_WORDS)):
        sums = keyed.mapInArrow(_count(shortest, longest, dict(filters)), COUNTS).groupBy("phrase_key").agg(
            F.sum("count").alias("count"), F.min("part").alias("part"))
        counts.append(stored(sums.where(F.col("count") >= least_count)))
        own = _filter(counts[-1])
        filters |= {length: own for length in range(shortest, longest + 1)}
    frequent = counts[0].unionAll(counts[1]).unionAll(counts[2])
    places = _filter(frequent.select("phrase_key", "part").mapInArrow(_keys_in_parts, "phrase_key long"))
    names = (keyed.mapInArrow(_name(filters, places), "phrase_key long, lang string, words array<string>")
             .groupBy("phrase_key").agg(F.min(F.struct("lang", "words")).alias("phrase")))
    return frequent.join(names, "phrase_key").select("phrase.lang", "phrase.words", "count")


def _whole(number: str | Column) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(19,0)")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Score phrases of two words or more by their weakest cut: lang, words, a, l, r, n, score.

    A cut into a first part and the rest scores how many times more often the phrase
    occurs than the parts would meet by chance, in thousandths, rounded down.
    """
    cuts = (phrases.where(F.size("words") > 1).withColumnRenamed("count", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumn("left", F.slice("words", 1, F.col("cut")))
            .withColumn("right", F.slice("words", F.col("cut") + 1, F.size("words"))))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(side), F.col("count").alias(name)), ["lang", side])
    cuts = (cuts.join(F.broadcast(totals), "lang")
            .withColumn("above", (_whole(F.col("a") * 1000) * _whole("n")).cast("decimal(38,0)"))
            .withColumn("below", (_whole("l") * _whole("r")).cast("decimal(38,0)")))
    return (cuts.withColumn("score", F.expr("above div below"))
            .groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
            .select("lang", "words", "a", "weakest.l", "weakest.r", "n", "weakest.score"))


def without_parts(scored: DataFrame) -> DataFrame:
    """Leave out phrases that occur only as part of one longer phrase."""
    size = F.size("words")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("words", start, length))))
    covered = (scored.where(size > 2).select("lang", F.explode(parts).alias("words"), F.col("a").alias("longer"))
               .groupBy("lang", "words").agg(F.max("longer").alias("longer")))
    return (scored.join(covered, ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") < F.col("a"))).drop("longer"))


def mine_phrases(documents: DataFrame, reported: int = REPORTED_PHRASES, least_count: int = LEAST_COUNT) -> DataFrame:
    """Each language's phrases of two to five words that stand out most: lang, rank, phrase, a, l, r, n, score.

    A-Z count as lower case.  Phrases don't reach across punctuation or lines.  ``a`` is how
    often the phrase occurs, ``l`` and ``r`` how often the two parts of its weakest cut do,
    ``n`` the language's words.  Phrases seen fewer than ``least_count`` times, or only
    inside a longer one, are left out.

    Texts are cut into chunks by their content, so repeated passages give the same chunks;
    each different chunk is looked through once and counts as often as it occurs.

    A null language is ``und``; null and empty texts have no words.  Repeated rows count
    again.  Extra columns are ignored.
    """
    chunks = stored(chunk_dictionary(documents))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("count")).alias("n"))
    phrases = stored(frequent_phrases(chunks, least_count))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = without_parts(score_phrases(phrases, totals)).withColumn("phrase", F.array_join("words", " "))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that stand out in each language of the whole ``documents`` table."""
    return mine_phrases(read_table(spark, root, "documents"))
