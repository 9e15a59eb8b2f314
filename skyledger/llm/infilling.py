"""Turning documents into fill-in-the-middle examples, cut at exact code points."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import pieces, text_bytes
from skyledger.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of a hundred documents so many are rearranged, and of a hundred of those so many begin with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
SEED = "1"
# A stored residual is one signed byte, so no segment may be further off.
MOST_ERROR = 127

EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class BoundaryIndex:
    """Where each code point of some UTF-8 texts begins, by rank, as lines and residuals.

    A segment predicts the byte offset of a boundary from its rank.  Segments start as
    whole texts and are halved until every boundary lies within MOST_ERROR bytes of its
    prediction; the residual that corrects it exactly takes one byte.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        starts = np.searchsorted(begins, offsets)
        # Ranks count boundaries over all texts; each text has one more than code points, its end.
        self.first = starts + np.arange(len(offsets))
        self.lengths = np.diff(starts)
        boundaries = np.insert(begins, starts[1:], offsets[1:])
        # The first rank of every segment.  A segment's line runs to its last boundary.
        segments, done = self.first[:-1], [np.zeros(0, np.int64)]
        ends = self.first[1:]
        self.residuals = np.zeros(len(boundaries), np.int8)
        lines = []
        while len(segments):
            sizes = ends - segments
            slopes = (boundaries[ends - 1] - boundaries[segments]) / np.maximum(sizes - 1, 1)
            at = np.repeat(segments - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            off = boundaries[at] - _on_line(np.repeat(boundaries[segments], sizes), np.repeat(slopes, sizes),
                                            at - np.repeat(segments, sizes))
            fits = np.maximum.reduceat(np.abs(off), np.cumsum(sizes) - sizes) <= MOST_ERROR
            kept = np.repeat(fits, sizes)
            self.residuals[at[kept]] = off[kept]
            lines.append((segments[fits], boundaries[segments[fits]], slopes[fits]))
            segments, ends = segments[~fits], ends[~fits]
            halves = (segments + ends) // 2
            segments, ends = np.concatenate([segments, halves]), np.concatenate([halves, ends])
        ranks, bases, slopes = (np.concatenate(column) for column in zip(*lines)) if lines else (np.zeros(0),) * 3
        order = np.argsort(ranks)
        self.ranks, self.bases, self.slopes = ranks[order], bases[order], slopes[order]

    def offsets(self, texts: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The byte offset at which each given text's code point number ``cuts`` begins."""
        ranks = self.first[texts] + cuts
        line = np.searchsorted(self.ranks, ranks, "right") - 1
        return _on_line(self.bases[line], self.slopes[line], ranks - self.ranks[line]) + self.residuals[ranks]


def _on_line(base: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return base + np.rint(slope * steps).astype(np.int64)


def _draws(doc_id: int | None) -> list[int]:
    """Four numbers of 32 bits that depend on the document's id only."""
    digest = hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at: at + 4], "big") for at in range(0, 16, 4)]


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    prefix_mark, suffix_mark, middle_mark = marks
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids = batch.column("doc_id").to_pylist()
        for begin, end in pieces(offsets):
            own = offsets[begin: end + 1] - offsets[begin]
            index = BoundaryIndex(data[offsets[begin]: offsets[end]], own)
            whole = data[offsets[begin]: offsets[end]].tobytes()
            draws = np.array([_draws(doc_id) for doc_id in ids[begin:end]])
            cuts = np.sort(draws[:, :2] % (index.lengths[:, None] + 1), axis=1)
            numbers = np.arange(end - begin)
            low, high = (index.offsets(numbers, cut).tolist() for cut in cuts.T)
            rows = []
            for i, (a, b) in enumerate(zip(own[:-1].tolist(), own[1:].tolist())):
                text = whole[a:b]
                if not text or draws[i, 2] % 100 >= REARRANGED_PERCENT or any(mark in text for mark in marks):
                    rows.append(("plain", None, None, text))
                    continue
                prefix, middle, suffix = whole[a: low[i]], whole[low[i]: high[i]], whole[high[i]: b]
                chars = int(cuts[i, 0]), int(cuts[i, 1] - cuts[i, 0])
                if draws[i, 3] % 100 < SUFFIX_FIRST_PERCENT:
                    rows.append(("spm", *chars, b"".join([suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle])))
                else:
                    rows.append(("psm", *chars, b"".join([prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle])))
            form, prefix_chars, middle_chars, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[begin:end], pa.int64()), pa.array(index.lengths), pa.array(form),
                 pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64()),
                 pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(documents: DataFrame) -> DataFrame:
    """Rearrange documents so that a model learns to fill in their middle.

    Returns doc_id, n (the text's code points), form, prefix_chars, middle_chars and
    output.  Two cuts, drawn from the id alone, part a text into prefix, middle and
    suffix.  Form ``psm`` writes them as prefix, suffix, middle, each after its mark,
    ``spm`` begins with the suffix, and ``plain`` is the text as it was.

    Null and empty texts, and those that contain a mark, stay plain.  A null doc_id draws
    like an id of its own.  Repeated rows give repeated results.  Extra columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_rearrange, EXAMPLES)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which an example was made.

    The text itself holds no mark, so the first of each kind is the one that was added.
    """
    def parts(marks: tuple[str, ...]) -> list[Column]:
        found, rest = [], F.substr(output, F.lit(len(marks[0]) + 1))
        for mark in marks[1:]:
            part = F.substring_index(rest, mark, 1)
            found.append(part)
            rest = F.substr(rest, F.length(part) + len(mark) + 1)
        return [*found, rest]

    prefix, suffix, middle = parts((PREFIX, SUFFIX, MIDDLE))
    second_suffix, second_prefix, second_middle = parts((SUFFIX, PREFIX, MIDDLE))
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(second_prefix, second_middle, second_suffix)).otherwise(output))


def infilling_report(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the whole ``documents`` table's examples and of the texts restored from them."""
    examples = fill_in_middle(read_table(spark, root, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
