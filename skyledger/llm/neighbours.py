"""Approximate nearest neighbours by collision-counting hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.vectors import best, finite_vectors, search
from skyledger.sources.tables import read_table

RESULTS = 20
# Random rotations whose axes are the projections, as many as components; the first window, as a part of the
# vectors' norm over the square root of their width, and its growth per step.
ROTATIONS = 1
FIRST_WINDOW, WINDOW_GROWTH = 1.7, 1.15
# The least part of the projections in which a vector has to collide; how many vectors are to do
# so, as a part of the shard and for each result.
LEAST_COLLISIONS, VERIFIED = 0.6, 0.1
VERIFIED_PER_RESULT = 25
# A range of vectors with an index of its own: none is shorter than this part of the longest.
SHORTEST = 0.75
SEED = 11


def scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 and the logarithms of their lengths, which no component is too small or large for."""
    most = np.abs(vectors).max(axis=-1, keepdims=True)
    vectors = vectors / most
    lengths = np.sqrt((vectors**2).sum(axis=-1, keepdims=True))
    return vectors / lengths, (np.log(most) + np.log(lengths))[..., 0]


class CollisionIndex:
    """Vectors of similar length in sorted arrays, one for each projection."""

    def __init__(self, vectors: np.ndarray):
        norms = (vectors**2).sum(axis=1)
        self.reach = float(np.sqrt(norms.max()))
        # One more component gives all vectors the same norm: the nearest have the largest product.
        raised = np.column_stack([vectors, np.sqrt(np.maximum(0, self.reach**2 - norms))])
        width = raised.shape[1]
        random = np.random.default_rng(SEED)
        self.axes = np.hstack([np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(ROTATIONS)])
        places = raised @ self.axes
        self.members = np.argsort(places, axis=0).T.ravel()
        # The arrays stand end to end, each one moved past the one before.
        self.shift = np.arange(self.axes.shape[1]) * 4 * self.reach
        self.sorted = np.sort(places, axis=0).T.ravel() + np.repeat(self.shift, len(vectors))
        self.unit = self.reach / np.sqrt(width)
        self.room = np.empty_like(self.members)

    def candidates(self, direction: np.ndarray, least: int) -> np.ndarray:
        """The ``least`` vectors that collide most often with a query of length 1, and their equals.

        All windows are centred on the query and widen together until that many vectors
        lie in enough of them.  They are wide, so the fewer vectors outside are counted.
        """
        size = len(self.members) // len(self.shift)
        if least >= size:
            return np.arange(size)
        centre = np.append(direction * self.reach, 0) @ self.axes + self.shift
        starts = np.arange(len(self.shift)) * size
        window = FIRST_WINDOW * self.unit
        while True:
            left = np.searchsorted(self.sorted, np.maximum(centre - window, self.shift - 1.5 * self.reach))
            right = np.searchsorted(self.sorted, np.minimum(centre + window, self.shift + 1.5 * self.reach), "right")
            outside = [self.members[a:b] for a, b in [*zip(starts, left), *zip(right, starts + size)]]
            missed = np.bincount(np.concatenate(outside, out=self.room[: sum(map(len, outside))]), minlength=size)
            most = np.partition(missed, least - 1)[least - 1]
            if most <= (1 - LEAST_COLLISIONS) * len(self.shift):
                return np.flatnonzero(missed <= most)
            window *= WINDOW_GROWTH


def length_ranges(vectors: np.ndarray) -> list[tuple[np.ndarray, float, CollisionIndex]]:
    """The vectors by falling length in ranges of similar ones: places, logarithm of the greatest length, index."""
    directions, lengths = scaled(vectors)
    order = np.argsort(-lengths, kind="stable")
    falling, ranges, start = -lengths[order], [], 0
    while start < len(order):
        end = int(np.searchsorted(falling, falling[start] - np.log(SHORTEST), "right"))
        places, longest = np.sort(order[start:end]), -falling[start]
        ranges.append((places, longest, CollisionIndex(directions[places] * np.exp(lengths[places] - longest)[:, None])))
        start = end
    return ranges


def colliding(count: int):
    """Search one shard through its collision indexes, with exact scores for what collides."""
    def run(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
        width = max(vectors.shape[1], queries.shape[1])
        vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, queries))
        ranges = length_ranges(vectors)
        part = VERIFIED + VERIFIED_PER_RESULT * count / len(ids)
        for own, query, direction, length in zip(query_ids, queries, *scaled(queries)):
            found, scores = np.empty(0, np.int64), np.empty(0)
            for places, longest, index in ranges:
                # No vector of this range or a shorter one can reach the results so far.
                if len(found) == count and scores[-1] > 0 and np.log(scores[-1]) > longest + length + 1e-9:
                    break
                more = places[index.candidates(direction, int(part * len(places)) + count)]
                more = more[ids[more] != own]
                found, scores = np.append(found, more), np.append(scores, vectors[more] @ query)
                top = best(ids[found], scores, count)
                found, scores = found[top], scores[top]
            yield np.full(len(found), own), ids[found], scores
    return run


def nearest_vectors(embeddings: DataFrame, is_query: Column, count: int = RESULTS) -> DataFrame:
    """Each query's nearest other vectors by inner product, most of the true ``count`` among them.

    Returns query_id, rank from 1, vec_id, score (the inner product of the vectors as
    stored, in double precision); ties go to the smaller vec_id, and a query with fewer
    candidates gets them all.  ``is_query`` picks the queries by vec_id.

    Every vector stands in one sorted array for each of some random projections, the axes of a rotation.
    Windows around a query's projections widen until enough vectors lie in most of them;
    these are verified by their exact product.  Vectors of similar length share such arrays;
    the longest are searched first, and shorter ones only while they can still reach the
    results.  Shards' results are merged by rank.

    Vectors that are null or zero, or hold null or non-finite components, take no part,
    and neither does a row without vec_id.  Rows of the query's own vec_id aren't its
    candidates.  Missing components of shorter vectors count as 0.  Extra columns are
    ignored.
    """
    vectors = finite_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    return search(vectors, is_query, colliding(count), count, "double")


def nearest_vectors_report(spark: SparkSession, root: str) -> DataFrame:
    """The neighbours of every twentieth vector of the whole ``embeddings`` table."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
