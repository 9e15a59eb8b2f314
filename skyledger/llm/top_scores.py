"""Exact search for the highest integer inner products with MaxScore pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.vectors import best, finite_vectors, search
from skyledger.sources.tables import read_table

SCALE = 64
RESULTS = 20
# Queries scored at a time, and vectors whose exact scores give the first threshold.
QUERIES_AT_ONCE, SEED_VECTORS = 256, 1024


def _exact_type(postings: np.ndarray, queries: np.ndarray) -> type:
    """A number type in which every inner product is exact."""
    most = np.abs(postings).max(initial=0) * np.abs(queries).max(initial=0) * max(1, postings.shape[1])
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def max_score(count: int):
    """Search one shard: each component is a query term, each column of the shard its postings."""
    def run(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
        width = max(vectors.shape[1], queries.shape[1])
        vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, queries))
        kind = _exact_type(vectors, queries)
        vectors, queries = vectors.astype(kind), queries.astype(kind)
        lowest, highest = vectors.min(axis=0), vectors.max(axis=0)
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            block, own_ids = queries[start: start + QUERIES_AT_ONCE], query_ids[start: start + QUERIES_AT_ONCE]
            least, most = np.minimum(block * lowest, block * highest), np.maximum(block * lowest, block * highest)
            threshold = _seeds(ids, vectors, own_ids, block, count)
            # Terms are non-essential while all of them at their best stay below the threshold.
            order = np.argsort(most - least, axis=1)
            reach = np.cumsum(np.take_along_axis(most - least, order, 1), axis=1) + least.sum(axis=1)[:, None]
            essential = np.empty(block.shape, bool)
            np.put_along_axis(essential, order, reach >= threshold[:, None], 1)
            partial = vectors @ (block * essential).T
            rest = np.where(essential, 0, most).sum(axis=1)
            for i, query in enumerate(block):
                competitive = np.flatnonzero((partial[:, i] + rest[i] >= threshold[i]) & (ids != own_ids[i]))
                scores = partial[competitive, i]
                probes = np.flatnonzero(~essential[i])
                scores = scores + vectors[np.ix_(competitive, probes)] @ query[probes]
                top = best(ids[competitive], scores, count)
                yield np.full(len(top), own_ids[i]), ids[competitive[top]], scores[top].astype(np.int64)
    return run


def _seeds(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int) -> np.ndarray:
    """A score that at least ``count`` other vectors reach, for each query."""
    scores = (vectors[:SEED_VECTORS] @ queries.T).astype(np.float64)
    scores[ids[:SEED_VECTORS, None] == query_ids] = -np.inf
    if len(scores) < count:
        return np.full(len(queries), -np.inf)
    return np.partition(scores, len(scores) - count, axis=0)[len(scores) - count]


def highest_scores(embeddings: DataFrame, is_query: Column, count: int = RESULTS) -> DataFrame:
    """Each query's ``count`` other vectors with the highest inner product, exactly.

    Components are floor(64 * x), so scores are integers.  ``is_query`` picks the queries
    by vec_id.  Returns query_id, rank from 1, vec_id, score; ties go to the smaller
    vec_id, and a query with fewer candidates gets them all.

    MaxScore: a component is a query term whose postings are a shard's values.  A
    threshold from some exact scores splits a query's terms into essential ones and ones
    that together can't lift a vector to it.  Essential postings are summed for the
    shard; the others are probed for vectors that can still compete.  Shards' results
    are merged by rank.

    Vectors that are null or hold null or non-finite components take no part, and neither
    does a row without vec_id.  Rows of the query's own vec_id aren't its candidates.
    Missing components of shorter vectors count as 0.  Extra columns are ignored.
    """
    vectors = finite_vectors(embeddings).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    return search(vectors, is_query, max_score(count), count, "long")


def highest_scores_report(spark: SparkSession, root: str) -> DataFrame:
    """The highest scores for every twentieth vector of the whole ``embeddings`` table."""
    return highest_scores(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
