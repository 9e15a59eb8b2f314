"""Searching all vectors of a table for a stated set of queries, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS, BLOCK_QUERIES = 8192, 4096


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, in id order; a vector shorter than the longest ends in zeros."""
    table = table.sort_by("vec_id").combine_chunks()
    lists = table.column("vector").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return table.column("vec_id").to_numpy(), rows


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties to the smaller id; ids ascend."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector): rows whose id and components are all there and finite."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad))


def search(vectors: DataFrame, is_query: Column, search_shard: Callable, count: int, score_type: str) -> DataFrame:
    """Each query's ``count`` best among all other vectors: query_id, rank, vec_id, score.

    Vectors are dealt to shards and queries to blocks of bounded size by a hash of their
    ids; ``search_shard`` gets one of each and returns the shard's best for each query.
    """
    total, asked = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = max(1, -(-total // SHARD_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))
    place = F.xxhash64("vec_id")
    deal = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = (vectors.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int")).withColumn("block", deal(blocks)))
    queries = (vectors.where(is_query).withColumn("block", F.pmod(place, F.lit(blocks)).cast("int"))
               .withColumn("shard", deal(shards)))

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = search_shard(*matrix(candidates), *matrix(queries)) if candidates.num_rows and queries.num_rows else []
        query_ids, ids, scores = (np.concatenate(x) for x in zip(*found)) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.int64() if score_type == "long" else pa.float64())})

    found = (candidates.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
             .applyInArrow(run, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
