"""Exact top-k inner products without random access to scores.

For a query, every vector component gives a list of the candidates, best
contribution first.  The lists are read from the top to a common depth.  What
has been read bounds each candidate's score: from above by the values where
the reading stopped, from below by the lists' last values.  A query is done
when the candidates whose upper bound reaches the k-th best lower bound are
few; only their scores are resolved.  Otherwise the lists are read deeper.

Candidates stay where they are stored.  The queries come to them in rounds of
bounded size, and each task keeps the best candidates of its part, so what moves
grows with the vectors, not with vectors times queries.  Within a task, blocks of
queries and candidates meet; the bounds of a block are matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.llm.shared import saved

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
ROUND_BYTES = 32 << 20  # query vectors sent to the tasks at once
FILE_VECTORS = 4 * CANDIDATE_BLOCK  # vectors a stored file holds on average
# Parts of the lists read before bounds are compared; 1 reads them whole.
DEPTHS = (0.25, 0.5, 1.0)


def scaled_vectors(rows: DataFrame, is_query: Column, key: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``q`` (whether it is a query) and ``v``, the components as ``floor(scale * x)``; vectors that
    are null or hold null, NaN or infinite components are left out."""
    x = F.col(vector)
    finite = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf")))
    return rows.where(x.isNotNull() & finite).select(
        F.col(key).alias("id"), is_query.alias("q"), F.transform(x, lambda e: F.floor(e.cast("double") * scale).cast("double")).alias("v")
    )


def matrix(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def top_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, candidate position, score) of each query's ``k``
    best candidates with another id, ties to the smaller id."""
    lists = np.sort(vectors, axis=0)
    n = len(vectors)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    active = np.arange(len(queries))
    for depth in DEPTHS:
        stop = min(n, max(1, round(n * depth)))
        up, down = np.maximum(queries[active], 0), np.minimum(queries[active], 0)
        top, bottom = lists[n - stop], lists[stop - 1]
        own = query_ids[active][:, None] == ids
        upper = up @ np.maximum(vectors, top).T + down @ np.minimum(vectors, bottom).T
        upper[own] = -np.inf
        if stop < n:
            lower = up @ np.where(vectors >= top, vectors, lists[0]).T + down @ np.where(vectors <= bottom, vectors, lists[-1]).T
            lower[own] = -np.inf
        else:
            lower = upper
        bar = np.partition(lower, n - min(k, n), axis=1)[:, n - min(k, n)]
        rivals = (upper >= bar[:, None]) & ~own
        done = np.ones(len(active), bool) if stop == n else rivals.sum(axis=1) <= max(8 * k, n // 64)
        q, c = np.nonzero(rivals[done])
        q = active[done][q]
        found.append((q, c, np.einsum("ij,ij->i", queries[q], vectors[c])))
        active = active[~done]
        if not len(active):
            break
    q, c, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], c[rank < k], score[rank < k]


def best_in_part(batches: Iterator[pa.RecordBatch], queries: np.ndarray, query_ids: np.ndarray, k: int) -> pa.Table:
    """``query_id``, ``id`` and ``score`` of each query's ``k`` best candidates
    among all ``batches`` of ``id`` and ``v``."""
    best = [(np.zeros(0, np.int64), np.zeros(0, query_ids.dtype), np.zeros(0)) for _ in range(0, len(queries) or 1, QUERY_BLOCK)]
    for batch in batches if len(queries) else ():
        for start in range(0, len(batch), CANDIDATE_BLOCK):
            block = batch.slice(start, CANDIDATE_BLOCK)
            ids, vectors = block.column(0).to_numpy(), matrix(block.column(1), queries.shape[1])
            for b, earlier in enumerate(best):
                part = slice(b * QUERY_BLOCK, (b + 1) * QUERY_BLOCK)
                at, c, score = top_in_block(queries[part], query_ids[part], vectors, ids, k)
                q, i, score = (np.concatenate(x) for x in zip(earlier, (at, ids[c], score)))
                order = np.lexsort((i, -score, q))
                q, i, score = q[order], i[order], score[order]
                first = np.arange(len(q)) - np.searchsorted(q, q) < k
                best[b] = q[first], i[first], score[first]
    q = np.concatenate([q + b * QUERY_BLOCK for b, (q, _, _) in enumerate(best)])
    i, score = (np.concatenate([found[n] for found in best]) for n in (1, 2))
    return pa.table({"query_id": query_ids[q], "id": i, "score": score.astype(np.int64)})


def top_products(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 256, round_bytes: int = ROUND_BYTES) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each
    query: ``query_id``, ``rank`` (from 1), ``key``, ``score``.

    Queries are the rows for which ``is_query`` holds; candidates are all
    rows but those with the query's own id.  Vectors of different length are
    compared over the components they share.  Null ids take no part.  Of rows
    that repeat an id, the one with the smallest scaled vector counts.
    """
    spark = rows.sparkSession
    scaled = scaled_vectors(rows.where(F.col(key).isNotNull()), is_query, key, vector, scale)
    files = -(-rows.count() // FILE_VECTORS) or 1
    data = saved(scaled.repartition(files, "id").groupBy("id").agg(F.bool_or("q").alias("q"), F.min("v").alias("v")), "vectors")
    n_queries, width = data.agg(F.count_if("q"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    rounds = -(-n_queries * max(width, 1) * 8 // round_bytes) or 1
    kind = rows.schema[key].dataType.simpleString()

    def best_of_round(n: int) -> DataFrame:
        own = data.where(F.col("q") & (F.pmod(F.xxhash64("id"), F.lit(rounds)) == n)).select("id", "v").toArrow()
        sent = spark.sparkContext.broadcast((matrix(own.column("v"), width), own.column("id").to_numpy()))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from best_in_part(batches, *sent.value, k).to_batches()

        found = data.select("id", "v").mapInArrow(search, f"query_id {kind}, id {kind}, score long")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        best = saved(found.withColumn("rank", rank).where(F.col("rank") <= k), "nearest")
        sent.unpersist()
        return best

    found = reduce(DataFrame.unionByName, map(best_of_round, range(rounds)))
    return found.select("query_id", "rank", F.col("id").alias(key), "score")
