"""Exact top-k search by inner product with MaxScore.

A dimension of the vectors is a term, and the column of its values in a shard is its posting list.
For each query, terms are ranked by the most they can add to a score. Those that together can't lift
a candidate over the k-th best score so far are non-essential: the essential postings are traversed
for all candidates, and the others are probed only for those that can still get into the top k.
Every shard gives its own top k, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplet.session import run_folder, ship_package

QUERY_BYTES = 4 << 20  # of query vectors that are sent to the executors at a time
_TOGETHER = 256


def quantized(vectors: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and ``floor(scale * x)`` of their components as doubles, short
    vectors padded by 0. A vector that is null or holds null or non-finite components is left out."""
    length = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    length = np.where(valid, length, 0)
    row = np.repeat(np.arange(len(vectors)), length)
    valid[row[~np.isfinite(values)]] = False
    table = np.zeros((len(vectors), int(length.max(initial=0))))
    table[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = values
    return np.flatnonzero(valid), np.floor(table[valid] * scale)


class Best:
    """The k best candidates of each query so far, best first; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = np.full((queries, k), -np.inf)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, candidate: np.ndarray, score: np.ndarray) -> None:
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.k)])
        score = np.concatenate([score, self.score[touched].ravel()])
        candidate = np.concatenate([candidate, self.id[touched].ravel()])
        order = np.lexsort((candidate, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        first, at = order[rank < self.k], rank[rank < self.k]
        self.score[query[first], at], self.id[query[first], at] = score[first], candidate[first]


def search_shard(best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray) -> None:
    """Take a shard's candidates into ``best``. A query never finds rows with its own id."""
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    postings = np.ascontiguousarray(np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).T)
    high, low = postings.max(1, initial=-np.inf), postings.min(1, initial=np.inf)
    most = np.maximum(queries * high, queries * low)  # what a term can add in this shard
    for at in range(0, len(queries), _TOGETHER):
        block = slice(at, at + _TOGETHER)
        bound, floor = most[block], best.score[block, -1]
        term = np.argsort(-np.maximum(bound, 0).max(0), kind="stable")
        # What the terms after each one can add; the essential ones leave less than the k-th score.
        after = np.cumsum(bound[:, term][:, ::-1], 1)[:, ::-1]
        after = np.concatenate([after[:, 1:], np.zeros((len(bound), 1))], 1)
        reach = np.cumsum(np.maximum(bound, 0)[:, term][:, ::-1], 1)[:, ::-1] >= floor[:, None]
        essential = max(1, int(reach.any(0).sum())) if width else 0
        score = queries[block][:, term[:essential]] @ postings[term[:essential]]
        left = after[:, essential - 1] if width else np.zeros(len(bound))
        if essential == width and len(ids) > best.k:  # whole scores: the shard's own k-th is a floor, too
            score[query_ids[block, None] == ids] = -np.inf
            floor = np.maximum(floor, np.partition(score, -best.k, 1)[:, -best.k])
        query, candidate = np.nonzero(score + left[:, None] >= floor[:, None])
        apart = query_ids[at + query] != ids[candidate]
        query, candidate = query[apart], candidate[apart]
        total = score[query, candidate]
        for t, rest in zip(term[essential:], after[:, essential:].T):  # probe while competitive
            total = total + queries[at + query, t] * postings[t, candidate]
            go = total + rest[query] >= floor[query]
            query, candidate, total = query[go], candidate[go], total[go]
        best.add(at + query, ids[candidate], total)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding", block_bytes: int = QUERY_BYTES) -> DataFrame:
    """``(query_id, rank, id, score)``: for every row of ``queries``, the ``k`` rows of ``vectors``
    with the highest inner product, among those with another id (all, if there are fewer).

    Components count as ``floor(scale * x)``. Equal scores are ranked by id. Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part; missing components are
    0. Of queries with equal ids, the one with the largest vector counts. Queries pass in blocks of
    at most about ``block_bytes``, each searched in all vectors where they lie; its result is written before the next
    one is read, so the driver holds one block at a time.
    """
    ship_package(vectors.sparkSession)
    folder = run_folder(vectors.sparkSession, "top_k")

    def columns(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
                         ).where("id is not null and vector is not null")

    asked = columns(queries).groupBy("id").agg(F.max("vector").alias("vector"))
    size = asked.agg(F.sum(F.size("vector") * 8 + 8)).first()[0] or 0
    blocks = size // block_bytes + 1

    def search(query_ids: np.ndarray, wanted: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(query_ids), k)
            for batch in batches:
                rows, values = quantized(batch.column("vector"), scale)
                ids = batch.column("id").to_numpy()[rows]
                for start in range(0, len(ids), 2048):
                    search_shard(best, query_ids, wanted, ids[start:start + 2048], values[start:start + 2048])
            query, rank = np.nonzero(best.score > -np.inf)
            yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "id": best.id[query, rank],
                                              "score": best.score[query, rank].astype(np.int64)})
        return run

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        rows, values = quantized(pa.concat_arrays(table.column("vector").chunks)
                                 if len(table) else pa.array([], pa.list_(pa.float32())), scale)
        ids = table.column("id").to_numpy()[rows].astype(np.int64)
        found = columns(vectors).mapInArrow(search(ids, values), "query_id long, id long, score long")
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", F.col("id").alias(id_col), "score").write.mode("append").parquet(folder)
    return vectors.sparkSession.read.parquet(folder)
