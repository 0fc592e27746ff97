"""Exact top-k search by inner product, pruned a block at a time.

Components are integers.  The signed dimensions of a vector act as its terms.  A block of
documents keeps the largest and smallest value of every dimension, which bound the score that
any of its vectors can reach for a query.  A query visits blocks from the highest bound down,
scores all vectors of a block from its forward index (a dense matrix) and stops at the first
block whose bound is below its current k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedex.session import read_table, ship_package

#: Vectors in a block.
BLOCK_ROWS = 256
#: Bytes of queries that one pass over the table carries; more queries take more passes.
QUERY_BYTES = 64 << 20
SCALE = 1024


def whole_components(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``: each component times ``scale``, rounded down; unusable vectors dropped.

    Vectors that are null, or hold a null or non-finite component, are unusable.
    """
    parts = F.col("embedding").cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable)
            .select(F.col("vec_id").cast("bigint"), F.transform(parts, lambda x: F.floor(x * scale)).alias("v")))


def _matrices(batch):
    """The batch's vectors by number of components: (ids, matrix)."""
    lists = batch.column(1)
    lengths = np.diff(lists.offsets.to_numpy())
    values, first = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()[:-1]
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for d in np.unique(lengths):
        at = np.flatnonzero(lengths == d)
        yield int(d), ids[at], values[first[at][:, None] + np.arange(d)]


class _Best:
    """The k highest scores of each query so far; equal scores prefer the smaller id."""

    def __init__(self, ids, matrix, k):
        self.ids, self.matrix, self.k = ids, matrix, k
        self.largest = int(np.abs(matrix).max(initial=0))
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        self.least = np.full(len(ids), -np.inf)

    def see(self, ids, rows):
        cuts = range(0, len(ids), BLOCK_ROWS)
        high = np.array([rows[i:i + BLOCK_ROWS].max(0) for i in cuts])
        low = np.array([rows[i:i + BLOCK_ROWS].min(0) for i in cuts])
        # Sums below 2**53 are exact in doubles, which multiply much faster.
        small = self.largest * int(np.abs(rows).max(initial=0)) * max(1, rows.shape[1]) < 1 << 53
        kind = np.float64 if small else np.int64
        queries = self.matrix.astype(kind)
        bounds = (np.maximum(queries, 0) @ high.T.astype(kind)) + (np.minimum(queries, 0) @ low.T.astype(kind))
        blocks = [(ids[i:i + BLOCK_ROWS], rows[i:i + BLOCK_ROWS].astype(kind)) for i in cuts]
        for q, order in enumerate(np.argsort(-bounds, axis=1)):
            for b in order:
                if bounds[q, b] < self.least[q]:
                    break
                self._score(q, *blocks[b], queries[q])

    def _score(self, q, ids, rows, query):
        scores = (rows @ query).astype(np.int64)
        near = (scores >= self.least[q]) & (ids != self.ids[q])
        if near.any():
            s, i = np.concatenate([self.found[q][0], scores[near]]), np.concatenate([self.found[q][1], ids[near]])
            top = np.lexsort((i, -s))[:self.k]
            self.found[q] = s[top], i[top]
            if len(top) == self.k:
                self.least[q] = s[top[-1]]


def _search(queries, k):
    def run(batches):
        best = {d: _Best(ids, matrix, k) for d, (ids, matrix) in queries.value.items()}
        for batch in batches:
            for d, ids, rows in _matrices(batch):
                if d in best:
                    best[d].see(ids, rows)
        for b in best.values():
            each = [len(s) for s, _ in b.found]
            if sum(each):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(b.ids, each)), pa.array(np.concatenate([i for _, i in b.found])),
                     pa.array(np.concatenate([s for s, _ in b.found]))], names=["query_id", "vec_id", "score"])
    return run


def top_k_search(queries: DataFrame, vectors: DataFrame, k: int = 10, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself left out.

    Both tables have ``vec_id`` and ``v`` (see ``whole_components``).  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores rank the smaller ``vec_id`` first.  Queries with
    fewer candidates get fewer rows.  Only vectors of the query's length are candidates.  Rows that
    repeat a ``vec_id`` are separate candidates.  Every task returns at most ``k`` rows per query.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    size = queries.agg(F.sum(F.size("v") * 8 + 8)).first()[0] or 0
    passes = max(1, math.ceil(size / query_bytes))
    found = None
    for part in range(passes):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part)
        table = {d: (ids, rows) for batch in own.select("vec_id", "v").toArrow().combine_chunks().to_batches()
                 for d, ids, rows in _matrices(batch)}
        rows = vectors.select("vec_id", "v").mapInArrow(
            _search(spark.sparkContext.broadcast(table), k), "query_id bigint, vec_id bigint, score bigint")
        found = rows if found is None else found.union(rows)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_search_job(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """Ten nearest vectors for each row of ``embeddings`` whose id is a multiple of ``every``."""
    vectors = whole_components(read_table(spark, tables_dir, "embeddings"))
    return top_k_search(vectors.where(F.col("vec_id") % every == 0), vectors)
