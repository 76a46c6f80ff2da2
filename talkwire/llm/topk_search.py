"""Exact top-k inner-product search with a ball tree in each shard.

Vectors are dealt to shards by id. Each query first searches one shard; the k-th score it finds there is
a lower bound that all shards then share, so whole balls whose best possible score lies below it are
skipped. Queries go through a shard in blocks, so neither side is ever gathered whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 50_000
LEAF_ROWS = 256
NONE = np.iinfo(np.int64).min


def quantize(vector: Column, steps: int = 256) -> Column:
    """floor(steps * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(steps * x.cast("double"))))


class BallTree:
    """Integer vectors in nested balls; searched by branch and bound for a block of queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        points = self.vectors[rows].astype(float)
        center = points.mean(0)
        away = np.sqrt(((points - center) ** 2).sum(1))
        radius = away.max()
        if len(rows) <= LEAF_ROWS or radius == 0:
            return center, radius, rows, ()
        pole = points[away.argmax()]
        other = points[((points - pole) ** 2).sum(1).argmax()]
        order = np.argsort(points @ (other - pole), kind="stable")
        half = len(rows) // 2
        return center, radius, None, (self._build(rows[order[:half]]), self._build(rows[order[half:]]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's k best rows but its own; ``floor`` is a score known to be reached k times."""
        self.scores = np.full((len(queries), k), NONE)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.query_ids, self.queries, self.floor = query_ids, queries, floor.copy()
        self.norms = np.sqrt((queries.astype(float) ** 2).sum(1))
        # Sums of products below 2**53 are exact in floating point, where products of matrices are fast.
        top = max(np.abs(queries).max(initial=0), 1) * max(np.abs(self.vectors).max(initial=0), 1) * max(queries.shape[1], 1)
        self.kind = float if float(top) < 2**53 else np.int64
        self._visit(self.root, np.arange(len(queries)))
        return self.scores, self.found

    def _most(self, node: tuple, rows: np.ndarray) -> np.ndarray:
        """Upper bound of the inner products with a ball, with room for rounding."""
        bound = self.queries[rows] @ node[0] + self.norms[rows] * node[1]
        return bound + 1e-9 * np.abs(bound) + 1

    def _visit(self, node: tuple, rows: np.ndarray) -> None:
        if node[2] is not None:
            self._leaf(node[2], rows)
            return
        parts = [(self._most(child, rows), child) for child in node[3]]
        for bound, child in sorted(parts, key=lambda p: -p[0].mean()):
            live = bound >= self.floor[rows]
            if live.any():
                self._visit(child, rows[live])

    def _leaf(self, members: np.ndarray, rows: np.ndarray) -> None:
        k = self.scores.shape[1]
        for first in range(0, len(members), 4 * LEAF_ROWS):
            part = members[first : first + 4 * LEAF_ROWS]
            scores = (self.queries[rows].astype(self.kind) @ self.vectors[part].T.astype(self.kind)).astype(np.int64)
            ids = np.broadcast_to(self.ids[part], scores.shape)
            own = ids == self.query_ids[rows, None]
            scores = np.concatenate([self.scores[rows], np.where(own, NONE, scores)], 1)
            ids = np.concatenate([self.found[rows], np.where(own, np.iinfo(np.int64).max, ids)], 1)
            best = np.lexsort((ids, -np.maximum(scores, NONE + 1)), axis=1)[:, :k]
            self.scores[rows] = np.take_along_axis(scores, best, 1)
            self.found[rows] = np.take_along_axis(ids, best, 1)
            self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1 if len(column.flatten()) else 0)


def _search(k: int) -> callable:
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {name: np.zeros(0, np.int64) for name in ("query_id", "score", "vec_id")}
        if len(queries) and len(rows):
            ids, first = np.unique(rows.column("vec_id").to_numpy(), return_index=True)
            asked, once = np.unique(queries.column("query_id").to_numpy(), return_index=True)
            floor = queries.column("floor").to_numpy()[once]
            scores, found = BallTree(ids, _matrix(rows)[first]).search(asked, _matrix(queries)[once], floor, k)
            real = scores > NONE
            out = {"query_id": np.repeat(asked, real.sum(1)), "score": scores[real], "vec_id": found[real]}
        return pa.table(out)

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector",
          shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, its own id left out.

    ``vector_col`` holds arrays of whole numbers. Returns query_id, rank (from 1), vec_id and score; ties go
    to the smaller id, and a query with fewer candidates gets them all. Rows with a null id or vector take
    no part, vectors are compared with those of their own length only, and an id that occurs again counts
    once. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    asked = rows.where(is_query)
    counts = rows.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).head()
    shards = max(2 * spark.sparkContext.defaultParallelism, -(-counts[0] // shard_rows))
    blocks = max(1, -(-counts[1] // shard_rows))
    place = lambda n: F.pmod(F.xxhash64(id_col), F.lit(n)).cast("int")
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<bigint>").alias("vector"),
                       F.size(vector_col).alias("size"), place(shards).alias("shard"))
    asked = asked.select(F.col(id_col).cast("long").alias("query_id"), F.col(vector_col).cast("array<bigint>").alias("vector"),
                         F.size(vector_col).alias("size"), place(shards).alias("shard"), place(blocks).alias("block"))
    in_blocks = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]

    def searched(queries: DataFrame) -> DataFrame:
        return queries.groupBy(*keys).cogroup(in_blocks.groupBy(*keys)).applyInArrow(
            _search(k), "query_id long, score long, vec_id long")

    near = searched(asked.withColumn("floor", F.lit(int(NONE)).cast("long")))
    floors = near.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).alias("floor"))
    everywhere = (
        asked.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(int(NONE)).cast("long")))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        searched(everywhere).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
