"""Approximate nearest neighbours by cosine, with a vantage-point tree per shard.

Each shard of the table becomes one balanced tree: a node keeps a vantage point
and splits the other vectors by their distance to it.  The triangle inequality
bounds how near a query can come to either half.  A half is skipped when its
bound exceeds ``factor`` times the distance of the worst neighbour held so far:
1 gives exact results, less skips more.  Blocks of queries meet every tree, and
the trees' answers are merged per query.

Vectors that are null, zero or hold null or non-finite components take no part.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.vectors import matrix, usable
from sparkmill.sources.tables import materialize, read_table

NEIGHBOURS = 5
FACTOR = 0.9
SHARD_ROWS = 16_384
QUERY_BLOCK = 1024
LEAF = 256
SLACK = 1e-7


def build(points: np.ndarray, rows: np.ndarray) -> tuple:
    """A tree over some rows of ``points``: a leaf's rows, or vantage point and both halves with their distances."""
    if len(rows) <= LEAF:
        return (rows,)
    vantage = rows[0]
    far = np.sqrt(np.maximum(2 - 2 * points[rows] @ points[vantage], 0))
    order = np.argsort(far, kind="stable")
    rows, far, half = rows[order], far[order], len(rows) // 2
    return (vantage, (far[0], far[half - 1]), build(points, rows[:half]), (far[half], far[-1]), build(points, rows[half:]))


class Search:
    """The nearest rows found so far for a block of queries in one tree."""

    def __init__(self, ids, points, query_ids, queries, k, factor):
        self.ids, self.points, self.query_ids, self.queries, self.factor = ids, points, query_ids, queries, factor
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def leaf(self, rows: np.ndarray, mine: np.ndarray) -> None:
        score = np.einsum("qd,rd->qr", self.queries[mine], self.points[rows])
        ids = np.broadcast_to(self.ids[rows], score.shape)
        held = (ids[:, :, None] == self.found[mine][:, None, :]).any(axis=2)
        score[held | (ids == self.query_ids[mine, None])] = -np.inf
        ids = np.where(np.isinf(score), np.iinfo(np.int64).max, ids)
        score, ids = np.hstack([self.score[mine], score]), np.hstack([self.found[mine], ids])
        best = np.lexsort((ids, -score))[:, :self.score.shape[1]]
        self.score[mine], self.found[mine] = (np.take_along_axis(x, best, 1) for x in (score, ids))

    def walk(self, node: tuple, mine: np.ndarray, first: bool) -> None:
        """Visit a subtree with the queries that it may serve; ``first`` follows only the nearer half."""
        if not len(mine):
            return
        if len(node) == 1:
            self.leaf(node[0], mine)
            return
        vantage, *halves = node
        far = np.sqrt(np.maximum(2 - 2 * self.queries[mine] @ self.points[vantage], 0))
        split = (halves[0][1] + halves[2][0]) / 2
        for (low, high), half, near in ((halves[0], halves[1], far <= split), (halves[2], halves[3], far > split)):
            if first:
                self.walk(half, mine[near], True)
            else:
                least = np.maximum(np.maximum(low - far, far - high), 0)
                worst = np.sqrt(np.maximum(2 - 2 * self.score[mine, -1], 0))
                self.walk(half, mine[least <= self.factor * worst + SLACK], False)


def search(tree: tuple, ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
           factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and cosines of each query's nearest rows: one quick descent sets the bound, then the tree is searched."""
    run = Search(ids, points, query_ids, queries, k, factor)
    for first in (True, False):
        run.walk(tree, np.arange(len(queries)), first)
    return run.found, run.score


def nearest(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector: str = "embedding",
            k: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id_column`` and ``score`` (the exact
    cosine), nearest first and ties by the smaller id; fewer where the table has
    fewer.
    """
    vectors = vectors.where(usable(vector)).select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v"),
                                                   is_query.alias("asks"))
    vectors = materialize(vectors, "vectors")
    size, rows, asking = vectors.agg(F.max(F.size("v")), F.count("*"), F.count_if("asks")).first()
    size, shards, blocks = size or 1, 1 + rows // SHARD_ROWS, 1 + asking // QUERY_BLOCK

    def plant(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        points = matrix(table["v"].combine_chunks(), size)
        ids = table["id"].to_numpy()
        mixed = np.random.default_rng(1).permutation(len(ids))
        return pa.table({"shard": [key[0].as_py()], "tree": [pickle.dumps((build(points, mixed), ids, points))]})

    def gather(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        points = matrix(table["v"].combine_chunks(), size)
        return pa.table({"queries": [pickle.dumps((table["id"].to_numpy(), points))]})

    def answer(batches):
        for batch in batches:
            for tree, queries in zip(batch.column(0), batch.column(1)):
                (tree, ids, points), (query_ids, asked) = pickle.loads(tree.as_buffer()), pickle.loads(queries.as_buffer())
                found, score = search(tree, ids, points, query_ids, asked, k, factor)
                real = found != np.iinfo(np.int64).max
                yield pa.RecordBatch.from_arrays([pa.array(np.broadcast_to(query_ids[:, None], found.shape)[real]),
                                                  pa.array(found[real]), pa.array(score[real])], ["query_id", "id", "score"])

    trees = materialize(vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), "id", "v").groupBy("shard")
                        .applyInArrow(plant, "shard long, tree binary"), "trees")
    queries = (vectors.where("asks").select(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"), "id", "v")
               .groupBy("block").applyInArrow(gather, "queries binary")
               .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    # Queries are copied once per shard, which size estimates don't foresee; a broadcast would gather all copies on the driver.
    found = trees.join(queries.hint("merge"), "shard").select("tree", "queries").mapInArrow(answer, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
