"""Exact search for the largest inner products with a cover tree.

Queries and data vectors are dealt into blocks, and every pair of blocks is one
task. A task puts its queries and vectors into one cover tree: each node covers
its points within a radius, and its children, chosen far apart, within half of
it. Two nodes whose centres and radii cannot give a product above the worst of
the k best that every query of the group already has are passed over.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS, LEAF_ROWS = 50_000, 256


class Node:
    """A centre, the radius that covers the node's points, and its children or the points themselves."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.centre = rows, points[rows].mean(0)
        far = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius, self.length, self.children = float(far.max()), float(np.linalg.norm(self.centre)), []
        if len(rows) <= LEAF_ROWS or self.radius == 0:
            return
        nearest, of = np.full(len(rows), np.inf), np.zeros(len(rows), int)
        chosen = int(far.argmax())
        for child in range(16):
            near = np.linalg.norm(points[rows] - points[rows[chosen]], axis=1)
            closer = near < nearest
            nearest[closer], of[closer] = near[closer], child
            chosen = int(nearest.argmax())
            if nearest[chosen] <= self.radius / 2:
                break
        self.children = [Node(points, part) for c in range(child + 1) if len(part := rows[of == c])]

    def leaves(self):
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()

    def most(self, other: Node) -> float:
        """No inner product between points of the two nodes is larger."""
        return float(self.centre @ other.centre) + self.radius * other.length + other.radius * self.length + self.radius * other.radius


def search(points: np.ndarray, ids: np.ndarray, is_query: np.ndarray, is_data: np.ndarray, k: int):
    """(query id, id, score) of each query's k best other points; ties go to the smaller id."""
    root, found = Node(points, np.arange(len(points))), []
    for group in root.leaves():
        queries = group.rows[is_query[group.rows]]
        if not len(queries):
            continue
        best = np.full((len(queries), k), -np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        turn, heap = count(), []
        heapq.heappush(heap, (-group.most(root), next(turn), root))
        while heap and -heap[0][0] >= best[:, -1].min() - 1e-6 * abs(heap[0][0]):
            node = heapq.heappop(heap)[2]
            for child in node.children:
                heapq.heappush(heap, (-group.most(child), next(turn), child))
            if node.children:
                continue
            rows = node.rows[is_data[node.rows]]
            scores = points[queries] @ points[rows].T
            scores[ids[queries][:, None] == ids[rows]] = -np.inf
            scores = np.concatenate([best, scores], axis=1)
            those = np.concatenate([best_ids, np.broadcast_to(ids[rows], (len(queries), len(rows)))], axis=1)
            order = np.lexsort((those, -scores), axis=1)[:, :k]
            best, best_ids = np.take_along_axis(scores, order, 1), np.take_along_axis(those, order, 1)
        there = np.isfinite(best)
        found.append((np.repeat(ids[queries], there.sum(1)), best_ids[there], best[there]))
    return [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k vectors with the largest inner product.

    Both tables have vec_id and vector (whole numbers, so sums are exact). A
    query is never its own result. With fewer than k other vectors all are
    returned. A vector that is shorter than others counts as filled up with
    zeros. A repeated vec_id is taken once, with its largest vector.
    """
    once = lambda df: df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    vectors, queries = once(vectors), once(queries)
    parts = [max(1, -(-df.count() // BLOCK_ROWS)) for df in (vectors, queries)]
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.select("vec_id", "vector", F.lit(False).alias("query"), block(parts[0]).alias("a"), every(parts[1]).alias("b"))
    asked = queries.select("vec_id", "vector", F.lit(True).alias("query"), every(parts[0]).alias("a"), block(parts[1]).alias("b"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        width = int(rows["vector"].map(len).max())
        points = np.array([np.pad(v, (0, width - len(v))) for v in rows["vector"]], float).reshape(len(rows), width)
        query = rows["query"].to_numpy(bool)
        found = search(points, rows["vec_id"].to_numpy(), query, ~query, k)
        return pd.DataFrame({c: v.astype(np.int64) for c, v in zip(("query_id", "vec_id", "score"), found)})

    pairs = data.unionByName(asked).groupBy("a", "b").applyInPandas(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five nearest others of every 50th embedding of a folder, by integer inner product.

    Components are scaled to floor(256 * x). Vectors that are null or hold a
    null or non-finite component take no part.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(fine).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0))
