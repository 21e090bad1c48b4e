"""Exact search for the vectors with the largest inner products, by KD-trees over shards.

Vectors are dealt into shards by id. Each shard builds a KD-tree: median splits along the widest
side, with tight bounding boxes. A query walks the tree best first: a box's bound is the largest
inner product that any point in it could have, and the walk ends when no box can reach the
query's k-th best score. A first pass searches only the query's own shard; the k-th score found
there goes along to all other shards and prunes them from the start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hardfit.session import cut_lineage

SHARD_ROWS = 8192
QUERY_ROWS = 4096
"""Vectors in a shard and queries in a block: what one task holds, whatever the tables' size."""
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """Median splits with tight bounding boxes over integer points."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.points, self.ids = points, ids
        self.low, self.high, self.parts, self.below = [], [], [], []
        if len(points):
            self._split(np.argsort(ids, kind="stable"))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, rows: np.ndarray) -> int:
        node, box = len(self.parts), self.points[rows]
        low, high = box.min(0), box.max(0)
        self.low.append(low)
        self.high.append(high)
        self.parts.append(None)
        self.below.append(None)
        widest = int(np.argmax(high - low)) if box.shape[1] else 0
        if len(rows) <= LEAF_ROWS or not box.shape[1] or low[widest] == high[widest]:
            self.parts[node] = (np.ascontiguousarray(box), self.ids[rows])
        else:
            order, middle = np.argpartition(box[:, widest], len(rows) // 2), len(rows) // 2
            self.below[node] = (self._split(rows[np.sort(order[:middle])]), self._split(rows[np.sort(order[middle:])]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, no point in the node's box has a larger inner product."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, own: int, k: int, least: float) -> list[tuple[float, int]]:
        """The best ``k`` (-score, id) with a score of at least ``least``, without the id ``own``."""
        found: list[tuple[float, int]] = []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= least:
            node = heapq.heappop(heap)[1]
            if self.parts[node] is None:
                for child in self.below[node]:
                    if bounds[child] >= least:
                        heapq.heappush(heap, (-bounds[child], child))
                continue
            points, ids = self.parts[node]
            scores = points @ query
            good = np.flatnonzero(scores >= least)
            if len(good) > 4 * k + 4:  # rows are in order of their ids, so a stable sort keeps the right ties
                good = good[np.argsort(-scores[good], kind="stable")[:k + 1]]
            new = [(-scores[i], ids[i]) for i in good if ids[i] != own]
            if new:
                found = sorted(found + new)[:k]
                if len(found) == k:
                    least = max(least, -found[-1][0])
        return found


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as one matrix; as doubles where every inner product is exact in them."""
    whole = np.array(column.tolist(), np.int64).reshape(len(column), width)
    return whole.astype(float) if width * float(np.abs(whole).max(initial=0)) ** 2 < 2**52 else whole


def _found(queries: pd.DataFrame, tree: KDTree, width: int, k: int) -> pd.DataFrame:
    points = _matrix(queries["vector"], width)
    if points.dtype != tree.points.dtype:
        points, tree = points.astype(np.int64), KDTree(tree.points.astype(np.int64), tree.ids)
    out = []
    bounds = tree.bounds(points) if len(tree.parts) else np.empty((len(points), 0))
    for point, bound, own, least in zip(points, bounds, queries["query_id"], queries["least"], strict=True):
        if len(bound):
            out += [(own, i, -s) for s, i in tree.search(point, bound, own, k, -np.inf if pd.isna(least) else least)]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products, the query's own id left out.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers; other columns are
    ignored. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Vectors that are null, hold a null, or have a null id take no part; a query meets vectors of
    its own length only. Scores must fit 64 bits. Queries with fewer than ``k`` partners return
    all of them. Repeated rows count once. An id with several vectors is found by each of them and
    asks with the smallest. Empty tables give an empty result.
    """
    width = F.size("vector").alias("width")
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = cut_lineage(vectors.filter(usable).select("vec_id", "vector", width).distinct())
    queries = queries.filter(usable).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector")).select("*", width)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    shard = lambda name: F.pmod(F.xxhash64(name), F.lit(shards))
    vectors = vectors.withColumn("shard", shard("vec_id"))
    queries = queries.withColumn("shard", shard("query_id"))

    def search(key: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"]).astype("int64")
        tree = KDTree(_matrix(rows["vector"], key[0]), rows["vec_id"].to_numpy())
        return _found(asked, tree, key[0], k)

    def meet(rows: DataFrame, asked: DataFrame, *cell: str) -> DataFrame:
        return rows.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(search, FOUND)

    own = cut_lineage(meet(vectors, queries.withColumn("least", F.lit(None).cast("double")), "width", "shard"))
    reached = own.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    others = (
        queries.join(reached, "query_id", "left")
        .withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
        .filter("other != shard").drop("shard").withColumnRenamed("other", "shard")
    )
    copies = vectors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = own.union(meet(copies, others, "width", "shard", "block"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, by inner product in steps of 1/64."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table.filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(F.lit(64) * x.cast("double"))).alias("vector")
    )
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)
