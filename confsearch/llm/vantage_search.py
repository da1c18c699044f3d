"""Nearest neighbours in vantage-point trees, one tree per shard of the vectors.

A tree splits its vectors by their distance to a vantage point. The triangle inequality then tells
which halves can't hold a nearer neighbour than those found. ``prune`` relaxes that test: with 1 the
search is exact, with more it skips halves that are unlikely to help.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confsearch.llm.tables import read, written

#: Vectors per shard and per leaf of its tree, and queries that search a shard together.
SHARD, LEAF, BLOCK = 8_192, 128, 512
PRUNE = 1.5


def build_tree(ids: np.ndarray, vectors: np.ndarray, draw: np.random.Generator):
    """A leaf (ids, vectors), or a node (vantage point, radius, inner tree, outer tree)."""
    if len(ids) > LEAF:
        point = vectors[draw.integers(len(ids))]
        away = np.sqrt(((vectors - point) ** 2).sum(1))
        radius = float(np.median(away))
        inner = away <= radius
        if not inner.all():
            return (point, radius, build_tree(ids[inner], vectors[inner], draw), build_tree(ids[~inner], vectors[~inner], draw))
    return ids, vectors


class Nearest:
    """The ``k`` nearest vectors found so far for each query, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, prune: float) -> None:
        self.own, self.queries, self.prune = ids, vectors, prune
        self.away, self.ids = np.full((len(ids), k), np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, tree, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if len(tree) == 2:
            for some in np.array_split(rows, -(-len(rows) * len(tree[0]) // (LEAF * LEAF))):
                self._compare(some, *tree)
            return
        point, radius, inner, outer = tree
        away = np.sqrt(((self.queries[rows] - point) ** 2).sum(1))
        inside = away <= radius
        self.search(inner, rows[inside])
        self.search(outer, rows[~inside])
        # beyond the border nothing is nearer than |away - radius|
        open_ = np.abs(away - radius) * self.prune <= self.away[rows, -1] * (1 + 1e-12)
        self.search(outer, rows[inside & open_])
        self.search(inner, rows[~inside & open_])

    def _compare(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        away = np.sqrt(((self.queries[rows][:, None] - vectors) ** 2).sum(2))
        away[self.own[rows][:, None] == ids] = np.inf
        away = np.concatenate([self.away[rows], away], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((ids, away), axis=1)[:, :self.away.shape[1]]
        self.away[rows], self.ids[rows] = np.take_along_axis(away, best, 1), np.take_along_axis(ids, best, 1)


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, prune: float = PRUNE) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of ``queries`` (both vec_id, embedding), except itself.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in
    double precision; ties go to the smaller vec_id. Vectors that are null, zero or not finite take
    no part, and a query is compared with vectors of its own length. A repeated vec_id counts once,
    with its smallest embedding."""
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors = written(clean(vectors), "vectors")
    shards = -(-vectors.count() // SHARD)
    if not shards:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def build(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("vec_id")
        tree = build_tree(shard["vec_id"].to_numpy(), np.stack(shard["embedding"].to_numpy()), np.random.default_rng(0))
        return pd.DataFrame({"size": [key[0]], "shard": [key[1]], "tree": [pickle.dumps(tree)]})

    size = F.size("embedding").alias("size")
    trees = written(vectors.select("vec_id", "embedding", size, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
                    .groupBy("size", "shard").applyInPandas(build, "size int, shard long, tree binary"), "trees")
    queries = written(clean(queries), "queries")
    blocks = -(-queries.count() // BLOCK)
    asked = queries.select(size, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).alias("block"), F.struct("vec_id", "embedding").alias("query"))
    asked = asked.groupBy("size", "block").agg(F.collect_list("query").alias("queries"))
    tasks = asked.join(trees, "size").repartition(max(1, min(shards * blocks, 10_000)), "shard", "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, tree in zip(batch["queries"], batch["tree"]):
                ids = np.array([q["vec_id"] for q in asked])
                found = Nearest(ids, np.stack([q["embedding"] for q in asked]), k, prune)
                found.search(pickle.loads(tree), np.arange(len(ids)))
                row, col = np.nonzero(np.isfinite(found.away))
                yield pd.DataFrame({"query_id": ids[row], "vec_id": found.ids[row, col], "score": found.away[row, col]})

    found = tasks.select("queries", "tree").mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of each embedding whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)
