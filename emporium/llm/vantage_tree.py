"""Nearest neighbours by a vantage-point tree in every shard of a vector table.

Each inner node of a tree has a vantage point and knows how far from it the
vectors of its two halves lie. By the triangle inequality a half can be skipped
if all of it lies further from the query than the neighbours found so far. A
factor above one skips a half already when that gap, so many times enlarged,
would do; one gives the exact result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.vectors import matrix, usable

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 128
FACTOR = 2.0  # finds 99 % of the neighbours among random vectors of 64 dimensions


@dataclass
class Node:
    rows: np.ndarray | None = None  # of a leaf
    vantage: np.ndarray | None = None
    halves: tuple = ()  # (nearest, furthest, node) for either half


def build(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Node:
    if len(rows) <= LEAF_ROWS:
        return Node(rows=rows)
    vantage = points[rng.choice(rows)]
    away = np.sqrt(((points[rows] - vantage) ** 2).sum(1))
    order = np.argsort(away, kind="stable")
    halves = [(away[half[0]], away[half[-1]], build(points, rows[half], rng)) for half in np.array_split(order, 2)]
    return Node(vantage=vantage, halves=tuple(halves))


class Search:
    """The k nearest rows found so far for many queries at once."""

    def __init__(self, points, ids, queries, query_ids, k, factor):
        self.points, self.ids, self.queries, self.query_ids, self.factor = points, ids, queries, query_ids, factor
        self.norms = (points**2).sum(1)
        self.home = np.full(len(queries), -1)
        self.score = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def descend(self, node: Node, active: np.ndarray) -> None:
        """Look into the one leaf each query falls into, for a first bound."""
        if not len(active):
            return
        if node.rows is not None:
            self.home[active] = node.rows[0]
            self._look(node.rows, active)
            return
        away = self._away(node, active)
        near = away <= node.halves[0][1]
        self.descend(node.halves[0][2], active[near])
        self.descend(node.halves[1][2], active[~near])

    def traverse(self, node: Node, active: np.ndarray) -> None:
        """Look into every leaf that the bounds do not rule out."""
        if not len(active):
            return
        if node.rows is not None:
            self._look(node.rows, active[self.home[active] != node.rows[0]])
            return
        away = self._away(node, active)
        for nearest, furthest, half in node.halves:
            gap = np.maximum(nearest - away, away - furthest)
            self.traverse(half, active[self.factor * gap <= self.score[active, -1] + 1e-9])

    def _away(self, node, active):
        return np.sqrt(((self.queries[active] - node.vantage) ** 2).sum(1))

    def _look(self, rows: np.ndarray, active: np.ndarray) -> None:
        queries = self.queries[active]
        rough = (queries**2).sum(1)[:, None] + self.norms[rows] - 2 * queries @ self.points[rows].T
        bound = self.score[active, -1:] ** 2
        close = (rough <= bound + 1e-6 * (1 + self.norms[rows])) & (self.ids[rows] != self.query_ids[active][:, None])
        hit = np.flatnonzero(close.any(1))
        if not len(hit):
            return
        at, column = np.nonzero(close[hit])
        exact = np.full((len(hit), len(rows)), np.inf)
        exact[at, column] = np.sqrt(((queries[hit[at]] - self.points[rows[column]]) ** 2).sum(1))
        score = np.hstack([self.score[active[hit]], exact])
        found = np.hstack([self.found[active[hit]], np.broadcast_to(self.ids[rows], exact.shape)])
        best = np.lexsort((found, score))[:, : self.score.shape[1]]
        self.score[active[hit]] = np.take_along_axis(score, best, 1)
        self.found[active[hit]] = np.take_along_axis(found, best, 1)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = FACTOR,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance.

    Returns (query_id, rank, id, score), nearest first and ties by smaller id; a
    vector is no neighbour of the query with its own id. Vectors that are NULL, all zero or
    have NULL or non-finite components take no part, and only vectors of
    equal length are compared. Shards and blocks of queries are of bounded size, and
    every query meets every shard.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("length"))

    points, asked = ready(vectors), ready(queries)
    shards, blocks = points.count() // SHARD_ROWS + 1, asked.count() // QUERY_ROWS + 1

    def deal(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    keys = ["length", "shard", "block"]

    def search(data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if data.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points = matrix(data["vector"])
        tree = build(points, np.arange(len(points)), np.random.default_rng(3))
        run = Search(points, data["id"].to_numpy(), matrix(wanted["vector"]), wanted["id"].to_numpy(), k, factor)
        everyone = np.arange(len(wanted))
        run.descend(tree, everyone)
        run.traverse(tree, everyone)
        query, place = np.nonzero(np.isfinite(run.score))
        return pd.DataFrame({
            "query_id": run.query_ids[query], "vec_id": run.found[query, place], "score": run.score[query, place]})

    found = deal(points, "shard", shards, "block", blocks).groupBy(*keys).cogroup(
        deal(asked, "block", blocks, "shard", shards).groupBy(*keys)
    ).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("vec_id").alias(id_col), "score")
