"""Approximate nearest neighbours by a few stable projections and kd-trees.

Vectors are projected on eight Gaussian directions. The squared distance of two projections,
divided by that of the vectors themselves, is then chi-square distributed. A search looks at
vectors in the order of their projected distance and measures the true one, until a vector as
near as the worst one found so far would hardly ever be projected so far away.

A kd-tree over the projections deals all vectors to cells, and each cell has a kd-tree of its
own. A query first searches the cell it falls in, and then those that the stopping test leaves,
with the distance found so far. Large cells are split into pieces and the queries of a cell into
blocks, so a task holds one piece and one block at a time. Equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flickpick.llm.tables import stored
from flickpick.llm.vectors import is_finite, matrix
from flickpick.session import ship_package

PROJECTIONS = 8
CERTAINTY = 0.97  # of finding each neighbour
SAMPLE_ROWS = 20_000  # on which the tree of cells is fitted; every vector is indexed
MAX_DEPTH = 10
PIECE_VALUES = 1 << 19
BLOCK_QUERIES = 4096
LEAF_ROWS = 64
SALTS = 32


def reach(certainty: float = CERTAINTY, freedom: int = PROJECTIONS) -> float:
    """The chi-square quantile for an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        above = exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if above > 1 - certainty else (low, x)
    return high


def plant(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A kd-tree of this depth: for each inner node the axis with the widest spread and its median."""
    axes, cuts, held = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1), [np.arange(len(points))]
    for node in range(len(axes)):
        inside = points[held[node]]
        if len(inside):
            axes[node] = np.ptp(inside, axis=0).argmax()
            cuts[node] = np.median(inside[:, axes[node]])
        right = inside[:, axes[node]] > cuts[node]
        held += [held[node][~right], held[node][right]]
    return axes, cuts


def leaves(tree: tuple[np.ndarray, np.ndarray], points: np.ndarray) -> np.ndarray:
    """The leaf that each point falls in."""
    axes, cuts = tree
    node = np.zeros(len(points), np.int64)
    while len(node) and node[0] < len(axes):
        node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] > cuts[node])
    return node - len(axes)


def gaps(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance of a point to each box."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = CERTAINTY) -> DataFrame:
    """The k vectors found nearest to each query, both (id, vector), as (query_id, rank, id, score).

    score is the Euclidean distance in double precision; ties go to the smaller id. A vector never
    is its own neighbour: those with the query's id are left out. Null ids and vectors that are
    null, zero or hold null or non-finite entries take no part. Rows that repeat id and vector count
    once. Shorter vectors count as ending in zeros. Queries without any candidate have no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.col("id").isNotNull() & is_finite("vector") & F.exists("vector", lambda v: v != 0)
    # Of equal vectors only those with the k + 1 smallest ids can be listed.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    known = vectors.select("id", "vector").where(usable).distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1)
    points = stored(known.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "points")
    asking = queries.select("id", "vector").where(usable).distinct()
    asked = stored(asking.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    index = _Index(points, asked, certainty)
    home = stored(index.search(index.homes(asked), k + 1), "home")
    worst = home.groupBy("query").agg(F.max("score").alias("score"), F.count("*").alias("found"))
    bound = F.when(F.col("found") > k, F.col("score")).otherwise(float("inf")).alias("bound")
    further = asked.join(worst.select("query", bound), "query", "left").fillna(float("inf"), ["bound"])
    lists = (_first(home.unionByName(index.search(index.visits(further), k + 1)), k + 1).groupBy("query")
             .agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("found")).join(asked, "query"))
    # A vector may be that of very many queries, so they meet its list in parts.
    salted = asking.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    parts = salted.select("vector", "salt").distinct().join(lists.select("vector", "found"), "vector")
    others = F.slice(F.filter("found", lambda n: n["id"] != F.col("query_id")), 1, k)
    return (salted.withColumnRenamed("id", "query_id").join(parts, ["vector", "salt"]).select("query_id", F.posexplode(others).alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "near.id", "near.score"))


def _first(found: DataFrame, n: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    return found.withColumn("place", place).where(F.col("place") <= n).drop("place")


class _Index:
    """All points (vector, ids) dealt to the cells of a kd-tree over their projections."""

    def __init__(self, points: DataFrame, asked: DataFrame, certainty: float):
        spark, self.kind = points.sparkSession, points.schema["vector"].dataType.simpleString()
        rows, width = points.agg(F.count("*"), F.max(F.size("vector"))).first()
        self.width = max(width or 1, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
        self.piece_rows = max(1, PIECE_VALUES // self.width)
        chosen = points.where(F.pmod(F.xxhash64("vector"), F.lit(max(1, rows))) < SAMPLE_ROWS).select("vector").toArrow()
        self.directions = np.random.default_rng(7).standard_normal((self.width, PROJECTIONS))
        sample = matrix(chosen.column(0).combine_chunks(), self.width) @ self.directions
        self.tree = plant(sample, min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(1, rows) / self.piece_rows))))))
        self.reach = reach(certainty)
        self.placed = stored(self._place(points, "ids array<long>"), "cells")
        self._measure_cells(spark)

    def _place(self, df: DataFrame, others: str) -> DataFrame:
        tree, directions, width = self.tree, self.directions, self.width

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell = leaves(tree, matrix(batch.column("vector"), width) @ directions)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=[*batch.schema.names, "cell"])

        return df.select("vector", others.split()[0]).mapInArrow(place, f"vector {self.kind}, {others}, cell long")

    def _measure_cells(self, spark: SparkSession) -> None:
        """The number of points of each cell and the smallest box around their projections."""
        directions, width = self.directions, self.width

        def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells, points = batch.column("cell").to_numpy(), matrix(batch.column("vector"), width) @ directions
                for cell in np.unique(cells):
                    own = points[cells == cell]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(PROJECTIONS, cell)), pa.array(np.arange(PROJECTIONS)), pa.array(own.min(axis=0)),
                                                      pa.array(own.max(axis=0)), pa.array(np.full(PROJECTIONS, len(own)))],
                                                     names=["cell", "axis", "low", "high", "points"])

        measured = self.placed.mapInArrow(measure, "cell long, axis long, low double, high double, points long")
        # At most 2^MAX_DEPTH cells of PROJECTIONS rows each.
        found = measured.groupBy("cell", "axis").agg(F.min("low"), F.max("high"), F.sum("points")).orderBy("cell", "axis").collect()
        self.cells = np.array([r[0] for r in found[::PROJECTIONS]], np.int64)
        self.low = np.array([r[2] for r in found], np.float64).reshape(-1, PROJECTIONS)
        self.high = np.array([r[3] for r in found], np.float64).reshape(-1, PROJECTIONS)
        self.pieces = spark.createDataFrame([(r[0], -(-r[4] // self.piece_rows)) for r in found[::PROJECTIONS]], "cell long, pieces long")

    def homes(self, asked: DataFrame) -> DataFrame:
        """Each query at the cell it falls in."""
        return self._place(asked, "query long").withColumn("bound", F.lit(float("inf")))

    def visits(self, asked: DataFrame) -> DataFrame:
        """Each query at all other cells that may hold a nearer vector than its bound."""
        tree, directions, width, stop = self.tree, self.directions, self.width, self.reach
        cells, low, high = self.cells, self.low, self.high

        def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = matrix(batch.column("vector"), width) @ directions
                for row, (point, home, bound) in enumerate(zip(points, leaves(tree, points), batch.column("bound").to_numpy())):
                    near = cells[(gaps(low, high, point) <= stop * bound ** 2) & (cells != home)]
                    yield pa.RecordBatch.from_arrays([*(c.take(pa.array(np.full(len(near), row))) for c in batch.columns), pa.array(near)],
                                                     names=[*batch.schema.names, "cell"])

        return asked.select("vector", "query", "bound").mapInArrow(visit, f"vector {self.kind}, query long, bound double, cell long")

    def search(self, visits: DataFrame, n: int) -> DataFrame:
        """The n nearest (query, id, score) that each query finds in the cells it visits."""
        directions, width, stop = self.directions, self.width, self.reach

        def search(points: pa.Table, asked: pa.Table) -> pa.Table:
            if not points.num_rows or not asked.num_rows:
                return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
            piece = _Piece(matrix(points.column("vector").combine_chunks(), width), directions)
            ids, asked_for = points.column("ids").to_pylist(), matrix(asked.column("vector").combine_chunks(), width)
            found = []
            for query, vector, bound in zip(asked.column("query").to_pylist(), asked_for, asked.column("bound").to_pylist()):
                near = sorted((score, i) for row, score in piece.search(vector, bound, n, stop) for i in ids[row])
                found += [(query, i, score) for score, i in near[:n]]
            columns = zip(*found) if found else ((), (), ())
            return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query", "id", "score"])

        load = visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")).join(F.broadcast(self.pieces), "cell")
        key = ["cell", "piece", "block"]
        spread = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
        points = (self.placed.join(F.broadcast(load), "cell")
                  .select("cell", "vector", "ids", F.pmod(F.xxhash64("vector"), "pieces").alias("piece"), spread("blocks").alias("block")))
        asked = (visits.join(F.broadcast(load), "cell")
                 .select("cell", "vector", "query", "bound", F.pmod("query", "blocks").alias("block"), spread("pieces").alias("piece")))
        return _first(points.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query long, id long, score double"), n)


class _Piece:
    """Vectors of one task, in the leaves of a kd-tree over their projections."""

    def __init__(self, vectors: np.ndarray, directions: np.ndarray):
        points = vectors @ directions
        leaf = leaves(plant(points, int(np.log2(max(1, len(points) / LEAF_ROWS)))), points)
        self.vectors, self.directions = vectors, directions
        used, self.leaf = np.unique(leaf, return_inverse=True)
        order = np.argsort(self.leaf, kind="stable")
        first = np.searchsorted(self.leaf[order], np.arange(len(used)))
        self.low, self.high = np.minimum.reduceat(points[order], first), np.maximum.reduceat(points[order], first)

    def search(self, vector: np.ndarray, bound: float, n: int, stop: float) -> list[tuple[int, float]]:
        """Rows and distances of at least the n nearest vectors, ties included, found until the stopping test holds."""
        gap = gaps(self.low, self.high, vector @ self.directions)
        order = np.argsort(gap)
        turn = np.empty_like(order)
        turn[order] = np.arange(len(order))
        turn, gap = turn[self.leaf], gap[order]
        rows, scores, done, step = np.array([], np.int64), np.array([]), 0, 1
        while done < len(gap) and gap[done] <= stop * bound ** 2:
            new = np.flatnonzero((turn >= done) & (turn < done + step))
            rows = np.concatenate((rows, new))
            scores = np.concatenate((scores, np.sqrt(((self.vectors[new] - vector) ** 2).sum(axis=1))))
            done, step = done + step, 2 * step
            if len(scores) >= n:
                worst = np.partition(scores, n - 1)[n - 1]
                rows, scores, bound = rows[scores <= worst], scores[scores <= worst], min(bound, worst)
        return list(zip(rows.tolist(), scores.tolist()))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth row of the embeddings table."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 100 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
