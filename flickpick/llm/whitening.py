"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are a long, narrow matrix. Each pass over it sums the small Gram matrix of
its rows on the executors; its Cholesky factor, first taken with a shift that keeps it positive
definite, brings the columns close to orthonormal by triangular solves, which the next pass
applies as it reads. The factors multiplied give the R of the matrix, and the singular values of
R its components. So variances keep their digits, which those of the Gram matrix itself would
lose, and nothing larger than a square of the dimensions leaves the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from flickpick.llm.tables import stored
from flickpick.llm.vectors import is_finite, matrix
from flickpick.session import ship_package

STEPS = 256
COMPONENTS = 4
PASSES = 3
NEGLIGIBLE = 1e-12  # of the largest singular value
LONG = 2.0 ** 63


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Whitened components of each vector of (id, vector), as (id, component, n, deviation, whitened, explained, identity_error).

    Entries are counted in whole 1/steps, rounded down, and components are fitted on each distinct
    vector once: n of them. deviation is the exact squared distance from their mean, times n squared
    (null from 2**63 on); explained the component's share of the variance; identity_error how
    far the covariance of all components is from the identity.
    Vectors that are null or hold null or non-finite entries have no rows, shorter ones count as
    ending in zeros, and repeated rows keep their own results. There are only as many components as
    directions in which the vectors differ: none where all are equal.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select("id", "vector").where(is_finite("vector"))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    whole = F.transform("vector", lambda v: F.floor(v.cast("double") * steps))
    padded = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    counted = usable.select("id", padded.alias("vector"))
    fit = stored(counted.select("vector").distinct(), "vectors")
    n = fit.count()
    found = _components(fit, n, width, components)
    kind = vectors.schema["id"].dataType.simpleString()

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, axes, explained, error = found
        for batch in batches:
            away = n * matrix(batch.column("vector"), width) - sums
            exact = (away.astype(np.int64) ** 2).sum(axis=1)
            count = axes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(len(away)), count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(away))),
                 pa.array(np.full(len(away) * count, n)), pa.array(np.repeat(exact, count), mask=np.repeat((away ** 2).sum(axis=1) >= LONG, count)),
                 pa.array((away / n @ axes).ravel()), pa.array(np.tile(explained, len(away))), pa.array(np.full(len(away) * count, error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return counted.mapInArrow(project, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def _components(fit: DataFrame, n: int, width: int, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Sums of all dimensions, the axes that whiten, their shares of the variance, and the distance of their covariance from the identity."""
    sums = _gram(fit, width, lambda x: np.concatenate((x, np.ones((len(x), 1))), axis=1))[-1, :-1] if n else np.zeros(width)
    factors: list[np.ndarray] = []
    gram = np.zeros((width, width))
    for _ in range(PASSES if n else 0):
        if factors or gram.any():
            factors.append(_factor(gram, n))
        gram = _gram(fit, width, lambda x: reduce(solve, factors, (n * x - sums) / n))
        if not gram.any():
            break
    # What the last pass still finds between the columns corrects R.
    squares, turned = np.linalg.eigh(gram)
    r = reduce(lambda product, factor: factor @ product, factors, np.eye(width))
    _, lengths, axes = np.linalg.svd(np.sqrt(np.maximum(squares, 0))[:, None] * turned.T @ r)
    used = int((lengths > NEGLIGIBLE * lengths[0]).sum()) if lengths[0] > 0 else 0
    used = min(used, components)
    axes = axes[:used].T / (lengths[:used] / np.sqrt(max(1, n)))
    explained = lengths[:used] ** 2 / max((lengths ** 2).sum(), np.finfo(float).tiny)
    if not used:
        return sums, axes, explained, 0.0
    both = _gram(fit, width, lambda x: np.concatenate(((n * x - sums) / n @ axes, np.ones((len(x), 1))), axis=1)) / n
    covariance = both[:-1, :-1] - np.outer(both[-1, :-1], both[-1, :-1])
    return sums, axes, explained, float(np.abs(covariance - np.eye(used)).max())


def _factor(gram: np.ndarray, n: int) -> np.ndarray:
    """The upper Cholesky factor, with a shift beyond the rounding error of the Gram matrix."""
    width = len(gram)
    shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows times the inverse of an upper triangular factor."""
    out = np.empty_like(rows)
    for k in range(len(factor)):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def _gram(fit: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all vectors after a change, summed on executors row by row."""

    def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = change(matrix(batch.column(0), width))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["row", "cells"])

    def add(shares: pa.Table) -> pa.Table:
        cells = np.sum(shares.column("cells").to_pylist(), axis=0)
        return pa.table({"row": shares.column("row")[:1], "cells": pa.array([cells])})

    schema = "row long, cells array<double>"
    summed = fit.mapInArrow(share, schema).groupBy("row").applyInArrow(add, schema).toArrow().sort_by("row")
    return np.array(summed.column("cells").to_pylist())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every row of the embeddings table."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whiten(vectors).withColumnRenamed("id", "vec_id")
