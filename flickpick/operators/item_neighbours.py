"""Similar movies by the direction of their CF item factors.

Items are dealt to blocks of similar directions by repeated median splits. The angle between a
seed and a block's centre, less the block's own width, bounds every cosine inside it, so a seed
compares itself with its own block first and skips those that can't hold a nearer item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flickpick.operators.collaborative import SCORE_BLOCK_DOUBLES, SvdModel, top_scores
from flickpick.session import ship_package

BLOCK_ITEMS = 256
SHORTEST = 1e-9
# Beyond the rounding of scores and angles, so that no tie is skipped.
SLACK = 1e-7


def direction_blocks(unit: np.ndarray, size: int = BLOCK_ITEMS) -> np.ndarray:
    """A block number for each row, of at most ``size`` rows each: medians of the widest axis, again and again."""
    block = np.zeros(len(unit), np.int64)
    waiting, done = [np.arange(len(unit))], 0
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            block[rows], done = done, done + 1
            continue
        order = rows[np.argsort(unit[rows, np.ptp(unit[rows], axis=0).argmax()], kind="stable")]
        waiting += [order[:len(order) // 2], order[len(order) // 2:]]
    return block


def item_factor_neighbours(model: SvdModel, n: int = 10) -> DataFrame:
    """(seed_id, rank, item_id, score): each item's ``n`` others with the highest cosine, ties by item_id.

    Items whose factor is shorter than 1e-9 have no direction: they have no list and stand on none.
    """
    spark = model.spark
    ship_package(spark)
    length = np.linalg.norm(model.components, axis=1)
    long = length >= SHORTEST
    ids, unit = model.item_ids[long], model.components[long] / length[long, None]
    block = direction_blocks(unit)
    shared = spark.sparkContext.broadcast((ids, unit, block))
    blocks = int(block.max(initial=-1)) + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, unit, block = shared.value
        centres = np.stack([unit[block == b].mean(axis=0) for b in range(blocks)]) if blocks else np.zeros((0, unit.shape[1]))
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
        angle = lambda cosine: np.arccos(np.clip(cosine, -1, 1))
        width = np.zeros(blocks)
        np.maximum.at(width, block, angle((unit * centres[block]).sum(axis=1)))
        for batch in batches:
            for own in batch.column(0).to_pylist():
                seeds = np.flatnonzero(block == own)
                inside = unit[seeds] @ unit[seeds].T
                np.fill_diagonal(inside, -np.inf)
                worst = np.sort(inside, axis=1)[:, -n] if len(seeds) > n else np.full(len(seeds), -1.0)
                reach = np.cos(np.maximum(0, angle(unit[seeds] @ centres.T) - width))
                near = np.flatnonzero((reach >= worst[:, None] - SLACK).any(axis=0) | (np.arange(blocks) == own))
                others = np.flatnonzero(np.isin(block, near))
                step = max(1, SCORE_BLOCK_DOUBLES // max(1, len(others)))
                for at in range(0, len(seeds), step):
                    yield _lists(ids, unit, seeds[at:at + step], others, n)

    return spark.range(blocks, numPartitions=max(1, blocks)).mapInArrow(search, "seed_id long, rank long, item_id long, score double")


def _lists(ids: np.ndarray, unit: np.ndarray, seeds: np.ndarray, others: np.ndarray, n: int) -> pa.RecordBatch:
    scores = unit[seeds] @ unit[others].T
    scores[ids[seeds][:, None] == ids[others]] = -np.inf
    row, column, rank = top_scores(scores, n)
    columns = [pa.array(c) for c in (ids[seeds][row], rank, ids[others][column], scores[row, column])]
    return pa.RecordBatch.from_arrays(columns, names=["seed_id", "rank", "item_id", "score"])
