"""One-pass approximate heavy hitters (Misra-Gries summaries, merged across partitions).

Each task keeps at most ``capacity`` counters over its rows; when the table of
counters grows past twice that, every counter is lowered by the
(capacity + 1)-th largest value, but not below 0, and the largest ``capacity``
stay, so that equally frequent values are not lost. Summaries are mergeable: after summing them per key and reducing once more, each estimate is
below the true count by at most N / (capacity + 1) and never above it
(Agarwal et al., "Mergeable summaries", PODS 2012). The shuffle carries at most
``capacity`` rows per task, however skewed the keys are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickpick.session import ship_package


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    return counts.nlargest(capacity).sub(cut).clip(lower=0)


def _summaries(key: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            values = batch.column(0).to_pandas()
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counts) > 2 * capacity:
                counts = _reduce(counts, capacity)
        counts = _reduce(counts, capacity)
        if len(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.index.to_numpy(), pa.int64()), pa.array(counts.to_numpy(), pa.int64())],
                names=[key, "n"])
    return run


def heavy_hitters(df: DataFrame, key: str, capacity: int = 4000) -> DataFrame:
    """(key, estimate): Misra-Gries estimates of the most frequent values of ``key``."""
    ship_package(df.sparkSession)
    partial = df.select(F.col(key).cast("bigint")).where(F.col(key).isNotNull()).mapInArrow(
        _summaries(key, capacity), f"{key} long, n long")
    merged = partial.groupBy(key).agg(F.sum("n").alias("n"))
    # The merged summary has at most (tasks x capacity) rows; one more reduction
    # step lowers every counter by the (capacity + 1)-th largest.
    order = (F.col("n").desc(), F.col(key).asc())
    ranked = merged.orderBy(*order).limit(capacity + 1).withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    cut = F.coalesce(F.max(F.when(F.col("_pos") == capacity + 1, F.col("n"))).over(Window.partitionBy()),
                     F.lit(0))
    return (ranked.withColumn("estimate", F.greatest(F.col("n") - cut, F.lit(0))).where(F.col("_pos") <= capacity)
            .select(key, "estimate"))


def approx_top_items(ratings: DataFrame, n: int = 100, capacity: int = 4000) -> DataFrame:
    """(rank, item_id, n_ratings): the ``n`` items with the largest estimated counts."""
    est = heavy_hitters(ratings, "item_id", capacity)
    order = Window.orderBy(F.col("estimate").desc(), F.col("item_id").asc())
    return (est.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n)
            .select("rank", "item_id", F.col("estimate").alias("n_ratings")))
