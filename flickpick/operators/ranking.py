"""Per-key top-n, title attachment and list blending.

Every window here is partitioned by a user or request key and sees a bounded
number of rows per key (candidates are cut before ranking), and Spark plans the
``row_number() <= n`` filter as a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flickpick.session import spread


def top_n(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per key in ``order_by``; ``rank`` runs 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= n)
            .withColumn(rank, F.col(rank).cast("bigint")))


def attach_titles(recs: DataFrame, movies: DataFrame, order: str = "score",
                  key: str = "user_id") -> DataFrame:
    """Add catalogue titles; items missing from the catalogue keep a null title.

    ``order="score"`` keeps the incoming ranks. ``order="catalog"`` re-ranks each
    list by ascending item_id, the order a catalogue lookup returns them in.
    """
    titled = recs.join(movies.select("item_id", "title"), "item_id", "left")
    if order == "score":
        return titled
    if order != "catalog":
        raise ValueError(f"order must be 'score' or 'catalog', not {order!r}")
    w = Window.partitionBy(key).orderBy(F.col("item_id").asc())
    return titled.withColumn("rank", F.row_number().over(w).cast("bigint"))


def blend(primary: DataFrame, secondary: DataFrame, take: tuple[int, int] = (7, 5), n: int = 10,
          key: str = "request_id", sources: tuple[str, str] = ("primary", "secondary"),
          n_keys: int = 0) -> DataFrame:
    """First ``take[0]`` of the primary list, then ``take[1]`` of the secondary.

    Only the first occurrence of each title is kept (exact text; every null title
    counts as distinct), the result is cut to ``n`` and nothing is back-filled.
    Inputs have columns (key, rank, item_id, title); the output adds ``source``.
    ``n_keys``, the number of lists if known, keeps a task's share of them small.
    """
    cols = [key, "rank", "item_id", "title"]
    first = (primary.where(F.col("rank") <= take[0]).select(*cols)
             .withColumn("_prio", F.lit(0)).withColumn("source", F.lit(sources[0])))
    second = (secondary.where(F.col("rank") <= take[1]).select(*cols)
              .withColumn("_prio", F.lit(1)).withColumn("source", F.lit(sources[1])))
    # Both steps below work on whole keys, so rows are moved once.
    both = spread(first.unionByName(second), n_keys * sum(take), key)
    # A null title never equals another title, so it gets a key of its own.
    dedupe_key = F.coalesce(F.concat(F.lit("t:"), F.col("title")),
                            F.concat(F.lit("n:"), F.col("_prio").cast("string"), F.lit(":"),
                                     F.col("rank").cast("string")))
    order = [F.col("_prio").asc(), F.col("rank").asc()]
    kept = (both.withColumn("_dk", dedupe_key)
            .withColumn("_occ", F.row_number().over(Window.partitionBy(key, "_dk").orderBy(*order)))
            .where(F.col("_occ") == 1))
    ranked = top_n(kept, [key], order, n, rank="_new_rank")
    return ranked.select(key, F.col("_new_rank").alias("rank"), "item_id", "title", "source")
