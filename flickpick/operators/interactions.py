"""Rating-level building blocks: the long rating matrix, seen and relevant items,
popularity, the candidate universe, histograms and data set summaries.

The rating matrix is kept long, one row per (user, item) cell; missing cells are
implicit zeros and are never materialised. Aggregations are partial
(map-side combined) so a bulk account with millions of repeated rows shrinks to
one row per cell before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickpick.operators.ordinals import with_ordinal


def rating_matrix(ratings: DataFrame, duplicates: str = "mean") -> DataFrame:
    """Long user x item matrix from valid rating rows.

    ``duplicates="mean"``: a cell is the mean of its rows, each repeat counted,
    with ``n_ratings`` their number. ``duplicates="error"``: any cell with more
    than one row (exact copies included) fails the job with an error naming that
    pair, before any output is produced.
    """
    cells = ratings.groupBy("user_id", "item_id").agg(
        F.avg(F.col("rating").cast("double")).alias("rating"),
        F.count(F.lit(1)).alias("n_ratings"))
    if duplicates == "mean":
        return cells
    if duplicates != "error":
        raise ValueError(f"duplicates must be 'mean' or 'error', not {duplicates!r}")
    message = F.concat(F.lit("repeated rating pair: user_id="), F.col("user_id").cast("string"),
                       F.lit(", item_id="), F.col("item_id").cast("string"),
                       F.lit(", rows="), F.col("n_ratings").cast("string"))
    # A filter, not a projected column: column pruning cannot skip the check,
    # so any action over the result fails on the first repeated pair.
    single = F.when(F.col("n_ratings") > 1, F.raise_error(message)).otherwise(F.lit(True)).cast("boolean")
    return cells.where(single).select("user_id", "item_id", F.col("rating").cast("double").alias("rating"))


def seen_items(ratings: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs the user has rated."""
    return ratings.select("user_id", "item_id").distinct()


def relevant_items(ratings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Per (user, item), the number of rows rated at or above ``threshold``."""
    return (ratings.where(F.col("rating") >= threshold)
            .groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("n_relevant")))


def item_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Items by row count, most first; rank runs 1..n without gaps, ties by item_id."""
    counts = item_counts(ratings)
    return with_ordinal(counts, [F.col("n_ratings").desc(), F.col("item_id").asc()],
                        name="rank", unique=True)


def item_universe(ratings: DataFrame) -> DataFrame:
    """Distinct rated items: the candidate set of every recommender."""
    return ratings.select("item_id").distinct()


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value (out-of-range values and null included) and their share."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    # One row per distinct rating value, so this window over all of them is tiny.
    total = F.sum("n_ratings").over(Window.partitionBy())
    return counts.select("rating", "n_ratings", (F.col("n_ratings") / total).alias("share"))


def summarize(ratings: DataFrame, scope: str | None = None) -> DataFrame:
    """Distinct users, distinct items and rows, overall or per value of ``scope``."""
    aggs = [F.countDistinct("user_id").alias("n_users"),
            F.countDistinct("item_id").alias("n_items"),
            F.count(F.lit(1)).alias("n_ratings")]
    if scope is None:
        return ratings.agg(*aggs)
    return ratings.groupBy(scope).agg(*aggs)


def approx_summarize(ratings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and items, exact row count.

    One pass with a fixed-size sketch per partition; ``rsd`` 0.005 keeps the
    estimates well inside 2% of the true counts.
    """
    return ratings.agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users"),
                       F.approx_count_distinct("item_id", rsd).cast("bigint").alias("n_items"),
                       F.count(F.lit(1)).alias("n_ratings"))


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of rating rows with catalogue columns on item_id."""
    catalogue = movies.select("item_id", "title", "release_date", "url")
    return ratings.join(catalogue, "item_id", "inner").select(
        "user_id", "item_id", "rating", "unix_timestamp", "title", "release_date", "url")
