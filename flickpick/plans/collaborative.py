"""Collaborative-filtering jobs: the SVD fit, factors, scores, CF lists and rank tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flickpick.operators import splits
from flickpick.operators.collaborative import SvdModel, fit_svd
from flickpick.operators.evaluation import mean_metrics, user_metrics
from flickpick.operators.interactions import rating_matrix
from flickpick.operators.item_neighbours import item_factor_neighbours as neighbours_of
from flickpick.operators.ranking import attach_titles
from flickpick.sources.sinks import publish
from flickpick.sources.tables import read_movies, read_valid_ratings

# Candidate ranks of the validation curve.
SWEEP_RANKS = [5, 10, 20, 30, 40, 50, 60, 70, 80, 100, 120, 150]
DEFAULT_RANK = 10
# The curve only needs each rank's top-10 lists, so its fit may stop at this movement of the factors.
SWEEP_TOLERANCE = 1e-5


def fit_cf(ratings: DataFrame, rank: int = DEFAULT_RANK, seed: int = 42) -> SvdModel:
    """Fit the SVD recommender on valid rating rows (pairs averaged)."""
    cells = rating_matrix(ratings, duplicates="mean").select("user_id", "item_id", "rating")
    return fit_svd(cells, rank, seed=seed)


def truncated_svd(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-10 singular values of the zero-filled, pair-averaged rating matrix.

    Publishes the tables item_factors and user_factors for scoring.
    """
    model = fit_cf(read_valid_ratings(spark, data_dir), DEFAULT_RANK)
    publish(model.item_factors(), "item_factors", out_dir)
    publish(model.user_factors(), "user_factors", out_dir)
    return model.singular_values_df()


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rating row projected onto the ten fitted item factors (A V)."""
    return fit_cf(read_valid_ratings(spark, data_dir), DEFAULT_RANK).user_factors()


def predicted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 reconstruction score of every observed (user, item) cell."""
    return fit_cf(read_valid_ratings(spark, data_dir), DEFAULT_RANK).predicted_scores()


def cf_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten unrated items with the highest rank-10 SVD scores."""
    return fit_cf(read_valid_ratings(spark, data_dir), DEFAULT_RANK).recommend(10)


def cf_title_lists(model: SvdModel, movies: DataFrame, n: int = 10, order: str = "catalog") -> DataFrame:
    """(user_id, rank, item_id, title): CF top ``n`` with titles, in catalogue or score order."""
    recs = model.recommend(n).select("user_id", "rank", "item_id")
    return attach_titles(recs, movies.select("item_id", "title"), order=order).select(
        "user_id", "rank", "item_id", "title")


def cf_title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten CF items as titles, listed by ascending item_id as the serving lookup does."""
    model = fit_cf(read_valid_ratings(spark, data_dir), DEFAULT_RANK)
    return cf_title_lists(model, read_movies(spark, data_dir, ["item_id", "title"]))


def sweep_model(train: DataFrame, test: DataFrame, ranks: list[int] = SWEEP_RANKS, k: int = 10,
                seed: int = 42, iterations: int | None = None) -> tuple[SvdModel, DataFrame]:
    """Fit once at the largest rank; return the model and its validation curve.

    The curve has (rank, precision, is_best) for each candidate rank. The top-r
    singular vectors are the first r of the top-R ones, so one fit serves every
    rank, and each user's scores are accumulated prefix by prefix in one task.
    ``is_best`` marks the first rank reaching the maximum precision (the
    smallest rank when all are 0).
    """
    cells = rating_matrix(train, duplicates="mean").select("user_id", "item_id", "rating")
    model = fit_svd(cells, max(ranks), seed=seed,
                    iterations=iterations, tol=SWEEP_TOLERANCE)
    usable = sorted({min(r, model.rank) for r in ranks})
    recs = model.recommend(k, ranks=usable).withColumnRenamed("model_rank", "rank_k").drop("rank")
    per_user = user_metrics(recs, test, train, k=k, group=["rank_k"], group_values=[(r,) for r in usable])
    curve = mean_metrics(per_user, ["rank_k"]).select(F.col("rank_k").cast("int").alias("rank"), "precision")
    # One row per candidate rank: a dozen rows, so an unpartitioned window is fine.
    best = Window.partitionBy()
    top = F.max("precision").over(best)
    first_top = F.min(F.when(F.col("precision") == top, F.col("rank"))).over(best)
    curve = curve.withColumn("is_best", F.col("rank") == first_top).select("rank", "precision", "is_best")
    return model, curve


def sweep_precision(train: DataFrame, test: DataFrame, ranks: list[int] = SWEEP_RANKS,
                    k: int = 10, seed: int = 42) -> DataFrame:
    """(rank, precision, is_best) of the SVD recommender for each candidate rank."""
    return sweep_model(train, test, ranks, k, seed)[1]


def rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision@10 of the SVD recommender per candidate rank, first contiguous fold as test."""
    folded = splits.kfold(read_valid_ratings(spark, data_dir), 5)
    train, test = splits.fold_sides(folded, 1)
    return sweep_precision(train, test)


def tune_svd_rank(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The validation curve on the seeded random holdout, with the best rank marked.

    Publishes the tables rank_curve and chosen_rank, the latter for serving.
    """
    split = splits.random_holdout(read_valid_ratings(spark, data_dir), 0.25, 42).persist()
    train, test = splits.split_sides(split)
    curve = publish(sweep_precision(train, test), "rank_curve", out_dir)
    publish(curve.where("is_best").select("rank", "precision"), "chosen_rank", out_dir)
    return curve


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten CF items with the rated movie that did most for each of them."""
    return fit_cf(read_valid_ratings(spark, data_dir), DEFAULT_RANK).recommend(10, explain=True)


def item_factor_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies nearest to each rated movie by the direction of their item factors."""
    return neighbours_of(fit_cf(read_valid_ratings(spark, data_dir), DEFAULT_RANK))
