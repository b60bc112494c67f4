"""Serving from stored models: fit once, then answer requests and take in new ratings without a fit.

A model folder holds the ratings the models were fitted on (``cells``), the item factors, the
content weights and every user's list. Each function reads what it needs from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flickpick.operators.collaborative import SvdModel, fit_svd, load_svd, update_svd
from flickpick.operators.content import ContentModel
from flickpick.operators.interactions import rating_matrix
from flickpick.operators.lists import answer, as_arrays, read_lists, write_lists
from flickpick.operators.profiles import known_occupations, taste_lists
from flickpick.operators.ranking import attach_titles
from flickpick.operators.titles import closest_titles
from flickpick.plans.collaborative import DEFAULT_RANK
from flickpick.plans.content import content_lists
from flickpick.session import scratch_path
from flickpick.sources.feeds import check_feed_lines
from flickpick.sources.tables import (read_genres, read_movies, read_occupations, read_requests, read_table, read_users,
                                      read_valid_ratings)
from flickpick.streaming.jobs import run_available
from flickpick.streaming.tables import read_stream

REQUESTS_SCHEMA = StructType([StructField("request_id", LongType()), StructField("user_id", LongType()),
                              StructField("title", StringType())])


def store_cf_model(ratings: DataFrame, folder: str, rank: int = DEFAULT_RANK) -> None:
    """Fit the CF model on valid ratings and write it to ``folder`` with its ratings and every user's list."""
    spark = ratings.sparkSession
    rating_matrix(ratings).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    fit_svd(cells.select("user_id", "item_id", "rating"), rank).save(folder)
    write_lists(load_cf_model(spark, folder).recommend(10), f"{folder}/lists", 0)


def load_cf_model(spark: SparkSession, folder: str) -> SvdModel:
    return load_svd(spark, folder, spark.read.parquet(f"{folder}/cells"))


def store_content_lists(movies: DataFrame, genres: DataFrame, folder: str) -> None:
    """Fit the content model and write the list of each catalogue title, that of its smallest item_id."""
    model = ContentModel.fit(movies, genres)
    seeds = movies.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("item_id").alias("seed_id"))
    titles = movies.select("item_id", "title")
    lists = content_lists(model, seeds, 10, "first").join(titles, "item_id", "left")
    as_arrays(lists, "seed_id", "content").join(seeds, "seed_id").select("title", "content").write.parquet(f"{folder}/title_lists")
    titles.write.parquet(f"{folder}/titles")


def answer_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, out: str,
                  pattern: str = "requests*.parquet", max_files: int | None = None) -> None:
    """Answer the requests that have arrived under ``source`` from the models in ``folder``.

    Answers are appended to the Parquet table ``out``. Its log and the checkpoint commit each batch
    once, so a job that is stopped and started again neither loses nor repeats an answer.
    """
    lists = read_lists(spark, f"{folder}/lists").select("user_id", "rank", "item_id")
    titled = attach_titles(lists, spark.read.parquet(f"{folder}/titles"), order="catalog")
    requests = read_stream(spark, source, pattern, REQUESTS_SCHEMA, max_files)
    answers = answer(requests, as_arrays(titled, "user_id", "cf"), spark.read.parquet(f"{folder}/title_lists"))
    run_available(answers.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def serve_from_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request answered by the hybrid from models that were fitted once and stored."""
    folder = scratch_path(spark, "models")
    store_cf_model(read_valid_ratings(spark, data_dir), folder)
    store_content_lists(read_movies(spark, data_dir), read_genres(spark, data_dir), folder)
    answer_stream(spark, data_dir, folder, f"{folder}/answered", f"{folder}/answers")
    return spark.read.parquet(f"{folder}/answers")


def _new_totals(checked: DataFrame) -> DataFrame:
    """(user_id, item_id, total, n_ratings) of the valid lines among checked ones."""
    return checked.where(F.col("reason").isNull()).groupBy("user_id", "item_id").agg(
        F.sum("rating").cast("double").alias("total"), F.count(F.lit(1)).alias("n_ratings"))


def _merged(cells: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored cells with new ratings added: each cell is again the mean of all its ratings."""
    old = cells.select("user_id", "item_id", (F.col("rating") * F.col("n_ratings")).alias("total"), "n_ratings")
    return old.unionByName(fresh).groupBy("user_id", "item_id").agg(
        (F.sum("total") / F.sum("n_ratings")).alias("rating"), F.sum("n_ratings").alias("n_ratings"))


def update_lists(spark: SparkSession, folder: str, lines: DataFrame, update: int) -> None:
    """Replace the stored lists of all users with a valid line in ``lines``, newcomers included.

    Their old and new ratings together are scored with the stored item factors; movies that the
    factors lack are left out. Only the lists of these users are written.
    """
    checked = check_feed_lines(lines, ["file_name", "line_no"]).persist()
    fresh = _new_totals(checked)
    old = spark.read.parquet(f"{folder}/cells").join(fresh.select("user_id").distinct(), "user_id", "left_semi")
    write_lists(load_svd(spark, folder, _merged(old, fresh)).recommend(10), f"{folder}/lists", update)
    checked.unpersist()


def update_lists_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new lists of the users in the rating feed, from item factors that were stored before it was read."""
    folder = scratch_path(spark, "models")
    store_cf_model(read_valid_ratings(spark, data_dir), folder)
    update_lists(spark, folder, read_table(spark, data_dir, "rating_lines"), 1)
    return read_lists(spark, f"{folder}/lists", update=1)


def update_cf_model(spark: SparkSession, folder: str, lines: DataFrame, updated: str, rank: int = DEFAULT_RANK) -> None:
    """Write the model stored under ``folder``, brought up to date with the valid ``lines``, to ``updated``.

    That folder gets the merged ratings and the factors of all users and movies, old and new ones,
    and can be updated in turn. The stored factors are the start, so there is no new fit.
    """
    checked = check_feed_lines(lines, ["file_name", "line_no"]).persist()
    fresh, old = _new_totals(checked), spark.read.parquet(f"{folder}/cells")
    _merged(old, fresh).write.parquet(f"{updated}/cells")
    users = fresh.select("user_id").distinct()
    cells = spark.read.parquet(f"{updated}/cells")
    before, after = (side.join(users, "user_id", "left_semi") for side in (old, cells))
    model = update_svd(load_cf_model(spark, folder), before, after, cells.select("user_id", "item_id", "rating"), rank)
    model.save(updated)
    model.user_factors().write.parquet(f"{updated}/user_factors")
    checked.unpersist()


def update_model_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Singular values of the stored CF model and of the same model after the rating feed was taken in."""
    folder = scratch_path(spark, "models")
    store_cf_model(read_valid_ratings(spark, data_dir), f"{folder}/stored")
    update_cf_model(spark, f"{folder}/stored", read_table(spark, data_dir, "rating_lines"), f"{folder}/updated")
    stored = spark.read.parquet(f"{folder}/stored/singular_values").withColumnRenamed("singular_value", "stored_value")
    return spark.read.parquet(f"{folder}/updated/singular_values").join(stored, "dim", "left").select(
        "dim", "stored_value", "singular_value")


def serve_cold_users_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of users without ratings, answered with the taste of others in their occupation."""
    ratings, users, occupations = read_valid_ratings(spark, data_dir), read_users(spark, data_dir), read_occupations(spark, data_dir)
    lists = taste_lists(ratings, users, occupations, read_movies(spark, data_dir), read_genres(spark, data_dir))
    cold = read_requests(spark, data_dir).drop("title").join(ratings.select("user_id").distinct(), "user_id", "left_anti")
    return (cold.join(known_occupations(users, occupations), "user_id").join(F.broadcast(lists), "occupation")
            .select("request_id", "rank", "item_id", "title", "score"))


def suggest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest catalogue title for every requested title that the catalogue lacks as typed."""
    movies = read_movies(spark, data_dir, ["item_id", "title"])
    missing = (read_requests(spark, data_dir).where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n_requests"))
               .join(movies, "title", "left_anti"))
    return missing.join(closest_titles(missing, movies), "title").select("title", "n_requests", "item_id", "suggestion", "distance")
