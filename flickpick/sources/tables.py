"""Typed loaders for the stored tables (Parquet).

Each loader selects only the columns the jobs use, so the scan's ReadSchema is
pruned; filters written downstream are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickpick.functions.columns import is_valid_rating

# The 19 genre flag columns of the catalogue, in flag-position order 0..18.
GENRE_FLAGS = [
    "unlisted", "action", "adventure", "animated", "kids", "comedy", "heist",
    "documentary", "drama", "fantasy", "neo_noir", "horror", "musical", "mystery",
    "romance", "sci_fi", "thriller", "martial_arts", "space_opera",
]

RATING_COLUMNS = ["user_id", "item_id", "rating", "unix_timestamp"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating rows as stored: nulls, out-of-range values and repeats kept."""
    return read_table(spark, data_dir, "ratings").select(*RATING_COLUMNS)


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows on the 1-5 scale, repeats kept (the input of every model)."""
    return valid_ratings(read_ratings(spark, data_dir))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_rating("rating"))


def read_movies(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "movies")
    return df.select(*columns) if columns else df


def read_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genres").select("genre", "position")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests").select("request_id", "user_id", "title")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users").select("user_id", "age", "gender", "occupation", "zip")


def read_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "occupations").select("occupation")


def titles(movies: DataFrame) -> DataFrame:
    return movies.select(F.col("item_id"), F.col("title"))
