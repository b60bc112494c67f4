"""Raw data sets read by path: headerless text files as they are handed over.

Ratings are UTF-8 text with tab-separated fields, the catalogue ISO-8859-1 text with fields
separated by pipes. Lines end at line feeds alone, nothing is quoted or escaped, and every other
character belongs to its field, spaces and carriage returns too. Empty fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flickpick.sources.feeds import FLAG_FIELDS, MOVIE_FIELDS, decode_latin1


def read_fields(spark: SparkSession, path: str, separator: str, latin1: bool = False) -> DataFrame:
    """The lines of a file or folder as one column ``fields``, an array of text with nulls for empty fields."""
    line = F.col("value")
    if latin1:
        line = decode_latin1(line.cast("binary"))
    parts = F.split(line, separator, -1)
    return (spark.read.text(path, lineSep="\n")
            .select(F.transform(parts, lambda field: F.when(field != "", field)).alias("fields")))


def read_ratings_file(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, item_id, rating, unix_timestamp); fields that are no whole numbers are null."""
    types = {"user_id": "bigint", "item_id": "bigint", "rating": "int", "unix_timestamp": "bigint"}
    return read_fields(spark, path, "\t").select(*[_number(i, t).alias(name) for i, (name, t) in enumerate(types.items())])


def read_movies_file(spark: SparkSession, path: str) -> DataFrame:
    """(item_id, title, release_date, video_release_date, url, genre_flags), the flags in file order."""
    texts = ["title", "release_date", "video_release_date", "url"]
    flags = F.array(*[_number(i, "int") for i in range(MOVIE_FIELDS - FLAG_FIELDS, MOVIE_FIELDS)])
    return read_fields(spark, path, r"\|", latin1=True).select(
        _number(0, "bigint").alias("item_id"), *[F.get("fields", i).alias(name) for i, name in enumerate(texts, 1)], flags.alias("genre_flags"))


def _number(field: int, type_name: str) -> Column:
    return F.get("fields", field).try_cast(type_name)


def load_data_folder(spark: SparkSession, folder: str, ratings: str = "ratings.tsv", movies: str = "movies.txt") -> DataFrame:
    """Every rating in ``folder`` whose movie is in its catalogue, with the movie's fields."""
    return read_ratings_file(spark, f"{folder}/{ratings}").join(read_movies_file(spark, f"{folder}/{movies}"), "item_id").select(
        "user_id", "item_id", "rating", "unix_timestamp", "title", "release_date", "video_release_date", "url", "genre_flags")
