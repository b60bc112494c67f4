"""Reproducible train/test splits with exact sizes.

``randomSplit`` gives only approximately sized sides and depends on the
partitioning. These splits are exact: rows are ordered by a seeded MD5 hash or by
file order. Holdouts and folds only count rows along that order and sort the few
around each cut. Per-user holdouts number only each user's first rows, and mark the
test rows among all others without moving those.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flickpick.functions.columns import file_order, holdout_hash_parts
from flickpick.operators.ordinals import with_part
from flickpick.operators.ranking import top_n
from flickpick.session import checkpoint_dir

UA_PRESET = ("ua", 1, 10, 100000)
UB_PRESET = ("ub", 11, 20, 100000)
# Buckets in which rows are counted: 2^16 of the hash, and the days of about 180 years.
HASH_BUCKET_BITS = 16
LAST_DAY = 65535
# Rows, per test row of a capped per-user holdout, in the days that are looked at first.
FIRST_ROWS_PER_TEST = 4


def random_holdout(ratings: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``split``: the ``ceil(test_fraction * N)`` rows with the smallest hash are test.

    The hash is the first 16 hex digits of MD5('seed:user_id:item_id'); ties go
    by unix_timestamp (nulls first), then rating. Rows equal in all of these are
    identical, so which of them is test does not matter.
    """
    high, low = holdout_hash_parts(seed)
    order = [F.col("_h1").asc(), F.col("_h2").asc(), F.col("unix_timestamp").asc_nulls_first(),
             F.col("rating").asc_nulls_first()]
    hashed = ratings.withColumn("_h1", high).withColumn("_h2", low)
    parts = with_part(hashed, order, F.shiftright("_h1", 32 - HASH_BUCKET_BITS), lambda n: [ceil(test_fraction * n)], "_part")
    return (parts.withColumn("split", F.when(F.col("_part") == 0, "test").otherwise("train"))
            .drop("_h1", "_h2", "_part"))


def kfold(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Add ``fold`` 1..k: fold i is the i-th contiguous block of file order.

    With ordinal o of N rows, fold = floor((o - 1) * k / N) + 1, so fold sizes
    differ by at most one.
    """
    ends = lambda n: [-(-fold * n // k) for fold in range(1, k)]
    return (with_part(ratings, file_order(), day_bucket(), ends, "_part")
            .withColumn("fold", (F.col("_part") + 1).cast("int")).drop("_part"))


def time_holdout(ratings: DataFrame, test_fraction: float = 0.25) -> DataFrame:
    """Add ``split``: the last ``ceil(test_fraction * N)`` rows of file order are test."""
    parts = with_part(ratings, file_order(), day_bucket(), lambda n: [n - ceil(test_fraction * n)], "_part")
    return parts.withColumn("split", F.when(F.col("_part") == 0, "train").otherwise("test")).drop("_part")


def day_bucket(ts: str = "unix_timestamp") -> Column:
    """The day of an event time, for counting along file order: missing times first, far ones together."""
    day = F.floor(F.col(ts) / 86400)
    # greatest and least skip nulls, so missing times are told apart first.
    return F.when(day.isNull(), -1).otherwise(F.greatest(F.lit(0), F.least(F.lit(LAST_DAY), day))).cast("bigint")


def user_holdout(ratings: DataFrame, start: int, stop: int, max_test: int = 0) -> DataFrame:
    """Add ``split``: each user's rows numbered start..stop in file order are test
    candidates, taken in global file order until ``max_test`` rows (no cap when
    ``max_test <= 0``); every other row is train.
    """
    return mark_rows(ratings, user_holdout_tests(ratings, start, stop, max_test), "split", ("test", "train"), small=max_test > 0)


def user_holdout_tests(ratings: DataFrame, start: int, stop: int, max_test: int = 0) -> DataFrame:
    """The test rows of :func:`user_holdout`.

    A user's first rows don't depend on later ones. So with a cap, days are added from the
    first one on only until they hold enough candidates.
    """
    numbered = lambda rows: top_n(rows, ["user_id"], file_order(), stop, rank="_c").where(F.col("_c") >= start).drop("_c")
    if max_test <= 0:
        return numbered(ratings)
    checkpoint_dir(ratings.sparkSession)
    per_day = sorted(tuple(r) for r in ratings.groupBy(day_bucket().alias("day")).count().collect())
    rows, wanted, found = 0, FIRST_ROWS_PER_TEST * max_test, ratings.limit(0)
    for day, n in per_day:
        rows += n
        if rows < wanted and day != per_day[-1][0]:
            continue
        found = numbered(ratings.where(day_bucket() <= day)).checkpoint()
        if found.count() >= max_test:
            break
        wanted = 4 * rows
    first = with_part(found, file_order(), day_bucket(), lambda n: [min(n, max_test)], "_part")
    return first.where(F.col("_part") == 0).drop("_part")


def mark_rows(rows: DataFrame, marked: DataFrame, name: str, values: tuple[str, str], small: bool = False) -> DataFrame:
    """Add ``name``: the first value for as many copies of each row as ``marked`` holds, the second for all others.

    Rows without an equal in ``marked`` stay where they are; with ``small``, ``marked`` is broadcast.
    """
    columns = rows.columns
    wanted = marked.groupBy(*columns).agg(F.count(F.lit(1)).alias("_wanted")).withColumnsRenamed({c: f"_m_{c}" for c in columns})
    wanted = F.broadcast(wanted) if small else wanted
    equal = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in columns])
    others = rows.join(wanted, equal, "left_anti").withColumn(name, F.lit(values[1]))
    copies = (rows.join(wanted, equal).groupBy(*columns, "_wanted").agg(F.count(F.lit(1)).alias("_copies"))
              .select(*columns, "_wanted", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))).alias("_copy")))
    held = copies.withColumn(name, F.when(F.col("_copy") <= F.col("_wanted"), values[0]).otherwise(values[1]))
    return others.unionByName(held.drop("_wanted", "_copy"))


def fold_sides(folded: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """(train, test) of one fold of a :func:`kfold` result."""
    test = folded.where(F.col("fold") == fold).drop("fold")
    train = folded.where(F.col("fold") != fold).drop("fold")
    return train, test


def split_sides(split: DataFrame, column: str = "split") -> tuple[DataFrame, DataFrame]:
    """(train, test) of a split with a train/test label column."""
    return (split.where(F.col(column) == "train").drop(column),
            split.where(F.col(column) == "test").drop(column))
