"""Reusable column expressions.

These stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared after rounding to this many decimals, so that float noise
# from different summation orders never reorders two equal scores; ties then
# fall to ascending item_id.
SCORE_DECIMALS = 9


def is_valid_rating(rating: str | Column = "rating", low: int = 1, high: int = 5) -> Column:
    """True for a rating on the 1-5 scale; null and out-of-range ratings are false.

    Written as IS NOT NULL plus two comparisons so the Parquet reader receives
    all three as pushed filters and can skip row groups by their statistics.
    """
    col = F.col(rating) if isinstance(rating, str) else rating
    return col.isNotNull() & (col >= low) & (col <= high)


def file_order(ts: str = "unix_timestamp") -> list[Column]:
    """The canonical "file order" of rating rows.

    Rating files carry no row order a distributed reader can keep, so file order
    is defined on the values: event time with missing times first, then user,
    item and rating. Rows equal in all four are interchangeable.
    """
    return [F.col(ts).asc_nulls_first(), F.col("user_id").asc(),
            F.col("item_id").asc(), F.col("rating").asc_nulls_first()]


def holdout_hash_parts(seed: int, user: str = "user_id", item: str = "item_id") -> tuple[Column, Column]:
    """MD5 of ``'seed:user:item'``; its first 16 hex digits as two 32-bit halves.

    Ordering by (high, low) equals ordering by the unsigned 64-bit number the 16
    digits spell, and both halves fit a signed bigint, so no decimal math is needed.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(user).cast("string"),
                               F.col(item).cast("string")))
    high = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    low = F.conv(F.substring(digest, 9, 8), 16, 10).cast("bigint")
    return high, low


def score_key(score: str | Column = "score") -> Column:
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, SCORE_DECIMALS)


def tie_ordered_desc(score: str = "score", item: str = "item_id") -> list[Column]:
    """Descending rounded score, then ascending item id."""
    return [score_key(score).desc(), F.col(item).asc()]


def epoch_to_instant(seconds: str | Column) -> Column:
    """UTC instant of epoch seconds; null when out of the timestamp range."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    # timestamp_seconds overflows past year 294247; bound to years 1..9999.
    in_range = col.between(-62135596800, 253402300799)
    return F.when(in_range, F.timestamp_seconds(col))
