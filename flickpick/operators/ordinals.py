"""Exact row ordinals in a global or per-key order, without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the order (plus a random tie-breaker, so a
hot key or a mass of identical rows still spreads over many partitions), each
partition is sorted, and ``monotonically_increasing_id`` yields the partition id
and the local position. A small table of per-partition (and per-key) counts turns
those into exact ordinals. Only that table of counts is windowed, and it has one
row per partition and key.

Where only a few cuts in the order matter, :func:`with_part` counts rows by bucket and
orders those buckets alone that hold a cut.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flickpick.session import checkpoint_dir, shuffle_partitions

_LOCAL_BITS = 33


def with_ordinal(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
                 name: str = "ordinal", unique: bool = False, seed: int = 17,
                 num_partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order_by`` within ``partition_by``.

    ``unique=True`` promises the order has no ties (for example it ends in a
    key column); then no tie-breaker is needed. Otherwise ties (rows equal in the
    order) get distinct, arbitrary positions. Either way the ordered layout is
    checkpointed to the shared checkpoint folder: positions and the counts that
    they are offset by come from one layout, also after an executor is lost.
    ``total`` names an optional column holding the row count of the row's key
    (of the whole input without ``partition_by``).
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    keys = [F.col(c).asc_nulls_first() for c in partition_by]
    order = keys + list(order_by)
    work = df
    if not unique:
        work = work.withColumn("_tie", F.rand(seed))
        order = order + [F.col("_tie").asc()]
    ranged = work.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    indexed = (ranged
               .withColumn("_pid", F.shiftright(mid, _LOCAL_BITS))
               .withColumn("_loc", mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    checkpoint_dir(spark)
    indexed = indexed.checkpoint(eager=True)
    stats = indexed.groupBy("_pid", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_loc").alias("_first"))
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    extra = []
    if total:
        stats = stats.withColumn(total, F.sum("_n").over(Window.partitionBy(*partition_by)))
        extra = [total]
    stats = stats.select("_pid", *partition_by, "_offset", "_first", *extra)
    joined = _null_safe_join(indexed, stats, ["_pid", *partition_by])
    out = joined.withColumn(name, (F.col("_offset") + F.col("_loc") - F.col("_first") + 1).cast("bigint"))
    drop = ["_pid", "_loc", "_offset", "_first"] + ([] if unique else ["_tie"])
    return out.drop(*drop)


def with_part(df: DataFrame, order_by: Sequence[Column], bucket: Column, cuts: Callable[[int], Sequence[int]],
              name: str = "part") -> DataFrame:
    """Add ``name``: how many of the cuts lie before the row in ``order_by``.

    ``cuts`` takes the number of rows and returns positions: a cut at c lies after the c-th row.
    ``bucket`` is a whole number that never falls along the order, with a bounded number of values.
    Rows are counted by bucket; only buckets that a cut splits are ordered, and all others get
    their part by comparing buckets. Among rows equal in the order, any may come first.
    """
    marked = df.withColumn("_bucket", bucket)
    counts = sorted(tuple(r) for r in marked.groupBy("_bucket").count().collect())
    ends = list(accumulate(n for _, n in counts))
    if not counts:
        return df.withColumn(name, F.lit(0))
    split, before = [], []
    for cut in cuts(ends[-1]):
        at = next((i for i, end in enumerate(ends) if end >= cut), len(ends) - 1)
        inside = cut - (ends[at] - counts[at][1])
        split.append((counts[at][0], inside, inside < counts[at][1]))
        before.append(F.col("_bucket") > counts[at][0])
    total = lambda tests: reduce(Column.__add__, [t.cast("int") for t in tests], F.lit(0))
    edges = sorted({b for b, _, cuts_through in split if cuts_through})
    whole = marked.where(~F.col("_bucket").isin(edges)).withColumn(name, total(before))
    if not edges:
        return whole.drop("_bucket")
    placed = with_ordinal(marked.where(F.col("_bucket").isin(edges)), order_by, partition_by=["_bucket"], name="_place")
    inner = [(F.col("_bucket") > b) | ((F.col("_bucket") == b) & (F.col("_place") > inside)) for b, inside, _ in split]
    return whole.unionByName(placed.withColumn(name, total(inner)).drop("_place")).drop("_bucket")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r{c}")
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"_r{c}" for c in cols])
