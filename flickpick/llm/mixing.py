"""Mixing sources to target amounts of words by entropy balancing.

Every source gets a target, and every document a rate: how often the mix should take it.
Among all rates that meet the targets, entropy balancing takes those closest to taking
each document once. They are 2 / (1 + exp(-tilt * x)), with one tilt for a source and x
growing slowly with the document's length, so a large source gives up some long documents
before its short ones. The tilts solve the convex dual by Newton steps, each a Spark
aggregation over document lengths. Rates then become whole copies: documents take up their
next copy in a random but fixed order until the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flickpick.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
LENGTH_POWER = 0.25
TOLERANCE = 1e-3  # the queue of copies makes up the rest
MAX_STEP = 4.0
BINS = 1024
FILLS = 3


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """docs with a column mix: (copies, size, source_size, target).

    size is the text's number of words (0 if null). Sources in the order of their names,
    null last, weigh as weights say, in turn, and share `share` of all words by weight; a
    target stops at twice its source's words, and what is left goes to the others. copies
    is 0, 1 or 2. Reruns agree. Rows with the same id and text have the same number of
    copies, so a source made of few such rows may miss its target by one group of them.
    An existing column mix is replaced; all others stay, whatever their names.
    """
    columns = [c for c in docs.columns if c != "mix"]
    own = {c: f"doc_{i}" for i, c in enumerate(columns)}
    marked = docs.drop("mix").toDF(*own.values()).withColumns({
        "_size": F.coalesce(F.regexp_count(own[text_column], F.lit(WORD)), F.lit(0)).cast("long"),
        "_group": F.coalesce(F.concat(F.lit("="), F.col(own[source_column]).cast("string")), F.lit("")),
        "_key": F.xxhash64(own[id_column], own[text_column])})
    sizes = stored(marked.select(F.col("_size").alias("size"), F.col("_group").alias("group"), F.col("_key").alias("key")), "sizes")
    plan = whole_copies(sizes, tilts(sizes, targets(sizes, weights, share)))
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns])
    size, key = F.col("_size"), F.col("_key")
    offers = [F.when(F.struct(_place(k, size, key, "_"), key) <= F.struct("_cut.place", "_cut.key"), 1).otherwise(0) for k in (1, 2)]
    copies = F.when(size == 0, 1).otherwise(offers[0] + offers[1] + F.array_contains("_filled", key).cast("int"))
    joined = marked.join(plan, "_group")
    return joined.select(*[F.col(name).alias(c) for c, name in own.items()], F.struct(
        copies.alias("copies"), size.alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target")).alias("mix"))


def targets(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """(group, source_size, mean_size, target) for each source of sizes (group, size)."""
    everything = Window.partitionBy(F.lit(0))  # one row for each source
    before = everything.orderBy("fill", "group").rowsBetween(Window.unboundedPreceding, -1)
    order = everything.orderBy(F.col("group") == "", "group")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    most = F.col("source_size") * float(MOST)
    filled = (sizes.groupBy("group").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
              .withColumn("weight", weight).withColumn("fill", most / F.col("weight")))
    # Sources fill up in the order of `fill`; the level at which the rest share what is left is the highest.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (filled.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("group", "source_size", "mean_size", F.least(most, F.col("weight") * F.col("level")).alias("target")))


def _rate(tilt: Column, size: Column, mean: Column) -> Column:
    return MOST / (1 + F.exp(-tilt * F.pow(size / mean, F.lit(LENGTH_POWER))))


def tilts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """plan with the tilt of each source at which its rates meet the target.

    Newton steps, kept between the tilts known to be too low and too high.
    """
    lengths = stored(sizes.where("size > 0").groupBy("group", "size").agg(F.count("*").alias("n")), "lengths")
    state = stored(plan.withColumns({"tilt": F.lit(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf")),
                                     "done": (F.col("target") <= 0) | (F.col("target") >= MOST * F.col("source_size"))}), "tilts")
    while state.where("not done").limit(1).count():
        rate, x = F.col("rate"), F.pow(F.col("size") / F.col("mean_size"), F.lit(LENGTH_POWER))
        sums = (lengths.join(state.where("not done").select("group", "tilt", "mean_size"), "group")
                .withColumn("rate", _rate(F.col("tilt"), F.col("size"), F.col("mean_size")))
                .groupBy("group").agg(F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                                      F.sum(F.col("n") * F.col("size") * x * rate * (1 - rate / MOST)).alias("slope")))
        off = F.col("taken") - F.col("target")
        step = F.greatest(F.lit(-MAX_STEP), F.least(F.lit(MAX_STEP), off / F.greatest("slope", F.lit(1e-12))))
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off < 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") - step
        moved = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = F.abs(off) <= TOLERANCE * F.col("target")
        state = stored(state.join(sums, "group", "left").select(
            "group", "source_size", "mean_size", "target",
            F.when(F.col("done") | done, F.col("tilt")).otherwise(moved).alias("tilt"),
            F.coalesce(low, "low").alias("low"), F.coalesce(high, "high").alias("high"),
            (F.col("done") | F.coalesce(done, F.lit(True))).alias("done")), "tilts")
    return state.drop("low", "high", "done")


def _place(copy: int, size: Column, key: Column, prefix: str = "") -> Column:
    """Where the document's first or second copy stands in its source's queue."""
    rate = F.when(F.col(f"{prefix}target") <= 0, 0.0).when(
        F.col(f"{prefix}target") >= MOST * F.col(f"{prefix}source_size"), float(MOST)).otherwise(
        _rate(F.col(f"{prefix}tilt"), size, F.col(f"{prefix}mean_size")))
    return copy - rate - F.pmod(F.xxhash64(key), F.lit(1 << 40)) / float(1 << 40)


def whole_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """plan with cut (place, key), the last copy taken of each source's queue, and filled,
    the keys of a few later ones that fit into what is left.

    The queue is summed by bins first; only the copies of the bin that holds the cut are ordered.
    """
    joined = sizes.where("size > 0").join(plan, "group")
    size, key = F.col("size"), F.col("key")
    queue = joined.select("group", "size", "key", "target", F.explode(F.array(*[_place(k, size, key) for k in (1, 2)])).alias("place"))
    queue = queue.withColumn("bin", F.floor(F.col("place") * (BINS // 4)))
    so_far = Window.partitionBy("group").orderBy("bin")
    bins = (queue.groupBy("group", "bin").agg(F.sum("size").alias("words"), F.first("target").alias("target"))
            .withColumn("total", F.sum("words").over(so_far)))
    last = bins.where("total > target").groupBy("group").agg(F.min_by(F.struct("bin", (F.col("total") - F.col("words")).alias("before")), "bin").alias("last"))
    edge = queue.join(last, "group").where("bin = last.bin")
    in_order = Window.partitionBy("group").orderBy("place", "key")
    reached = edge.withColumn("total", F.col("last.before") + F.sum("size").over(in_order))
    cut = reached.where("total <= target").groupBy("group").agg(F.max(F.struct("place", "key", F.col("total").cast("double").alias("total"))).alias("cut"))
    everything = F.struct(F.lit(float(MOST)).alias("place"), F.lit(2**63 - 1).alias("key"), F.col("target").alias("total"))
    start = F.struct((F.col("last.bin") / (BINS // 4)).alias("place"), F.lit(-(2**63)).alias("key"), F.col("last.before").cast("double").alias("total"))
    state = plan.join(last, "group", "left").join(cut, "group", "left").select(
        *plan.columns, F.when(F.col("last").isNull(), everything).otherwise(F.coalesce(
            "cut", start)).alias("cut"))
    state = stored(state.withColumns({"left": F.col("target") - F.col("cut.total"), "filled": F.array().cast("array<bigint>")}), "cuts")
    later = stored(queue.drop("target").join(state.select("group", "cut"), "group")
                   .where("(place, key) > (cut.place, cut.key) and place <= cut.place + 0.25")
                   .groupBy("group", "key").agg(F.sum("size").alias("size")), "later")
    for _ in range(FILLS):
        best = (later.join(state.select("group", "left", "filled"), "group")
                .where((F.col("size") <= F.col("left")) & ~F.array_contains("filled", F.col("key")))
                .groupBy("group").agg(F.max(F.struct("size", "key")).alias("best")))
        state = stored(state.join(best, "group", "left").select(
            *plan.columns, "cut", (F.col("left") - F.coalesce("best.size", F.lit(0))).alias("left"),
            F.when(F.col("best").isNull(), F.col("filled")).otherwise(F.array_append("filled", F.col("best.key"))).alias("filled")), "cuts")
    return state.drop("left")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
