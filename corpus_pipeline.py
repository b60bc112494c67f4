"""From raw documents to a training mix, in five stages.

Poor texts go first, as they cost every later stage time; then near copies, so that a
leaked benchmark item is looked for once; then documents with benchmark items. Personal
data is masked in what is left, and the mix is drawn last, from final texts.

Each stage takes (spark, docs, tables folder) and returns a DataFrame with the columns of
documents. run() writes every stage's result to the shared checkpoint folder and reads it
again, so a lost executor costs no more than the stage it worked on. Columns that no stage
reads come back unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from flickpick.llm import benchmark_leaks, mixing, near_copies, personal_data, quality_rules
from flickpick.llm.tables import stored


READ = ("doc_id", "source", "text")


def keeps_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage, with columns that it doesn't read renamed meanwhile, so that its operator's columns replace none."""
    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in READ else f"kept_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)
    return renamed


@keeps_columns
def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Null and toxic texts go."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    models = quality_rules.train_all(docs, labels, quality_rules.LABELS)
    return quality_rules.rate(docs, models["quality"], toxic=models["toxic"]).where("rated.kept").select(docs.columns)


@keeps_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Null ids are larger than any other, and rows that repeat an id and text count as one.
    """
    key = ["_order", "_content"]
    keyed = docs.withColumns({"_order": F.coalesce("doc_id", F.lit(2**63 - 1)), "_content": F.xxhash64("text")})
    prints = stored(near_copies.fingerprints(keyed.select(F.struct(*key).alias("id"), "text"), "id"), "fingerprints")
    first = near_copies.near_groups(prints).where("id = component_id").select("id.*")
    return keyed.join(first, key, "left_semi").dropDuplicates(key).select(docs.columns)


@keeps_columns
def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


@keeps_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redacted(docs)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    mixed = mixing.mix(docs)
    return mixed.withColumn("mix", F.explode(F.array_repeat("mix", F.col("mix.copies")))).select(docs.columns)


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents table under sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
