"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes adds one small table of signed sums; totals are the sum over batches.
Nothing is counted twice when a batch is committed again, and no text is read again when
documents come, go or are revised.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from flickpick.llm.words import slices
from flickpick.session import ship_package

#: How the rank files' texts are split before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "batch string, attempt string, source string, lang string, version string, documents long, tokens long"


def count_tokens(docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """docs with a column tokens, which replaces an existing one: tokens of the whole text, 0 if null.

    ranks_path: a .tiktoken file on this machine; a vocabulary is a few megabytes at most
    and goes to the executors once.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast({base64.b64decode(a): int(b) for a, b in map(bytes.split, file)})
    kept = [c for c in docs.columns if c != "tokens"]

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(os.path.basename(ranks_path), pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for part in slices(batches, text_column):
            counts = [len(encoding.encode_ordinary(text)) if text else 0 for text in part.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts, pa.int64())], names=[*part.schema.names, "tokens"])

    empty = docs.select(*kept, F.lit(0).cast("long").alias("tokens")).schema
    return docs.select(kept).mapInArrow(fold, empty)


def commit(changes: DataFrame, totals_path: str, batch: str, version: str) -> None:
    """Add a batch of changes (sign, source, lang, tokens) to the totals under totals_path.

    sign is 1 for what is there now and -1 for what is no longer: an insert is one row, a
    delete one, a revision two. A null sign or count adds nothing. Committing a batch again,
    after a failure or by mistake, changes nothing: one attempt counts.
    """
    sums = changes.groupBy("source", "lang").agg(F.coalesce(F.sum("sign"), F.lit(0)).cast("long").alias("documents"),
                                                 F.coalesce(F.sum(F.col("sign") * F.col("tokens")), F.lit(0)).cast("long").alias("tokens"))
    marks = {"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex), "version": F.lit(version)}
    sums.withColumns(marks).select([c.split()[0] for c in SCHEMA.split(", ")]).coalesce(1).write.mode("append").parquet(totals_path)


def totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """(source, lang, version, documents, tokens) over all committed batches; groups without documents are left out."""
    sums = spark.read.schema(SCHEMA).parquet(totals_path)
    one = sums.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (sums.join(one, ["batch", "attempt"], "left_semi").groupBy("source", "lang", "version")
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0"))
