"""The corpus pipeline and its operators on odd rows, empty tables and columns with clashing names."""

from __future__ import annotations

import re

import pytest

from flickpick.llm.personal_data import redacted
from tests.llm.conftest import prose

CLASHING = ["rated", "leaks", "spans", "mix", "_target", "_size", "_order", "_known", "kept_0"]


def _folder(spark, path, rows: list[tuple]) -> str:
    """A table folder of made-up documents, each with its text's first word in every clashing column."""
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = docs.selectExpr("*", *[f"concat('{c} ', split(text, ' ')[0]) as {c}" for c in CLASHING])
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").where("doc_id = 1").limit(len(rows)).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").limit(len(rows)).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_odd_rows_and_clashing_columns_pass(spark, odd_texts, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(i, "ab"[i % 2] if i % 5 else None, f"w{i} {prose(i, 80)} me{i}@example.org") for i in range(40)]
    rows += rows[:3] + [(None, "a", f"w98 {prose(98, 90)}"), (50, "a", f"w50 {prose(50, 60)} {prose(900, 30)} {prose(51, 60)}")]
    rows += [(100 + i, None, t) for i, t in enumerate(odd_texts)]
    out = pipeline.run(spark, _folder(spark, tmp_path / "t", rows))
    assert out.columns == ["doc_id", "source", "text", *CLASHING]
    got = out.collect()
    assert got and 50 not in {r.doc_id for r in got}
    for r in got:
        assert [r[c] for c in CLASHING] == [f"{c} {r.text.split(' ')[0]}" for c in CLASHING]
        assert "@" not in r.text


def test_empty_tables_give_an_empty_mix(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    assert pipeline.run(spark, _folder(spark, tmp_path / "t", [])).count() == 0


def test_masks_of_many_spans(spark):
    words = [f"é{i} me{i}@example.org" if i % 3 else f"10.0.{i % 256}.1, — ß" for i in range(3000)]  # made-up addresses
    texts = [" ".join(words), " ".join(words[:256]) + " end", "x" * 300 + " a@b.org", None, ""]
    got = redacted(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    plain = lambda t: t and re.sub(r"10\.0\.\d+\.1", "<ip>", re.sub(r"\S+@\S+", "<email>", t))
    assert [r.text for r in got] == [plain(t) for t in texts]
