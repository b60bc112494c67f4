"""The language model, quality rules, benchmark leaks, token totals and pipeline on small rows."""

from __future__ import annotations

import base64
import math
import random
import re

import pytest
from flickpick.llm.quality_rules import FEW_WORDS, rate, train
from flickpick.llm.token_counts import commit, count_tokens, totals

from .conftest import prose


def test_quality_rules_on_held_out_rows(spark, odd_texts):
    junk = lambda i: " ".join(w.upper() + random.Random(i).choice(["!!", "###"]) for w in prose(i, 70).split())
    rows = [(i, junk(i) if i % 2 else prose(i, 70)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train(docs, spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, quality int"))
    kept = {r.doc_id: r.rated.kept for r in rate(docs, model).where("doc_id >= 200").collect()}
    assert sum(kept[i] == (i % 2 == 0) for i in kept) >= 0.98 * len(kept)
    odd = spark.createDataFrame([*enumerate(odd_texts), (99, "a b c\n\n a b c\na b c # é")], docs.schema)
    got = {r.doc_id: r.rated for r in rate(odd, None).collect()}
    assert len(got) == len(odd_texts) + 1
    assert (got[99].n_words, got[99].word_chars, got[99].n_symbols, got[99].n_dup_lines, got[99].n_repeat_words) == (11, 11, 1, 0, 9)
    assert got[6].n_repeat_words == 500 and not got[6].kept and got[8].kept


def test_toxic_texts_go_though_called_good(spark):
    """Made-up insults, eight in every other text of 400 words; every text is labelled good."""
    insult = lambda i: " ".join(random.Random(i).choice(["grubface", "slimehead", "rotbrain"]) if k % 50 == 25 else w for k, w in enumerate(prose(i, 400).split()))
    docs = spark.createDataFrame([(i, insult(i) if i % 2 else prose(i, 400)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(200)], "doc_id long, quality int, toxic int")
    model, toxic = train(docs, labels), train(docs, labels, label="toxic", power=FEW_WORDS)
    kept = {r.doc_id: r.rated.kept for r in rate(docs, model, toxic=toxic).where("doc_id >= 200").collect()}
    assert sum(kept[i] == (i % 2 == 0) for i in kept) >= 0.98 * len(kept)


def test_token_totals_follow_changes(spark, tmp_path):
    ranks = [bytes([i]) for i in range(256)] + [b"ab", b" ab"]
    (tmp_path / "tiny.tiktoken").write_bytes(b"\n".join(base64.b64encode(r) + b" %d" % i for i, r in enumerate(ranks)))
    docs = spark.createDataFrame([(1, "ab ab", "a", 9), (2, None, "a", 9), (3, "é", None, 9)], "id long, text string, source string, tokens int")
    counted = count_tokens(docs, str(tmp_path / "tiny.tiktoken"))
    assert {r.id: r.tokens for r in counted.collect()} == {1: 2, 2: 0, 3: 2}
    changes = counted.selectExpr("1 as sign", "source", "'en' as lang", "tokens")
    for batch, part in (("a", changes), ("a", changes), ("b", changes.where("source is null").selectExpr("-1 as sign", "source", "lang", "tokens"))):
        commit(part, f"{tmp_path}/totals", batch, "tiny")
    assert [tuple(r) for r in totals(spark, f"{tmp_path}/totals").collect()] == [("a", "en", "tiny", 2, 2)]


def test_pipeline(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline")
    out = pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert out.columns == docs.columns
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
