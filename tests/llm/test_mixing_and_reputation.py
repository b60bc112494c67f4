"""Targets, copies and verdicts on small rows."""

from __future__ import annotations

from flickpick.llm.mixing import mix
from flickpick.llm.url_reputation import Rule, judge

from .conftest import prose


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, full, open_ = share * sum(sizes.values()), {}, set(order)
    while True:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            return full | {s: left * weight[s] / total for s in open_}
        full |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over


def test_targets_are_met(spark):
    counts = {"b": 400, "a": 90, None: 60, "é": 150, "": 80, "Z": 30}
    rows = [(i, prose(i, 3 + i * 37 % 120), s) for s, n in counts.items() for i in range(n)] + [(None, None, "a"), (7, "", "empty")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    first = mix(table).collect()
    sizes: dict = {}
    for r in first:
        sizes[r.source] = sizes.get(r.source, 0) + r.mix.size
        assert r.mix.copies in (0, 1, 2) and r.mix.size == len((r.text or "").split())
    wanted = plain_targets(sizes)
    for source, size in sizes.items():
        taken = sum(r.mix.copies * r.mix.size for r in first if r.source == source)
        assert all(r.mix.source_size == size and abs(r.mix.target - wanted[source]) < 1e-6 for r in first if r.source == source)
        assert abs(taken - wanted[source]) <= 0.01 * wanted[source]
    assert sorted(map(str, first)) == sorted(map(str, mix(table.repartition(7)).collect()))


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(empty).count() == 0
    assert [r.mix.copies for r in mix(spark.createDataFrame([(1, None, None)], empty.schema)).collect()] == [1]


def test_rules_and_reputation(spark):
    urls = ["https://WWW.Example.ORG/es/1", "http://example.org/en/12?q", "http://notexample.org/es/1", "ftp://a.com/de/x#/fr/", "http://com/fr/",
            "http://org?x", None, "no address", "x://bad.site.net/a://b", "x://unlabelled.site.net", "x://new.other.net/"]
    pages = [(i, u, "h") for i, u in enumerate(urls)] + [(100 + i, f"x://bad.site.net/{i}", "h") for i in range(40)]
    pages += [(200 + i, f"x://h{i % 9}.other.net/{i}", "h") for i in range(90)]
    outcomes = [(100 + i, i % 20 == 0) for i in range(40)] + [(200 + i, i % 10 > 0) for i in range(90)] + [(None, True), (5, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, host string")
    got = {r.id: r for r in judge(table, spark.createDataFrame(outcomes, "id long, good boolean")).collect()}
    assert len(got) == len(pages)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(11)] == [
        ("www.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("notexample.org", "/es/1", "org/", "allow"), ("a.com", "/de/x", "com/de/", "block"), ("com", "/fr/", "com/fr/", "allow"),
        ("org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.site.net", "/a://b", None, "block"),
        ("unlabelled.site.net", "", None, "block"), ("new.other.net", "/", None, "allow")]
    assert all(got[200 + i].verdict == "allow" for i in range(90))
    none = judge(table, spark.createDataFrame([], "id long, good boolean"), rules=(Rule("block", "net", "/"),))
    assert {r.verdict for r in none.where("id >= 100").collect()} == {"block"}
