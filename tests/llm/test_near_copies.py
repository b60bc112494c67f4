"""SimHash groups against a pairwise version on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from flickpick.llm.components import components
from flickpick.llm.near_copies import document_groups, fingerprints, near_groups

from .conftest import prose


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprints_of_odd_texts(spark, odd_texts):
    rows = list(enumerate(odd_texts))
    got = {r.id: r.fingerprint % 2**64 for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: plain_fingerprint(t) for k, t in rows}


def test_groups_match_all_pairs(spark):
    pick = random.Random(5)
    prints = {}
    for centre in [pick.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]:
        for _ in range(9):
            flipped = centre
            for _ in range(pick.randint(0, 4)):
                flipped ^= 1 << pick.randrange(64)
            prints[len(prints)] = flipped
    signed = [(k, v - 2**64 if v >= 2**63 else v) for k, v in prints.items()]
    for bits in (0, 1, 2):
        got = near_groups(spark.createDataFrame(signed, "id long, fingerprint long"), bits)
        assert {r.id: r.component_id for r in got.collect()} == plain_groups(prints, bits)


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select((F.col("id") * 7 % 301).alias("a"), ((F.col("id") + 1) * 7 % 301).alias("b"))
    assert {r.root for r in components(edges).collect()} == {0}


def test_documents_with_null_ids_and_no_rows(spark, tmp_path):
    text = prose(3, 80)
    rows = [(5, text, 1), (None, text, 2), (3, text, 3), (3, text, 3), (None, prose(4, 80), 4), (9, None, 5), (8, " ", 6)]
    table = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")  # an extra column with a clashing name
    table.write.parquet(f"{tmp_path}/a/documents.parquet")
    got = [(r.doc_id, r.component_id) for r in document_groups(spark, f"{tmp_path}/a").collect()]
    assert Counter(got) == Counter([(5, 3), (None, 3), (3, 3), (3, 3), (None, None), (9, 8), (8, 8)])
    table.limit(0).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert document_groups(spark, f"{tmp_path}/b").count() == 0
