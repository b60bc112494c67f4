"""Spans of personal data against plain patterns; contexts that reveal other identifiers.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

from flickpick.llm.personal_data import find_personal_data, personal_data_spans, redacted

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


@cache
def plain(text: str | None) -> list[tuple]:
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return sorted(out)


TEXTS = [
    "write to jo.d+x@mail.example.com_b@c.de or a@b, 1.2.3.4.5.6.7.8 and 10.0.0.256 0010.000000255.1.1",
    "😀 é 4349 0009-8623 1 4349000490986231 434900049098623199999 4532015112830366 +1 (269) 555-3296, +12 +44 20 7946 0958 9",
    "4532015112830366 4532015112830366", "5 4532015112830366", "x@y.z@w.v", "@a.b", "+1+2 3456789012", "1 " * 9000, "a" * 90_000 + "@",
    " ".join(f"10.1.{i % 300}.7 u{i}@x.org" for i in range(900)), "1234-5678", None, "",
]


def test_spans_match_plain_patterns(spark, odd_texts, tmp_path):
    rows = list(enumerate(TEXTS + odd_texts))
    rows += [(None, TEXTS[0]), (3, TEXTS[1])]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = sorted((str(k), hashlib.sha256(",".join(s for *_, s in plain(t)).encode()).hexdigest(), len(plain(t))) for k, t in rows)
    got = [(str(r.doc_id), r.base_sha256, r.n_email + r.n_ip + r.n_card + r.n_phone) for r in personal_data_spans(spark, str(tmp_path)).collect()]
    assert sorted(got) == expected


def test_context_reveals_unseen_identifier(spark):
    rows = [(i, f"the meeting contact: user{i}@example.org will be the one") for i in range(8)]
    rows += [(50, "Contact: jd-44719x of the office"), (51, "the version 1.22.333 of the tool")]
    got = {r.id: r.text for r in redacted(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert got[50] == "Contact: <identifier> of the office"
    assert got[51] == rows[-1][1]
    assert got[3] == "the meeting contact: <email> will be the one"


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "id long, text string")).count() == 0


def test_keys_are_masked_and_reveal_others(spark):
    """Made-up keys. What mostly stands before them then reveals a shorter one."""
    key = lambda i: f"{i:02d}{'0a1b2c3d4e' * 4}"[:40]
    texts = [f'so token = "{key(i)}" it said' for i in range(9)] + ["token = pw12345x and", "x" * 50 + " 12345678901234567890123456789012345", None]
    got = [r.text for r in redacted(spark.createDataFrame([*enumerate(texts)], "id long, text string")).orderBy("id").collect()]
    assert got[:9] == ['so token = "<secret>" it said'] * 9
    assert got[9:] == ["token = <identifier> and", *texts[10:]]


def test_found_identifiers_reveal_others_and_are_masked_everywhere(spark):
    """Made-up account names. Those behind "contact:" also stand behind "handle", which then reveals one more."""
    rows = [f"contact: user{i}@example.org is it" for i in range(12)] + [f"contact: acct-{i}4719 is it" for i in range(4)]
    rows += [f"the handle acct-{i}4719 was used" for i in range(4)] + ["the handle zz-90817 was used", "so acct-34719 and zz-90817 met", "so ab-55123 left"]
    got = [r.text for r in redacted(spark.createDataFrame([(t,) for t in rows], "text string")).collect()]
    expected = ["contact: <email> is it"] * 12 + ["contact: <identifier> is it"] * 4 + ["the handle <identifier> was used"] * 5
    assert sorted(got) == sorted(expected + ["so <identifier> and <identifier> met", rows[-1]])
