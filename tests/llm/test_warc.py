"""Archives: exact round trips, revisits, skipped payloads and foreign files."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter

import pytest

from flickpick.llm.warc import WarcReader, archived_pages, read_warc

from .conftest import prose

PAGE = "<p>" + prose(1, 40)


def test_pages_round_trip(spark, tmp_path, odd_texts):
    rows = [(5, "http://a/é\r\nx", PAGE), (3, None, PAGE), (3, "u", PAGE), (None, "u", PAGE), (8, "u", "short"), (9, "u", "short"),
            (None, "u", f"{PAGE}\r\n\r\nWARC/1.1")] + [(20 + i, "u", t) for i, t in enumerate(odd_texts)]
    spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string").write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        again = len(data) >= 100 and bool(same) and page != min(same)
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", min(same) if again else None))
    assert Counter(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == Counter(expected)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0


def test_foreign_archives_and_filters(spark, tmp_path):
    record = lambda kind, body: (f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <{kind}>\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
    records = [record("warcinfo", b"made up"), record("response", b"x" * 100_000), record("request", b"")]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    read = read_warc(spark, str(tmp_path))
    assert Counter((r.record_type, len(r.payload)) for r in read.collect()) == {("warcinfo", 7): 2, ("response", 100_000): 2, ("request", 0): 2}
    wanted = read.where("record_type in ('request', 'warcinfo') and record_id like '<war%'")
    assert [bytes(r.payload) for r in wanted.collect()] == [b"made up"] * 2
    (tmp_path / "c.warc").write_bytes(records[1][:5000])
    with pytest.raises(ValueError, match="cut off"):
        reader = WarcReader(str(tmp_path), True)
        [row for part in reader.partitions() for row in reader.read(part)]
