"""WARC archives as a Spark data source, written and read in parallel.

Every record is a gzip member of its own. The writer notes each member's length in the gzip
header (the field "sl"), so the reader can parse a record's headers and go on to the next
one without inflating a payload that nobody asked for. Archives without that field, and
uncompressed ones, are read too. Filters on the header columns are applied before payloads.

Files are opened through pyarrow.fs, so a path may be in any store that it knows.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)

from flickpick.session import scratch_path, ship_package

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Header of each column; the last but one is an extension, as a revisit has no payload to measure.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
           "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length"}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 512 << 20
PARTITION_BYTES = 128 << 20
MIN_REVISIT_BYTES = 100


class WarcSource(DataSource):
    """Format "warc". Option payload=false leaves the payload column null and every payload unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added: use mode append")
        return WarcWriter(self.options["path"])


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload, self.filters = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Keeps what the headers can answer and returns the rest."""
        for f in filters:
            if isinstance(f, EqualTo | In | StringStartsWith | IsNotNull) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files by size: small ones together, large ones alone."""
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        out, room = [], 0
        for f in sorted((f for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._"), key=lambda f: -f.size):
            if f.size > room:
                out.append(Files([]))
                room = PARTITION_BYTES
            out[-1].paths.append(f.path)
            room -= f.size
        return out or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        store = fs.FileSystem.from_uri(self.path)[0]
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for record in _records(file):
                    row = {c: record.headers.get(h.lower()) for c, h in HEADERS.items()}
                    row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
                    row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha256:") or None
                    if all(_holds(f, row[f.attribute[0]]) for f in self.filters):
                        yield *row.values(), record.payload() if self.payload else None


def _holds(f: Filter, value) -> bool:
    if value is None or isinstance(f, IsNotNull):
        return value is not None
    if isinstance(f, StringStartsWith):
        return value.startswith(f.value)
    return value in f.value if isinstance(f, In) else value == f.value


class _Record:
    """One record of a file, inflated only as far as it is read."""

    def __init__(self, file, at: int) -> None:
        self.file, self.at, self.data, self.end = file, at, b"", None
        file.seek(at)
        start = file.read(32)
        self.inflate = zlib.decompressobj(31) if start[:2] == b"\x1f\x8b" else None
        if self.inflate and start[3] & 4 and start[12:14] == b"sl":
            self.end = at + struct.unpack("<I", start[16:20])[0]
        file.seek(at)
        while b"\r\n\r\n" not in self.data and self._more(1 << 12):
            pass
        head, found, _ = self.data.partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        self.headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
        self.body = len(head) + 4
        self.length = int(self.headers.get("content-length", 0))
        if not self.inflate:
            self.end = at + self.body + self.length + 4

    def _more(self, size: int) -> bool:
        """Reads on; false at the end of the record or file."""
        if self.inflate and self.inflate.eof:
            return False
        read = self.file.read(size)
        self.data += self.inflate.decompress(read) if self.inflate else read
        return bool(read)

    def payload(self) -> bytes:
        """The block without its HTTP headers."""
        while len(self.data) < self.body + self.length and self._more(max(1 << 12, self.length)):
            pass
        block = self.data[self.body:self.body + self.length]
        if len(block) < self.length:
            raise ValueError(f"the record at byte {self.at} is cut off")
        return block.partition(b"\r\n\r\n")[2] if self.headers.get("content-type", "").startswith("application/http") else block

    def next(self) -> int:
        """Where the next record begins: noted in the header, or else behind the inflated rest."""
        if self.end is None:
            while not self.inflate.eof:
                self.data = b""
                if not self._more(1 << 16):
                    raise ValueError(f"the record at byte {self.at} is cut off")
            self.end = self.file.tell() - len(self.inflate.unused_data)
        return self.end


def _records(file) -> Iterator[_Record]:
    at, size = 0, file.size()
    while at < size:
        record = _Record(file, at)
        yield record
        at = record.next()


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[str, str]]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes hidden files, which get their names when all tasks have succeeded."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        files, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    files.append((f"{root}/.{name}", f"{root}/{name}"))
                    out = store.open_output_stream(files[-1][0], compression=None)
                out.write(_member(_block(row)))
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store = fs.FileSystem.from_uri(self.path)[0]
        for hidden, named in (f for m in messages if m for f in m.files):
            store.move(hidden, named)

    def abort(self, messages: list[Written | None]) -> None:
        store = fs.FileSystem.from_uri(self.path)[0]
        for hidden, _ in (f for m in messages if m for f in m.files):
            store.delete_file(hidden)


def _block(row: dict) -> bytes:
    """The record with its headers; a revisit has no payload."""
    payload = row["payload"] or b""
    body = b"" if row["record_type"] == "revisit" else b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    values = row | {"payload_digest": row["payload_digest"] and f"sha256:{row['payload_digest']}"}
    lines = [f"{h}: {' '.join(str(values[c]).split())}" for c, h in HEADERS.items() if values[c] is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member with both its lengths in the header."""
    squeeze = zlib.compressobj(1, zlib.DEFLATED, -15)
    data = squeeze.compress(record) + squeeze.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H2sH", 12, b"sl", 8)
    return head + struct.pack("<II", len(head) + 8 + len(data) + 8, len(record)) + data + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives under path. Turns on filter push-down for Python sources in the session."""
    ship_package(spark)
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Add archives with records (the columns of SCHEMA) under path; they appear when all are written."""
    ship_package(records.sparkSession)
    records.sparkSession.dataSource.register(WarcSource)
    records.select([f.split()[0] for f in SCHEMA.split(", ")]).write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """A record for each row of pages, payload the html in UTF-8 (null: empty).

    Of equal payloads of at least MIN_REVISIT_BYTES bytes, the smallest id's is a response and
    the others revisit it; if several rows have that id, each is a response. Null ids are larger
    than any other. A record's id is urn:page: and the page's, or urn:page: alone for null.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    first = (rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
             .agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return rows.join(first, "payload_digest", "left").select(
        urn("page").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(again, urn("first")).alias("refers_to"), "payload_digest", "payload_bytes", F.when(~again, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written as archives and read back: sizes and digests of their payloads, and what they revisit.

    Those of responses are measured on the payload read; revisits are read without payloads.
    """
    path = scratch_path(spark, "archives")
    write_warc(page_records(spark.read.parquet(f"{data_dir}/pages.parquet")), path)
    responses = read_warc(spark, path).where("record_type = 'response'").withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    revisits = read_warc(spark, path, payload=False).where("record_type = 'revisit'")
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return responses.unionByName(revisits).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                                  page("refers_to").alias("refers_to"))
