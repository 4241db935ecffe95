"""Writing web pages to WARC archives and reading archives back, damaged ones included.

Each record is its own gzip member.  The reader checks every record; where a check fails it
looks for the next place at which a whole valid record begins, goes on from there, and
reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import scratch_location

log = logging.getLogger(__name__)

VERSION = b"WARC/1.1\r\n"
_GZIP = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD_SCHEMA = """archive string, position bigint, stop bigint, record_type string, record_id string,
target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary, problem string"""


def plan_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the page that stores the same payload, or null for one stored itself.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest
    ``page_id`` stores it.  A null ``html`` is an empty payload.  Repeated rows stay one
    record each, and a page without an id always stores its own payload.
    """
    same = F.when(F.octet_length("html") >= min_bytes, F.sha2("html", 256))
    keys = pages.select("page_id", same.alias("same")).filter("page_id is not null and same is not null").distinct()
    stored_by = keys.groupBy("same").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = keys.join(stored_by, "same").filter("page_id < refers_to").select("page_id", F.col("same").alias("_same"), "refers_to")
    return pages.drop("refers_to").withColumn("_same", same).join(revisits, ["page_id", "_same"], "left").drop("_same")


def _clean(uri: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)


def record_bytes(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit without the payload."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    name = b"urn:page:" + (b"unknown" if page_id is None else b"%d" % page_id)
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    block = _HTTP % len(payload) + (payload if refers_to is None else b"")
    fields = [
        b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"),
        b"WARC-Record-ID: <" + name + b">",
        b"WARC-Date: " + date.encode(),
        b"WARC-Target-URI: " + (_clean(url).encode("utf-8", "surrogatepass") if url else name),
        b"WARC-Payload-Digest: sha1:" + digest,
        b"WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()),
        b"Content-Type: application/http;msgtype=response",
        b"Content-Length: %d" % len(block),
    ]
    if refers_to is not None:
        fields += [b"WARC-Refers-To: <urn:page:%d>" % refers_to,
                   b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + b"\r\n".join(fields) + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, records_per_archive: int = 20_000, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write one record for each row (``page_id``, ``url``, ``html``, ``refers_to``) below ``path``.

    Spark's text writer stores the files, so any file system that Spark reaches will do and
    a repeated task leaves no second copy.  It ends each record with a zero byte, which gzip
    readers skip as padding between members.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c] for c in ("page_id", "url", "html", "refers_to")]
            for at in range(0, len(batch), 500):
                rows = zip(*[c.slice(at, 500).to_pylist() for c in columns], strict=True)
                yield pa.RecordBatch.from_pydict({"record": pa.array([record_bytes(*r, date) for r in rows], pa.binary())})

    (pages.select("page_id", "url", "html", "refers_to").mapInArrow(build, "record binary")
     .select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_archive).text(path))


def _parse(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | str:
    """The record at ``at``: where it stops, its fields and block; or what is wrong with it."""
    if data[at: at + 3] == _GZIP:
        unpack = zlib.decompressobj(31)
        parts, place = [], at
        try:
            while not unpack.eof and place < len(data):
                parts.append(unpack.decompress(data[place: place + 65536]))
                place += 65536
        except zlib.error:
            return "damaged gzip member"
        if not unpack.eof:
            return "truncated gzip member"
        record, stop = b"".join(parts), min(place, len(data)) - len(unpack.unused_data)
        found = _fields(record, 0)
        if isinstance(found, str):
            return found
        return (stop, *found[1:]) if found[0] == len(record) else "bytes after the record in its gzip member"
    return _fields(data, at)


def _fields(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | str:
    if not _START.match(data, at) or data[at: at + 3] == _GZIP:
        return "no version line"
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return "endless header"
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdigit():
        return "no content length"
    stop = end + 4 + int(fields["content-length"])
    block = data[end + 4: stop]
    if data[stop: stop + 4] != b"\r\n\r\n":
        return "wrong content length"
    kind, _, digest = fields.get("warc-block-digest", "").partition(":")
    if kind == "sha1" and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest:
        return "wrong block digest"
    return stop + 4, fields, block


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(start, stop, fields, block) of each valid record; for a gap fields is None and block says why."""
    at, size = 0, len(data)
    while at < size:
        if data[at] == 0:  # padding between members
            at += 1
            continue
        found = _parse(data, at)
        if not isinstance(found, str):
            yield (at, *found)
            at = found[0]
            continue
        start, why = at, found
        while True:
            m = _START.search(data, at + 1)
            at = m.start() if m else size
            if m is None or not isinstance(_parse(data, at), str):
                break
        yield start, at, None, why.encode()


def _row(archive: str, start: int, stop: int, fields: dict[str, str] | None, block: bytes) -> dict:
    row = dict.fromkeys(("record_type", "record_id", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"))
    row |= {"archive": archive, "position": start, "stop": stop}
    if fields is None:
        log.warning("%s: quarantined bytes %d to %d: %s", archive, start, stop, block.decode())
        return row | {"problem": block.decode()}
    head, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    try:
        stated = base64.b32decode(digest).hex() if kind == "sha1" else None
    except ValueError:
        stated = None
    return row | {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"), "payload": None if revisit else body,
        "payload_bytes": int(length[1]) if revisit and length else len(body),
        "payload_digest": stated if revisit else hashlib.sha1(body).hexdigest()}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record in the archives at ``path``, and one for each damaged stretch.

    ``problem`` is null for records; for a quarantined gap it says what was wrong, and
    ``position`` and ``stop`` give its bytes.  Gaps are also logged.  A revisit has no
    payload; its size and digest are those of the payload it refers to.
    """
    shape = spark.createDataFrame([], RECORD_SCHEMA).schema
    names = shape.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64() if n in ("position", "stop", "payload_bytes") else pa.binary() if n == "payload" else pa.string() for n in names]
        schema = pa.schema(list(zip(names, types, strict=True)))
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(_row(archive.as_py(), *found))
                    size += len(found[3])
                    if size > 16 << 20 or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, shape)


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write pages to archives, equal payloads once, and return the records read back.

    A damaged stretch in archives just written is an error.
    """
    path = path or scratch_location(pages.sparkSession, "archives")
    write_archives(plan_revisits(pages), path)
    return without_gaps(read_archives(pages.sparkSession, path))


def without_gaps(records: DataFrame) -> DataFrame:
    """``records`` as they are; reading them fails at the first quarantined gap."""
    gap = F.format_string("%s: damaged from byte %d to %d: %s", "archive", "position", "stop", "problem")
    return records.filter(F.when(F.col("problem").isNull(), True).otherwise(F.raise_error(gap).cast("boolean")))
