"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file begins with a version block that names the fields of its record
headers; every record is one such line and a body of the declared length. The
converter reads headers by those names, synthesises what WARC adds (record
ids, ISO timestamps, types and digests) and stores equal payloads once: one
record is the response, the others are revisits that refer to it.

Payloads are parsed one record at a time and written by Spark's text writer,
whose line separator is the end of a WARC record, so archives can be in any
store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bloom import matched_rows
from tidewater.session import fresh_dir

#: Header fields of version 1, for archives whose version block names none.
ARC_FIELDS = "URL IP-address Archive-date Content-type Archive-length"
#: Fields whose values have a known form; others are single words.
ARC_VALUES = {
    "url": r"[^ ].*?", "ip-address": r"[0-9a-fA-F.:]+|-", "archive-date": r"[0-9]{4,17}", "content-type": r".*?",
    "archive-length": r"[0-9]+",
}
HEADER_BYTES = 1 << 16
WARC_END = b"\r\n\r\n"
#: Bytes of records that are passed on at a time.
BATCH_BYTES = 4 << 20

RECORD = (
    "record_id string, uri string, ip string, date string, content_type string, http_header binary, payload binary,"
    " payload_bytes long, payload_digest string, position long, truncated boolean"
)


def opened(content: bytes) -> BinaryIO:
    """An archive's content as a stream, unpacked if it is gzipped."""
    stream = io.BytesIO(content)
    return gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's header, with the empty line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def header_line(names: list[str]) -> re.Pattern[str]:
    """What a record's header looks like: one value for each of the fields ``names``; addresses and types may hold spaces."""
    return re.compile(" ".join(f"({ARC_VALUES.get(name, '[^ ]*')})" for name in names))


def arc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Header fields by lower-case name, body, and whether the body is not as long as declared.

    A damaged header costs its own record only: lines are skipped up to the next
    header. A body whose declared length reaches into later records ends before
    the first of them.
    """
    names = ARC_FIELDS.lower().split()
    header = header_line(names)

    def fields_of(line: bytes) -> re.Match[str] | None:
        line = line.strip()
        return header.fullmatch(line.decode("utf-8", "replace")) if line[-1:].isdigit() and len(line) <= HEADER_BYTES else None

    line = stream.readline()
    while line:
        if line.lower().startswith(b"url ") and line.strip().lower().endswith(b"length"):
            names = line.decode("utf-8", "replace").lower().split()
            header = header_line(names)
        values = None if line.startswith(b"filedesc:") else fields_of(line)
        if not values:  # the version block, whose lines name the fields, an empty line, or what damage leaves behind
            line = stream.readline()
            continue
        length, start = int(values[len(names)]), stream.tell()
        body = stream.read(length)
        cut = len(body) < length
        line = stream.readline()
        if cut or line.strip() and not fields_of(line) and not line.startswith(b"filedesc:"):
            cut, end = True, 0
            while end := body.find(b"\n", end) + 1:
                if fields_of(body[end : end + HEADER_BYTES].partition(b"\n")[0]):
                    stream.seek(start + end)
                    body, line = body[: end - 1], stream.readline()
                    break
        yield dict(zip(names, values.groups(), strict=True)), body, cut


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by lower-case name, and the block of the declared length."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_at: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_at] or b"") + 200
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


ARC_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("uri", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("content_type", pa.string()),
    ("http_header", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("position", pa.int64()), ("truncated", pa.bool_()),
])


def _parse_arc(order_header: str | None):
    order = re.compile(rb"(?im)^" + re.escape(order_header.encode()) + rb":\s*(-?\d+)") if order_header else None

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            name = path.as_py()
            for number, (fields, body, cut) in enumerate(arc_records(opened(content.as_py()))):
                header, payload = http_parts(body)
                date = fields.get("archive-date", "").ljust(14, "0")[:14]
                date = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z" if date.isdigit() else None
                place = order.search(header) if order else None
                # The same archive always gives the same ids, so a repeated task changes nothing.
                record = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{number}")
                yield (f"urn:uuid:{record}", fields.get("url"), fields.get("ip-address"), date, fields.get("content-type"), header,
                       payload, len(payload), digest(payload), int(place[1]) if place else None, cut)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(rows(batch), ARC_SCHEMA, 6)

    return parse


def _warc_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record", pa.binary())])

    def rows(batch: pa.RecordBatch) -> Iterator[tuple[bytes]]:
        for r in batch.to_pylist():
            revisit = r["refers_to"] is not None
            http, payload = r["http_header"] or b"", b"" if revisit else r["payload"]
            fields = {
                "WARC-Type": "revisit" if revisit else "response" if http else "resource",
                "WARC-Record-ID": f"<{r['record_id']}>",
                "WARC-Date": r["date"] or "1970-01-01T00:00:00Z",
                "WARC-Target-URI": r["uri"],
                "WARC-IP-Address": r["ip"],
                "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
                "X-Payload-Length": r["payload_bytes"],
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                "WARC-Refers-To": f"<{r['refers_to']}>" if revisit else None,
                "WARC-Truncated": "length" if r["truncated"] else None,
                "Content-Type": "application/http; msgtype=response" if http else r["content_type"],
                "Content-Length": len(http) + len(payload),
            }
            lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
            yield (b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + payload,)

    for batch in batches:
        yield from _batches(rows(batch), schema, 0)


def arc_to_warc(spark: SparkSession, arc_path: str, warc_path: str, order_header: str | None = None, least_bytes: int = 0) -> None:
    """Convert all ARC files in ``arc_path`` to gzipped WARC files in the new folder ``warc_path``.

    Of records with equal payloads of at least ``least_bytes`` bytes one is the
    response and the others are revisits: the one whose HTTP header
    ``order_header`` has the smallest number, or else the earliest one; ties go to
    the smaller record id. Bodies that end early are kept and marked as
    truncated. Records without an HTTP header become resources.
    """
    arcs = spark.read.format("binaryFile").load(arc_path).select("path", "content")
    records = arcs.mapInArrow(_parse_arc(order_header), RECORD)
    rank = F.struct(F.coalesce("position", F.lit((1 << 63) - 1)).alias("position"), "date", "record_id")
    path = fresh_dir(spark, "archive-index")
    records.select("record_id", "payload_digest", "payload_bytes", rank.alias("rank")).where(
        F.col("payload_bytes") >= least_bytes
    ).write.parquet(path)
    index = spark.read.parquet(path)
    first = index.groupBy("payload_digest").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = index.join(first, "payload_digest").where("record_id <> first.record_id").select(
        "record_id", F.col("first.record_id").alias("refers_to")
    )
    # Payloads that stay are not shuffled.
    some, others = matched_rows(records, revisits, "record_id")
    known = some.join(revisits, "record_id", "left").unionByName(others, allowMissingColumns=True)
    known.mapInArrow(_warc_text, "record binary").select(F.col("record").cast("string")).write.text(
        warc_path, compression="gzip", lineSep=WARC_END.decode()
    )


WARC_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()), ("date", pa.string()),
    ("http_header", pa.binary()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
])


def read_warc(spark: SparkSession, warc_path: str) -> DataFrame:
    """All records of the WARC files in ``warc_path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of
    revisits, whose ``payload`` is NULL. ``intact`` tells whether a stored
    payload has its digest.
    """

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for content in batch["content"]:
            for fields, block in warc_records(opened(content.as_py())):
                revisit = fields.get("warc-type") == "revisit"
                header, payload = http_parts(block)
                declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or digest(payload)
                yield (
                    fields.get("warc-record-id", "").strip("<>"), fields.get("warc-type"), fields["warc-refers-to"].strip("<>") if revisit else None,
                    fields.get("warc-target-uri"), fields.get("warc-date"), header, None if revisit else payload,
                    int(fields.get("x-payload-length", len(payload))), declared, revisit or digest(payload) == declared,
                )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(rows(batch), WARC_SCHEMA, 6)

    schema = (
        "record_id string, record_type string, refers_to string, uri string, date string, http_header binary, payload binary,"
        " payload_bytes long, payload_digest string, intact boolean"
    )
    return spark.read.format("binaryFile").load(warc_path).select("content").mapInArrow(parse, schema)


def converted_pages(spark: SparkSession, arc_path: str, page_header: str = "X-Page-Id") -> DataFrame:
    """Convert archived pages to WARC and report every record of the new archives.

    ``page_header`` is the HTTP header with a page's number. Returns ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
    page of the response that a revisit refers to), ``url`` and ``intact``.
    """
    warc_path = fresh_dir(spark, "warc")
    arc_to_warc(spark, arc_path, warc_path, page_header)
    page = F.regexp_extract(F.col("http_header").cast("string"), rf"(?im)^{page_header}:\s*(-?\d+)", 1)
    path = fresh_dir(spark, "warc-records")
    read_warc(spark, warc_path).select(
        "record_id", F.when(page != "", page.cast("long")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").alias("response_id"), F.col("uri").alias("url"), "intact",
    ).write.parquet(path)
    records = spark.read.parquet(path)
    responses = records.where("response_id IS NULL").select(F.col("record_id").alias("response_id"), F.col("page_id").alias("refers_to"))
    return records.join(responses, "response_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"
    )
