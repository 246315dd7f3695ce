"""WARC archives written and read as a table of record chunks.

A payload longer than a chunk becomes a run of segments, each a WARC record of its own that names the record it
continues; readers and writers hold one chunk at a time and carry the payload's digest along.  Of equal payloads one is
stored, as a response; the others are revisit records that refer to it.

Spark's text writer makes the files: a record is a row, and the blank lines that end a record are the line separator.
The files are gzip-compressed as a whole, so Spark reads each from start to end in one task.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.common import small_side, store, table

#: Bytes of payload in a record before it is continued in another.
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = ("page_id long, chunk int, last boolean, record_type string, refers_to long, url string, data binary, "
           "payload_bytes long, payload_digest string")


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _record(fields: list[tuple[str, object]], *blocks: bytes | memoryview) -> str:
    lines = [f"{k}: {v}" for k, v in [*fields, ("Content-Length", sum(map(len, blocks)))] if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]) + "".join(str(b, "utf-8") for b in blocks)


def _cut(payload: memoryview, size: int) -> list[memoryview]:
    """Views of about ``size`` bytes that end between characters; nothing is copied."""
    parts, at = [], 0
    while at < len(payload):
        end = min(len(payload), at + size)
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end += 1
        parts.append(payload[at:end])
        at = end
    return parts


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", chunk: int = CHUNK) -> None:
    """Writes a record per page (page_id, url, html) into archives in a new ``folder``.

    A NULL html is an empty payload.  Of pages with equal payloads, empty ones included, the one with the smallest
    page_id is the response.  A NULL url is written as the page's URN.  A page without a page_id is always a response.
    """
    kept = store(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    marks = kept.materialize(
        pages.select(F.col("page_id").cast("long"), F.sha1(F.encode(payload, "utf-8")).alias("sha1")), "marks")
    firsts = marks.groupBy("sha1").agg(F.min("page_id").alias("refers_to"))
    again = kept.materialize(
        marks.join(firsts, "sha1").where("page_id <> refers_to").select(F.col("page_id").alias("id"), "refers_to").distinct(),
        "revisits")

    def page_records(page: int | None, url: str | None, payload: memoryview, first: int | None) -> Iterator[str]:
        name, parts, sha1 = f"urn:page:{'' if page is None else page}", _cut(payload, chunk), hashlib.sha1()
        for part in parts:
            sha1.update(part)
        target = quote(url or name, safe="%/:?#[]@!$&'()*+,;=~")
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        about = [("WARC-Date", date), ("WARC-Target-URI", target)]
        parts = parts[:1] if first is not None else parts
        yield _record([
            ("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", f"<{name}>"), *about,
            ("WARC-Payload-Digest", "sha1:" + _digest(sha1)), ("WARC-Refers-To", None if first is None else f"<urn:page:{first}>"),
            ("WARC-Profile", None if first is None else PROFILE), ("WARC-Segment-Number", 1 if len(parts) > 1 else None),
            ("Content-Type", "application/http;msgtype=response"),
        ], head, *(parts[:1] if first is None else []))
        for i, part in enumerate(parts[1:], 2):
            yield _record([
                ("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{name}:{i}>"), *about,
                ("WARC-Segment-Origin-ID", f"<{name}>"), ("WARC-Segment-Number", i),
                ("WARC-Segment-Total-Length", len(head) + len(payload) if i == len(parts) else None),
            ], part)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for page, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                payload = memoryview(html.as_buffer() if html.is_valid else b"")
                for record in page_records(page.as_py(), url.as_py(), payload, first.as_py()):
                    rows.append(record)
                    size += len(record)
                    if size >= chunk:  # small records travel together, long ones one by one
                        yield pa.record_batch({"value": rows})
                        rows, size = [], 0
            if rows:
                yield pa.record_batch({"value": rows})

    typed = pages.select(F.col("page_id").cast("long"), "url", "html").join(small_side(again), F.col("page_id") == F.col("id"), "left")
    typed.select("page_id", "url", "html", "refers_to").mapInArrow(records, "value string").write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each record in a stream of lines."""
    fields, lines, missing = {}, [], 0
    for batch in batches:
        for line in batch.column("line"):
            line = line.as_py() + b"\n"
            if missing:
                lines.append(line)
                missing -= len(line)
                if not missing:
                    yield fields, b"".join(lines)[:-4]
                    fields, lines = {}, []
            elif line == b"\r\n":
                missing = int(fields["content-length"]) + 4
            else:
                key, _, value = line.decode().partition(":")
                fields[key.lower()] = value.strip()


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The archives' chunk table: one row per record and chunk number.

    payload_bytes and payload_digest (base32 SHA-1) are those of the record's payload up to this chunk; ``last`` marks
    the chunk where they cover all of it.  A revisit has one empty chunk with the figures of the payload it refers to.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = None
        for fields, block in _blocks(batches):
            if fields["warc-type"] != "continuation":
                head, _, block = block.partition(b"\r\n\r\n")
                size = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                name = fields["warc-record-id"][10:-1]
                page, chunk, seen, sha1 = int(name) if name else None, 0, 0, hashlib.sha1()
                kind, url, first = fields["warc-type"], fields["warc-target-uri"], fields.get("warc-refers-to")
            seen += len(block)
            sha1.update(block)
            revisit = kind == "revisit"
            yield pa.record_batch({
                "page_id": pa.array([page], pa.int64()), "chunk": pa.array([chunk], pa.int32()), "last": [revisit or seen == size],
                "record_type": [kind], "refers_to": pa.array([int(first[10:-1]) if first else None], pa.int64()), "url": [url],
                "data": pa.array([block], pa.binary()), "payload_bytes": pa.array([size if revisit else seen], pa.int64()),
                "payload_digest": [fields["warc-payload-digest"].removeprefix("sha1:") if revisit else _digest(sha1)]})
            chunk += 1

    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(chunks, _CHUNKS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and returns what the archives say about it."""
    folder = f"{store(spark).folder}/archives"
    write(table(spark, tables_dir, "pages"), folder)
    return read(spark, folder).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
