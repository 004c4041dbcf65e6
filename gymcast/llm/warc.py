"""Web archives: pages written as WARC records and read back in sequence.

An archive is a row of gzip members, one per record, so a reader can start at any of them. Pages
with a payload that another page has are revisit records: they hold the headers of the response and
refer to the record with the payload. Archives of bounded size are written by Spark tasks with Spark's
own writer, and so land wherever the session's file systems reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymcast.llm.storage import stored
from gymcast.session import shared_dir

VERSION = b"WARC/1.1"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# An archive ends with the record that takes it past this size; readers hold one archive at a time.
ARCHIVE_BYTES = 1 << 26
PIECE = 1 << 16


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, html: str | None, first: int | None, date: str) -> bytes:
    """One gzip member with the record of a page; a revisit if ``first``, the page with the payload, is another one."""
    payload = (html or "").encode()
    again = first is not None and first != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if again else http + payload
    fields = {
        "WARC-Type": "revisit" if again else "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Refers-To": _record_id(first) if again else None,
        "WARC-Profile": IDENTICAL if again else None, "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> None:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new folder.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the smallest ``page_id`` is a
    response, and so are rows that repeat its ``page_id``; the others revisit it. Null pages are empty;
    rows without a ``page_id`` are responses only if no equal payload has one.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("sum"))
    equal = rows.where(F.octet_length(payload) >= least_bytes).groupBy("sum").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(stored(equal.where("n > 1").select("sum", "first"), "equal-payloads"), "sum", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256).to_pylist()
                # The writer ends each row with a zero byte. A member's last byte is the highest of its
                # length and thus zero below 16 MB; after a longer one, the zero is padding.
                members = [record(r["page_id"], r["url"], r["html"], r["first"], date).removesuffix(b"\0") for r in part]
                before = written + np.cumsum([0, *map(len, members)])
                written = before[-1]
                numbers = pa.array((before[:-1] // ARCHIVE_BYTES).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()), numbers], names=["member", "archive"])

    packed = rows.select("page_id", "url", "html", "first").mapInArrow(run, "member binary, archive int")
    writer = packed.select(F.col("member").cast("string"), "archive").write.option("lineSep", "\0").option("compression", "none")
    writer.partitionBy("archive").text(path)


class Damaged(ValueError):
    """A record whose framing or digest doesn't hold."""


def _members(data: memoryview) -> Iterator[Iterator[bytes]]:
    """The pieces of each gzip member in turn, decompressed as they are asked for."""
    at = 0

    def pieces() -> Iterator[bytes]:
        nonlocal at
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            if at >= len(data):
                raise Damaged("the archive ends within a record")
            piece = data[at : at + PIECE]
            yield unpacker.decompress(piece)
            at += len(piece) - len(unpacker.unused_data)

    while at < len(data):
        if data[at] == 0:
            at += 1
            continue
        member = pieces()
        yield member
        for _ in member:  # what the reader has left
            pass


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def read_archive(data: bytes) -> Iterator[dict]:
    """The records of an archive in order; raises ``Damaged`` where a length or digest is wrong."""
    for pieces in _members(memoryview(data)):
        held = bytearray()

        def until(mark: bytes) -> bytes:
            nonlocal held
            while (end := held.find(mark)) < 0:
                piece = next(pieces, None)
                if piece is None:
                    raise Damaged("a header doesn't end")
                held += piece
            head = bytes(held[:end])
            held = held[end + len(mark) :]
            return head

        fields = _fields(until(b"\r\n\r\n"))
        length = int(fields["content-length"])
        for piece in pieces:
            held += piece
        if len(held) != length + 4 or not held.endswith(b"\r\n\r\n"):
            raise Damaged("a record isn't as long as it says")
        http, _, payload = bytes(held[:length]).partition(b"\r\n\r\n")
        stated = fields["warc-payload-digest"].removeprefix("sha1:")
        again = fields["warc-type"] == "revisit"
        if not again and digest(payload) != stated:
            raise Damaged("a payload doesn't match its digest")
        page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
        yield {
            "page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "payload_digest": stated, "payload_bytes": int(_fields(http)["content-length"]), "refers_to": page("warc-refers-to"),
            "payload": None if again else payload.decode(),
        }


RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.string()),
])


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in a folder. The payload of a revisit is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for found in read_archive(content.as_buffer()):
                    held.append(found)
                    size += found["payload_bytes"]
                    if size > PIECE * 64:
                        yield pa.RecordBatch.from_pylist(held, schema=RECORD)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(
        run, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload string"
    )


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all saved pages and lists the records found on reading the archives back."""
    path = f"{shared_dir(spark)}/llm/archives-{uuid.uuid4().hex}"
    write(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"), path)
    return read(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
