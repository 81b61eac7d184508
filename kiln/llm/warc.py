"""Write web pages to WARC archives, and read archives in splits.

Every record is a gzip member of its own.  Pages with the same payload are
stored once: the page with the smallest id is the response, the others are
revisits that refer to it.

Readers take byte ranges of any size.  A task looks for gzip signatures in its
range, keeps those whose content starts like a WARC record, and owns every
record that starts inside, even if it ends beyond.  So one large archive is
read by many tasks, and each record exactly once.

Archives are written and read through Arrow file systems, so a folder may be
local and shared, or in an object store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import cut_lineage

ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
CHUNK_BYTES = 1 << 20

SIGNATURE = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(row: dict, date: str) -> bytes:
    """A page as an uncompressed WARC record."""
    payload = row["payload"] or b""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = row["refers_to"] is not None
    block = http.encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['id'] is None else row['id']}>",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Length": str(len(block)),
    }
    if row["url"]:
        # A line break in a URL would end the header.
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"])
    if revisit:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html"
) -> DataFrame:
    """Write one record per row below ``folder`` and return the archives as ``(path, bytes, records)``.

    Payloads are UTF-8; a null is an empty payload.  Archives get new names,
    and only those of tasks that succeeded are returned, so a task that runs
    again leaves at most an unlisted file.  Rows that repeat the id of the
    response are responses too.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(
        F.col(id_column).cast("string").alias("id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
        F.col(id_column).alias("order"),
    )
    keyed = source.withColumn("digest", F.sha1("payload"))
    shared = keyed.groupBy("digest").agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("copies"))
    shared = shared.where("copies > 1 and first is not null").select("digest", "first")
    refers = F.when(F.col("order").isNull() | (F.col("order") != F.col("first")), F.col("first").cast("string"))
    records = keyed.join(shared, "digest", "left").select("id", "url", "payload", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        written, stream = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if stream is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{root}/{name}", compression=None)
                    written.append({"path": f"{folder.rstrip('/')}/{name}", "bytes": 0, "records": 0})
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(_record(row, date)) + packer.flush()
                stream.write(member)
                written[-1]["bytes"] += len(member)
                written[-1]["records"] += 1
                if written[-1]["bytes"] >= ARCHIVE_BYTES:
                    stream.close()
                    stream = None
        if stream is not None:
            stream.close()
        schema = pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())])
        yield pa.RecordBatch.from_pylist(written, schema=schema)

    return cut_lineage(records.mapInArrow(run, "path string, bytes long, records long"))


class _Window:
    """A file seen through a buffer that only holds what is being read."""

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        chunk = self.file.read(CHUNK_BYTES)
        self.data += chunk
        return bool(chunk)

    def skip(self, count: int) -> None:
        self.start, self.data = self.start + count, self.data[count:]


def _member(window: _Window) -> tuple[bytes, int] | None:
    """The content of the gzip member at the window's start and its length; None if it is no WARC record."""
    unpacker, content, at = zlib.decompressobj(wbits=31), [], 0
    head = b""
    while True:
        try:
            part = unpacker.decompress(window.data[at : at + CHUNK_BYTES])
        except zlib.error:
            return None
        at = min(len(window.data), at + CHUNK_BYTES)
        content.append(part)
        if len(head) < len(VERSION):
            head += part[: len(VERSION)]
            if not VERSION.startswith(head[: len(VERSION)]):
                return None
        if unpacker.eof:
            return b"".join(content), at - len(unpacker.unused_data)
        if at == len(window.data) and not window.more():
            return None


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Every WARC record whose gzip member starts at ``start`` or later, but before ``end``.

    Signatures inside compressed data, and damaged members, are passed over.
    """
    window = _Window(file, start)
    while window.start < end:
        found = window.data.find(SIGNATURE)
        if found < 0:
            # Keep what may be the beginning of a signature.
            window.skip(max(0, len(window.data) - len(SIGNATURE) + 1))
            if not window.more():
                return
            continue
        window.skip(found)
        if window.start >= end:
            return
        member = _member(window)
        if member is None:
            window.skip(1)
            continue
        yield member[0]
        window.skip(member[1])


def _page_id(record_id: str | None) -> str | None:
    return (record_id or "").removeprefix("<").removesuffix(">").removeprefix("urn:page:") or None


def _parsed(record: bytes) -> dict:
    """The fields of a record of any type; ``intact`` tells whether a payload has its stated SHA-1 digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    kind, length = fields.get("warc-type"), fields.get("content-length", "")
    payload, size = rest[: int(length)] if length.isdecimal() else rest, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    stated, full = fields.get("warc-payload-digest"), kind != "revisit"
    own = base64.b32encode(hashlib.sha1(payload).digest()).decode() if full else None
    known = stated is not None and stated.startswith("sha1:")
    return {
        "id": _page_id(fields.get("warc-record-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "payload_bytes": len(payload) if full or not size else int(size[1]),
        "payload_digest": stated.removeprefix("sha1:") if known else own or stated,
        "refers_to": _page_id(fields.get("warc-refers-to")),
        "payload": payload if full else None,
        "intact": not full or (own == stated.removeprefix("sha1:") if known else None),
    }


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """One row per record of the archives ``(path, bytes)``.

    Returns ``id, url, record_type, payload_bytes, payload_digest, refers_to,
    payload, intact``; ids are strings.  Revisits have the size and digest of
    the full payload but no ``payload``.  Without ``payloads`` that column is null.
    Records of other types, and those without a SHA-1 digest, are returned too;
    a digest that is not stated is worked out, and ``intact`` is null where there is nothing to compare.
    """
    start = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.where("bytes > 0").select("path", start.alias("start"))
    schema = pa.schema(
        [("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()), ("intact", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(split["path"])
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for record in records_in_range(file, split["start"], split["start"] + split_bytes):
                        row = _parsed(record)
                        size += 200 + payloads * len(record)
                        rows.append(row if payloads else row | {"payload": None})
                        if size >= CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    types = "id string, url string, record_type string, payload_bytes long, payload_digest string"
    cores = archives.sparkSession.sparkContext.defaultParallelism
    # An explicit number of partitions: adaptive execution would merge this short list into one task.
    dealt = splits.repartition(max(1, min(splits.count(), 8 * cores)))
    return dealt.mapInArrow(run, f"{types}, refers_to string, payload binary, intact boolean")
