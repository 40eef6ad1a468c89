"""Writes web pages as WARC archives and reads archives back, damaged ones too.

Each record is a gzip member of its own. When a record fails its checks, the
reader looks for the next byte position where a member or a version line
starts, goes on from there, and reports the bytes it had to skip.
"""

from __future__ import annotations

import base64
import binascii
import contextlib
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscan.llm.shared_files import create, locate
from trendscan.llm.tables import read_table
from trendscan.session import new_folder

#: Smaller payloads are always written whole.
MIN_SHARED_BYTES = 1000
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(re.escape(_MEMBER) + b"|" + re.escape(_VERSION))
_CHUNK = 1 << 18
_NO_ID = 1 << 127
#: Header fields that the reader looks up. Names are the same in any case.
_FIELDS = ["WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Block-Digest", "Content-Length"]
_BY_LOWER = {name.lower(): name for name in _FIELDS}

RECORDS = (
    "path string, start long, end long, damage string, record_type string, record_id string, page_id long, refers_to long, url string,"
    " payload_bytes long, payload_digest string, payload binary"
)


class Damage(Exception):
    """A record that fails a check."""


class Record(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    start: int
    end: int
    reason: str


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NO_ID if page_id is None else page_id % 2**64)}>"


def _page_id(record_id: str | None) -> int | None:
    """The page id that :func:`record` put into a record id; other writers' ids have none."""
    found = re.fullmatch(r"<urn:uuid:0{8}-0{4}-0{4}-([0-9a-f]{4})-([0-9a-f]{12})>", record_id or "")
    if not found:
        return None
    number = int(found[1] + found[2], 16)
    return number - 2**64 if number >> 63 else number


def _digest(value: str) -> str | None:
    """A SHA-1 digest in hexadecimal, written so or in base32; None for others."""
    kind, _, digest = value.strip().partition(":")
    if kind.lower() != "sha1":
        return None
    if len(digest) == 32:
        with contextlib.suppress(binascii.Error):
            return base64.b32decode(digest.upper()).hex()
    return digest.lower()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit (``refers_to`` isn't null) keeps
    the page's HTTP header and digest, but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(refers_to)
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()


def _member(file: BinaryIO, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and where it ends."""
    file.seek(start)
    unpacker, parts, read = zlib.decompressobj(wbits=31), [], start
    while not unpacker.eof:
        chunk = file.read(_CHUNK)
        if not chunk:
            raise Damage("the member is cut off")
        read += len(chunk)
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error as error:
            raise Damage("the member can't be unpacked") from error
    return b"".join(parts), read - len(unpacker.unused_data)


def _parse(head: bytes) -> tuple[dict[str, str], int, int]:
    """The header fields, where the block starts, and its length."""
    if not head.startswith(_VERSION):
        raise Damage("there is no version line")
    end = head.find(b"\r\n\r\n")
    lines = (line.partition(":") for line in head[: max(end, 0)].decode("utf-8", "replace").split("\r\n")[1:])
    fields = {_BY_LOWER.get(name.strip().lower(), name.strip()): value.strip() for name, _, value in lines}
    if end < 0 or not fields.get("Content-Length", "").isdecimal():
        raise Damage("the header has no end or no length")
    return fields, end + 4, int(fields["Content-Length"])


def _checked(fields: dict[str, str], rest: bytes, length: int) -> bytes:
    """The block of a record, given all that follows its header."""
    block = rest[:length]
    if rest[length : length + 4] != b"\r\n\r\n":
        raise Damage("the record is cut off or has another length")
    digest = _digest(fields.get("WARC-Block-Digest", ""))
    if digest is not None and digest != hashlib.sha1(block).hexdigest():
        raise Damage("the block has another digest")
    return block


def _read(file: BinaryIO, start: int) -> list[Record]:
    """The record at ``start``, or all records of the gzip member there."""
    file.seek(start)
    head = file.read(_CHUNK)
    if not head.startswith(_MEMBER):
        while head.startswith(_VERSION) and b"\r\n\r\n" not in head and (more := file.read(len(head))):
            head += more
        fields, begin, length = _parse(head)
        file.seek(start + begin)
        return [Record(start, start + begin + length + 4, fields, _checked(fields, file.read(length + 4), length))]
    content, end = _member(file, start)
    found, at = [], 0
    while at < len(content) or not found:
        fields, begin, length = _parse(content[at:] if at else content)
        found.append(Record(start, end, fields, _checked(fields, content[at + begin : at + begin + length + 4], length)))
        at += begin + length + 4
    return found


def _next_start(file: BinaryIO, at: int, size: int) -> int:
    """The next position from ``at`` on where a record may start, else the end."""
    while at < size:
        file.seek(at)
        chunk = file.read(_CHUNK)
        if found := _START.search(chunk):
            return at + found.start()
        at += max(1, len(chunk) - len(_VERSION) + 1)
    return size


def salvage(file: BinaryIO, size: int) -> Iterator[Record | Gap]:
    """Every sound record of an archive in order, and each stretch of bytes
    between them that holds none, with the first reason. Memory holds one record,
    or one gzip member; its records share its start and end."""
    at, gap = 0, None
    while at < size:
        try:
            found = _read(file, at)
        except Damage as damage:
            end = _next_start(file, at + 1, size)
            gap = Gap(gap.start, end, gap.reason) if gap else Gap(at, end, str(damage))
            at = end
            continue
        if gap:
            yield gap
            gap = None
        yield from found
        at = found[0].end
    if gap:
        yield gap


def with_revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: of pages with equal
    payloads of ``min_bytes`` or more, all but that with the largest id refer
    to it. Only ids and digests are grouped; rows without an id never refer.
    Rows that share an id but not the payload are told apart."""
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    marked = pages.select("page_id", "url", html.alias("html"), F.when(F.length(html) >= min_bytes, F.sha1(html)).alias("digest"))
    large = marked.where("digest IS NOT NULL").select("page_id", "digest")
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = large.join(kept, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    return marked.join(again, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Writes one archive per task into ``folder`` and returns their paths.
    ``pages`` as :func:`with_revisits` returns them; a null html is empty."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, system, local = create(folder, f"pages-{TaskContext.get().partitionId():05d}.warc.gz")
        with system.open_output_stream(local, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    out.write(record(page_id.as_py(), url.as_py(), html.as_py() or b"", refers_to.as_py(), stamp))
        yield pa.RecordBatch.from_pydict({"path": [path]})

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("binary"), F.col("refers_to").cast("long"))
    columns.mapInArrow(write, "path string").write.parquet(f"{folder}/written")
    return pages.sparkSession.read.parquet(f"{folder}/written")


def read_archives(paths: DataFrame) -> DataFrame:
    """Every record of the archives (:data:`RECORDS`), one task for each archive.

    Skipped bytes are rows too, with the reason in ``damage`` and only
    ``path``, ``start`` and ``end`` beside it. ``page_id`` and ``refers_to`` are
    null for archives of other writers, whose ids are in ``record_id``; a field
    that a record lacks is null. Of a revisit, size and digest are
    those of the full payload, which it doesn't hold."""

    def row(path: str, found: Record | Gap) -> dict:
        if isinstance(found, Gap):
            return {"path": path, "start": found.start, "end": found.end, "damage": found.reason}
        fields = found.headers
        http, _, payload = found.block.partition(b"\r\n\r\n") if found.block.startswith(b"HTTP/") else (b"", b"", found.block)
        whole = fields.get("WARC-Type") != "revisit"
        length = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
        return {
            "path": path,
            "start": found.start,
            "end": found.end,
            "record_type": fields.get("WARC-Type"),
            "record_id": fields.get("WARC-Record-ID"),
            "page_id": _page_id(fields.get("WARC-Record-ID")),
            "refers_to": _page_id(fields.get("WARC-Refers-To")),
            "url": fields.get("WARC-Target-URI"),
            "payload_bytes": len(payload) if whole else int(length[1]) if length else None,
            "payload_digest": hashlib.sha1(payload).hexdigest() if whole else _digest(fields.get("WARC-Payload-Digest", "")),
            "payload": payload if whole else None,
        }

    names = [("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("damage", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()), ("page_id", pa.int64())]
    names += [("refers_to", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    schema = pa.schema(names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, local = locate(path)
                with system.open_input_file(local) as file:
                    rows = []
                    for found in salvage(file, file.size()):
                        rows.append(row(path, found))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.select("path").repartition(max(1, paths.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in the shared work folder and lists them as read back."""
    paths = write_archives(with_revisits(read_table(spark, folder, "pages")), new_folder(spark, "archives"))
    return read_archives(paths).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
