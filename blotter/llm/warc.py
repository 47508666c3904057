"""Web pages in WARC archives, found again through a two-level capture index.

Archives hold one compressed member per record. The index lists captures in
order of their URL key, whose host is written backwards so that the pages of a
site and its subdomains stand together. Its lines are packed into compressed
blocks, and a small directory keeps each block's first key. A lookup searches
the directory, reads one block, and then the bytes of one record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.fs import filesystem
from blotter.sources.inputs import ensure_checkpoint_dir, fresh_dir, read_input

# A task starts a new archive when one reaches this size.
ARCHIVE_BYTES = 1 << 30
LINES_PER_BLOCK = 3000
# Archives are read by as many tasks as their index has blocks, up to this many.
MAX_READERS = 20_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "url_key string, page_id long, archive string, start long, size long"
BLOCK = "first_key string, last_key string, index_file string, start long, size long, captures long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """``http://www.Example.com:80/A?b#c`` as ``com,example,www:80)/a?b``; broken and null URLs as they are."""
    text = (url or "").strip()
    try:
        parts = urlsplit(text)
        host, port = (parts.hostname or "").lower(), parts.port
    except ValueError:
        return text
    if not host:
        return text
    where = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return f"{where}){parts.path.lower() or '/'}" + (f"?{parts.query.lower()}" if parts.query else "")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One WARC record: the page's response, or a revisit that names an equal response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join((url or "about:blank").split())
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {written}", f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of an uncompressed record; names in lower case."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda lines: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    warc = fields(head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http.decode().split("\r\n")[1:]), payload


def _write(rows: Iterator[pa.RecordBatch], folder: str, written: str) -> Iterator[pa.RecordBatch]:
    files, root = filesystem(folder)
    out, name, at = None, None, 0
    try:
        for batch in rows:
            lines = []
            for page_id, url, payload, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    files.create_dir(root, recursive=True)
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(record(page_id, url, payload or b"", refers_to, written), 6, mtime=0)
                out.write(data)
                lines.append((url_key(url), page_id, name, at, len(data)))
                at += len(data)
            if lines:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*lines), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                                 ["url_key", "page_id", "archive", "start", "size"])
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page below ``folder``; returns its captures, one row each.

    Of pages with equal payloads, the one with the smallest ``page_id`` keeps the
    payload and the others refer to it; payloads under ``min_revisit_bytes``
    are always kept. Null pages are empty, and null URLs count as ``about:blank``.
    Rows repeated with the same ``page_id`` and payload get a record each. Only
    the files that the result names belong to it: a lost task leaves others.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    full = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    # Equal payloads are found by digest, on rows without their payloads.
    sums = full.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha1("payload").alias("sum"))
    first = sums.groupBy("sum").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    revisits = sums.distinct().join(first, "sum").where("page_id > refers_to")
    told = full.withColumn("sum", F.sha1("payload")).join(revisits, ["page_id", "sum"], "left").select("page_id", "url", "payload", "refers_to")
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return told.mapInArrow(lambda rows: _write(rows, folder, written), CAPTURE).checkpoint()


def _index(rows: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = filesystem(folder)
    name, at, found, out = f"{uuid.uuid4().hex}.index", 0, [], None
    held: list[tuple] = []

    def flush() -> None:
        nonlocal at, held
        block = zlib.compress("\n".join("\t".join(map(str, (x[0].replace("\t", "%09").replace("\n", "%0A"), *x[1:]))) for x in held).encode(), 6)
        out.write(block)
        found.append((held[0][0], held[-1][0], name, at, len(block), len(held)))
        at, held = at + len(block), []

    for batch in rows:
        for line in zip(*[c.to_pylist() for c in batch.columns]):
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            held.append(line)
            if len(held) == LINES_PER_BLOCK:
                flush()
    if held:
        flush()
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["first_key", "last_key", "index_file", "start", "size", "captures"])


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Pack captures, sorted by URL key, into compressed blocks; returns the directory, one row per block."""
    ordered = captures.select("url_key", "page_id", "archive", "start", "size").repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return ordered.mapInArrow(lambda rows: _index(rows, folder), BLOCK).checkpoint()


def _range(files, path: str, start: int, size: int) -> bytes:
    with files.open_input_file(path) as source:
        return source.read_at(size, start)


def block_lines(files, root: str, name: str, start: int, size: int) -> list[list[str]]:
    return [x.split("\t") for x in zlib.decompress(_range(files, f"{root}/{name}", start, size)).decode().split("\n")]


class CaptureIndex:
    """Lookups of single URLs, for a service: holds the directory, a few rows per million captures."""

    def __init__(self, directory: DataFrame, folder: str):
        self.blocks = sorted(tuple(r) for r in directory.collect())
        self.first, self.last = [b[0] for b in self.blocks], [b[1] for b in self.blocks]
        self.files, self.root = filesystem(folder)

    def find(self, url: str) -> list[tuple[dict[str, str], bytes]]:
        """WARC headers and payload of every capture of a URL."""
        key = url_key(url)
        found = []
        for _, _, name, start, size, _ in self.blocks[bisect_left(self.last, key):bisect_right(self.first, key)]:
            lines = block_lines(self.files, self.root, name, start, size)
            at = bisect_left(lines, key.replace("\t", "%09").replace("\n", "%0A"), key=lambda x: x[0])
            while at < len(lines) and lines[at][0] == key:
                _, _, archive, begin, length = lines[at]
                warc, _, payload = parse_record(gzip.decompress(_range(self.files, f"{self.root}/{archive}", int(begin), int(length))))
                found.append((warc, payload))
                at += 1
        return found


def indexed_captures(directory: DataFrame, folder: str) -> DataFrame:
    """All captures, from the index blocks."""

    def lines(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)
        for batch in rows:
            for name, start, size in zip(*[batch.column(c).to_pylist() for c in ("index_file", "start", "size")]):
                archives, starts, sizes = zip(*[(x[2], int(x[3]), int(x[4])) for x in block_lines(files, root, name, start, size)])
                yield pa.RecordBatch.from_arrays([pa.array(archives), pa.array(starts), pa.array(sizes)], ["archive", "start", "size"])

    return directory.mapInArrow(lines, "archive string, start long, size long")


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """What each archived record says of its page, read by way of the index.

    Sizes and digests of responses are taken from the payload, those of
    revisits from their headers.
    """

    def number(uri: str | None) -> int | None:
        value = (uri or "")[len("<urn:page:"):-1]
        return int(value) if value else None

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)
        path, source = None, None
        for batch in rows:
            found = []
            for archive, start, size in zip(*[c.to_pylist() for c in batch.columns]):
                if archive != path:
                    path, source = archive, files.open_input_file(f"{root}/{archive}")
                warc, http, payload = parse_record(gzip.decompress(source.read_at(size, start)))
                response = warc["warc-type"] == "response"
                found.append((number(warc["warc-record-id"]), len(payload) if response else int(http["content-length"]),
                              digest(payload) if response else warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"], number(warc.get("warc-refers-to"))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # Records are read archive by archive, front to back; a large one is shared by several tasks.
    # Captures are tiny beside their records, so their own size must not decide how many tasks there are.
    readers = min(max(directory.count(), 1), MAX_READERS)
    by_place = indexed_captures(directory, folder).repartitionByRange(readers, "archive", "start").sortWithinPartitions("archive", "start")
    return by_place.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and index all pages, then read every record back."""
    folder = fresh_dir(spark, "archives")
    directory = write_index(write_archives(read_input(spark, tables_dir, "pages"), folder), folder)
    return read_archives(directory, folder)
