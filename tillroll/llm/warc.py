"""Write pages as WARC files (ISO 28500) and scan possibly corrupt files for records.

An archive DataFrame has one row per file, with its ``file_name`` and binary ``content``.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from tillroll.llm.columns import text_or_empty
from tillroll.llm.words import chunks, limit_arrow_batch_size
from tillroll.sources.folders import resolve_hadoop_path

ARCHIVE_SCHEMA = "file_name string, content binary"
HTML_BYTES_PER_FILE = 2 * 1024**2

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_START = b"\x1f\x8b\x08"
PLAIN_START = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
RECORD_START = re.compile(re.escape(GZIP_START) + b"|" + re.escape(PLAIN_START))
HEADER = re.compile(rb"WARC/1\.\d\r\n((?:[^\r\n]++\r\n)++)\r\n")
FIELD = re.compile(
    rb"(?im)^(warc-record-id|warc-target-uri|content-length):[ \t]*([^\r\n]*)"
)
# Records are decompressed in chunks of this size. The header must fit within the first chunk.
SCAN_CHUNK_BYTES = 64 * 1024
BLOCK_BYTES = 8 * 1024**2

URI_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3"}


class WarcRecord(NamedTuple):
    """The byte range of a record in a file. Unreadable ranges have no record id or target URI."""

    offset: int
    length: int
    record_id: str | None = None
    target_uri: str | None = None


class BufferedFileView:
    """A sliceable view of an open file that keeps only the most recently read block in memory."""

    def __init__(self, file: pa.NativeFile, block_bytes: int = BLOCK_BYTES):
        self._file = file
        self._size = file.size()
        self._block_bytes = block_bytes
        self._start, self._block = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> memoryview:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._block):
            size = min(max(stop - start, self._block_bytes), self._size - start)
            self._start, self._block = start, memoryview(
                self._file.read_at(size, start)
            )
        return self._block[start - self._start : stop - self._start]


Content = bytes | memoryview | BufferedFileView


@contextmanager
def open_stored(location: str) -> Iterator[BufferedFileView]:
    """Open a ``location`` returned by ``read_archives`` using Arrow's file system API."""
    scheme, host, path = URI_PATTERN.fullmatch(location).groups("")
    uri = f"{ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    file_system, file_path = FileSystem.from_uri(uri)
    with file_system.open_input_file(file_path) as file:
        yield BufferedFileView(file)


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read WARC files recursively, with a relative ``file_name`` and a full ``location``.

    Using ``content`` loads each file fully into task memory. If that column is pruned, no file is
    opened.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    prefix = file_system.makeQualified(hadoop_path).toString().rstrip("/")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    file_name = substr("path", lit(len(prefix) + 2)).alias("file_name")
    return reader.load(directory).select(
        file_name, "content", col("path").alias("location")
    )


def archive_pages(
    pages: DataFrame, captured_at: datetime, file_bytes: int = HTML_BYTES_PER_FILE
) -> DataFrame:
    """Pack pages as gzipped ``resource`` records into files of about ``file_bytes`` of HTML.

    Each task builds its own files, so there is no shuffle. Materialize the result before reusing
    it. ``captured_at`` must be in UTC. A null ``url`` or ``html`` is treated as empty, and
    duplicate rows get the same record id.
    """
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_idx, chunk in enumerate(chunks(batches, "html", file_bytes)):
            rows = zip(*[column.to_pylist() for column in chunk.columns])
            content = b"".join(
                zlib.compress(serialize_record(*row, date), 1, GZIP_WBITS)
                for row in rows
            )
            file_name = f"pages-{partition_id:06d}-{file_idx:05d}.warc.gz"
            yield pa.record_batch({"file_name": [file_name], "content": [content]})

    rows = pages.select("page_id", text_or_empty("url"), text_or_empty("html"))
    return limit_arrow_batch_size(rows).mapInArrow(build_archives, ARCHIVE_SCHEMA)


def serialize_record(page_id: int | None, url: str, html: str, date: str) -> bytes:
    """Serialize a page as an uncompressed WARC record."""
    block, uri = html.encode(), quote(url, safe="%/:?#[]@!$&'()*+,;=")
    header = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header).encode() + BLANK_LINE + block + BLANK_LINE


def scan_records(content: Content) -> Iterator[WarcRecord]:
    """Yield a file's plain or individually gzipped records, covering each byte exactly once.

    After corrupt data, the scan resumes at the next valid record and reports the skipped bytes as
    one unreadable record. An empty file also yields one unreadable record.
    """
    last_end = search_from = 0
    while search_from < len(content):
        if not (
            marker := RECORD_START.search(
                content[search_from : search_from + SCAN_CHUNK_BYTES]
            )
        ):
            search_from += SCAN_CHUNK_BYTES - len(PLAIN_START)
            continue
        read_record = (
            _read_gzipped_record if marker[0] == GZIP_START else _read_plain_record
        )
        offset = search_from + marker.start()
        search_from = offset + 1
        if record := read_record(content, offset):
            if record.offset > last_end:
                yield WarcRecord(last_end, record.offset - last_end)
            yield record
            last_end = search_from = record.offset + record.length
    if last_end < len(content) or not last_end:
        yield WarcRecord(last_end, len(content) - last_end)


def _read_plain_record(content: Content, offset: int) -> WarcRecord | None:
    fields, size = _parse_header(content, offset)
    is_complete = (
        size and content[offset + size - len(BLANK_LINE) : offset + size] == BLANK_LINE
    )
    return _build_record(offset, size, fields) if is_complete else None


def _read_gzipped_record(content: Content, offset: int) -> WarcRecord | None:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    pos = offset
    head = b""
    output_size = 0
    while not decompressor.eof:
        chunk = content[pos : pos + SCAN_CHUNK_BYTES // 4]
        try:
            output = decompressor.decompress(chunk, SCAN_CHUNK_BYTES)
        except zlib.error:
            return None
        if not len(chunk) and not output:
            return None
        pos += len(chunk) - len(
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
        head += output[: SCAN_CHUNK_BYTES - len(head)]
        output_size += len(output)
    fields, size = _parse_header(head, 0)
    return (
        _build_record(offset, pos - offset, fields) if 0 < size <= output_size else None
    )


def _parse_header(content: Content, offset: int) -> tuple[dict[bytes, bytes], int]:
    """Return the header fields and total record size, or ``({}, 0)`` if the header is invalid."""
    header = HEADER.match(content[offset : offset + SCAN_CHUNK_BYTES])
    fields = (
        {name.lower(): value for name, value in FIELD.findall(header[1])}
        if header
        else {}
    )
    length = fields.get(b"content-length", b"").strip()
    if not length.isdigit() or len(length) > 18:
        return {}, 0
    return fields, header.end() + int(length) + len(BLANK_LINE)


def _build_record(offset: int, length: int, fields: dict[bytes, bytes]) -> WarcRecord:
    values = (fields.get(name, b"") for name in (b"warc-record-id", b"warc-target-uri"))
    return WarcRecord(
        offset, length, *[value.decode(errors="replace") for value in values]
    )
