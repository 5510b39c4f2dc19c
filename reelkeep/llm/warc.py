"""Write web pages as WARC files, and scan WARC files with recovery from corruption.

A ``.warc.gz`` file has one gzip member per record, and a ``.warc`` file has uncompressed records.
Both are read in splits, so multiple tasks can scan a large file in parallel. Records are streamed
during validation rather than loaded into memory.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence

from reelkeep.llm.corpus import deduplicate_by_id
from reelkeep.llm.storage import create_output_folder, create_file, open_buffered
from reelkeep.llm.tasks import Columns, map_partitions, task_count
from reelkeep.sources.files import Files
from reelkeep.workspace import save

# Magic bytes for a gzip member and an uncompressed record, and the record terminator.
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 64 * 1024
_MAX_HEADER_BYTES = 16 * 1024**2
_ROWS_PER_BATCH = 10_000

_INDEX_SCHEMA = "page_id bigint, file string, offset bigint, length bigint"
_SPANS_SCHEMA = (
    "file string, offset bigint, length bigint, is_sound boolean, record_id string, uri string, "
    "digest string"
)


def _format_record(
    page_id: int, url: bytes | None, html: bytes | None, date: str
) -> bytes:
    block = html or b""
    record_id = f"urn:page:{page_id}"
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=string.punctuation) if url else record_id}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _RECORD_END + block + _RECORD_END


def _write_file(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    filename = (
        f"pages-{TaskContext.get().partitionId():07d}.warc{'.gz' if compress else ''}"
    )
    if (first_batch := next(batches, None)) is None:
        return
    with create_file(f"{folder}/{filename}") as file:
        for batch in chain([first_batch], batches):
            offsets, lengths = [], []
            for page in zip(*batch.to_pydict().values()):
                record = _format_record(*page, date)
                encoded = zlib.compress(record, 1, _GZIP_FORMAT) if compress else record
                offsets.append(file.tell())
                lengths.append(file.write(encoded))
            yield batch["page_id"], [filename] * len(batch), offsets, lengths


def write_warc(
    pages: DataFrame, target: str, captured_at: datetime, compress: bool = True
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC resource records to a new folder.

    Return an index of each page's ``file``, ``offset`` and ``length``, also saved under ``_index``
    in that folder. Null html becomes an empty block, and a missing url defaults to the record id.
    Whitespace and non-ASCII characters in urls are percent-encoded. Empty input writes no WARC
    files. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    greatest html. Other columns are ignored.
    """
    folder = create_output_folder(pages.sparkSession, target, "warc")
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        col("page_id").cast("bigint"),
        *(col(name).cast("string").cast("binary") for name in ("url", "html")),
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    index = map_partitions(
        pages, partial(_write_file, folder, date, compress), _INDEX_SCHEMA
    )
    return save(index, f"{folder}/_index/records")


class _GzipMember(io.RawIOBase):
    """Decompressing reader for the gzip member at a file's current position.

    Once the member is fully read, the file is positioned immediately after it.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content, inflater = b"", self._inflater
        while not content and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(
                io.DEFAULT_BUFFER_SIZE
            )
            content = inflater.decompress(compressed, len(buffer))
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise ValueError("the gzip member is cut short")
        buffer[: len(content)] = content
        return len(content)


def _compute_digest(file: BinaryIO, length: int, algorithm: str = "sha256") -> bytes:
    digest = hashlib.new(algorithm)
    while length > 0 and (chunk := file.read(min(length, _CHUNK_BYTES))):
        digest.update(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("the block does not have its stated length")
    return digest.digest()


def _validate_record(stream: BinaryIO) -> dict[str, str]:
    """Read one record and return its headers. Raise ``ValueError`` if the record is invalid."""
    if stream.read(len(_RECORD_START)) != _RECORD_START:
        raise ValueError("no record starts here")
    headers, bytes_left = {}, _MAX_HEADER_BYTES
    while (line := stream.readline(bytes_left)) != b"\r\n":
        if not line.endswith(b"\r\n"):
            raise ValueError("the header is broken")
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()], bytes_left = value.strip(), bytes_left - len(line)

    algorithm, _, expected = (
        headers.get("warc-block-digest", "").lower().rstrip("=").partition(":")
    )
    is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
    length = int(headers.get("content-length", ""))
    digest = _compute_digest(stream, length, algorithm if is_supported else "sha256")
    encoded_digests = (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    if (is_supported and expected not in encoded_digests) or stream.read(
        len(_RECORD_END)
    ) != _RECORD_END:
        raise ValueError("the block does not match its header")
    return headers


class _WarcScanner:
    """Divides a file into valid records and the corrupt byte ranges between them."""

    def __init__(self, file: BinaryIO, size: int, is_compressed: bool) -> None:
        self._file = file
        self._size = size
        self._is_compressed = is_compressed

    def spans(self, start: int, end: int) -> Iterator[tuple]:
        """Yield each record that starts in the split, and any corrupt byte range following it."""
        offset = self._next_record(start, end) if start else 0
        if offset >= end:
            return
        while offset < self._size:
            headers = self._record_at(offset)
            if headers and offset >= end:
                return
            span_end = (
                self._file.tell()
                if headers
                else self._next_record(offset + 1, self._size)
            )
            self._file.seek(offset)
            digest = _compute_digest(self._file, span_end - offset).hex()
            identifiers = headers.get("warc-record-id"), headers.get("warc-target-uri")
            yield offset, span_end - offset, bool(headers), *identifiers, digest
            offset = span_end

    def _record_at(self, offset: int) -> dict[str, str]:
        """Return the headers of the record at ``offset``, or an empty dict if it is invalid.

        On success, the file is positioned immediately after the record.
        """
        self._file.seek(offset)
        try:
            if not self._is_compressed:
                return _validate_record(self._file)
            stream = io.BufferedReader(_GzipMember(self._file))
            headers = _validate_record(stream)
            # A file that was compressed as a whole has all its records in one member.
            while stream.peek(1):
                _validate_record(stream)
            return headers
        except (ValueError, zlib.error):
            return {}

    def _next_record(self, offset: int, end: int) -> int:
        """Return the offset of the first valid record in ``[offset, end)``, or ``end`` if none."""
        marker = _GZIP_START if self._is_compressed else _RECORD_START
        while offset < end:
            self._file.seek(offset)
            marker_pos = self._file.read(_CHUNK_BYTES + len(marker)).find(marker)
            if marker_pos >= 0 and self._record_at(offset + marker_pos):
                return min(offset + marker_pos, end)
            offset += marker_pos + 1 if marker_pos >= 0 else _CHUNK_BYTES
        return end


def _scan_splits(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        relative_path = split["path"].removeprefix(f"{folder}/")
        with open_buffered(split["path"]) as file:
            scanner = _WarcScanner(file, split["length"], relative_path.endswith(".gz"))
            spans = scanner.spans(split["start"], split["end"])
            while rows := list(islice(spans, _ROWS_PER_BATCH)):
                yield [relative_path] * len(rows), *map(list, zip(*rows))


def scan_warc(
    spark: SparkSession, folder: str, split_bytes: int = 16 * 1024**2
) -> DataFrame:
    """Recursively scan a folder's WARC files and return spans that cover every byte.

    Each row is either a valid record (``is_sound``), with its ``record_id`` and ``uri``, or a
    corrupt byte range. All rows have ``file``, ``offset``, ``length`` and the SHA-256 ``digest`` of
    the stored bytes. An empty file or folder produces no rows.
    """
    folder = Files(spark).qualified(folder)
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = spark.read.load(folder, "binaryFile", **options).select("path", "length")
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = (
        files.where("length > 0")
        .withColumn("start", starts)
        .withColumn("end", least(col("start") + split_bytes, "length"))
        .repartition(task_count(spark))
    )
    return map_partitions(splits, partial(_scan_splits, folder), _SPANS_SCHEMA)
