"""Split WARC archives (ISO 28500) into records, tolerating corrupt data.

An archive is either uncompressed or has one gzip member per record. Offsets and digests refer to
the stored bytes. Every byte belongs to exactly one segment, so corrupt data is always hashed too.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rackpulse.llm.text import null_to_empty
from rackpulse.sources.files import HadoopPath

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END = re.compile(_BLANK_LINE)
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|" + _GZIP_MAGIC)
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_TARGET_URI = re.compile(rb"\r\nwarc-target-uri:[ \t]*([^\r\n]*)", re.IGNORECASE)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_MAX_HEADER_BYTES = 1 << 20
_STEP_BYTES = 1 << 13
_BLOCK_BYTES = 1 << 23
_RECORDS_PER_BATCH = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "target_uri": pa.string(),
    }
)


class BufferedFileView:
    """A file view that supports ``bytes``-style slicing and buffers one block at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._held_from, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, end, _ = byte_range.indices(self._size)
        if start < self._held_from or end > self._held_from + len(self._held):
            length = min(max(end - start, _BLOCK_BYTES), self._size - start)
            self._held_from, self._held = start, self._file.read_at(length, start)
        return self._held[start - self._held_from : end - self._held_from]


def scan_archives(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Compute :func:`record_digests` for the files :func:`read_archives` reads, with no size limit.

    Spark lists the files and assigns them to tasks by size. Tasks stream them in blocks through
    Arrow, so the folders must be on a filesystem it can access: mounted, HDFS, S3, GCS or Azure.
    """

    def open_file(path: pa.Scalar) -> pa.NativeFile:
        uri = quote(re.sub("^s3a:", "s3:", path.as_py()), safe=":/@")
        fs, fs_path = FileSystem.from_uri(uri)
        return fs.open_input_file(fs_path)

    return _compute_record_digests(
        _load_archive_files(spark, folders, "path"), open_file
    )


def read_archives(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the ``content`` of each ``*.warc`` and ``*.warc.gz`` file under each replica's folder.

    ``archive`` is the path relative to that folder. This works on any filesystem Spark supports,
    but each archive is loaded as a single value, so it must fit in executor memory and cannot
    exceed 2 GB.
    """
    return _load_archive_files(spark, folders, "content")


def record_digests(archives: DataFrame) -> DataFrame:
    """Return the ``offset``, ``length``, SHA-256 ``digest`` and ``target_uri`` of every record.

    ``archives`` has ``replica``, ``archive`` and ``content``; other columns are ignored. Malformed
    data, or a record with a header over 1 MB, yields a segment with no URI that extends to the next
    apparent record start. Null names become empty strings, and null or empty content yields no
    records.
    """
    name_cols = (null_to_empty(name).alias(name) for name in ("replica", "archive"))
    contents = archives.select(*name_cols, F.coalesce("content", F.lit(b"")))
    return _compute_record_digests(
        contents, lambda content: pa.BufferReader(content.as_buffer())
    )


def split_records(
    content: bytes | BufferedFileView,
) -> Iterator[tuple[int, int, str | None]]:
    """Yield the start offset, end offset and target URI of each record or corrupt segment."""
    start = 0
    while start < len(content):
        is_gzip = content[start : start + len(_GZIP_MAGIC)] == _GZIP_MAGIC
        parsed = (_parse_gzip_record if is_gzip else _parse_plain_record)(
            content, start
        )
        end, header = parsed or (
            _find_marker(_RECORD_START, content, start + 1, len(content)),
            b"",
        )
        uri_match = _TARGET_URI.search(header)
        yield start, end, uri_match and uri_match[1].decode(errors="replace")
        start = end


def _load_archive_files(
    spark: SparkSession, folders: Mapping[str, str], column: str
) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )

    def load_replica(replica: str, folder: str) -> DataFrame:
        relative_path = F.substr(
            "path", F.lit(len(HadoopPath(spark, folder).uri()) + 2)
        )
        name_cols = F.lit(replica).alias("replica"), relative_path.alias("archive")
        return reader.load(folder).select(*name_cols, column)

    return reduce(DataFrame.union, (load_replica(*entry) for entry in folders.items()))


def _compute_record_digests(
    archives: DataFrame, open_file: Callable[[pa.Scalar], pa.NativeFile]
) -> DataFrame:
    """Hash every record, given ``replica``, ``archive`` and a third column for ``open_file``."""

    def hash_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for replica, archive, source in zip(*batch.columns):
            with open_file(source) as file:
                names, content = (replica.as_py(), archive.as_py()), BufferedFileView(
                    file
                )
                for start, end, uri in split_records(content):
                    yield *names, start, end - start, _sha256(content, start, end), uri

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in hash_records(batch))
        while chunk := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_RECORD_SCHEMA)

    return archives.mapInArrow(process_partition, from_arrow_schema(_RECORD_SCHEMA))


def _sha256(content: BufferedFileView, start: int, end: int) -> bytes:
    digest = hashlib.sha256()
    for offset in range(start, end, _BLOCK_BYTES):
        digest.update(content[offset : min(offset + _BLOCK_BYTES, end)])
    return digest.digest()


def _find_marker(
    pattern: re.Pattern, content: bytes | BufferedFileView, start: int, end: int
) -> int:
    """Return the offset of the first match starting in ``[start, end)``, or ``end`` if none."""
    for offset in range(start, min(end, len(content)), _STEP_BYTES):
        match = pattern.search(
            content[offset : offset + _STEP_BYTES + _MAX_MARKER_BYTES]
        )
        if match:
            return min(offset + match.start(), end)
    return end


def _parse_plain_record(
    content: bytes | BufferedFileView, start: int
) -> tuple[int, bytes] | None:
    if not _RECORD_START.match(content[start : start + _MAX_MARKER_BYTES]):
        return None
    header_end = _find_marker(
        _HEADER_END, content, start, start + _MAX_HEADER_BYTES
    ) + len(_BLANK_LINE)
    header = content[start:header_end]
    length_match = _CONTENT_LENGTH.search(header)
    if not length_match or not header.endswith(_BLANK_LINE):
        return None
    block_end = header_end + int(length_match[1])
    end = block_end + len(_BLANK_LINE)
    return (end, header) if content[block_end:end] == _BLANK_LINE else None


def _parse_gzip_record(
    content: bytes | BufferedFileView, start: int
) -> tuple[int, bytes] | None:
    """Decompress a gzip member in small chunks to find its end, keeping only the WARC header."""
    decompressor = zlib.decompressobj(wbits=31)
    header_buffer = b""
    in_header = True
    for offset in range(start, len(content), _STEP_BYTES):
        chunk = content[offset : offset + _STEP_BYTES]
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if in_header:
            header_buffer, separator, _ = (header_buffer + decompressed).partition(
                _BLANK_LINE
            )
            in_header = not separator and len(header_buffer) <= _MAX_HEADER_BYTES
        if decompressor.eof:
            header = header_buffer if len(header_buffer) <= _MAX_HEADER_BYTES else b""
            return offset + len(chunk) - len(decompressor.unused_data), header
    return None
