"""Shared ARC and WARC utilities: gzip members, HTTP message parsing, and file I/O."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from windrow.llm.workers import SLICE_BYTES, Columns, arrow_schema, map_batches
from windrow.sources.folders import children, rename

# Exceptions raised when reading a corrupt gzip stream.
STREAM_ERRORS = (OSError, EOFError, zlib.error)

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def read_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, directories or globs as `path` and `content`. Each file loads whole (max 2 GB)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.format("binaryFile").load(paths).select("path", "content")


def parse_files(
    files_df: DataFrame, parser: Callable[[BinaryIO], Iterator[dict]], schema: str
) -> DataFrame:
    """Parse each plain or gzipped file into records, adding the source path as `archive`.

    Missing fields are null. Null content is treated as an empty file.
    """
    schema = f"archive string, {schema}"
    names = arrow_schema(schema).names
    return map_batches(
        files_df.select("path", "content"),
        partial(_parse_batches, parser, names),
        schema,
    )


def _parse_batches(
    parser: Callable[[BinaryIO], Iterator[dict]],
    names: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].fill_null(b"")
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            buffered_rows, buffered_bytes = [], 0
            for record in parser(stream):
                buffered_rows.append(record | {"archive": path})
                buffered_bytes += len(record.get("payload") or b"") + 256
                if buffered_bytes >= SLICE_BYTES:
                    yield [[row.get(name) for row in buffered_rows] for name in names]
                    buffered_rows, buffered_bytes = [], 0
            yield [[row.get(name) for row in buffered_rows] for name in names]


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt header cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a response into headers (with the blank line) and payload. Non-HTTP is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    match = _BLANK_LINE.search(block)
    header_end = match.end() if match else len(block)
    return block[:header_end], block[header_end:]


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member, as crawl archives do, for use in `write_members`.

    Spark's text writer appends a separator to every row. A member's last byte is the high byte of
    the record size and is almost always zero, so it is dropped here and restored by the separator.
    """
    member = zlib.compress(record, level=1, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def write_members(members_df: DataFrame, output_dir: str, suffix: str) -> None:
    """Write the `member` column to a new directory, one file per partition.

    Uses Spark's built-in writer, so any file system works and task retries leave no duplicates.
    """
    members_df.selectExpr("string(member)").write.text(
        output_dir, compression="none", lineSep="\0"
    )
    spark = members_df.sparkSession
    for name in children(spark, output_dir):
        if name.endswith(".txt"):
            rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{suffix}",
            )
