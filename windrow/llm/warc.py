"""Read and write WARC 1.1 files (ISO 28500)."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, sha2

from windrow.llm.archive_files import (
    STREAM_ERRORS,
    gzip_member,
    parse_files,
    read_block,
    split_http,
    write_members,
)
from windrow.llm.workers import Columns, map_batches, slice_batches
from windrow.runtime import materialize, force_shuffle_join

# Maps each column name to its WARC header field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
    "content_type": "Content-Type",
}

# The standard profile URI for a revisit record that omits an already archived payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write records with the `FIELDS` columns, `http_head` and `payload` to a new directory.

    Each partition becomes one `.warc.gz` file with one gzip member per record. Null fields are
    omitted, a null `http_head` or `payload` is written as empty, and control characters in fields
    are percent-encoded.
    """
    projected = records.select(*FIELDS, "http_head", "payload")
    write_members(
        map_batches(projected, _to_gzip_members, "member binary"),
        output_dir,
        ".warc.gz",
    )


def _to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "payload"):
        yield [[gzip_member(_serialize(record)) for record in batch.to_pylist()]]


def _serialize(record: dict) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {name: record[column] for column, name in FIELDS.items() if record[column]}
    if record["target_uri"]:
        fields["WARC-Target-URI"] = record["target_uri"].replace(" ", "%20")
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields["Content-Length"] = str(len(block))
    lines = (
        _CONTROL_CHARS.sub(lambda m: quote(m[0]), f"{name}: {value}")
        for name, value in fields.items()
    )
    return b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files (`path`, `content`) into records that `write_warc` accepts.

    Corrupt input never raises. It is reported in the `problem` column instead:

    - `truncated`: the block is shorter than its declared length.
    - `wrong digest`: the block does not match its hexadecimal SHA-256 digest.
    - `unreadable`: lines were skipped up to the next record. The row has no id.
    - `broken gzip`: the rest of the file could not be read. The row has no id.
    """
    header_schema = ", ".join(f"{column} string" for column in FIELDS)
    return parse_files(
        files,
        _parse_records,
        f"{header_schema}, http_head binary, payload binary, problem string",
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    skipping = False
    try:
        while line := stream.readline():
            fields = _parse_header(stream) if line.startswith(b"WARC/") else {}
            if fields.get("content-length", "").isdecimal():
                skipping = False
                yield _build_record(
                    fields, read_block(stream, int(fields["content-length"]))
                )
            elif line.strip() and not skipping:
                skipping = True
                yield {"problem": "unreadable"}
    except STREAM_ERRORS:
        yield {"problem": "broken gzip"}


def _parse_header(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line, keyed by lowercase name.

    An indented line continues the previous field.
    """
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _build_record(fields: dict[str, str], block: bytes) -> dict:
    record = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
    is_http = fields.get("content-type", "").startswith("application/http")
    record["http_head"], record["payload"] = (
        split_http(block) if is_http else (b"", block)
    )
    algorithm, _, digest = fields.get("warc-block-digest", "").lower().partition(":")
    if len(block) < int(fields["content-length"]):
        record["problem"] = "truncated"
    elif (
        algorithm == "sha256"
        and len(digest) == 64
        and digest != hashlib.sha256(block).hexdigest()
    ):
        record["problem"] = "wrong digest"
    return record


def resolve_revisits(records: DataFrame, label: Column) -> DataFrame:
    """Return each parsed record's payload size and digest, resolving revisits to their originals.

    `label` is a caller-defined record identifier, such as the URI. Returns `record_id`,
    `record_type`, `label`, `payload_bytes`, `payload_sha256` and, for a revisit, `original_label`.
    The last three are null for a revisit whose original is missing from `records`. Duplicate
    records are preserved.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    metadata = materialize(
        records.select(
            "record_id",
            "record_type",
            label.alias("label"),
            "refers_to",
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_sha256"),
        )
    )
    non_revisits = metadata.filter(~is_revisit).drop("refers_to")
    revisits = metadata.filter(is_revisit).select(
        "record_id", "record_type", "label", "refers_to"
    )
    originals = non_revisits.selectExpr(
        "record_id AS refers_to",
        "payload_bytes",
        "payload_sha256",
        "label AS original_label",
    )
    originals = force_shuffle_join(materialize(originals.distinct()))
    resolved = revisits.join(originals, "refers_to", "left").drop("refers_to")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
