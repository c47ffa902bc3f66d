"""Parse ARC, the crawl archive format that preceded WARC, and convert its records to WARC."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    try_to_timestamp,
    when,
)

from windrow.llm.archive_files import STREAM_ERRORS, parse_files, read_block, split_http
from windrow.runtime import (
    fits_broadcast,
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)

_RECORD_SCHEMA = (
    "offset long, version int, url string, ip_address string, archive_date string, "
    "content_type string, result_code string, checksum string, location string, "
    "declared_length long, http_head binary, payload binary, problem string"
)

# Header line fields for each ARC version. Old crawlers left unescaped spaces in URLs and content
# types, so the pattern is anchored on the 14-digit date.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>.+?) (?P<ip_address>\S+) (?P<archive_date>\d{14}) (?P<content_type>.*?) "
)
_V2_FIELDS_PATTERN = (
    r"(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) \S+ \S+ "
)
_LENGTH_PATTERN = r"(?P<declared_length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN, re.ASCII),
    2: re.compile(
        _COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN, re.ASCII
    ),
}
_FILE_HEADER_PREFIX = "filedesc://"

_RECORD_LOCATION_COLUMNS = ("archive", "offset", "record_id")


def parse_arc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files (`path`, `content`) of version 1 or 2 into records.

    A file header is also returned as a record, and its version applies until the next file header;
    the default is version 1. Records are delimited by declared length, so payloads may contain
    arbitrary bytes. `offset` counts uncompressed bytes, and a field value of `-` becomes null.

    Corruption is reported in `problem`, never raised. `truncated` marks a record shorter than its
    declared length. Rows without a URL report either `unreadable`, for lines skipped up to the next
    header line, or `broken gzip`, for the remainder of a file that fails to decompress.
    """
    return parse_files(files, _parse_records, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version, offset, skipping = 1, 0, False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            text = line.decode(errors="replace")
            # The length is the last field in both versions, so the v1 pattern can always read it.
            header = _HEADER_PATTERNS[
                1 if text.startswith(_FILE_HEADER_PREFIX) else version
            ].fullmatch(text)
            if not header:
                if line.strip() and not skipping:
                    skipping = True
                    yield {"offset": start, "problem": "unreadable"}
                continue
            length, skipping = int(header["declared_length"]), False
            block = read_block(stream, length)
            offset += len(block)
            if text.startswith(_FILE_HEADER_PREFIX):
                version = 2 if block.startswith(b"2 ") else 1
                header = _HEADER_PATTERNS[version].fullmatch(text) or header
            http_head, payload = split_http(block)
            yield {
                name: value
                for name, value in header.groupdict().items()
                if value != "-"
            } | {
                "offset": start,
                "version": version,
                "declared_length": length,
                "http_head": http_head,
                "payload": payload,
                "problem": "truncated" if len(block) < length else None,
            }
    except STREAM_ERRORS:
        yield {"offset": offset, "problem": "broken gzip"}


def to_warc(
    records: DataFrame, precedence: Sequence[Column] = (), min_revisit_bytes: int = 100
) -> DataFrame:
    """Convert `parse_arc` records to WARC records in the schema that `write_warc` expects.

    - `record_id` is a UUID derived from the archive path, offset and payload digest, so it is
      deterministic across runs.
    - `date` is the archive date in ISO format, or the Unix epoch if that date is invalid.
    - `record_type` is warcinfo for a file header, response for an HTTP response, else resource.
    - Untruncated responses with identical payloads of at least `min_revisit_bytes` are
      deduplicated: all but the first become revisits, which keep their HTTP head and refer to the
      first. Responses are ordered by `precedence`, then by date, archive and offset.

    Rows that only report corruption are dropped, and duplicate input rows give identical output
    rows. Each archive's records stay together and in order. Archives are parsed twice, the first
    time only for digests. Payloads are shuffled only if there are too many revisits to broadcast,
    and then by archive, so that even a payload shared by a third of all records is not a hot key.
    """
    payload_digest = sha2("payload", 256)
    digest = sha2(concat_ws("#", "archive", "offset", payload_digest), 256)
    # Set the version and variant digits for UUIDv8, the version for custom generation schemes.
    uuid = regexp_replace(
        digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
    timestamp = try_to_timestamp(
        concat("archive_date", lit("Z")), lit("yyyyMMddHHmmssX")
    )
    date_digits = when(timestamp.isNotNull(), col("archive_date")).otherwise(
        "19700101000000"
    )
    is_http = F.length("http_head") > 0
    record_type = (
        when(col("url").startswith(_FILE_HEADER_PREFIX), "warcinfo")
        .when(is_http, "response")
        .otherwise("resource")
    )
    converted = records.filter("declared_length IS NOT NULL").select(
        concat(lit("<urn:uuid:"), uuid, lit(">")).alias("record_id"),
        record_type.alias("record_type"),
        regexp_replace(
            date_digits, r"(.{4})(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
        ).alias("date"),
        when(record_type != "warcinfo", col("url")).alias("target_uri"),
        when(record_type != "warcinfo", col("ip_address")).alias("ip_address"),
        when(is_http, "application/http; msgtype=response")
        .otherwise(col("content_type"))
        .alias("content_type"),
        concat(lit("sha256:"), payload_digest).alias("payload_digest"),
        when(col("problem") == "truncated", "unspecified").alias("truncated"),
        "http_head",
        "payload",
        "archive",
        "offset",
        struct(*precedence, "archive_date").alias("rank"),
    )

    marked = _mark_revisits(converted, _find_revisits(converted, min_revisit_bytes))
    is_revisit = col("refers_to").isNotNull()
    return marked.drop("archive", "offset", "rank").withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ID and location of each duplicate response, with its original in `refers_to`."""
    is_complete_response = (col("record_type") == "response") & col(
        "truncated"
    ).isNull()
    responses = materialize(
        records.filter(
            is_complete_response & (F.length("payload") >= min_bytes)
        ).select(*_RECORD_LOCATION_COLUMNS, "payload_digest", "rank")
    )
    original_id = min_by("record_id", struct("rank", *_RECORD_LOCATION_COLUMNS))
    originals = (
        responses.groupBy("payload_digest")
        .agg(original_id.alias("refers_to"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = responses.join(materialize_lookup(originals), "payload_digest").filter(
        "record_id <> refers_to"
    )
    return duplicates.select(*_RECORD_LOCATION_COLUMNS, "refers_to").distinct()


def _mark_revisits(records: DataFrame, revisits: DataFrame) -> DataFrame:
    """Add `refers_to` without a shuffle join, which would scatter each archive across files."""
    revisits, metrics = materialize_with_metrics(revisits, rows="count(*)")
    revisit_lookup = revisits.select("record_id", "refers_to")
    if not metrics["rows"] or fits_broadcast(revisit_lookup, metrics["rows"]):
        return records.join(broadcast(revisit_lookup), "record_id", "left")
    combined = records.unionByName(revisits, allowMissingColumns=True).repartition(
        "archive"
    )
    refers_to = F.max("refers_to").over(Window.partitionBy(*_RECORD_LOCATION_COLUMNS))
    return combined.withColumn("refers_to", refers_to).filter("record_type IS NOT NULL")
