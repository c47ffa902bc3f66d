"""Batch and streaming readers for logger CSV files, plus archive extraction."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

from windrow.feed import HOURLY_FEED, SOURCE_COL, Feed
from windrow.functions.expressions import named_columns
from windrow.functions.parsing import split_fields, unquoted
from windrow.runtime import configure_session
from windrow.sources.folders import make_folder
from windrow.sources.tables import BATCH_BYTES

# Spark's CSV reader is only used to split files and drop headers and blank lines. Lines never contain
# line terminators, so these options read each line as one field and avoid failures on too many fields.
_WHOLE_LINE_OPTIONS = {"header": "true", "sep": "\r", "quote": "\n", "escape": "\n"}

# Spark ignores, decompresses or rejects files with certain names. Archived files whose name is not
# plain are extracted as `escaped~<percent-encoded name>.csv`, and the readers restore the name.
_PLAIN_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]*\.csv"
_ESCAPED_PREFIX = "escaped~"
_ESCAPED_NAME_PATTERN = rf"{_ESCAPED_PREFIX}([^/]*)\.csv"


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    feed: Feed = HOURLY_FEED,
    full_paths: bool = True,
) -> DataFrame:
    """Read CSV files, folders or globs as string columns. Fails if a path matches nothing.

    Fields are mapped by position and the header is skipped. Short lines are padded with nulls, and
    any extra fields are dropped. `source_file` holds the file path, or only the file name if
    `full_paths` is false.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines_df = (
        configure_session(spark)
        .read.schema("line string")
        .options(**_WHOLE_LINE_OPTIONS)
        .csv(paths)
    )
    return _parse_lines(lines_df, feed, full_paths)


def stream_csv(
    spark: SparkSession, folder: str, feed: Feed = HOURLY_FEED, full_paths: bool = False
) -> DataFrame:
    """Stream CSV files from one folder, where names are unique. Parsing matches `read_csv`."""
    reader = configure_session(spark).readStream.schema("line string")
    lines_df = reader.options(
        maxBytesPerTrigger=BATCH_BYTES, **_WHOLE_LINE_OPTIONS
    ).csv(folder)
    return _parse_lines(lines_df, feed, full_paths)


def read_csv_by_names(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Read files by exact name with `read_csv`, without listing their folder."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{folder}/{name}") for name in names]
    return read_csv(spark, paths, full_paths=False)


def delivered_name(name: str) -> str:
    """Return a file's original, unescaped name, which is also its records' `source_file`."""
    match = re.fullmatch(_ESCAPED_NAME_PATTERN, name)
    return unquote(match[1]) if match else name


def total_bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    """Return the total size of the matching files without reading their contents."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    return files_df.selectExpr("coalesce(sum(length), 0)").first()[0]


def unpack_archive(archive_df: DataFrame, folder: str, layout: str = "{name}") -> str:
    """Write each archived `content` to a file under `folder`, and return the folder.

    `layout` is a path template that takes the file's `{name}` and UTC delivery `{date}`. Files are
    written on the executors, to any file system pyarrow supports. Each file is moved to its final
    name only once complete, so it is safe to retry tasks and to stream from the folder.
    """
    output_dir = make_folder(configure_session(archive_df.sparkSession), folder)
    uri = quote(re.sub(r"^s3[an]:", "s3:", output_dir), safe="/:@")

    def write_files(rows: Iterator[Row]) -> None:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for name, date, content in rows:
            if not re.fullmatch(_PLAIN_NAME_PATTERN, name):
                name = f"{_ESCAPED_PREFIX}{quote(name, safe='')}.csv"
            path = f"{root}/{layout.format(name=name, date=date)}"
            filesystem.create_dir(posixpath.dirname(path))
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.encode())
            filesystem.move(temp_path, path)

    files_df = archive_df.selectExpr("file_name", "to_date(delivered_at)", "content")
    files_df.foreachPartition(write_files)
    return output_dir


def _parse_lines(lines_df: DataFrame, feed: Feed, full_paths: bool) -> DataFrame:
    simple_split = f"split(line, ',', {len(feed.fields) + 1})"
    source_expr = _decode_source_path(
        "_metadata.file_path" if full_paths else "_metadata.file_name"
    )
    split_df = lines_df.select(
        *named_columns(
            fields=f"""if(contains(line, '"'), {split_fields("line")}, {simple_split})"""
        ),
        *named_columns(**{SOURCE_COL: source_expr}),
    )
    field_exprs = {
        name: f"nullif({unquoted(f'get(fields, {index})')}, '')"
        for index, name in enumerate(feed.fields)
    }
    return split_df.select(*named_columns(**field_exprs), SOURCE_COL)


def _decode_source_path(path_expr: str) -> str:
    """Build SQL that decodes Spark's URI-encoded name or path and restores its `delivered_name`."""
    decoded = f"url_decode(replace({path_expr}, '+', '%2B'))"
    pattern = f"r'(?s)^(.*/|){_ESCAPED_NAME_PATTERN}(/[^/]*|)$'"
    prefix, name, suffix = (
        f"regexp_extract({decoded}, {pattern}, {group})" for group in (1, 2, 3)
    )
    return (
        f"CASE WHEN contains({path_expr}, '{_ESCAPED_PREFIX}') AND {decoded} RLIKE {pattern} "
        f"THEN coalesce(concat({prefix}, try_url_decode({name}), {suffix}), {decoded}) "
        f"WHEN contains({path_expr}, '%') THEN {decoded} ELSE {path_expr} END"
    )
