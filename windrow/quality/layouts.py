"""Detect and parse delivered CSV files that do not match the expected layout.

The standard reader maps fields by position, so a file with a reordered header or a different
separator silently loads into the wrong columns. Both public functions take a DataFrame of
`file_name` and `content` and process each file independently, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.feed import HOURLY_FEED, SOURCE_COL
from windrow.functions.expressions import array, named_columns, text
from windrow.functions.parsing import split_fields, unquoted

_EXPECTED_FIELD_COUNT = len(HOURLY_FEED.fields)
_EXPECTED_HEADER = array(map(text, HOURLY_FEED.fields))
_COMMA = text(",")


def audit_layout(files: DataFrame) -> DataFrame:
    """Validate each file's header and count its records with too few or too many fields."""
    field_count = f"""size(if(contains(line, '"'), {split_fields("line", _COMMA)}, split(line, ',')))"""
    file_layouts = _split_lines(files).select(
        "file_name",
        *named_columns(
            header=_parse_header(_COMMA),
            widths=f"transform(slice(lines, 2, size(lines)), line -> {field_count})",
        ),
    )
    status = (
        "CASE WHEN header IS NULL THEN 'EMPTY' "
        f"WHEN header = {_EXPECTED_HEADER} THEN 'OK' "
        f"WHEN slice(header, 1, {_EXPECTED_FIELD_COUNT}) = {_EXPECTED_HEADER} THEN 'EXTRA' "
        f"WHEN sort_array(header) = sort_array({_EXPECTED_HEADER}) THEN 'REORDERED' "
        "ELSE 'UNKNOWN' END"
    )
    return file_layouts.select(
        "file_name",
        *named_columns(
            header_status=status,
            record_count="bigint(size(widths))",
            short_records=f"bigint(size(filter(widths, n -> n < {_EXPECTED_FIELD_COUNT})))",
            long_records=f"bigint(size(filter(widths, n -> n > {_EXPECTED_FIELD_COUNT})))",
        ),
    )


def recover_records(files: DataFrame) -> DataFrame:
    """Infer each file's layout and parse it into raw string records for the standard pipeline.

    The separator is a semicolon if the first line has more semicolons than commas. If that line
    names the timestamp and turbine columns, fields are mapped by name and repeated headers are
    dropped. Otherwise the file has no header, so every line is a record mapped by position.
    """
    semicolon_count, comma_count = (
        f"regexp_count(get(lines, 0), '{separator}')" for separator in ";,"
    )
    has_header = " AND ".join(
        f"array_contains(header, '{name}')" for name in HOURLY_FEED.key
    )
    header_positions = (
        f"transform({_EXPECTED_HEADER}, name -> int(array_position(header, name)))"
    )
    records = (
        _split_lines(files)
        .select(
            "*",
            *named_columns(
                separator=f"if({semicolon_count} > {comma_count}, ';', ',')"
            ),
        )
        .select("*", *named_columns(header=_parse_header("separator")))
        .select(
            "*",
            *named_columns(
                positions=f"if({has_header}, {header_positions}, sequence(1, {_EXPECTED_FIELD_COUNT}))"
            ),
        )
        .selectExpr(
            "*",
            f"explode(if({has_header}, array_remove(lines, lines[0]), lines)) AS line",
        )
        .select(
            "file_name",
            "positions",
            *named_columns(fields=split_fields("line", "separator")),
        )
    )
    field_exprs = {
        name: f"nullif({unquoted(f'get(fields, positions[{i}] - 1)')}, '')"
        for i, name in enumerate(HOURLY_FEED.fields)
    }
    return records.select(*named_columns(**field_exprs, **{SOURCE_COL: "file_name"}))


def _split_lines(files: DataFrame) -> DataFrame:
    """Split each file into non-blank `lines`, stripping any byte-order mark."""
    normalized_content = (
        r"replace(regexp_replace(content, r'\A\x{FEFF}', ''), '\r', '\n')"
    )
    lines = rf"filter(split({normalized_content}, '\n'), line -> line RLIKE r'[^\x00-\x20]')"
    return files.select("file_name", *named_columns(lines=lines))


def _parse_header(separator: str) -> str:
    header_fields = split_fields("get(lines, 0)", separator)
    return f"transform({header_fields}, name -> lower(trim({unquoted('name')})))"
