"""SQL expressions for parsing data logger text. Malformed input yields null, never an error."""

from __future__ import annotations

# The required timestamp format. Spark's cast alone also accepts partial dates and zone suffixes.
_TIMESTAMP_PATTERN = r"\A *+\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *+\z"


def blank_to_null(field: str) -> str:
    """Trim surrounding spaces from a field, returning null if the result is empty."""
    return f"nullif(trim({field}), '')"


def parse_timestamp(field: str) -> str:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss."""
    return f"CASE WHEN {field} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({field} AS TIMESTAMP) END"


def parse_integer(field: str) -> str:
    """Parse a signed 32-bit integer, ignoring surrounding spaces and control characters."""
    return f"try_cast({field} AS INT)"


def parse_number(field: str) -> str:
    """Parse a double in Java's decimal or hexadecimal notation, including NaN and infinities."""
    return f"try_cast({field} AS DOUBLE)"


def split_fields(line: str, separator: str = "','") -> str:
    """Split a delimited line. Only fully double-quoted fields may contain the separator."""
    pattern = f"""replace('("(?:[^"]++|"")*+"|[^,]*+),', ',', {separator})"""
    return f"regexp_extract_all(concat({line}, {separator}), {pattern}, 1)"


def unquoted(field: str) -> str:
    """Strip the enclosing double quotes from a quoted field and unescape its doubled quotes."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if({field} LIKE '"%"', {unescaped}, {field})"""
