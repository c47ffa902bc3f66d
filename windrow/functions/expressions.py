"""Names and literals for SQL text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Names that are safe in SQL without quoting.
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def validate_identifier(name: str, role: str) -> str:
    """Return `name`, or raise `ValueError` if it could not stand unquoted in SQL."""
    if _IDENTIFIER.fullmatch(name) is None:
        raise ValueError(f"{role} name {name!r} does not match {_IDENTIFIER.pattern}")
    return name


def named_columns(**expressions: str) -> list[Column]:
    """Columns for `select` or `agg`, from keyword arguments of the form name="SQL"."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def struct(**fields: str) -> str:
    """A struct with the given fields, in order."""
    return f"struct({', '.join(f'{sql} AS `{name}`' for name, sql in fields.items())})"


def explode_cases(label: str, cases: Mapping[str, Mapping[str, str]]) -> Column:
    """A generator that turns each row into one row per case, naming the case in column `label`."""
    rows = (struct(**{label: text(case)}, **fields) for case, fields in cases.items())
    return expr(f"inline({array(rows)})")


def array(elements: Iterable[str]) -> str:
    """An array of the given expressions."""
    return f"array({', '.join(elements)})"


def double(value: float) -> str:
    """An exact DOUBLE literal; a bare `1.5` would be a DECIMAL."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """A string literal, safe for any content."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def date_literal(day: date | None) -> str:
    """A DATE literal, or a typed null for None."""
    return f"DATE'{day.isoformat()}'" if day else "CAST(NULL AS DATE)"
