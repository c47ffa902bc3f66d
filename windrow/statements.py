"""Reference SQL statements (DuckDB dialect) for cross-checking query results.

Each is stored in the `sql` folder next to its query. `{{ name }}` includes another statement as a
subquery, and `{{ name part=other }}` also overrides that statement's `part` include with `other`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+)((?: \w+=\w+)*) \}\}")


def has_statement(name: str) -> bool:
    """Return whether a query has an exact SQL equivalent. Sketches and models, for example, do not."""
    return name in _SQL_FILES


def render_statement(name: str, **overrides: str) -> str:
    """Render statement `name` with all includes expanded, ready to run against the input tables."""

    def expand_include(match: re.Match[str]) -> str:
        nested_overrides = overrides | dict(
            pair.split("=") for pair in match[2].split()
        )
        return f"(\n{render_statement(overrides.get(match[1], match[1]), **nested_overrides)})"

    return _INCLUDE_PATTERN.sub(
        expand_include, _SQL_FILES[name].read_text(encoding="utf-8")
    )
