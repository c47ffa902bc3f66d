"""Select the first row or top N rows per group. Both prune rows map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.functions.expressions import named_columns, struct


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the first row per key, sorted by the `order_by` expressions (ascending, nulls first).

    Uses an aggregate instead of a window: each task keeps one candidate per key, so even a heavily
    duplicated key shuffles only one row per task. `extra_aggs` adds named SQL aggregates.
    """
    columns = df.columns
    payload_cols = [name for name in columns if name not in key]
    sort_fields = {
        sql if sql in payload_cols else f"rank_{i}": sql
        for i, sql in enumerate(order_by)
    }
    candidate = struct(**(sort_fields | {name: f"`{name}`" for name in payload_cols}))
    first_rows = df.groupBy(*key).agg(
        *named_columns(winner=f"min({candidate})", **extra_aggs)
    )
    output_cols = (name if name in key else f"winner.`{name}`" for name in columns)
    return first_rows.selectExpr(*output_cols, *extra_aggs)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows per group by a SQL ordering, with a 1-based rank in `place`.

    Spark optimizes the row number filter into a group limit on both sides of the shuffle.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.select("*", *named_columns(place=row_number)).filter(f"place <= {limit}")
