"""Exact medians for groups of any size.

Spark's exact percentiles hold all of a group's distinct values in one task. This module instead
summarizes each group as a bounded histogram: each pass finds the bucket containing the median, and
the next pass refines only that bucket. Sensor values have few decimals, so that bucket usually
holds a single distinct value and one pass is enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from windrow.functions.expressions import double, named_columns
from windrow.functions.stats import clamp
from windrow.runtime import broadcast_if_small, materialize_with_metrics

BUCKETS = 2**18


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    initial_range: tuple[float, float] = (0.0, 64.0),
    buckets: int = BUCKETS,
    weight: str = "1",
) -> DataFrame:
    """Compute the lower `median` of `value_expr` per group, counting each row `weight` times.

    Keys must be non-null and values finite. Null values are ignored, and groups without values are
    omitted. `initial_range` only sets the bounds of the first histogram: values outside it may
    require extra passes but never affect accuracy.
    """
    values = df.select(*keys, *named_columns(value=value_expr, weight=weight)).filter(
        "value IS NOT NULL"
    )
    low, high = map(double, initial_range)
    candidates = values.select(
        "*", *named_columns(low=low, high=high, position="bigint(NULL)")
    )
    results = []
    while True:
        bounds, metrics = materialize_with_metrics(
            _narrow_to_median_bucket(candidates, keys, buckets),
            unsettled="count_if(low < high)",
        )
        results.append(bounds.filter("low = high").selectExpr(*keys, "low AS median"))
        if not metrics["unsettled"]:
            return reduce(DataFrame.union, results)
        unconverged = broadcast_if_small(
            bounds.filter("low < high"), metrics["unsettled"]
        )
        candidates = values.join(unconverged, list(keys)).filter(
            "value BETWEEN low AND high"
        )


def _narrow_to_median_bucket(
    candidates: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Narrow each group's `low` and `high` to the median's bucket and update its `position`."""
    bucket = (
        f"floor({clamp('(value - low) / (high - low)', -1 / buckets, 1)} * {buckets})"
    )
    histogram = candidates.groupBy(*keys, *named_columns(bucket=bucket)).agg(
        *named_columns(
            size="sum(weight)",
            low="min(value)",
            high="max(value)",
            position="max(position)",
        )
    )
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative = histogram.select(
        "*",
        *named_columns(
            below=f"sum(size) OVER ({window_prefix} CURRENT ROW) - size",
            wanted=f"coalesce(position, (sum(size) OVER ({window_prefix} UNBOUNDED FOLLOWING) + 1) DIV 2)",
        ),
    )
    return cumulative.filter("wanted - below BETWEEN 1 AND size").selectExpr(
        *keys, "low", "high", "wanted - below AS position"
    )
