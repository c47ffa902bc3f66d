"""Physical range checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from windrow.feed import HOURLY_FEED, Feed


def sanitize(
    readings: DataFrame, feed: Feed = HOURLY_FEED, keep_text: bool = False
) -> DataFrame:
    """Set out-of-range values to null and add a non-null `_was_outlier` flag per measure.

    Text that was present but failed to parse is also flagged; missing values are not. No rows are
    dropped. The measures' `raw_` columns are dropped unless `keep_text` is set.
    """
    input_cols = set(readings.columns)
    updates = {}
    for measure in feed.measures:
        has_raw_value = (
            f"{measure.raw} IS NOT NULL" if measure.raw in input_cols else "false"
        )
        updates[measure.name] = expr(measure.if_possible)
        updates[measure.outlier_flag] = expr(
            f"coalesce(NOT {measure.is_possible}, {has_raw_value})"
        )
    sanitized = readings.withColumns(updates)
    return (
        sanitized
        if keep_text
        else sanitized.drop(*(measure.raw for measure in feed.measures))
    )
