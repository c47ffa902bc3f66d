"""Window operations on long series, split into time blocks so no task handles a whole series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.functions.expressions import named_columns
from windrow.functions.times import HOURS_PER_WEEK, epoch_hour

BLOCK_WINDOW = "PARTITION BY turbine_id, block ORDER BY hour"
IS_NOT_OVERLAP = f"block = floor(hour / {HOURS_PER_WEEK})"


def assign_overlapping_blocks(
    readings: DataFrame, before: int, after: int
) -> DataFrame:
    """Add the epoch `hour` and week-long `block` of each `timestamp`.

    Each block also gets copies of the rows up to `before` hours earlier and `after` hours later.
    """
    blocks = (
        f"sequence(floor((hour - {after}) / {HOURS_PER_WEEK}), "
        f"floor((hour + {before}) / {HOURS_PER_WEEK}))"
    )
    with_hour = readings.select("*", *named_columns(hour=epoch_hour("timestamp")))
    return with_hour.selectExpr("*", f"explode({blocks}) AS block")


def with_window_columns(
    readings: DataFrame, before: int, after: int, **expressions: str
) -> DataFrame:
    """Add `BLOCK_WINDOW` expressions that look at most `before` hours back and `after` hours ahead.

    `readings` must have at most one row per `turbine_id` and whole-hour `timestamp`. The epoch
    `hour` is also added. Each turbine-week is a separate window partition.
    """
    windowed = assign_overlapping_blocks(readings, before, after).select(
        "*", *named_columns(**expressions)
    )
    return windowed.filter(IS_NOT_OVERLAP).drop("block")


def lag_one_hour(value: str) -> str:
    """Return SQL for `with_window_columns`: the previous hour's value, or null if it has no row."""
    return f"if(lag(hour) OVER ({BLOCK_WINDOW}) = hour - 1, lag({value}) OVER ({BLOCK_WINDOW}), NULL)"


def lead_one_hour(value: str) -> str:
    """Return SQL for `with_window_columns`: the next hour's value, or null if it has no row."""
    return f"if(lead(hour) OVER ({BLOCK_WINDOW}) = hour + 1, lead({value}) OVER ({BLOCK_WINDOW}), NULL)"


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], slack: int = 0
) -> DataFrame:
    """Group each key's spans into sessions, adding the session's start as `spell_start`.

    Spans run from the integer `span_start` to `span_end`. A span continues the current session if
    it starts at most `slack` after the maximum end of the preceding spans.
    """
    window_prefix = (
        f"PARTITION BY {', '.join(keys)} ORDER BY span_start, span_end "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    with_max_end = spans.select(
        "*", *named_columns(reach=f"max(span_end) OVER ({window_prefix} 1 PRECEDING)")
    )
    session_start = f"if(span_start <= reach + {slack}, NULL, span_start)"
    return with_max_end.select(
        *spans.columns,
        *named_columns(
            spell_start=f"max({session_start}) OVER ({window_prefix} CURRENT ROW)"
        ),
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    slack: int = 0,
    block: int | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Merge each session from `sessionize_spans` into a single span.

    `extra_aggs` maps additional columns to "sum", "min" or "max". If `block` is set, spans are
    first merged within blocks of that length, so only pre-merged spans reach the per-key shuffle.
    """
    if block:
        with_block = spans.selectExpr("*", f"span_start DIV {block} AS block")
        spans = merge_spans(with_block, [*keys, "block"], slack, **extra_aggs)
    aggs = {"span_start": "min", "span_end": "max", **extra_aggs}
    return (
        sessionize_spans(spans, keys, slack)
        .groupBy(*keys, "spell_start")
        .agg(
            *named_columns(
                **{name: f"{function}({name})" for name, function in aggs.items()}
            )
        )
        .drop("spell_start")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position: str, **extra_aggs: str
) -> DataFrame:
    """Return one span per maximal run of consecutive integer `position` values for each key."""
    points = df.select(
        *keys, *extra_aggs, *named_columns(span_start=position, span_end=position)
    )
    return merge_spans(points, keys, slack=1, block=HOURS_PER_WEEK, **extra_aggs)
