"""Lightweight profiling of incoming data, without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from windrow.feed import DATE_COL, HOURLY_FEED, Feed
from windrow.functions.expressions import named_columns, explode_cases
from windrow.functions.times import week_start
from windrow.operators.standardize import with_date

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
_LOG_REGISTERS = 14


def estimate_distinct_counts(valid_df: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct turbine and reading counts by day and week.

    Daily sketches are built in one pass and merged to produce the weekly estimates.
    """
    daily_sketches = (
        with_date(valid_df)
        .groupBy(DATE_COL)
        .agg(
            *named_columns(
                valid_rows="count(*)",
                turbines=f"hll_sketch_agg(turbine_id, {_LOG_REGISTERS})",
                readings=f"hll_sketch_agg(xxhash64(turbine_id, timestamp), {_LOG_REGISTERS})",
            )
        )
    )
    periods = {
        "day": {"period_start": DATE_COL},
        "week": {"period_start": week_start(DATE_COL)},
    }
    return (
        daily_sketches.select("*", explode_cases("period", periods))
        .groupBy("period", "period_start")
        .agg(
            *named_columns(
                valid_rows="sum(valid_rows)",
                approx_turbines="hll_sketch_estimate(hll_union_agg(turbines))",
                approx_readings="hll_sketch_estimate(hll_union_agg(readings))",
            )
        )
    )


def find_frequent_bad_values(
    typed_df: DataFrame, feed: Feed = HOURLY_FEED, inverse_support: int = 100
) -> DataFrame:
    """Find raw strings that make up at least `1 / inverse_support` of a measure's invalid values.

    Invalid values are rare and frequent ones are aggregated map-side, so exact counts cost no more
    than a sketch and need only one scan.
    """
    bad_value_exprs = {
        m.name: {"raw_text": f"if({m.is_possible}, NULL, {m.raw})"}
        for m in feed.measures
    }
    value_counts = (
        typed_df.select(explode_cases("measure", bad_value_exprs))
        .filter("raw_text IS NOT NULL")
        .groupBy("measure", "raw_text")
        .agg(*named_columns(approx_count="count(*)"))
    )
    measure_totals = value_counts.groupBy("measure").agg(
        *named_columns(bad_total="sum(approx_count)")
    )
    counts_with_totals = value_counts.join(broadcast(measure_totals), "measure")
    return counts_with_totals.filter(f"approx_count * {inverse_support} >= bad_total")
