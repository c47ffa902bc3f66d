"""Approximate quantiles of power output and message arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.feed import DATE_COL
from windrow.functions.expressions import array, double, named_columns
from windrow.functions.times import HOUR, floor_time, seconds_between, week_start
from windrow.operators.registry import inner_join_registry
from windrow.operators.standardize import with_date

DAILY_SKETCH_SCHEMA = (
    "site_id bigint, measurement_date date, sketch binary, week_start date"
)

# KLL sketches of this size use about 20 kB and have a rank error below 0.5 percent.
_KLL_SIZE = 800

# Delay quantiles have a relative rank error of at most 1 / _DELAY_ACCURACY.
_DELAY_ACCURACY = 10_000

_POWER_QUANTILES = {"p10_mw": 0.1, "p50_mw": 0.5, "p90_mw": 0.9}
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def sketch_site_days(hourly_df: DataFrame, turbines: DataFrame) -> DataFrame:
    """Build a KLL sketch of measured power for each site and date."""
    readings = with_date(hourly_df.filter("power_output IS NOT NULL"))
    return (
        inner_join_registry(readings, turbines, "site_id")
        .groupBy("site_id", DATE_COL)
        .agg(*named_columns(sketch=f"kll_sketch_agg_double(power_output, {_KLL_SIZE})"))
        .select("*", *named_columns(week_start=week_start(DATE_COL)))
    )


def weekly_power_quantiles(daily_sketches: DataFrame) -> DataFrame:
    """Return the exact reading count and approximate power quantiles for each site and week."""
    weekly_sketches = daily_sketches.groupBy("site_id", "week_start").agg(
        *named_columns(sketch=f"kll_merge_agg_double(sketch, {_KLL_SIZE})")
    )
    quantile_exprs = {
        name: f"kll_sketch_get_quantile_double(sketch, {double(rank)})"
        for name, rank in _POWER_QUANTILES.items()
    }
    metric_columns = named_columns(
        reading_count="kll_sketch_get_n_double(sketch)", **quantile_exprs
    )
    return weekly_sketches.select("site_id", "week_start", *metric_columns)


def arrival_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles per measurement hour, counting duplicate messages once."""
    ranks = array(map(double, _DELAY_QUANTILES.values()))
    delays = (
        messages.filter("measured_at IS NOT NULL")
        .select(
            "message_id",
            *named_columns(
                hour_start=floor_time("measured_at", HOUR),
                delay=seconds_between("measured_at", "received_at"),
            ),
        )
        .distinct()
    )
    exact_agg_exprs = {"message_count": "count(*)", "max_delay_seconds": "max(delay)"}
    hourly_stats = delays.groupBy("hour_start").agg(
        *named_columns(
            **exact_agg_exprs,
            quantiles=f"percentile_approx(delay, {ranks}, {_DELAY_ACCURACY})",
        )
    )
    return hourly_stats.selectExpr(
        "hour_start",
        *exact_agg_exprs,
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(_DELAY_QUANTILES)),
    )
