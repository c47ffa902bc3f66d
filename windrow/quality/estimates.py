"""Alternatives to median imputation, and a backtest of its accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.feed import HOURLY_FEED, POWER, Feed
from windrow.functions.angles import mean_angle, vector_sum
from windrow.functions.expressions import named_columns
from windrow.functions.times import floor_time, hour_start
from windrow.operators.grid import Grid
from windrow.operators.proximity import (
    NEIGHBOUR_RADIUS_M,
    POSITION_COLUMNS,
    SpatialGrid,
)
from windrow.operators.registry import inner_join_registry, left_join_registry
from windrow.operators.series import (
    find_consecutive_runs,
    lead_one_hour,
    lag_one_hour,
    with_window_columns,
)
from windrow.operators.standardize import with_date
from windrow.operators.summary import TURBINE_DAY_KEY
from windrow.runtime import materialize


def resample_hours(sanitized_df: DataFrame, feed: Feed = HOURLY_FEED) -> DataFrame:
    """Resample readings to hourly means per turbine, including off-grid readings."""
    agg_exprs = {
        m.name: vector_sum(m.name) if m.circular else f"avg({m.name})"
        for m in feed.measures
    }
    mean_exprs = {
        m.name: mean_angle(m.name) if m.circular else m.name for m in feed.measures
    }
    count_exprs = {
        "reading_count": "count(*)",
        "offgrid_count": f"count_if(NOT {feed.is_on_slot})",
    }
    return (
        sanitized_df.groupBy(
            feed.entity, *named_columns(hour_start=floor_time(feed.time, feed.step))
        )
        .agg(*named_columns(**count_exprs, **agg_exprs))
        .select(feed.entity, "hour_start", *count_exprs, *named_columns(**mean_exprs))
    )


def interpolate_power(grid: Grid, max_hours_apart: int = 6) -> DataFrame:
    """Return each slot with missing power, with the previous and next measurement times.

    Power is linearly interpolated where those measurements are at most `max_hours_apart` hours apart.
    """
    slots = with_window_columns(
        grid.slots().select(*HOURLY_FEED.key, POWER.name),
        before=1,
        after=1,
        earlier=lag_one_hour(POWER.name),
        later=lead_one_hour(POWER.name),
    )
    # Within a gap, only the first slot has an `earlier` value and only the last has a `later` value.
    gaps = find_consecutive_runs(
        slots.filter(f"{POWER.name} IS NULL"),
        ["turbine_id"],
        "hour",
        earlier="max",
        later="max",
    )
    gap_hours = gaps.selectExpr(
        "*",
        "span_end - span_start + 2 AS apart",
        "explode(sequence(span_start, span_end)) AS hour",
    )
    interpolation_expr = "earlier + (later - earlier) * (hour - span_start + 1) / apart"
    return gap_hours.select(
        "turbine_id",
        *named_columns(
            timestamp=hour_start("hour"),
            previous_at=f"if(earlier IS NULL, NULL, {hour_start('span_start - 1')})",
            next_at=f"if(later IS NULL, NULL, {hour_start('span_end + 1')})",
            interpolated_power_mw=f"if(apart <= {max_hours_apart}, {interpolation_expr}, NULL)",
        ),
    )


def impute_speed_from_neighbours(
    grid: Grid,
    turbines: DataFrame,
    max_donors: int = 3,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Impute each missing wind speed with the mean of the nearest turbines reporting one that hour.

    Distance ties are broken by the lowest turbine ID. Turbines without a position are neither
    imputed nor used as donors.
    """
    slots = left_join_registry(
        grid.slots().filter("wind_speed IS NULL"), turbines, *POSITION_COLUMNS
    )
    missing_df = materialize(slots.select(*HOURLY_FEED.key, *POSITION_COLUMNS))
    donor_readings = inner_join_registry(
        grid.readings(), turbines, *POSITION_COLUMNS
    ).selectExpr(
        "timestamp", *POSITION_COLUMNS, "bigint(turbine_id) AS donor_id", "wind_speed"
    )
    agg_exprs = {
        "donor_count": "count(*)",
        "nearest_donor_id": "min_by(donor_id, place)",
        "estimated_wind_speed": "avg(wind_speed)",
    }
    estimates = (
        SpatialGrid.of(turbines, radius_m)
        .nearest(
            missing_df,
            donor_readings.dropna(),
            on=["timestamp"],
            count=max_donors,
            ties="donor_id",
        )
        .groupBy("timestamp", *POSITION_COLUMNS)
        .agg(*named_columns(**agg_exprs))
    )
    imputed_df = missing_df.join(
        estimates, ["timestamp", *POSITION_COLUMNS], "left"
    ).fillna(0, "donor_count")
    return imputed_df.select(*HOURLY_FEED.key, *agg_exprs)


def backtest_day_median(hourly_df: DataFrame) -> DataFrame:
    """Compute each turbine's leave-one-out error for imputing power with the daily median.

    With one of n sorted values held out, the median is at position n/2 (1-based), or one higher
    if the held-out value is at or below that position. Each day therefore needs only one sort.
    """
    daily_powers = (
        with_date(hourly_df)
        .groupBy(*TURBINE_DAY_KEY)
        .agg(*named_columns(powers="sort_array(collect_list(power_output))"))
        .filter("size(powers) > 1")
    )
    errors = daily_powers.selectExpr(
        "*",
        "int(size(powers) DIV 2) AS half",
        "posexplode(powers) AS (position, power)",
    ).selectExpr(
        "turbine_id", "abs(powers[half - int(position >= half)] - power) AS error"
    )
    return errors.groupBy("turbine_id").agg(
        *named_columns(
            tested_count="count(*)",
            mean_abs_error_mw="avg(error)",
            rms_error_mw="sqrt(avg(error * error))",
            max_abs_error_mw="max(error)",
        )
    )
