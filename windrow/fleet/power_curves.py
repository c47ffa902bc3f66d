"""Measured and manufacturer power curves: power as a function of wind speed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.feed import DATE_COL, HOURLY_FEED, POWER, SPEED
from windrow.functions.expressions import named_columns
from windrow.functions.stats import is_finite, spread
from windrow.operators.medians import exact_medians
from windrow.operators.registry import inner_join_registry
from windrow.operators.standardize import with_date
from windrow.runtime import broadcast_if_small, materialize, materialize_with_metrics

# Index of the nearest 0.5 m/s bin, rounding half up.
SPEED_BIN = "((floor(wind_speed * 4) + 1) DIV 2)"


def compute_measured_curves(hourly: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute power statistics per turbine model and 0.5 m/s wind speed bin, rounding half up."""
    readings = materialize(
        _with_model_id(hourly, turbines).select(
            "model_id",
            "turbine_id",
            SPEED.name,
            POWER.name,
            *named_columns(speed_bin_mps=f"{SPEED_BIN} / 2"),
        )
    )
    group_keys = ["model_id", "speed_bin_mps"]
    aggregates = {
        "reading_count": "count(*)",
        "turbine_count": "count(DISTINCT turbine_id)",
        "avg_wind_speed": "avg(wind_speed)",
        "avg_power_mw": "avg(power_output)",
    }
    return (
        readings.groupBy(*group_keys)
        .agg(*named_columns(**aggregates, stddev_power_mw=spread(POWER.name)))
        .join(exact_medians(readings, group_keys, POWER.name), group_keys)
        .selectExpr(
            *group_keys, *aggregates, "median AS median_power_mw", "stddev_power_mw"
        )
    )


def compute_energy_shortfall(
    hourly: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Compare each turbine-day's measured energy with that expected from the manufacturer curve."""
    readings = with_expected_power(_with_model_id(hourly, turbines), models)
    return (
        with_date(readings)
        .groupBy(DATE_COL, "turbine_id")
        .agg(
            *named_columns(
                measured_hours="count(*)",
                actual_mwh="sum(power_output)",
                expected_mwh="sum(promised_mw)",
            )
        )
        .filter("expected_mwh IS NOT NULL")
        .selectExpr(
            "*",
            "try_divide(actual_mwh, greatest(expected_mwh, 0)) AS performance_ratio",
        )
    )


def with_expected_power(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Add `promised_mw` for each reading's `model_id` and `wind_speed`; null without a curve.

    Power is linearly interpolated between curve points and is 0 outside their range. Each curve is
    stored as two small arrays on the model's row, so the join does not fan out.
    """
    insertion_index = "size(filter(speeds, speed -> speed <= wind_speed))"
    with_curves = readings.join(_clean_power_curves(models), "model_id", "left").select(
        "*", *named_columns(upper=f"least({insertion_index}, size(speeds) - 1)")
    )
    fraction = "(wind_speed - speeds[upper - 1]) / (speeds[upper] - speeds[upper - 1])"
    expected_power = (
        "CASE wind_speed BETWEEN speeds[0] AND element_at(speeds, -1) WHEN false THEN 0D "
        f"WHEN true THEN powers[upper - 1] + (powers[upper] - powers[upper - 1]) * ({fraction}) END"
    )
    return with_curves.select(
        *readings.columns, *named_columns(promised_mw=expected_power)
    )


def _clean_power_curves(models: DataFrame) -> DataFrame:
    """Return sorted curves with at least two finite points, averaging power at duplicate speeds."""
    curves = (
        models.selectExpr("model_id", "inline(power_curve)")
        .filter(f"{is_finite('wind_speed')} AND {is_finite('power_mw')}")
        .groupBy("model_id", "wind_speed")
        .agg(*named_columns(power_mw="avg(power_mw)"))
        .groupBy("model_id")
        .agg(
            *named_columns(
                points="sort_array(collect_list(struct(wind_speed, power_mw)))"
            )
        )
        .filter("size(points) > 1")
        .selectExpr(
            "model_id", "points.wind_speed AS speeds", "points.power_mw AS powers"
        )
    )
    materialized, metrics = materialize_with_metrics(
        curves, points="coalesce(sum(size(speeds)), 0)"
    )
    return broadcast_if_small(materialized, metrics["points"])


def _with_model_id(hourly: DataFrame, turbines: DataFrame) -> DataFrame:
    complete_readings = hourly.select(*HOURLY_FEED.key, SPEED.name, POWER.name).dropna()
    return inner_join_registry(complete_readings, turbines, "model_id")
