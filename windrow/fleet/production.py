"""Energy and power by site, region, month and local day. One hour at 1 MW is 1 MWh."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from windrow.feed import DATE_COL, HOURLY_FEED, POWER
from windrow.functions.expressions import named_columns, explode_cases
from windrow.functions.times import valid_zone_or_null, local_date, week_start
from windrow.operators.grid import Grid
from windrow.operators.impute import impute
from windrow.operators.ranking import top_per_group
from windrow.operators.registry import (
    inner_join_registry,
    with_rated_power,
    left_join_registry,
)
from windrow.operators.series import lag_one_hour, with_window_columns


def aggregate_monthly_energy(
    cleaned: DataFrame, turbines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Roll up total and imputed monthly energy by site, grid region and fleet.

    Readings are pre-aggregated, so the registry is joined to one row per turbine and month.
    """
    aggregates = {
        "slot_count": "count(*)",
        "energy_mwh": "coalesce(sum(power_output), 0)",
        "imputed_energy_mwh": "sum(if(power_output_was_imputed, power_output, 0))",
    }
    monthly = cleaned.groupBy(
        "turbine_id", *named_columns(month_start=f"trunc({DATE_COL}, 'month')")
    ).agg(*named_columns(**aggregates))
    rollup_levels = {
        "site": {"member": "coalesce(string(site_id), 'unknown')"},
        "region": {"member": "coalesce(grid_region, 'unknown')"},
        "fleet": {"member": "'all'"},
    }
    return (
        left_join_registry(
            monthly, turbines.join(sites, "site_id", "left"), "site_id", "grid_region"
        )
        .select("month_start", *aggregates, explode_cases("level", rollup_levels))
        .groupBy("month_start", "level", "member")
        .agg(
            *named_columns(
                turbine_count="count(*)",
                **{name: f"sum({name})" for name in aggregates},
            )
        )
    )


def aggregate_by_local_date(
    grid: Grid, turbines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Impute power and aggregate per turbine and site-local date. Unknown time zones use UTC."""
    time_zones = turbines.join(
        sites.select("site_id", *named_columns(zone=valid_zone_or_null("time_zone"))),
        "site_id",
    )
    entities = left_join_registry(grid.entities(), time_zones, "zone").selectExpr(
        "turbine_id", "coalesce(zone, 'UTC') AS time_zone"
    )
    return (
        impute(replace(grid, roster=entities))
        .groupBy(
            "turbine_id",
            *named_columns(local_date=local_date("timestamp", "time_zone")),
            "time_zone",
        )
        .agg(
            *named_columns(
                slot_count="count(*)",
                records_observed="count_if(NOT is_gap_filled)",
                energy_mwh="sum(power_output)",
                avg_power_output_mw="avg(power_output)",
            )
        )
    )


def rank_underperforming_turbines(
    hourly: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    top_n: int = 3,
    min_hours: int = 84,
) -> DataFrame:
    """Return the `top_n` turbines with the lowest measured capacity factor per site and week."""
    weekly = (
        hourly.groupBy("turbine_id", *named_columns(week_start=week_start("timestamp")))
        .agg(
            *named_columns(
                measured_hours="count(power_output)", mean_power="avg(power_output)"
            )
        )
        .filter(f"measured_hours >= {min_hours}")
    )
    with_ratings = inner_join_registry(
        weekly, with_rated_power(turbines, models), "site_id", "rated_power_mw"
    )
    capacity_factors = with_ratings.selectExpr(
        "*", "mean_power / rated_power_mw AS capacity_factor"
    )
    group_keys = ["site_id", "week_start"]
    # Round so that floating-point summation order does not affect tie-breaking.
    ranked = top_per_group(
        capacity_factors, group_keys, "round(capacity_factor, 9), turbine_id", top_n
    )
    return ranked.select(
        *group_keys, "place", "turbine_id", "measured_hours", "capacity_factor"
    )


def find_largest_ramps(
    hourly: DataFrame, turbines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` largest hour-over-hour power changes per site.

    Only turbines that report in both hours count, so a logger outage does not look like a ramp.
    """
    power_readings = hourly.select(*HOURLY_FEED.key, POWER.name).dropna()
    lagged = with_window_columns(
        power_readings, before=1, after=0, earlier=lag_one_hour(POWER.name)
    )
    aggregates = {
        "paired_turbines": "count(*)",
        "power_before_mw": "sum(earlier)",
        "power_after_mw": "sum(power_output)",
        "ramp_mw": "round(sum(power_output) - sum(earlier), 6)",
    }
    ramps = (
        inner_join_registry(lagged.filter("earlier IS NOT NULL"), turbines, "site_id")
        .groupBy("site_id", "timestamp")
        .agg(*named_columns(**aggregates))
    )
    ranked = top_per_group(ramps, ["site_id"], "abs(ramp_mw) DESC, timestamp", top_n)
    return ranked.select("site_id", "place", "timestamp", *aggregates)
