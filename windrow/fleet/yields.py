"""Annual energy production (AEP) estimates and wake losses per turbine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.feed import DIRECTION, HOURLY_FEED, POWER, SPEED
from windrow.fleet.power_curves import SPEED_BIN
from windrow.functions.angles import sector_centre
from windrow.functions.expressions import named_columns
from windrow.operators.bundles import (
    SITE_DAY_KEY,
    pack_rows,
    aggregate_site_hours,
    unpack_rows,
)
from windrow.operators.proximity import POSITION_COLUMNS, SpatialGrid
from windrow.operators.registry import (
    inner_join_registry,
    with_rated_power,
    left_join_registry,
)
from windrow.runtime import materialize, force_shuffle_join

_HOURS_PER_YEAR = 8760
_WAKE_KEYS = ["turbine_id", "sector_degrees", "upwind_turbine_id"]

# Once the Weibull exponent exceeds this, the remaining tail probability is too small to affect a
# sum.
_NEGLIGIBLE_EXPONENT = 50


def estimate_annual_energy(
    readings: DataFrame, weibull_fits: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Estimate AEP by weighting each turbine's measured power curve by its site's Weibull fit.

    Speeds are binned to 0.5 m/s. Empty bins are linearly interpolated between populated bins and
    count as 0 outside their range; `wind_coverage` is the probability of the populated bins. The
    estimates are null for a site without a `shape` and `scale_mps` in `weibull_fits`.
    """
    window = "OVER (PARTITION BY turbine_id ORDER BY filled)"
    curves = (
        readings.dropna(subset=[SPEED.name, POWER.name])
        .groupBy("turbine_id", *named_columns(filled=SPEED_BIN))
        .agg(*named_columns(hours="count(*)", power="avg(power_output)"))
        .select(
            "*",
            *named_columns(
                next=f"lead(filled) {window}", next_power=f"lead(power) {window}"
            ),
        )
    )
    with_sites = left_join_registry(
        curves, with_rated_power(turbines, models), "site_id", "rated_power_mw"
    )
    cutoff_bin = f"ceil(2 * scale_mps * pow({_NEGLIGIBLE_EXPONENT}, 1 / shape))"
    last_empty_bin = f"greatest(filled, least(next - 1, {cutoff_bin}))"
    last_bin = f"if(next IS NULL OR shape IS NULL, filled, {last_empty_bin})"
    bins = with_sites.join(weibull_fits, "site_id", "left").selectExpr(
        "*", f"explode(sequence(filled, {last_bin})) AS bin"
    )

    lower_survival, upper_survival = (
        f"exp(-pow(greatest(bin / 2 {sign} 0.25, 0) / scale_mps, shape))"
        for sign in "-+"
    )
    probability = f"({lower_survival} - {upper_survival})"
    power = "(power + nvl((next_power - power) * (bin - filled) / (next - filled), 0))"
    return bins.groupBy("turbine_id", "site_id").agg(
        *named_columns(
            measured_hours="sum(if(bin = filled, hours, 0))",
            wind_coverage=f"sum(if(bin = filled, {probability}, NULL))",
            annual_mwh=f"{_HOURS_PER_YEAR} * sum({power} * {probability})",
            capacity_factor=f"sum({power} * {probability}) / max(rated_power_mw)",
        )
    )


def compute_wake_deficits(
    readings: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute the wake deficit for each turbine and wind sector with a neighbour within 1000 m.

    A producing turbine is waked if the wind comes from such a sector, and unwaked otherwise. Its
    expected power is its rated power times the mean capacity factor of the site's unwaked turbines
    in that hour. Only turbines with a site, a position and a rated power are evaluated, but any
    turbine can be the upwind neighbour.
    """
    nearest = SpatialGrid.of(turbines).nearest_by_sector(turbines, "turbine_id")
    upwind = turbines.select("turbine_id", *POSITION_COLUMNS).join(
        nearest.toDF(*POSITION_COLUMNS, "sector_degrees", "upwind_turbine_id"),
        POSITION_COLUMNS,
    )
    positioned_turbines = with_rated_power(
        turbines.dropna(subset=POSITION_COLUMNS), models
    )
    wakes = upwind.groupBy("turbine_id").agg(
        *named_columns(wakes="collect_list(struct(sector_degrees, upwind_turbine_id))")
    )
    producing_hours = readings.filter(
        "power_output > 0 AND wind_direction IS NOT NULL"
    ).select(
        *HOURLY_FEED.key,
        POWER.name,
        *named_columns(sector_degrees=sector_centre(DIRECTION.name)),
    )
    turbine_days = materialize(
        inner_join_registry(
            pack_rows(producing_hours, "sector_degrees", POWER.name),
            positioned_turbines,
            "site_id",
            "rated_power_mw",
        ).join(force_shuffle_join(wakes), "turbine_id", "left")
    )
    unwaked_hours = _explode_hours_with_upwind(turbine_days).filter(
        "upwind_turbine_id IS NULL"
    )
    baselines = aggregate_site_hours(
        unwaked_hours, "free_loads", "power_output / rated_power_mw"
    )
    return (
        _explode_hours_with_upwind(
            turbine_days.filter("wakes IS NOT NULL").join(
                baselines, SITE_DAY_KEY, "left"
            )
        )
        .filter("upwind_turbine_id IS NOT NULL")
        .select("*", *named_columns(free_load="free_loads[slot]"))
        .groupBy(*_WAKE_KEYS)
        .agg(
            *named_columns(
                waked_hours="count(*)",
                compared_hours="count(free_load)",
                actual_mwh="sum(if(free_load IS NULL, NULL, power_output))",
                expected_mwh="sum(free_load * rated_power_mw)",
            )
        )
        .selectExpr(
            "*", "round(1 - try_divide(actual_mwh, expected_mwh), 9) AS deficit"
        )
    )


def _explode_hours_with_upwind(turbine_days: DataFrame) -> DataFrame:
    """Explode packed days into hourly rows and look up each sector's upwind turbine in `wakes`."""
    upwind_ids = (
        "filter(wakes, wake -> wake.sector_degrees = sector_degrees).upwind_turbine_id"
    )
    return unpack_rows(turbine_days).selectExpr(
        "*", f"explode_outer({upwind_ids}) AS upwind_turbine_id"
    )
