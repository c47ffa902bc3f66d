"""Impute missing wind speeds using the correlation between turbines.

Each speed is modelled as an hourly site wind speed times a per-turbine exposure factor. This is a
rank-one factorisation per site, fitted by alternating between the two factors with plain
aggregates, which avoids a pairwise join of turbines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from windrow.feed import HOURLY_FEED, SPEED
from windrow.functions.expressions import named_columns
from windrow.functions.stats import clamp
from windrow.operators.bundles import (
    SITE_DAY_KEY,
    pack_rows,
    aggregate_site_hours,
    unpack_rows,
)
from windrow.operators.proximity import POSITION_COLUMNS, SpatialGrid
from windrow.operators.registry import left_join_registry
from windrow.runtime import materialize_lookup, materialize

# Prior weight that shrinks ratios towards 1, as if this much wind (m/s times hours) had ratio 1.
_PRIOR_WIND = 20.0


def impute_wind_speeds(
    slots: DataFrame, turbines: DataFrame, hide: str = "false"
) -> DataFrame:
    """Return an `estimated_wind_speed` for every grid slot that has no speed or is held out.

    `hide` is a SQL predicate selecting slots to hold out from training, so that their estimates
    can be evaluated. If a turbine's site has no readings for an hour, the estimate falls back to
    that hour's fleet average, and then to the turbine's mean speed.
    """
    flagged_slots = slots.select(
        *HOURLY_FEED.key, *named_columns(is_hidden=hide), SPEED.name
    )
    sites = materialize_lookup(_impute_sites_by_position(turbines))
    days = materialize(
        left_join_registry(pack_rows(flagged_slots, SPEED.name), sites, "site_id")
    )
    observed = _get_observed_hours(days)

    initial_site_winds = aggregate_site_hours(observed, "rough", SPEED.name)
    fleet_winds = materialize_lookup(
        observed.groupBy("timestamp").agg(*named_columns(fleet_wind="avg(wind_speed)"))
    )
    turbine_stats = materialize_lookup(
        _get_observed_hours(days.join(initial_site_winds, SITE_DAY_KEY, "left"))
        .join(fleet_winds, "timestamp")
        .groupBy("turbine_id")
        .agg(
            *named_columns(
                exposure=_smoothed_ratio("rough[slot]"),
                fleet_ratio=_smoothed_ratio("fleet_wind"),
                mean_speed="avg(wind_speed)",
            )
        )
    )
    with_exposure = _get_observed_hours(days.join(turbine_stats, "turbine_id"))
    site_winds = aggregate_site_hours(
        with_exposure, "site_wind", "wind_speed / exposure", _trimmed_mean
    )
    estimate = (
        "coalesce(site_wind[slot] * coalesce(exposure, 1), fleet_wind * coalesce(fleet_ratio, 1), "
        "mean_speed, overall)"
    )
    days_to_impute = (
        days.filter("is_hidden OR exists(readings.wind_speed, speed -> speed IS NULL)")
        .join(turbine_stats, "turbine_id", "left")
        .join(site_winds, SITE_DAY_KEY, "left")
    )
    return (
        unpack_rows(days_to_impute)
        .filter("is_hidden OR wind_speed IS NULL")
        .join(fleet_winds, "timestamp", "left")
        .withColumn("overall", observed.agg(avg(SPEED.name)).scalar())
        .select(
            *HOURLY_FEED.key,
            "is_hidden",
            SPEED.name,
            *named_columns(
                estimated_wind_speed=clamp(estimate, SPEED.lower, SPEED.upper)
            ),
        )
    )


def _get_observed_hours(days: DataFrame) -> DataFrame:
    return unpack_rows(days.filter("NOT is_hidden")).filter("wind_speed IS NOT NULL")


def _smoothed_ratio(reference_speed: str) -> str:
    observed_sum = f"sum(wind_speed) FILTER (WHERE {reference_speed} IS NOT NULL)"
    return (
        f"({observed_sum} + {_PRIOR_WIND}) / (sum({reference_speed}) + {_PRIOR_WIND})"
    )


def _trimmed_mean(value: str) -> str:
    """Return a spike-resistant mean aggregate that drops the min and max of four or more values."""
    trimmed = f"(sum({value}) - min({value}) - max({value})) / (count({value}) - 2)"
    return (
        f"if(count({value}) > 3, {trimmed}, try_divide(sum({value}), count({value})))"
    )


def _impute_sites_by_position(turbines: DataFrame) -> DataFrame:
    """Return each turbine's `site_id`, filling nulls from the nearest turbine with a site, if any."""
    known_sites = turbines.selectExpr(
        *POSITION_COLUMNS, "site_id AS near_site"
    ).dropna()
    nearest = SpatialGrid.of(turbines).nearest(
        turbines.filter("site_id IS NULL"),
        known_sites,
        on=[],
        count=1,
        ties="near_site",
    )
    joined = turbines.join(materialize_lookup(nearest), POSITION_COLUMNS, "left")
    return joined.selectExpr("turbine_id", "coalesce(site_id, near_site) AS site_id")
