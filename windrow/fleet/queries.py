"""Fleet report queries over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.feed import DIRECTION, HOURLY_FEED, POWER, SPEED
from windrow.fleet import effects, power_curves, production, stops, wind, yields
from windrow.operators.sanitize import sanitize
from windrow.plans.cleaning import (
    dedupe_values,
    build_grid,
    build_cleaned_readings,
    hourly_readings,
)
from windrow.plans.variants import MODEL_FEED, grid_with_model_limits, with_model_limits
from windrow.runtime import materialize
from windrow.sources.tables import read_raw, read_table


def stop_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily availability from the stop log, counting overlapping downtime once."""
    return stops.compute_availability(read_table(spark, data_dir, "turbine_stops"))


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures and mean time to repair per turbine model."""
    stop_log = read_table(spark, data_dir, "turbine_stops")
    return stops.compute_reliability(stop_log, read_table(spark, data_dir, "turbines"))


def lost_energy_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy lost to downtime per turbine and stop cause."""
    registry = _read_registry_tables(spark, data_dir)
    grid = grid_with_model_limits(
        read_raw(spark, data_dir), *registry, only=[SPEED, POWER]
    )
    return stops.compute_lost_energy(
        read_table(spark, data_dir, "turbine_stops"), grid.readings(), *registry
    )


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly energy by site, grid region and fleet."""
    return production.aggregate_monthly_energy(
        build_cleaned_readings(read_raw(spark, data_dir), only=[POWER]),
        read_table(spark, data_dir, "turbines"),
        read_table(spark, data_dir, "sites"),
    )


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy per turbine and site-local day, which can have 23 or 25 hours due to DST."""
    return production.aggregate_by_local_date(
        build_grid(read_raw(spark, data_dir), only=[POWER]),
        read_table(spark, data_dir, "turbines"),
        read_table(spark, data_dir, "sites"),
    )


def weakest_turbines_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three turbines with the lowest capacity factor per site and week."""
    return production.rank_underperforming_turbines(
        hourly_readings(read_raw(spark, data_dir)),
        read_table(spark, data_dir, "turbines"),
        read_table(spark, data_dir, "turbine_models"),
    )


def site_power_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest hour-over-hour power ramps per site."""
    hourly = hourly_readings(read_raw(spark, data_dir))
    return production.find_largest_ramps(
        hourly, read_table(spark, data_dir, "turbines")
    )


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measured power curve of each turbine model."""
    hourly = hourly_readings(read_raw(spark, data_dir))
    return power_curves.compute_measured_curves(
        hourly, read_table(spark, data_dir, "turbines")
    )


def power_curve_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each turbine-day's energy with that expected from the manufacturer curve."""
    return power_curves.compute_energy_shortfall(
        hourly_readings(read_raw(spark, data_dir)),
        read_table(spark, data_dir, "turbines"),
        read_table(spark, data_dir, "turbine_models"),
    )


def site_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency, mean speed and energy per site in twelve direction sectors."""
    hourly = hourly_readings(read_raw(spark, data_dir))
    return wind.compute_wind_rose(hourly, read_table(spark, data_dir, "turbines"))


def site_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each site's wind speeds."""
    hourly = hourly_readings(read_raw(spark, data_dir))
    return wind.fit_weibull(hourly, read_table(spark, data_dir, "turbines"))


def turbine_and_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model measured daily power as the product of a turbine factor and a daily weather level."""
    return effects.fit_turbine_day_effects(hourly_readings(read_raw(spark, data_dir)))


def annual_energy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's annual energy from its measured power curve and site wind climate."""
    turbines, models = _read_registry_tables(spark, data_dir)
    deduped = dedupe_values(read_raw(spark, data_dir)).filter(HOURLY_FEED.is_on_slot)
    deduped = materialize(deduped.select("turbine_id", SPEED.name, POWER.name))
    weibull_fits = wind.fit_weibull(deduped.filter(SPEED.is_possible), turbines)
    readings = sanitize(
        with_model_limits(deduped, turbines, models), MODEL_FEED.only(SPEED, POWER)
    )
    return yields.estimate_annual_energy(readings, weibull_fits, turbines, models)


def wake_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turbine's power deficit in the wind sectors with an upwind neighbour."""
    registry = _read_registry_tables(spark, data_dir)
    grid = grid_with_model_limits(
        read_raw(spark, data_dir), *registry, only=[DIRECTION, POWER]
    )
    return yields.compute_wake_deficits(grid.readings(), *registry)


def _read_registry_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "turbines"), read_table(
        spark, data_dir, "turbine_models"
    )
