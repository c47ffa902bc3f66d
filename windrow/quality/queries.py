"""Data quality reports over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.feed import POWER, SPEED
from windrow.operators.standardize import standardize
from windrow.plans import cleaning
from windrow.plans.variants import (
    dedupe_messages,
    grid_with_model_limits,
    with_model_limits,
)
from windrow.quality import deliveries, estimates, gaps, layouts, sensors
from windrow.sources.tables import read_raw, read_table


def csv_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header status and field count mismatches for each archived CSV file."""
    return layouts.audit_layout(read_table(spark, data_dir, "csv_files"))


def csv_layout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all archived CSV files using each file's own header and separator."""
    return layouts.recover_records(read_table(spark, data_dir, "csv_files"))


def source_file_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate, off-grid and used rows in each source file."""
    return deliveries.reconcile_row_counts(standardize(read_raw(spark, data_dir)))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting values."""
    return deliveries.find_conflicting_versions(
        cleaning.valid_readings(read_raw(spark, data_dir))
    )


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each turbine as unregistered, silent, reporting while out of service, or OK."""
    valid_df = cleaning.valid_readings(read_raw(spark, data_dir))
    return deliveries.reconcile_registry(
        valid_df, read_table(spark, data_dir, "turbines")
    )


def live_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live feed with the logger files and count the missing hours it can fill."""
    registry_tables = [
        read_table(spark, data_dir, name) for name in ("turbines", "turbine_models")
    ]
    return deliveries.reconcile_feeds(
        grid_with_model_limits(
            read_raw(spark, data_dir), *registry_tables, only=[POWER]
        ).readings(),
        with_model_limits(
            dedupe_messages(read_table(spark, data_dir, "live_readings")),
            *registry_tables,
        ),
    )


def outlier_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's missing, unparseable, non-finite, out-of-range and usable values."""
    return sensors.count_value_statuses(
        cleaning.dedupe_values(read_raw(spark, data_dir))
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anemometers and vanes that reported the same value for at least six consecutive hours."""
    return sensors.find_stuck_runs(cleaning.hourly_readings(read_raw(spark, data_dir)))


def wind_speed_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range wind speeds that deviate from the rolling median by more than 8 m/s."""
    return sensors.find_speed_spikes(
        cleaning.hourly_readings(read_raw(spark, data_dir))
    )


def vane_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wind vane's offset from the other vanes at its site."""
    hourly_df = cleaning.hourly_readings(read_raw(spark, data_dir))
    return sensors.compute_vane_offsets(
        hourly_df, read_table(spark, data_dir, "turbines")
    )


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all runs of consecutive hours without a reading."""
    return gaps.find_gaps(cleaning.valid_readings(read_raw(spark, data_dir)))


def outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group longer gaps into incidents that suggest a shared logger or network link failure."""
    return gaps.group_outages(
        gap_runs(spark, data_dir), read_table(spark, data_dir, "turbines")
    )


def offgrid_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means, including the off-grid readings that are normally dropped."""
    return estimates.resample_hours(
        cleaning.dedupe_and_sanitize(read_raw(spark, data_dir))
    )


def interpolate_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate short gaps in the power series."""
    grid = cleaning.build_grid(read_raw(spark, data_dir), only=[POWER])
    return estimates.interpolate_power(grid)


def neighbour_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing wind speeds from the three nearest reporting turbines."""
    grid = cleaning.build_grid(read_raw(spark, data_dir), only=[SPEED])
    return estimates.impute_speed_from_neighbours(
        grid, read_table(spark, data_dir, "turbines")
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily median imputation against each turbine's measured power."""
    return estimates.backtest_day_median(
        cleaning.hourly_readings(read_raw(spark, data_dir))
    )
