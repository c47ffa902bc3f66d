"""Sketch-based monitoring queries over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.operators.standardize import standardize
from windrow.plans.cleaning import hourly_readings, valid_readings
from windrow.runtime import new_temp_path
from windrow.sketches import intake, quantiles
from windrow.sources.stored import PartitionedTable
from windrow.sources.tables import read_raw, read_table


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a power sketch per site and date, then compute weekly quantiles from the sketches alone."""
    table_path = new_temp_path(spark, "power-sketches")
    sketch_table = PartitionedTable(
        spark, table_path, quantiles.DAILY_SKETCH_SCHEMA, "week_start"
    )
    hourly_df = hourly_readings(read_raw(spark, data_dir))
    sketch_table.put(
        quantiles.sketch_site_days(hourly_df, read_table(spark, data_dir, "turbines"))
    )
    return quantiles.weekly_power_quantiles(sketch_table.read())


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles for live messages."""
    return quantiles.arrival_delay_quantiles(
        read_table(spark, data_dir, "live_readings")
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct turbines and readings per day and week."""
    return intake.estimate_distinct_counts(valid_readings(read_raw(spark, data_dir)))


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the error codes and sentinel values that loggers write most often."""
    return intake.find_frequent_bad_values(standardize(read_raw(spark, data_dir)))
