"""Anomaly queries over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.anomalies import history, triage
from windrow.feed import DATE_COL, POWER
from windrow.plans.cleaning import (
    build_grid,
    summarize_daily_power,
    daily_scores,
    process,
)
from windrow.plans.publish import column_counts, publish_tables
from windrow.runtime import materialize, new_temp_path
from windrow.sources.tables import read_raw, read_table
from windrow.sources.warehouse import Warehouse


def own_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each turbine-day against that turbine's trailing two-week baseline."""
    return history.score_against_baseline(daily_scores(read_raw(spark, data_dir)))


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive anomalous days into incidents."""
    return history.find_anomaly_streaks(daily_scores(read_raw(spark, data_dir)))


def performance_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each turbine's performance shifted most relative to the fleet."""
    return history.detect_change_points(daily_scores(read_raw(spark, data_dir)))


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that z-score thresholds from 1 to 4 would raise."""
    return triage.sweep_thresholds(daily_scores(read_raw(spark, data_dir)))


def imputation_driven_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies introduced or masked by imputation."""
    grid = build_grid(read_raw(spark, data_dir), only=[POWER])
    return triage.find_verdicts_changed_by_imputation(grid)


def low_anomalies_with_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join low-output anomalies to the logged stops that may explain them."""
    scores_df = daily_scores(read_raw(spark, data_dir))
    return triage.join_low_anomalies_to_stops(
        scores_df, read_table(spark, data_dir, "turbine_stops")
    )
