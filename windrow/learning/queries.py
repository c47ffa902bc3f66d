"""Queries that train and apply models on the input tables in a data directory.

Models are saved to a new directory under `spark.checkpoint.dir` and reloaded for scoring, just as
they would be in a later run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from windrow.feed import DATE_COL, POWER, SPEED
from windrow.functions.expressions import date_literal
from windrow.learning import fault_days, forecast, operating_states, profiles
from windrow.learning.linear import LinearModel
from windrow.learning.wind_field import impute_wind_speeds
from windrow.plans.cleaning import build_grid, build_cleaned_readings, hourly_readings
from windrow.plans.variants import grid_with_model_limits
from windrow.runtime import materialize, new_temp_path
from windrow.sources.tables import read_raw, read_table

# Train/test split: models train on data before this date and score data on or after it.
SPLIT_DATE = date(2024, 3, 18)

# Hold out every tenth day of each turbine to evaluate the estimates.
HOLDOUT_PREDICATE = f"(bigint(turbine_id) + dayofyear({DATE_COL})) % 10 = 0"


def learned_gap_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute wind speeds for all empty slots and for whole days held out from training."""
    slots = build_grid(read_raw(spark, data_dir), only=[SPEED]).slots()
    return impute_wind_speeds(
        slots, read_table(spark, data_dir, "turbines"), hide=HOLDOUT_PREDICATE
    )


def next_hour_power_forecast(
    spark: SparkSession, data_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return the next hour's forecast and actual power for readings on or after `split_date`."""
    hourly = hourly_readings(read_raw(spark, data_dir), gathered=True)
    features_df = forecast.build_forecast_features(
        hourly, read_table(spark, data_dir, "turbines")
    )
    train_df = features_df.filter(
        f"issued_at + INTERVAL 1 HOUR < {date_literal(split_date)}"
    )
    path = new_temp_path(spark, "forecast-model")
    forecast.fit(train_df).save(spark, path)
    test_df = features_df.filter(f"issued_at >= {date_literal(split_date)}")
    return forecast.predict(LinearModel.load(spark, path), test_df)


def daily_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each turbine-day to one of six power profile clusters, with its centroid distance."""
    cleaned = build_cleaned_readings(read_raw(spark, data_dir), only=[POWER])
    daily_profiles = materialize(profiles.build_daily_profiles(cleaned))
    path = new_temp_path(spark, "profile-centres")
    profiles.fit_centroids(daily_profiles).write.parquet(path)
    return profiles.assign_clusters(
        daily_profiles, spark.read.schema(profiles.CENTROIDS_SCHEMA).parquet(path)
    )


def operating_state_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment turbine histories into idle, partial load, full load, derated and stopped states."""
    turbines = read_table(spark, data_dir, "turbines")
    models = read_table(spark, data_dir, "turbine_models")
    raw = read_raw(spark, data_dir)
    grid = grid_with_model_limits(raw, turbines, models, only=[SPEED, POWER])
    sequences = operating_states.build_weekly_sequences(grid, turbines, models)
    return operating_states.decode_state_intervals(
        sequences, operating_states.fit_hmm(sequences)
    )
