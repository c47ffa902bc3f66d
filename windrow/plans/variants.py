"""Cleaning pipeline variants for per-model registry limits and for the ten-minute feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from windrow.feed import DATE_COL, LIVE_FEED, POWER, SPEED, Measure, build_hourly_feed
from windrow.functions.expressions import double, named_columns
from windrow.functions.stats import positive_or_null
from windrow.operators.dedupe import keep_best
from windrow.operators.grid import Grid
from windrow.operators.impute import impute
from windrow.operators.registry import left_join_registry
from windrow.operators.sanitize import sanitize
from windrow.operators.standardize import valid_rows
from windrow.plans.cleaning import (
    dedupe_by_turbine_day,
    sanitize_and_pack_days,
    valid_readings,
)

_MODEL_LIMITS = {
    "speed_limit_mps": f"coalesce({positive_or_null('max_wind_speed_mps')}, {double(SPEED.upper)})",
    "power_limit_mw": f"coalesce({positive_or_null('rated_power_mw')}, {double(POWER.upper)})",
}

# Hourly feed whose upper bounds come from the columns added by `with_model_limits`.
MODEL_FEED = build_hourly_feed(*_MODEL_LIMITS)


def grid_with_model_limits(
    raw_df: DataFrame,
    turbines_df: DataFrame,
    models_df: DataFrame,
    only: Sequence[Measure] = (),
) -> Grid:
    """Build the hourly grid for all measures, or those in `only`, sanitized with per-model limits.

    Each limit falls back to the default if the registry has no finite, positive value.
    """
    feed = MODEL_FEED.only(*only) if only else MODEL_FEED
    deduped_df = with_model_limits(
        dedupe_by_turbine_day(valid_readings(raw_df)), turbines_df, models_df
    )
    return Grid.of_days(
        sanitize_and_pack_days(deduped_df, feed, with_source=not only), feed
    )


def clean_with_model_limits(
    raw_df: DataFrame, turbines_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Return the hourly series cleaned with per-model limits, including the limit columns."""
    grid = grid_with_model_limits(raw_df, turbines_df, models_df)
    return impute(
        replace(grid, roster=with_model_limits(grid.entities(), turbines_df, models_df))
    )


def with_model_limits(
    df: DataFrame, turbines_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Add each turbine's `speed_limit_mps` and `power_limit_mw`."""
    # Cast the join key to its type in `df` so the join's shuffle can be reused to group by turbine.
    join_key = col("turbine_id").try_cast(df.schema["turbine_id"].dataType)
    registry_df = turbines_df.join(models_df, "model_id").withColumn(
        "turbine_id", join_key
    )
    joined_df = left_join_registry(
        df, registry_df, "max_wind_speed_mps", "rated_power_mw"
    )
    return joined_df.select(*df.columns, *named_columns(**_MODEL_LIMITS))


def dedupe_messages(messages_df: DataFrame) -> DataFrame:
    """Keep the most complete message per turbine and `measured_at`, breaking ties by lowest ID."""
    timestamped_df = messages_df.filter("measured_at IS NOT NULL").select(
        *LIVE_FEED.key, *LIVE_FEED.names, "message_id"
    )
    return keep_best(timestamped_df, LIVE_FEED, tie_breakers=["message_id"]).drop(
        "message_id"
    )


def clean_live_feed(messages_df: DataFrame) -> DataFrame:
    """Clean the live messages into a gap-filled, imputed ten-minute series."""
    cleaned_df = impute(
        Grid.of(
            sanitize(dedupe_messages(valid_rows(messages_df, LIVE_FEED)), LIVE_FEED),
            LIVE_FEED,
        )
    )
    return cleaned_df.select(
        *LIVE_FEED.key, *cleaned_df.drop(*LIVE_FEED.key, DATE_COL).columns
    )
