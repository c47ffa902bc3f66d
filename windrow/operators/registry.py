"""Lookup joins against the turbine registry.

The registry grows with the fleet, so there is no broadcast hint: Spark broadcasts it while its
measured size is under the threshold, and otherwise falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.functions.expressions import named_columns
from windrow.functions.stats import positive_or_null


def left_join_registry(df: DataFrame, turbines: DataFrame, *columns: str) -> DataFrame:
    """Left join the given registry columns, which are null for unknown turbines."""
    return df.join(turbines.select("turbine_id", *columns), "turbine_id", "left")


def inner_join_registry(df: DataFrame, turbines: DataFrame, *columns: str) -> DataFrame:
    """Inner join the given registry columns, keeping only turbines for which all are non-null."""
    return df.join(turbines.select("turbine_id", *columns).dropna(), "turbine_id")


def with_rated_power(turbines: DataFrame, models: DataFrame) -> DataFrame:
    """Add each model's `rated_power_mw` to the registry, null unless finite and positive."""
    ratings = models.select(
        "model_id", *named_columns(rated_power_mw=positive_or_null("rated_power_mw"))
    )
    return turbines.join(ratings, "model_id", "left")
