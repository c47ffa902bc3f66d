"""One-hour-ahead power forecasts for each turbine."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from windrow.feed import HOURLY_FEED, POWER, SPEED
from windrow.functions.expressions import named_columns
from windrow.functions.stats import clamp
from windrow.functions.times import HOURS_PER_DAY
from windrow.learning.linear import LinearModel
from windrow.operators.registry import left_join_registry
from windrow.operators.series import (
    BLOCK_WINDOW,
    lead_one_hour,
    lag_one_hour,
    with_window_columns,
)
from windrow.runtime import materialize_lookup, materialize

# Power is most sensitive to wind speed on the steep part of the power curve, around 9 m/s.
_POWER_CURVE_SLOPE = "exp(-pow((wind_speed - 9) / 3.5, 2))"

# Features use only data up to and including the issue time. Null features are imputed as 0.
_FEATURES = {
    "power": "power_output",
    "power_squared": "pow(power_output, 2)",
    "last_change": "power_output - earlier_power",
    "above_last_day": "power_output - recent_power",
    "above_site": "power_output - site_power",
    "site_last_change": "site_change",
    "steepness": _POWER_CURVE_SLOPE,
    "wind_on_slope": f"{_POWER_CURVE_SLOPE} * wind_speed",
    "gust_on_slope": f"{_POWER_CURVE_SLOPE} * tanh(wind_speed - site_speed)",
    "stands_in_wind": "int(power_output < 0.05 AND wind_speed > 6) * site_power",
}
_L2_PENALTY = 1e-4


def build_forecast_features(hourly: DataFrame, turbines: DataFrame) -> DataFrame:
    """Build features and the next hour's `actual_power_mw`, if any, for each reading with power."""
    rolling_window = (
        f"{BLOCK_WINDOW} RANGE BETWEEN {HOURS_PER_DAY - 1} PRECEDING AND CURRENT ROW"
    )
    windowed = with_window_columns(
        hourly.select(*HOURLY_FEED.key, SPEED.name, POWER.name).filter(
            "power_output IS NOT NULL"
        ),
        before=HOURS_PER_DAY - 1,
        after=1,
        earlier_power=lag_one_hour(POWER.name),
        recent_power=f"avg(power_output) OVER ({rolling_window})",
        actual_power_mw=lead_one_hour(POWER.name),
    )
    readings = materialize(left_join_registry(windowed, turbines, "site_id"))
    site_averages = readings.groupBy("site_id", "hour").agg(
        *named_columns(
            site_power="avg(power_output)",
            site_speed="avg(wind_speed)",
            site_change="avg(power_output - earlier_power)",
        )
    )
    features = {name: f"coalesce({sql}, 0D)" for name, sql in _FEATURES.items()}
    return readings.join(
        materialize_lookup(site_averages), ["site_id", "hour"], "left"
    ).select(
        "turbine_id",
        *named_columns(issued_at="timestamp", current_power_mw=POWER.name),
        "actual_power_mw",
        *named_columns(**features),
    )


def fit(features_df: DataFrame) -> LinearModel:
    """Fit a ridge regression of the next-hour power change on `build_forecast_features` output.

    Only rows with a known outcome are used. Without training data, the model predicts no change.
    """
    train_df = features_df.filter("actual_power_mw IS NOT NULL").select(
        "*", *named_columns(label="actual_power_mw - current_power_mw")
    )
    estimator = LinearRegression(solver="normal", regParam=_L2_PENALTY)
    return LinearModel.fit(
        estimator, train_df, _FEATURES, constant="coalesce(avg(label), 0)"
    )


def predict(model: LinearModel, features_df: DataFrame) -> DataFrame:
    """Replace the features with `forecast_power_mw`, keeping the current and actual power."""
    forecast = clamp(f"current_power_mw + {model.score}", POWER.lower, POWER.upper)
    return features_df.select("*", *named_columns(forecast_power_mw=forecast)).drop(
        *_FEATURES
    )
