"""Fault classification for turbine-days, trained on labels from engineer reviews."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from windrow.feed import DATE_COL
from windrow.functions.expressions import named_columns
from windrow.learning.linear import LinearModel
from windrow.learning.power_model import Curves
from windrow.operators.grid import Grid
from windrow.operators.summary import TURBINE_DAY_KEY

# Minimum expected power, in MW, for an hour to count towards the features.
_MIN_INFORMATIVE_POWER = 0.15

# Bands of the measured-to-typical power ratio. Stops and curtailment have different causes.
_POWER_RATIO_BANDS = {
    "stopped": "ratio < 0.1",
    "held_down": "ratio >= 0.1 AND ratio < 0.75",
    "weak": "ratio >= 0.75 AND ratio < 0.85",
    "healthy": "ratio >= 0.85",
}
_LOOKBACK_DAYS = 3

# Denominators are smoothed by adding one hour, to down-weight days with few informative hours.
_FEATURES = {
    **{f"{band}_share": f"{band} / (hours + 1)" for band in _POWER_RATIO_BANDS},
    "held_down_before": "recent_held_down / (recent_hours + 1)",
    "held_down_before_if_calm": "recent_held_down / (recent_hours + 1) / (hours - stopped + 1)",
}
_L2_PENALTY = 0.01


def build_daily_features(grid: Grid, turbines: DataFrame, curves: Curves) -> DataFrame:
    """Build features that compare each turbine-day's output with the power curve.

    `grid` must include speed and power. Faults tend to persist, so lookback features provide a
    signal for days with low wind or no data.
    """
    ratio = (
        f"if(typical_mw >= {_MIN_INFORMATIVE_POWER}, power_output / typical_mw, NULL)"
    )
    lookback_window = (
        f"OVER (PARTITION BY turbine_id ORDER BY {DATE_COL} "
        f"ROWS BETWEEN {_LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    band_counts = {
        band: f"count_if({condition})" for band, condition in _POWER_RATIO_BANDS.items()
    }
    return (
        curves.with_typical_power(grid.slots(), turbines)
        .select(*TURBINE_DAY_KEY, *named_columns(ratio=ratio))
        .groupBy(*TURBINE_DAY_KEY)
        .agg(*named_columns(hours="count(ratio)", **band_counts))
        .select(
            "*",
            *named_columns(
                recent_hours=f"coalesce(sum(hours) {lookback_window}, 0)",
                recent_held_down=f"coalesce(sum(held_down) {lookback_window}, 0)",
            ),
        )
        .select(DATE_COL, "turbine_id", *named_columns(**_FEATURES))
    )


def with_labels(daily_features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `is_faulty` from each turbine-day's latest conclusive review, or null if it has none."""
    labels = (
        reviews.filter("is_faulty IS NOT NULL")
        .groupBy(*TURBINE_DAY_KEY)
        .agg(*named_columns(is_faulty="max_by(is_faulty, review_id)"))
    )
    return daily_features.join(labels, [DATE_COL, "turbine_id"], "left")


def fit(labelled_days: DataFrame) -> LinearModel:
    """Fit a logistic regression, falling back to a smoothed base rate if a class is missing."""
    train_df = labelled_days.filter("is_faulty IS NOT NULL").selectExpr(
        "*", "is_faulty AS label"
    )
    log_odds = "ln((count_if(label = 1) + 1) / (count_if(label = 0) + 2))"
    return LinearModel.fit(
        LogisticRegression(regParam=_L2_PENALTY), train_df, _FEATURES, log_odds
    )


def predict(model: LinearModel, daily_features: DataFrame) -> DataFrame:
    """Replace the features with `fault_probability` and `predicted_faulty` (threshold 0.5)."""
    return (
        daily_features.select(
            "*", *named_columns(fault_probability=f"1 / (1 + exp(-{model.score}))")
        )
        .select("*", *named_columns(predicted_faulty="fault_probability >= 0.5"))
        .drop(*_FEATURES)
    )
