"""Daily per-turbine summaries and anomaly scores relative to the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from windrow.config import DEFAULT_THRESHOLD
from windrow.feed import DATE_COL
from windrow.functions.expressions import double, named_columns
from windrow.functions.stats import spread, classify_score, z_score

TURBINE_DAY_KEY = ["turbine_id", DATE_COL]

_FLEET_AGGREGATES = {
    "fleet_avg_power_output_mw": "avg(avg_power_output_mw)",
    "fleet_stddev_power_output_mw": spread("avg_power_output_mw"),
}


def summarize_days(cleaned_df: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Aggregate power and completeness per turbine and UTC day, including imputed values."""
    midnight = f"timestamp_seconds(unix_date({DATE_COL}) * 86400L)"
    aggregates = {
        "records_expected": "count(*)",
        "records_observed": "count_if(NOT is_gap_filled)",
        "data_completeness_ratio": "count_if(NOT is_gap_filled) / count(*)",
        "power_measurements_available": "count(power_output)",
        "power_measurements_imputed": "count_if(power_output_was_imputed)",
        "power_outliers_cleaned": "count_if(power_output_was_outlier)",
        **{
            f"{stat}_power_output_mw": f"{stat}(power_output)"
            for stat in ("min", "max", "avg")
        },
        "power_output_stddev_mw": spread("power_output"),
        **extra_aggregates,
    }
    daily_df = cleaned_df.groupBy(*TURBINE_DAY_KEY).agg(*named_columns(**aggregates))
    return daily_df.selectExpr(
        f"{midnight} AS window_start",
        f"{midnight} + INTERVAL 24 HOURS AS window_end",
        DATE_COL,
        "turbine_id",
        *aggregates,
    )


def broadcast_join_on_date(df: DataFrame, per_date_df: DataFrame) -> DataFrame:
    """Left join a DataFrame that has one row per date.

    Its size depends on the number of dates rather than the fleet size, so it is broadcast. This
    avoids shuffling all rows for a date into a single task.
    """
    return df.join(broadcast(per_date_df), DATE_COL, "left")


def score_days(
    summary_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the z-score of each turbine-day's mean power against the fleet mean for that date.

    A day is an anomaly when it is strictly more than `threshold` sample standard deviations away.
    Fleet statistics include the scored turbine, so threshold 2 needs at least six turbines to flag
    one. `summary_df` is read twice; materialize it if it is expensive to compute.
    """
    mean_col, stddev_col = _FLEET_AGGREGATES
    fleet_df = summary_df.groupBy(DATE_COL).agg(*named_columns(**_FLEET_AGGREGATES))
    scored_df = broadcast_join_on_date(summary_df, fleet_df).select(
        "*",
        *named_columns(
            anomaly_z_score=z_score("avg_power_output_mw", mean_col, stddev_col)
        ),
    )
    return scored_df.select(
        "*",
        *named_columns(
            lower_anomaly_bound_mw=f"{mean_col} - {double(threshold)} * {stddev_col}",
            upper_anomaly_bound_mw=f"{mean_col} + {double(threshold)} * {stddev_col}",
            is_anomaly=f"(abs(anomaly_z_score) > {double(threshold)}) IS TRUE",
            anomaly_direction=classify_score("anomaly_z_score", threshold),
        ),
    )


def summarize_fleet(scores_df: DataFrame) -> DataFrame:
    """Return fleet size, completeness, power statistics and anomaly direction counts per date."""
    return scores_df.groupBy(DATE_COL).agg(
        *named_columns(
            turbine_count="count(*)",
            reporting_turbines="count_if(records_observed > 0)",
            completeness_ratio="sum(records_observed) / sum(records_expected)",
            **_FLEET_AGGREGATES,
            high_count="count_if(anomaly_direction = 'HIGH')",
            low_count="count_if(anomaly_direction = 'LOW')",
            normal_count="count_if(anomaly_direction = 'NORMAL')",
        )
    )
