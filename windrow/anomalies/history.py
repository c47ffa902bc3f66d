"""Track each turbine's performance relative to the fleet over time.

Each function takes the daily scores, which have one row per turbine and date regardless of input
volume. A window partitioned by turbine therefore holds at most 366 rows per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.config import DEFAULT_THRESHOLD
from windrow.feed import DATE_COL
from windrow.functions.expressions import double, named_columns
from windrow.functions.stats import classify_score, z_score, zero_below
from windrow.functions.times import HOURS_PER_DAY
from windrow.operators.series import find_consecutive_runs

_TURBINE_DATE_WINDOW = "PARTITION BY turbine_id ORDER BY day"

# Tolerances for treating a baseline as constant and two gains as equal, respectively.
_MIN_STDDEV = 1e-6
_GAIN_TOLERANCE = 1e-9


def score_against_baseline(
    scores_df: DataFrame,
    baseline_days: int = 14,
    min_days: int = 7,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the z-score of each daily turbine-to-fleet power ratio against its trailing baseline.

    The ratio controls for weather, and the per-turbine baseline controls for turbine size.
    """
    baseline_window = f"OVER ({_TURBINE_DATE_WINDOW} RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    ratio_expr = "try_divide(avg_power_output_mw, fleet_avg_power_output_mw)"
    baselines_df = scores_df.select(
        DATE_COL,
        "turbine_id",
        *named_columns(fleet_ratio=ratio_expr, day=f"unix_date({DATE_COL})"),
    ).select(
        "*",
        *named_columns(
            baseline_days=f"count(fleet_ratio) {baseline_window}",
            baseline_avg=f"avg(fleet_ratio) {baseline_window}",
            deviation=f"stddev_samp(fleet_ratio) {baseline_window}",
        ),
    )
    score_expr = z_score(
        "fleet_ratio", "baseline_avg", zero_below("deviation", _MIN_STDDEV)
    )
    guarded_score_expr = f"if(baseline_days < {min_days}, NULL, {score_expr})"
    return (
        baselines_df.select("*", *named_columns(history_z_score=guarded_score_expr))
        .select(
            "*",
            *named_columns(
                anomaly_direction=classify_score("history_z_score", threshold)
            ),
        )
        .drop("day", "deviation")
    )


def find_anomaly_streaks(scores_df: DataFrame) -> DataFrame:
    """Return one incident per turbine and run of consecutive days with one anomaly direction."""
    energy_delta_expr = (
        f"{HOURS_PER_DAY} * (avg_power_output_mw - fleet_avg_power_output_mw)"
    )
    anomalies_df = scores_df.filter("is_anomaly").select(
        "*",
        *named_columns(
            peak="abs(anomaly_z_score)", energy_vs_fleet_mwh=energy_delta_expr
        ),
    )
    group_keys = ["turbine_id", "anomaly_direction"]
    runs_df = find_consecutive_runs(
        anomalies_df,
        group_keys,
        f"unix_date({DATE_COL})",
        peak="max",
        energy_vs_fleet_mwh="sum",
    )
    return runs_df.selectExpr(
        *group_keys,
        "date_from_unix_date(span_start) AS first_date",
        "date_from_unix_date(span_end) AS last_date",
        "span_end - span_start + 1L AS day_count",
        "if(anomaly_direction = 'HIGH', peak, -peak) AS peak_z_score",
        "energy_vs_fleet_mwh",
    )


def detect_change_points(scores_df: DataFrame, min_days: int = 5) -> DataFrame:
    """Find the split of each turbine's observed days that best fits a shift in mean z-score.

    Both segments must have at least `min_days` days, and ties go to the earliest split. Cumulative
    sums give the gain of every candidate split in a single pass.
    """
    window_prefix = f"{_TURBINE_DATE_WINDOW} ROWS BETWEEN"
    windows = {
        "before": f"OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "in_all": f"OVER ({window_prefix} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    }
    cumulative_df = (
        scores_df.filter("records_observed > 0 AND anomaly_z_score IS NOT NULL")
        .selectExpr("turbine_id", f"{DATE_COL} AS day", "anomaly_z_score AS score")
        .selectExpr(
            "turbine_id",
            "day AS change_date",
            *(
                f"count(*) {window} AS days_{suffix}"
                for suffix, window in windows.items()
            ),
            *(
                f"sum(score) {window} AS sum_{suffix}"
                for suffix, window in windows.items()
            ),
        )
    )
    weight_expr = "days_before * days_after / (days_before + days_after)"
    splits_df = (
        cumulative_df.filter(
            f"days_before BETWEEN {min_days} AND days_in_all - {min_days}"
        )
        .selectExpr(
            "turbine_id",
            "change_date",
            "days_before",
            "days_in_all - days_before AS days_after",
            "sum_before / days_before AS mean_before",
            "(sum_in_all - sum_before) / (days_in_all - days_before) AS mean_after",
        )
        .selectExpr("*", f"{weight_expr} * pow(mean_after - mean_before, 2) AS gain")
    )
    turbine_window = "OVER (PARTITION BY turbine_id)"
    earliest_best_date_expr = f"min(if(best - gain <= {double(_GAIN_TOLERANCE)}, change_date, NULL)) {turbine_window}"
    return (
        splits_df.select("*", *named_columns(best=f"max(gain) {turbine_window}"))
        .select("*", *named_columns(chosen=earliest_best_date_expr))
        .filter("change_date = chosen")
        .select(*splits_df.columns)
    )
