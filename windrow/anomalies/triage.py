"""Anomaly triage: threshold sensitivity, imputation effects and overlap with logged stops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.config import DEFAULT_CONFIG, JobConfig
from windrow.feed import DATE_COL
from windrow.fleet.stops import split_stops_by_day
from windrow.functions.expressions import array, double, named_columns, struct
from windrow.functions.times import HOUR, to_micros
from windrow.operators.grid import Grid
from windrow.operators.summary import TURBINE_DAY_KEY, score_days
from windrow.plans.cleaning import score_grid
from windrow.runtime import force_shuffle_join

CANDIDATE_THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def sweep_thresholds(
    scores_df: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the turbine-days, turbines and dates that each candidate threshold would flag.

    Grouping sets aggregate the flags by turbine and by date, so each distinct count is the
    number of groups with at least one flag.
    """
    count_exprs = {"scored": "count(anomaly_z_score)"}
    threshold_structs = []
    for i, threshold in enumerate(map(double, thresholds)):
        count_exprs[f"high_{i}"] = f"count_if(anomaly_z_score > {threshold})"
        count_exprs[f"low_{i}"] = f"count_if(anomaly_z_score < -{threshold})"
        threshold_structs.append(
            struct(
                threshold=threshold,
                high_days=_total(f"high_{i}"),
                low_days=_total(f"low_{i}"),
                flagged_turbines=f"count_if(NOT is_date AND high_{i} + low_{i} > 0)",
                flagged_dates=f"count_if(is_date AND high_{i} + low_{i} > 0)",
                scored_days=_total("scored"),
            )
        )
    counts_df = scores_df.groupingSets(
        [["turbine_id"], [DATE_COL]], *TURBINE_DAY_KEY
    ).agg(*named_columns(is_date=f"grouping({DATE_COL}) = 0", **count_exprs))
    return counts_df.agg(*named_columns(sweep=array(threshold_structs))).selectExpr(
        "inline(sweep)"
    )


def _total(count_col: str) -> str:
    return f"coalesce(sum({count_col}) FILTER (WHERE is_date), 0)"


def find_verdicts_changed_by_imputation(
    grid: Grid, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return turbine-days whose classification changes when imputed power is excluded.

    At least one of the two classifications is anomalous. Days without measured power are NO_DATA.
    """
    measured_filter = "FILTER (WHERE NOT power_output_was_imputed)"
    published_df = score_grid(
        grid,
        config,
        measured_hours=f"count(power_output) {measured_filter}",
        measured_avg_mw=f"avg(power_output) {measured_filter}",
    ).selectExpr(
        *TURBINE_DAY_KEY,
        "measured_hours",
        "measured_avg_mw AS avg_power_output_mw",
        "anomaly_z_score AS published_z_score",
        "anomaly_direction AS published_direction",
    )
    return (
        score_days(published_df, config.anomaly_threshold)
        .filter("anomaly_direction <> published_direction")
        .selectExpr(
            DATE_COL,
            "turbine_id",
            "measured_hours",
            "avg_power_output_mw AS measured_avg_mw",
            "anomaly_z_score AS measured_z_score",
            "published_z_score",
            "if(measured_hours = 0, 'NO_DATA', anomaly_direction) AS measured_direction",
            "published_direction",
        )
    )


def join_low_anomalies_to_stops(scores_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Enrich each LOW anomaly with its stop count and the stop that overlaps the day the longest."""
    low_anomalies_df = scores_df.filter("anomaly_direction = 'LOW'").select(
        DATE_COL, "turbine_id", "anomaly_z_score"
    )
    longest_first_key = struct(
        shortness="span_start - span_end", stop_id="stop_id", cause="cause"
    )
    daily_stops_df = (
        split_stops_by_day(stops_df)
        .groupBy(*TURBINE_DAY_KEY)
        .agg(*named_columns(stop_count="count(*)", main=f"min({longest_first_key})"))
    )
    return low_anomalies_df.join(
        force_shuffle_join(daily_stops_df), TURBINE_DAY_KEY, "left"
    ).selectExpr(
        *low_anomalies_df.columns,
        "coalesce(stop_count, 0) AS stop_count",
        "main.stop_id AS main_stop_id",
        f"-main.shortness / {to_micros(HOUR)} AS main_stop_hours",
        "main.cause AS main_cause",
    )
