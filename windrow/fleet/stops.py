"""Downtime and lost energy derived from the stop log.

Stops are deduplicated, and those with a zero or negative duration are dropped. Except in the
reliability metrics, an open stop is treated as ending at the latest timestamp in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from windrow.feed import DATE_COL, HOURLY_FEED
from windrow.fleet.power_curves import with_expected_power
from windrow.functions.expressions import named_columns
from windrow.functions.parsing import blank_to_null
from windrow.functions.times import DAY, HOUR, floor_time, interval, to_micros
from windrow.operators.registry import left_join_registry
from windrow.operators.series import merge_spans
from windrow.operators.summary import TURBINE_DAY_KEY

_LOG_END = "greatest(max(started_at), max(ended_at))"
_NORMALIZED_CAUSE = f"coalesce(lower({blank_to_null('cause')}), 'unknown')"


def clean_stops(stops: DataFrame) -> DataFrame:
    """Deduplicate stops, fill missing end times, and trim and lowercase `cause` (or 'unknown')."""
    return (
        stops.select(
            "stop_id",
            "turbine_id",
            "started_at",
            "ended_at",
            *named_columns(cause=_NORMALIZED_CAUSE),
        )
        .distinct()
        .withColumn(
            "ended_at", coalesce("ended_at", stops.selectExpr(_LOG_END).scalar())
        )
        .filter("ended_at > started_at")
    )


def split_stops_by_day(stops: DataFrame) -> DataFrame:
    """Split stops at UTC midnight into daily spans, in epoch microseconds."""
    day_micros = f"{to_micros(DAY)}L"
    dates = "sequence(to_date(started_at), to_date(ended_at - INTERVAL 1 MICROSECOND))"
    return (
        clean_stops(stops)
        .selectExpr("*", f"explode({dates}) AS {DATE_COL}")
        .selectExpr(
            *TURBINE_DAY_KEY,
            "stop_id",
            "cause",
            f"greatest(unix_micros(started_at), unix_date({DATE_COL}) * {day_micros}) AS span_start",
            f"least(unix_micros(ended_at), (unix_date({DATE_COL}) + 1) * {day_micros}) AS span_end",
        )
    )


def compute_availability(stops: DataFrame) -> DataFrame:
    """Compute downtime and availability for each turbine-day with a stop, merging overlaps."""
    spans = (
        split_stops_by_day(stops)
        .groupBy(*TURBINE_DAY_KEY, "span_start")
        .agg(*named_columns(span_end="max(span_end)", stop_count="count(*)"))
    )
    merged_spans = merge_spans(
        spans, TURBINE_DAY_KEY, block=to_micros(HOUR), stop_count="sum"
    )
    return merged_spans.groupBy(*TURBINE_DAY_KEY).agg(
        *named_columns(
            stop_count="sum(stop_count)",
            stopped_seconds="sum(span_end - span_start) / 1e6",
            availability=f"1 - sum(span_end - span_start) / {to_micros(DAY)}",
        )
    )


def compute_reliability(stops: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute MTBF and MTTR in hours per turbine model. Both are null if there are no failures.

    A turbine's overlapping or adjacent closed fault stops are merged into one failure. An open
    stop is a failure of unknown duration: it counts in `open_failures` but is excluded from
    downtime and repair time. A turbine's observation window is the overlap of the log's time range
    and its service period, and only failures that start in that window count.
    """
    faults = (
        stops.filter(
            f"{_NORMALIZED_CAUSE} = 'fault' AND (ended_at IS NULL OR ended_at > started_at)"
        )
        .groupBy("turbine_id", *named_columns(span_start="unix_micros(started_at)"))
        .agg(
            *named_columns(span_end="unix_micros(max(coalesce(ended_at, started_at)))")
        )
    )
    log_range = stops.selectExpr(
        f"struct(min(started_at) AS first, {_LOG_END} AS last)"
    ).scalar()
    service_start, service_end = (
        f"(unix_date({date_col}) + {day_offset}) * {to_micros(DAY)}L"
        for date_col, day_offset in (("commissioned_on", 0), ("retired_on", 1))
    )
    observation_windows = (
        turbines.filter("model_id IS NOT NULL")
        .withColumn("log", log_range)
        .select(
            "turbine_id",
            "model_id",
            *named_columns(
                since=f"greatest(coalesce(unix_micros(log.first), 0), {service_start})",
                until=f"least(coalesce(unix_micros(log.last), 0), {service_end})",
            ),
        )
    )
    per_turbine = (
        merge_spans(faults, ["turbine_id"], block=to_micros(DAY))
        .join(observation_windows, "turbine_id")
        .filter("span_start BETWEEN since AND until")
        .groupBy("turbine_id")
        .agg(
            *named_columns(
                failures="count(*)",
                repairs="count_if(span_end > span_start)",
                repair_time="sum(span_end - span_start)",
                downtime="sum(least(span_end, until) - span_start)",
            )
        )
    )
    by_model = (
        observation_windows.join(per_turbine, "turbine_id", "left")
        .fillna(0)
        .groupBy("model_id")
    )
    observed_hours = f"sum(greatest(until - since, 0) / {to_micros(HOUR)})"
    downtime_hours = f"sum(downtime / {to_micros(HOUR)})"
    return by_model.agg(
        *named_columns(
            turbine_count="count(*)",
            observed_hours=observed_hours,
            failure_count="sum(failures)",
            open_failures="sum(failures - repairs)",
            downtime_hours=downtime_hours,
            hours_between_failures=f"try_divide({observed_hours} - {downtime_hours}, sum(failures))",
            hours_to_repair=f"try_divide(sum(repair_time / {to_micros(HOUR)}), sum(repairs))",
        )
    )


def compute_lost_energy(
    stops: DataFrame, hourly: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Count the hours that start during a stop and sum their lost energy, per turbine and cause.

    An hour covered by several stops is attributed to the earliest, with ties broken by lowest id.
    It is assessed only if wind speed, power and a manufacturer curve are available. The loss is
    expected minus measured power, floored at 0. `lost_mwh` is null if no hour could be assessed.
    `hourly` should already be sanitized with per-model limits.
    """
    hours = f"sequence({floor_time('started_at', HOUR)}, ended_at, {interval(HOUR)})"
    stopped_hours = (
        clean_stops(stops)
        .selectExpr("*", f"explode({hours}) AS timestamp")
        .filter("timestamp >= started_at AND timestamp < ended_at")
        .groupBy(*HOURLY_FEED.key)
        .agg(*named_columns(cause="min(struct(started_at, stop_id, cause)).cause"))
    )
    readings = left_join_registry(
        stopped_hours.join(hourly, HOURLY_FEED.key, "left"), turbines, "model_id"
    )
    shortfall = "(promised_mw - power_output)"
    return (
        with_expected_power(readings, models)
        .groupBy("turbine_id", "cause")
        .agg(
            *named_columns(
                stopped_hours="count(*)",
                unknown_power_hours="count_if(power_output IS NULL)",
                assessed_hours=f"count({shortfall})",
                lost_mwh=f"sum(if({shortfall} < 0, 0, {shortfall}))",
            )
        )
    )
