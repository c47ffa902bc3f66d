"""Reconciliation checks for data delivered by the loggers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from windrow.feed import DATE_COL, HOURLY_FEED, LIVE_FEED, POWER, SOURCE_COL
from windrow.functions.angles import mean_angle, vector_sum
from windrow.functions.expressions import named_columns
from windrow.functions.stats import is_finite, lower_median
from windrow.functions.times import HOUR, floor_time, interval, to_micros
from windrow.operators.dedupe import keep_best, null_measure_count
from windrow.operators.gather import dedupe_within_batches
from windrow.operators.ranking import first_per_key
from windrow.operators.standardize import (
    has_invalid_key,
    invalid_key_predicates,
    valid_rows,
    with_date,
)
from windrow.operators.summary import TURBINE_DAY_KEY
from windrow.runtime import materialize
from windrow.sieve import split_by_bloom_filter


def reconcile_row_counts(typed_df: DataFrame) -> DataFrame:
    """Count the rejected, duplicate, off-grid and used rows in each source file."""
    invalid_predicates = invalid_key_predicates()
    input_counts = typed_df.groupBy(SOURCE_COL).agg(
        *named_columns(
            total_rows="count(*)",
            rejected_rows=f"count_if({has_invalid_key()})",
            bad_timestamp_rows=f"count_if({invalid_predicates[HOURLY_FEED.time]})",
            bad_turbine_rows=f"count_if({invalid_predicates[HOURLY_FEED.entity]})",
        )
    )
    deduped_counts = (
        keep_best(valid_rows(typed_df))
        .groupBy(SOURCE_COL)
        .agg(
            *named_columns(
                winners="count(*)", used_rows=f"count_if({HOURLY_FEED.is_on_slot})"
            )
        )
    )
    return (
        input_counts.join(deduped_counts, SOURCE_COL, "left")
        .fillna(0, ["winners", "used_rows"])
        .selectExpr(
            *input_counts.columns,
            "total_rows - rejected_rows - winners AS duplicate_rows",
            "winners - used_rows AS offgrid_rows",
            "used_rows",
        )
    )


def find_conflicting_versions(valid_df: DataFrame) -> DataFrame:
    """Find duplicate readings with conflicting values and the source file whose version is kept.

    A cheap numeric aggregate finds the few conflicting keys. Only rows that may match those keys
    reach the distinct counts, which shuffle by value and so spread hot keys across partitions.
    """
    has_conflict = " OR ".join(
        f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in HOURLY_FEED.names
    )
    # Repartition first: nearly all keys have one row, which is narrower than its partial aggregate.
    measures_df = dedupe_within_batches(
        valid_df.select(*HOURLY_FEED.key, *HOURLY_FEED.names)
    ).repartition(*HOURLY_FEED.key)
    conflicts_df = (
        measures_df.groupBy(*HOURLY_FEED.key)
        .agg(*named_columns(contested=has_conflict))
        .filter("contested")
    )
    candidates_df, _ = split_by_bloom_filter(
        valid_df, materialize(conflicts_df.select(*HOURLY_FEED.key))
    )
    return (
        candidates_df.groupBy(*HOURLY_FEED.key)
        .agg(
            *named_columns(
                row_count="count(*)",
                version_count=f"count(DISTINCT struct({', '.join(HOURLY_FEED.names)}))",
                file_count=f"count(DISTINCT {SOURCE_COL})",
                power_spread_mw=f"max({POWER.if_possible}) - min({POWER.if_possible})",
                winning_file=f"min(struct({null_measure_count()}, {SOURCE_COL})).{SOURCE_COL}",
            )
        )
        .filter("version_count > 1")
    )


def reconcile_registry(valid_df: DataFrame, turbines: DataFrame) -> DataFrame:
    """Reconcile readings with the registry, returning a status for every turbine in either."""
    daily_counts = (
        with_date(valid_df.select(*HOURLY_FEED.key).distinct())
        .groupBy(*named_columns(turbine_id="bigint(turbine_id)"), DATE_COL)
        .agg(*named_columns(readings="count(*)", latest="max(timestamp)"))
    )
    registry = turbines.selectExpr(
        "turbine_id", "commissioned_on", "retired_on", "true AS listed"
    )
    out_of_service = f"{DATE_COL} < commissioned_on OR {DATE_COL} > retired_on"
    agg_exprs = {
        "reading_count": "coalesce(sum(readings), 0)",
        "out_of_service_readings": f"sum(if({out_of_service}, readings, 0))",
        "last_seen": "max(latest)",
    }
    status = (
        "CASE WHEN listed IS NULL THEN 'UNREGISTERED' WHEN reading_count = 0 THEN 'SILENT' "
        "WHEN out_of_service_readings > 0 THEN 'OUT_OF_SERVICE' ELSE 'OK' END"
    )
    return (
        daily_counts.join(registry, "turbine_id", "full")
        .groupBy("turbine_id", "listed")
        .agg(*named_columns(**agg_exprs))
        .select("turbine_id", *named_columns(status=status), *agg_exprs)
    )


def reconcile_feeds(hourly_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute clock and scaling fault metrics for each turbine-day with live messages.

    `messages` must include each turbine's `power_limit_mw` and be deduplicated but not sanitized,
    because sanitizing would discard incorrectly scaled values as out of range.

    - `clock_offset_seconds` is the circular mean of the message offsets from the ten-minute slots,
      so it stays within five minutes either way. It is null if the offsets cancel out.
    - Each hour is matched to the nearest message within five minutes that has a finite power value.
      `live_to_logged_ratio` is the median ratio over the hours with logged power above 0.
    - `live_only_hours` counts hours that could be filled with measured power instead of a median.
    """
    is_in_range = replace(POWER, upper="power_limit_mw").is_possible
    offset_angle = f"(pmod(unix_micros(measured_at), {to_micros(LIVE_FEED.step)}) * 360 / {to_micros(LIVE_FEED.step)})"
    offset_fraction = (
        f"(pmod({mean_angle(vector_sum(offset_angle))} + 180, 360) - 180) / 360"
    )
    dated_messages = materialize(with_date(messages, LIVE_FEED))
    message_stats = dated_messages.groupBy(*TURBINE_DAY_KEY).agg(
        *named_columns(
            message_count="count(*)",
            clock_offset_seconds=f"round({offset_fraction} * {LIVE_FEED.step.total_seconds()}, 3)",
            impossible_values=f"count_if(NOT {is_in_range})",
        )
    )

    time_diff_micros = "abs(unix_micros(measured_at) - unix_micros(timestamp))"
    nearest_hour = floor_time(f"measured_at + {interval(HOUR / 2)}", HOUR)
    candidates_df = dated_messages.select(
        "*", *named_columns(timestamp=nearest_hour)
    ).filter(
        f"{is_finite(POWER.name)} AND {time_diff_micros} <= {to_micros(LIVE_FEED.step / 2)}"
    )
    ratio = "if(logged > 0, power_output / logged, NULL)"
    comparison_stats = (
        first_per_key(
            candidates_df,
            [*HOURLY_FEED.key, DATE_COL],
            [time_diff_micros, "measured_at"],
        )
        .join(
            hourly_df.selectExpr(*HOURLY_FEED.key, "power_output AS logged"),
            HOURLY_FEED.key,
            "left",
        )
        .groupBy(*TURBINE_DAY_KEY)
        .agg(
            *named_columns(
                compared_hours="count(logged)",
                live_only_hours=f"count_if({is_in_range} AND logged IS NULL)",
                mean_difference_mw="avg(power_output - logged)",
                max_abs_difference_mw="max(abs(power_output - logged))",
                live_to_logged_ratio=lower_median(
                    f"collect_list({ratio})", f"count({ratio})"
                ),
            )
        )
    )
    return message_stats.join(comparison_stats, TURBINE_DAY_KEY, "left").fillna(
        0, ["compared_hours", "live_only_hours"]
    )
