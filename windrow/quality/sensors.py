"""Detect sensor faults, including those that pass the range checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.feed import DIRECTION, HOURLY_FEED, SPEED, Feed, Measure
from windrow.functions import angles
from windrow.functions.expressions import double, named_columns, explode_cases
from windrow.functions.stats import is_finite, lower_median
from windrow.functions.times import hour_start
from windrow.operators.registry import inner_join_registry
from windrow.operators.series import (
    BLOCK_WINDOW,
    find_consecutive_runs,
    lag_one_hour,
    with_window_columns,
)
from windrow.runtime import materialize_lookup, materialize

_VALUE_STATUSES = (
    "missing",
    "unreadable",
    "not_finite",
    "too_low",
    "too_high",
    "usable",
)


def count_value_statuses(deduped_df: DataFrame, feed: Feed = HOURLY_FEED) -> DataFrame:
    """Count parsed readings by validation status for each turbine and measure."""
    classified_df = deduped_df.select(
        feed.entity,
        *named_columns(**{m.name: _classify_value(m) for m in feed.measures}),
    )
    count_exprs = {
        f"{name}_{status}": f"count_if({name} = '{status}')"
        for name in feed.names
        for status in _VALUE_STATUSES
    }
    columns_by_measure = {
        name: {s: f"{name}_{s}" for s in _VALUE_STATUSES} for name in feed.names
    }
    return (
        classified_df.groupBy(feed.entity)
        .agg(*named_columns(**count_exprs))
        .select(feed.entity, explode_cases("measure", columns_by_measure))
    )


def _classify_value(measure: Measure) -> str:
    return (
        f"CASE WHEN {measure.name} IS NULL THEN nvl2({measure.raw}, 'unreadable', 'missing') "
        f"WHEN {measure.is_possible} THEN 'usable' "
        f"WHEN NOT {is_finite(measure.name)} THEN 'not_finite' "
        f"WHEN {measure.name} < {double(measure.lower)} THEN 'too_low' ELSE 'too_high' END"
    )


def find_stuck_runs(hourly_df: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs where a wind sensor reports the same value for at least `min_hours` (2 or more).

    Only the small fraction of readings equal to the previous hour's value are grouped into runs.
    """
    measure_names = (SPEED.name, DIRECTION.name)
    compared_df = with_window_columns(
        hourly_df.select(*HOURLY_FEED.key, *measure_names),
        before=1,
        after=0,
        **{
            f"{name}_again": f"if({name} = {lag_one_hour(name)}, {name}, NULL)"
            for name in measure_names
        },
    )
    repeated_values = compared_df.select(
        "turbine_id",
        "hour",
        explode_cases(
            "measure", {n: {"stuck_value": f"{n}_again"} for n in measure_names}
        ),
    ).filter("stuck_value IS NOT NULL")
    runs = find_consecutive_runs(
        repeated_values, ["turbine_id", "measure", "stuck_value"], "hour"
    )
    return runs.select(
        "turbine_id",
        "measure",
        *named_columns(
            run_start=hour_start("span_start - 1"),
            run_end=hour_start("span_end"),
            run_hours="span_end - span_start + 2",
        ),
        "stuck_value",
    ).filter(f"run_hours >= {min_hours}")


def find_speed_spikes(
    hourly_df: DataFrame,
    half_window_hours: int = 3,
    min_readings: int = 5,
    max_deviation: float = 8.0,
) -> DataFrame:
    """Find wind speeds that differ from the centred rolling median by more than `max_deviation`."""
    window_spec = f"{BLOCK_WINDOW} RANGE BETWEEN {half_window_hours} PRECEDING AND {half_window_hours} FOLLOWING"
    windowed_df = with_window_columns(
        hourly_df.select(*HOURLY_FEED.key, "wind_speed").filter(
            "wind_speed IS NOT NULL"
        ),
        before=half_window_hours,
        after=half_window_hours,
        speeds=f"collect_list(wind_speed) OVER ({window_spec})",
    )
    return (
        windowed_df.select(
            "*", *named_columns(local_median=lower_median("speeds", "size(speeds)"))
        )
        .selectExpr(
            *HOURLY_FEED.key,
            "wind_speed",
            "local_median",
            "wind_speed - local_median AS deviation",
            "bigint(size(speeds)) AS window_count",
        )
        .filter(
            f"window_count >= {min_readings} AND abs(deviation) > {double(max_deviation)}"
        )
    )


def compute_vane_offsets(hourly_df: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute the mean and consistency of each vane's angular offset from the others at its site.

    The reference direction is the site's vector sum minus the turbine's own, avoiding a self-join.
    """
    directions = hourly_df.select(*HOURLY_FEED.key, "wind_direction").filter(
        "wind_direction IS NOT NULL"
    )
    readings = materialize(inner_join_registry(directions, turbines, "site_id"))
    site_hour_key = ["site_id", "timestamp"]
    site_sums = readings.groupBy(*site_hour_key).agg(
        *named_columns(site=angles.vector_sum("wind_direction"))
    )
    turbine_sums = (
        readings.join(materialize_lookup(site_sums), site_hour_key)
        .select(
            "*", *named_columns(others=angles.remove_angle("site", "wind_direction"))
        )
        .select(
            "*",
            *named_columns(
                difference=f"wind_direction - {angles.mean_angle('others')}"
            ),
        )
        .groupBy("turbine_id", "site_id")
        .agg(*named_columns(differences=angles.vector_sum("difference")))
    )
    return turbine_sums.filter("differences.n > 0").select(
        "turbine_id",
        "site_id",
        *named_columns(
            compared_hours="differences.n",
            offset_degrees=angles.signed_mean_angle("differences"),
            consistency=f"least({angles.mean_resultant_length('differences')}, 1D)",
        ),
    )
