"""Detect gaps in hourly readings and group them into incidents across nearby turbines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.config import ALL_DATES
from windrow.feed import HOURLY_FEED
from windrow.functions.expressions import date_literal, named_columns
from windrow.functions.times import HOURS_PER_DAY, epoch_hour, hour_start
from windrow.operators.components import connected_components
from windrow.operators.grid import Grid
from windrow.operators.proximity import (
    NEIGHBOUR_RADIUS_M,
    POSITION_COLUMNS,
    SpatialGrid,
    cell_coordinates,
)
from windrow.operators.registry import left_join_registry
from windrow.operators.series import find_consecutive_runs, sessionize_spans
from windrow.operators.standardize import with_date
from windrow.operators.summary import TURBINE_DAY_KEY
from windrow.runtime import materialize_lookup, materialize


def find_gaps(valid_df: DataFrame) -> DataFrame:
    """Find each maximal run of consecutive grid hours in which a turbine has no reading.

    Only presence matters, so deduplication is skipped and each turbine-day is shuffled as a bitmask.
    """
    presence_mask = f"bit_or(shiftleft(int({HOURLY_FEED.is_on_slot}), hour(timestamp)))"
    present_hours = (
        f"filter(sequence(0, {HOURS_PER_DAY - 1}), hour -> getbit(mask, hour) = 1)"
    )
    turbine_days = (
        with_date(valid_df)
        .groupBy(*TURBINE_DAY_KEY)
        .agg(*named_columns(mask=presence_mask))
        .select(
            *TURBINE_DAY_KEY,
            *named_columns(
                readings=f"transform({present_hours}, hour -> struct(hour AS slot))"
            ),
        )
    )
    grid = Grid.of_days(turbine_days, HOURLY_FEED.only())
    date_range = grid.span or ALL_DATES
    missing_slots = grid.slots().filter("is_gap_filled")
    gaps = find_consecutive_runs(
        missing_slots, ["turbine_id"], epoch_hour("timestamp")
    ).select(
        "turbine_id",
        *named_columns(
            gap_start=hour_start("span_start"),
            gap_end=hour_start("span_end + 1"),
            missing_hours="span_end - span_start + 1",
        ),
    )
    return gaps.selectExpr(
        "*",
        f"gap_start = timestamp({date_literal(date_range.start)}) AS at_start",
        f"gap_end = timestamp({date_literal(date_range.end)} + 1) AS at_end",
    )


def group_outages(
    gaps: DataFrame,
    turbines: DataFrame,
    min_hours: int = 3,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Assign each gap of at least `min_hours` to an incident.

    Two gaps are linked if they overlap in time and their turbines are within `radius_m`. An incident
    is a connected component, identified by its earliest gap with ties broken by lowest turbine ID.
    """
    spatial_grid = SpatialGrid.of(turbines, radius_m)
    spans = gaps.filter(f"missing_hours >= {min_hours}").select(
        "turbine_id",
        *named_columns(
            span_start=epoch_hour("gap_start"), span_end=f"{epoch_hour('gap_end')} - 1"
        ),
    )
    # `gap_id` sorts by start hour, then by turbine ID.
    spans_with_id = spans.selectExpr(
        "*", "shiftleft(span_start, 32) + turbine_id AS gap_id"
    )
    clustered_gaps = _cluster_gaps_by_cell(
        left_join_registry(spans_with_id, turbines, *POSITION_COLUMNS),
        spatial_grid.close_side,
    )

    gap_hours = clustered_gaps.dropna().selectExpr(
        "*", "explode(sequence(span_start, span_end)) AS hour"
    )
    components = connected_components(spatial_grid.links(gap_hours, on=["hour"]))
    incident_gaps = materialize(
        clustered_gaps.join(components, "node", "left").selectExpr(
            *spans_with_id.columns, "coalesce(component, node) AS incident"
        )
    )
    agg_exprs = {
        "incident_start": hour_start("min(span_start)"),
        "incident_turbine_id": "min_by(turbine_id, gap_id)",
        "incident_end": hour_start("max(span_end) + 1"),
        "incident_turbines": "count(DISTINCT turbine_id)",
        "incident_missing_hours": "sum(span_end - span_start + 1)",
    }
    incidents = materialize_lookup(
        incident_gaps.groupBy("incident").agg(*named_columns(**agg_exprs))
    )
    return incident_gaps.join(incidents, "incident").select(
        "turbine_id", *named_columns(gap_start=hour_start("span_start")), *agg_exprs
    )


def _cluster_gaps_by_cell(gaps: DataFrame, cell_size: int) -> DataFrame:
    """Add a `node` ID shared by gaps that transitively overlap in time within one grid cell.

    Each cell is reduced to at most one row per hour before sorting, regardless of its turbine count.
    """
    gaps_with_cell = materialize(
        gaps.select("*", *named_columns(**cell_coordinates(cell_size)))
    )
    cell_start_key = ["x", "y", "span_start"]
    cell_spans = (
        gaps_with_cell.dropna()
        .groupBy(*cell_start_key)
        .agg(*named_columns(span_end="max(span_end)", id="min(gap_id)"))
    )
    nodes = sessionize_spans(cell_spans, ["x", "y"]).selectExpr(
        *cell_start_key, "min(id) OVER (PARTITION BY x, y, spell_start) AS node"
    )
    clustered_gaps = gaps_with_cell.join(nodes, cell_start_key, "left")
    return materialize(
        clustered_gaps.selectExpr(*gaps.columns, "coalesce(node, gap_id) AS node")
    )
