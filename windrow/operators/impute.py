"""Impute missing values from the most specific group that has data.

The fallback tiers are turbine-day, turbine and fleet. A tier's fill value is the lower median of
its observed values, or their circular mean for a direction. All tiers are computed from the
packed days, so slots without a reading cost nothing until they are written.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from windrow.feed import DATE_COL, Measure
from windrow.functions.angles import mean_angle, merge_vector_sums
from windrow.functions.expressions import named_columns, explode_cases, text
from windrow.functions.stats import lower_median
from windrow.operators.grid import Grid, tally
from windrow.operators.medians import exact_medians
from windrow.runtime import run_concurrently, materialize, shuffle_partitions

TIERS = ("day", "turbine", "fleet")

# A turbine has at most one value per slot, regardless of input volume. Up to this many slots
# (57 years of hourly data, 4 MB), its values are sorted as one array; longer grids use histograms.
MAX_SORTED_SLOTS = 500_000

# Approximate medians have a rank error of at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 20_000


def impute(
    grid: Grid,
    approximate: bool = False,
    calendar: DataFrame | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Return the dense series, with nulls imputed and flagged wherever a fill value exists.

    Slots without a reading get false outlier flags. Extra columns of the grid's roster are kept.
    Pass the same `calendar` from `compute_required_fill_values` to reuse its medians across series.
    If `gathered`, rows are repartitioned for a date-partitioned write.
    """
    calendar = (
        compute_required_fill_values(grid, approximate)
        if calendar is None
        else calendar
    )
    return impute_slots(grid, calendar, gathered)


def compute_required_fill_values(grid: Grid, approximate: bool = False) -> DataFrame:
    """Compute fill values, possibly skipping the turbine tier where the day tier is sufficient."""
    return compute_fill_values(grid, approximate, unless=has_day_fill_values(grid))


def impute_slots(grid: Grid, calendar: DataFrame, gathered: bool = False) -> DataFrame:
    """Impute the slots of a calendar that already has the columns from `compute_fill_values`."""
    feed, payload_cols = grid.feed, grid.carried
    fill_exprs = {
        f"{name}_fill": f"coalesce({', '.join(f'{tier}_{name}' for tier in TIERS)})"
        for name in feed.names
    }
    slots = grid.slots(calendar.select("*", *named_columns(**fill_exprs)), gathered)
    outlier_flags = [
        m.outlier_flag for m in feed.measures if m.outlier_flag in payload_cols
    ]
    roster_cols = [] if grid.roster is None else grid.roster.drop(feed.entity).columns
    return slots.selectExpr(
        feed.time,
        DATE_COL,
        feed.entity,
        *(f"coalesce({name}, {name}_fill) AS {name}" for name in feed.names),
        *(
            f"`{name}`"
            for name in payload_cols
            if name not in (*feed.names, *outlier_flags)
        ),
        "is_gap_filled",
        *(
            f"{m.name} IS NULL AND {m.name}_fill IS NOT NULL AS {m.imputed_flag}"
            for m in feed.measures
        ),
        *(f"{flag} IS TRUE AS {flag}" for flag in outlier_flags),
        *roster_cols,
    )


def compute_fill_values(
    grid: Grid, approximate: bool = False, unless: str | None = None
) -> DataFrame:
    """Return the grid's calendar with a `<tier>_<measure>` fill column per tier and measure.

    The medians are materialized once. Sketches depend on merge order, so recomputing one after a
    task failure could give slots in the same group different values. The turbine tier may be left
    null on packed days matching the SQL predicate `unless`.
    """
    turbine_fills, fleet_fill_cols = run_concurrently(
        grid.days.sparkSession,
        lambda: materialize(_turbine_fill_values(grid, approximate)),
        lambda: _fleet_fill_values(grid, approximate),
    )
    # Compute the day tier first so that readings can be pruned from the calendar join if unused.
    enriched_grid = replace(grid, days=with_day_fill_values(grid, grid.days))
    return enriched_grid.calendar(turbine_fills, unless).select("*", *fleet_fill_cols)


def with_day_fill_values(grid: Grid, calendar: DataFrame) -> DataFrame:
    """Add `day_<measure>` fill values computed from each day's own readings."""
    fill_exprs = {
        f"day_{measure.name}": _day_fill_value(measure)
        for measure in grid.feed.measures
    }
    return calendar.select("*", *named_columns(**fill_exprs))


def has_day_fill_values(grid: Grid) -> str:
    """Return a SQL predicate matching packed days with a day-tier fill value for every measure."""
    return " AND ".join(
        f"{_day_fill_value(m)} IS NOT NULL" if m.circular else f"{tally(m)} > 0"
        for m in grid.feed.measures
    )


def count_slots_by_tier(grid: Grid) -> DataFrame:
    """Count the slots observed, imputed by each tier or left null, per date and measure.

    All empty slots in a day use the same tier, so there is no need to explode them.
    """
    cases = {}
    for measure in grid.feed.measures:
        count = f"{tally(measure)}.n" if measure.circular else tally(measure)
        when_clauses = " ".join(
            f"WHEN {t}_{measure.name} IS NOT NULL THEN '{t}'" for t in TIERS
        )
        cases[measure.name] = {
            "measured": f"coalesce({count}, 0)",
            "tier": f"CASE {when_clauses} END",
        }
    missing_count = f"{grid.feed.slots_per_day} - measured"
    return (
        compute_required_fill_values(grid)
        .select(DATE_COL, explode_cases("measure", cases))
        .groupBy(DATE_COL, "measure")
        .agg(
            *named_columns(
                observed="sum(measured)",
                **{
                    f"from_{tier}": f"sum(if(tier = '{tier}', {missing_count}, 0))"
                    for tier in TIERS
                },
                unfilled=f"sum(if(tier IS NULL, {missing_count}, 0))",
            )
        )
    )


def _day_fill_value(measure: Measure) -> str:
    if measure.circular:
        return mean_angle(tally(measure))
    return lower_median(f"readings.{measure.name}", tally(measure))


def _group_fill_value(measure: Measure) -> str:
    """Return a SQL aggregate for the fill value of a group of packed days, which must be small."""
    if measure.circular:
        return mean_angle(merge_vector_sums(tally(measure)))
    return lower_median(
        f"flatten(collect_list(readings.{measure.name}))", f"sum({tally(measure)})"
    )


def _turbine_fill_values(grid: Grid, approximate: bool) -> DataFrame:
    entity = grid.feed.entity
    measures = grid.feed.measures
    use_sort = not approximate and grid.slots_per_entity <= MAX_SORTED_SLOTS
    direct_aggs = {
        f"turbine_{m.name}": _group_fill_value(m)
        for m in measures
        if use_sort or m.circular
    }
    fill_values = (
        grid.days.groupBy(entity)
        .agg(*named_columns(days="count(*)", **direct_aggs))
        .drop("days")
    )
    pivot_aggs = {
        f"turbine_{m.name}": f"max(if(measure = {text(m.name)}, median, NULL))"
        for m in measures
        if not (use_sort or m.circular)
    }
    if not pivot_aggs:
        return fill_values
    medians = (
        _compute_group_medians(grid, [entity], approximate)
        .groupBy(entity)
        .agg(*named_columns(**pivot_aggs))
    )
    return fill_values.join(medians, entity, "left")


def _fleet_fill_values(grid: Grid, approximate: bool) -> list[Column]:
    measures = grid.feed.measures
    any_linear = not all(measure.circular for measure in measures)
    medians = (
        dict(_compute_group_medians(grid, [], approximate).collect())
        if any_linear
        else {}
    )

    def build_fill_column(measure: Measure) -> Column:
        if measure.circular:
            return grid.days.selectExpr(_group_fill_value(measure)).scalar()
        return lit(medians.get(measure.name)).cast("double")

    return [
        build_fill_column(measure).alias(f"fleet_{measure.name}")
        for measure in measures
    ]


def _compute_group_medians(grid: Grid, keys: list[str], approximate: bool) -> DataFrame:
    """Compute the `median` of every linear `measure` per group, for groups of any size."""
    linear_cases = {
        m.name: {"day": f"readings.{m.name}"}
        for m in grid.feed.measures
        if not m.circular
    }
    group_cols = [*keys, "measure"]
    days = grid.days.select(*keys, explode_cases("measure", linear_cases))
    if approximate and keys:
        # Each task holds few days per entity, so partial sketches would be larger than the data.
        days = days.repartition(shuffle_partitions(days.sparkSession), *keys)
    values = days.selectExpr(*group_cols, "explode(day) AS value")
    if not approximate:
        return exact_medians(values, group_cols, "value")
    median = f"percentile_approx(value, 0.5, {SKETCH_ACCURACY})"
    return values.groupBy(*group_cols).agg(*named_columns(median=median))
