"""Decompose daily output into a constant factor per turbine and a weather level per date.

The model uses iterative proportional fitting. Given the day levels, each turbine's factor follows
from its own total, so the only state is one value per date and each iteration is one aggregation.
Turbines that reported on the same dates are pre-aggregated into a single row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from windrow.feed import DATE_COL
from windrow.functions.expressions import array, date_literal, double, named_columns
from windrow.operators.components import connected_components
from windrow.operators.standardize import with_date
from windrow.runtime import (
    run_concurrently,
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)

# The fit converges when every date's fitted and measured totals agree within this relative error.
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 5000
_ANDERSON_HISTORY_SIZE = 100


def fit_turbine_day_effects(hourly: DataFrame) -> DataFrame:
    """Fit each turbine-day with positive mean power as `turbine_factor` times `day_level_mw`.

    Fitted and measured totals match for every turbine and every date, so a turbine with no data
    on windy days is not mistaken for an underperformer. Factors are normalized to a mean of 1
    within each connected component of turbines linked by shared dates.
    """
    turbine_days, date_range = materialize_with_metrics(
        with_date(hourly)
        .groupBy(DATE_COL, "turbine_id")
        .agg(*named_columns(measured_avg_mw="avg(power_output)"))
        .filter("measured_avg_mw > 0"),
        start=f"min({DATE_COL})",
        days=f"coalesce(datediff(max({DATE_COL}), min({DATE_COL})), 0) + 1",
    )
    turbine_days = turbine_days.selectExpr(
        "*", f"datediff({DATE_COL}, {date_literal(date_range['start'])}) AS day"
    )
    turbine_totals = materialize(
        turbine_days.groupBy("turbine_id").agg(
            *named_columns(
                days="sort_array(collect_list(day))", total="sum(measured_avg_mw)"
            )
        )
    )
    date_patterns = materialize(
        turbine_totals.groupBy("days").agg(*named_columns(total="sum(total)"))
    )
    levels, components = run_concurrently(
        hourly.sparkSession,
        partial(_fit_day_levels, turbine_days, date_patterns, date_range["days"]),
        partial(
            connected_components,
            date_patterns.selectExpr("days[0] AS a", "explode(days) AS b"),
        ),
    )

    factors = (
        turbine_totals.select(
            "*", *named_columns(node="days[0]", raw=f"total / {_sum_over_days(levels)}")
        )
        .join(components, "node", "left")
        .selectExpr("turbine_id", "raw", "coalesce(component, node) AS component")
    )
    component_means = materialize_lookup(
        factors.groupBy("component").agg(*named_columns(unit="avg(raw)"))
    )
    return (
        turbine_days.join(factors.join(component_means, "component"), "turbine_id")
        .selectExpr(
            DATE_COL,
            "turbine_id",
            "measured_avg_mw",
            "raw / unit AS turbine_factor",
            f"{array(map(double, levels))}[day] * unit AS day_level_mw",
        )
        .selectExpr("*", "turbine_factor * day_level_mw AS fitted_mw")
    )


def _sum_over_days(levels: np.ndarray) -> str:
    return f"aggregate(days, 0D, (so_far, day) -> so_far + {array(map(double, levels))}[day])"


def _collect_daily_sums(df: DataFrame, days: int, *columns: str) -> np.ndarray:
    """Collect each column's daily sums as a dense vector of length `days`, for any fleet size."""
    sums = np.zeros((len(columns), days))
    aggregates = named_columns(**{column: f"sum({column})" for column in columns})
    for day, *totals in df.groupBy("day").agg(*aggregates).collect():
        sums[:, day] = totals
    return sums


def _fit_day_levels(
    turbine_days: DataFrame, date_patterns: DataFrame, days: int
) -> np.ndarray:
    (measured,) = _collect_daily_sums(turbine_days, days, "measured_avg_mw")
    has_data = measured > 0

    def evaluate(log_levels: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the correction that matches each date's total, and the convex loss it reduces."""
        levels = np.exp(log_levels)
        contributions = date_patterns.select(
            "*", *named_columns(level_sum=_sum_over_days(levels))
        ).selectExpr(
            "total / level_sum AS factor",
            "total * ln(level_sum) / size(days) AS loss",
            "explode(days) AS day",
        )
        factors, losses = _collect_daily_sums(contributions, days, "factor", "loss")
        ratios = np.divide(
            measured, levels * factors, out=np.ones(days), where=has_data
        )
        return np.log(ratios), losses.sum() - measured @ log_levels

    return np.exp(
        _solve_fixed_point(evaluate, np.zeros(days), noise=1e-12 * measured.sum())
    )


def _solve_fixed_point(
    evaluate: Callable[[np.ndarray], tuple[np.ndarray, float]],
    point: np.ndarray,
    noise: float,
) -> np.ndarray:
    """Run fixed-point iteration to convergence with Anderson acceleration (Walker and Ni, 2011).

    Plain iteration converges slowly when few turbines link the dates; mixing recent iterates
    speeds it up. If an accelerated step increases the loss by more than `noise`, fall back to a
    plain step, which never increases it.
    """
    correction, loss = evaluate(point)
    iterates, corrections = [], []
    for _ in range(_MAX_ITERATIONS):
        if np.abs(correction).max() <= _TOLERANCE:
            return point + correction
        iterates = [*iterates[-_ANDERSON_HISTORY_SIZE:], point + correction]
        corrections = [*corrections[-_ANDERSON_HISTORY_SIZE:], correction]
        weights = np.linalg.lstsq(np.diff(corrections, axis=0).T, correction)[0]
        anderson_step = np.diff(iterates, axis=0).T @ weights
        point = iterates[-1] - anderson_step / max(1.0, np.abs(anderson_step).max())
        correction, new_loss = evaluate(point)
        if new_loss > loss + noise:
            point = iterates[-1]
            iterates = iterates[-1:]
            corrections = corrections[-1:]
            correction, new_loss = evaluate(point)
        loss = new_loss
    raise RuntimeError(f"day levels did not settle in {_MAX_ITERATIONS} iterations")
