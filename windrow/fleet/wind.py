"""Wind climate per site: wind roses and Weibull fits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from windrow.functions.angles import SECTOR_DEGREES, sector_centre
from windrow.functions.expressions import double, named_columns
from windrow.functions.stats import clamp
from windrow.operators.registry import inner_join_registry
from windrow.runtime import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)

_SHAPE_RANGE = (0.1, 50.0)
_SHAPE_TOLERANCE = 1e-10


def compute_wind_rose(hourly: DataFrame, turbines: DataFrame) -> DataFrame:
    """Compute wind frequency, mean speed and energy per site and 30-degree sector.

    Sectors are labelled by their centre and include their lower bound. Empty sectors are kept.
    """
    readings = hourly.dropna(subset=["wind_speed", "wind_direction"])
    sector_stats = (
        "struct(count(*) AS n, avg(wind_speed) AS speed, sum(power_output) AS energy)"
    )
    wind_roses = (
        inner_join_registry(readings, turbines, "site_id")
        .groupBy("site_id", *named_columns(sector=sector_centre("wind_direction")))
        .agg(*named_columns(figures=sector_stats))
        .groupBy("site_id")
        .agg(
            *named_columns(
                total="sum(figures.n)",
                rose="map_from_entries(collect_list(struct(sector, figures)))",
            )
        )
    )
    return (
        wind_roses.selectExpr(
            "*", f"explode(sequence(0, 359, {SECTOR_DEGREES})) AS sector"
        )
        .selectExpr("*", "try_element_at(rose, sector) AS figures")
        .selectExpr(
            "site_id",
            "sector AS sector_degrees",
            "coalesce(figures.n, 0) AS reading_count",
            "coalesce(figures.n, 0) / total AS share",
            "figures.speed AS avg_wind_speed",
            "coalesce(figures.energy, 0) AS energy_mwh",
        )
    )


def fit_weibull(hourly: DataFrame, turbines: DataFrame) -> DataFrame:
    """Fit the maximum-likelihood Weibull `shape` and `scale_mps` to each site's positive speeds.

    The likelihood depends only on the frequency of each speed, so the solver runs on those counts.
    Each Newton iteration is a single aggregation over all sites that have not yet converged. A
    site with only one distinct speed gets null parameters.
    """
    speed_counts = materialize(
        inner_join_registry(hourly.filter("wind_speed > 0"), turbines, "site_id")
        .groupBy("site_id", "wind_speed")
        .agg(*named_columns(n="count(*)", log_speed="ln(wind_speed)"))
    )
    mean_log = "sum(n * log_speed) / sum(n)"
    site_stats = speed_counts.groupBy("site_id").agg(
        *named_columns(
            reading_count="sum(n)",
            avg_wind_speed="sum(n * wind_speed) / sum(n)",
            can_fit="count(*) > 1",
            top="max(log_speed)",
            log_variance=f"sum(n * pow(log_speed, 2)) / sum(n) - pow({mean_log}, 2)",
        )
    )
    # The log of a Weibull variable has variance pi^2 / (6 shape^2), giving a good initial estimate.
    initial_shape = clamp(
        "pi() / sqrt(6 * greatest(log_variance, 1e-12))", *_SHAPE_RANGE
    )
    bracket = named_columns(shape=initial_shape, low="0D", high="double('inf')")
    solver_state = materialize_lookup(
        site_stats.filter("can_fit").select("site_id", "top", *bracket)
    )
    fits = []
    while True:
        step, metrics = materialize_with_metrics(
            _newton_step(speed_counts, solver_state), left="count_if(NOT done)"
        )
        fits.append(step.filter("done").select("site_id", "shape", "scale_mps"))
        if not metrics["left"]:
            break
        solver_state = step.filter("NOT done").selectExpr(
            "site_id", "top", "next AS shape", "low", "high"
        )
        solver_state = broadcast_if_small(solver_state, metrics["left"])
    site_summary = site_stats.select("site_id", "reading_count", "avg_wind_speed")
    return site_summary.join(reduce(DataFrame.union, fits), "site_id", "left")


def _newton_step(speed_counts: DataFrame, solver_state: DataFrame) -> DataFrame:
    """Evaluate each site's `shape`, narrow its [`low`, `high`] bracket and compute `next`.

    `excess` is the residual of the likelihood equation and increases with the shape. Speeds are
    normalized by the site maximum (`top`, in log space) to avoid overflow when exponentiating. A
    step that leaves the bracket falls back to bisection, which guarantees convergence.
    """
    terms = speed_counts.join(solver_state, "site_id").selectExpr(
        "*", "log_speed - top AS x", "n * exp(shape * (log_speed - top)) AS weight"
    )
    weighted_mean = "sum(weight * x) / sum(weight)"
    evaluated = terms.groupBy(*solver_state.columns).agg(
        *named_columns(
            excess=f"{weighted_mean} - sum(n * x) / sum(n) - 1 / shape",
            slope=f"sum(weight * x * x) / sum(weight) - pow({weighted_mean}, 2) + pow(shape, -2)",
            scale_mps="exp(top + ln(sum(weight) / sum(n)) / shape)",
        )
    )
    bracketed = evaluated.select(
        "site_id",
        "top",
        "shape",
        "scale_mps",
        *named_columns(
            low="if(excess < 0, shape, low)",
            high="if(excess < 0, high, shape)",
            newton=clamp("shape - excess / slope", *_SHAPE_RANGE),
        ),
    )
    return bracketed.selectExpr(
        "*",
        f"least(abs(newton - shape), high - low) <= {double(_SHAPE_TOLERANCE)} * shape AS done",
        "if(newton > low AND newton < high, newton, (low + high) / 2) AS next",
    )
