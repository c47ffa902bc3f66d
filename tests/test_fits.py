"""The iterative model fits converge to the true optimum."""

from __future__ import annotations

import numpy as np
import pytest

from tests.samples import HOURLY_SCHEMA, timestamp_at, create_df
from windrow.fleet.effects import fit_turbine_day_effects
from windrow.fleet.wind import fit_weibull


def grid_search_weibull_mle(speeds):
    """Return the maximum-likelihood Weibull shape and scale using a coarse-to-fine grid search."""
    low, high = 0.1, 50.0
    for _ in range(8):
        shapes = np.linspace(low, high, 41)[:, None]
        scales = (speeds**shapes).mean(axis=1, keepdims=True) ** (1 / shapes)
        ratios = speeds / scales
        log_densities = (
            np.log(shapes / scales) + (shapes - 1) * np.log(ratios) - ratios**shapes
        )
        best_index = log_densities.sum(axis=1).argmax()
        low = shapes[max(best_index - 1, 0), 0]
        high = shapes[min(best_index + 1, 40), 0]
    return shapes[best_index, 0], scales[best_index, 0]


def test_weibull_fits_match_grid_search(spark):
    rng = np.random.default_rng(6)
    site_speeds = {
        1: (9 * rng.weibull(2.1, 500)).round(1) + 0.1,
        2: np.array([7.0, 7.0, 7.001]),
        3: np.array([1e-30, 1e-12, 60.0]),
        4: np.array([*[3.0] * 400, 59.0]),
        5: np.array([4.0, 4.0]),
    }
    rows = [
        (site, timestamp_at(hour), speed)
        for site, speeds in site_speeds.items()
        for hour, speed in enumerate([*speeds, 0.0, None])
    ]
    hourly = create_df(
        spark,
        HOURLY_SCHEMA,
        [*rows, (6, timestamp_at(0), 5.0), (7, timestamp_at(0), 5.0)],
    )
    turbines = create_df(
        spark, "turbines", [*((site, site) for site in site_speeds), (6, None)]
    )
    fits = {row.site_id: row[1:] for row in fit_weibull(hourly, turbines).collect()}

    assert fits.pop(5) == (2, 4.0, None, None)
    assert (set(fits), fits[2][2], fits[3][2]) == ({1, 2, 3, 4}, 50, 0.1)
    for site, fit in fits.items():
        speeds = site_speeds[site]
        expected = (len(speeds), speeds.mean(), *grid_search_weibull_mle(speeds))
        assert fit == pytest.approx(expected, rel=1e-6)


def fit_effects_to_pandas(spark, cells):
    rows = [
        (turbine, timestamp_at(24 * day), None, None, power)
        for (turbine, day), power in cells.items()
    ]
    return fit_turbine_day_effects(create_df(spark, HOURLY_SCHEMA, rows)).toPandas()


def test_day_level_equals_daily_mean_for_balanced_panel(spark):
    fit = fit_effects_to_pandas(
        spark, {(t, d): 1 + (t * d) % 3 for t in range(1, 5) for d in range(3)}
    )
    daily_means = fit.groupby("measurement_date").measured_avg_mw.transform("mean")
    np.testing.assert_allclose(fit.day_level_mw, daily_means)


def test_effects_match_marginals_for_sparse_chain_and_disconnected_components(spark):
    rng = np.random.default_rng(7)
    chain = [(turbine, turbine + step) for turbine in range(1, 13) for step in (0, 1)]
    block = [(turbine, day) for turbine in (101, 102, 103) for day in (20, 21, 22)][1:]
    cells = {cell: rng.uniform(0.2, 5) for cell in (*chain, *block, (200, 30))}
    fit = fit_effects_to_pandas(spark, cells | {(1, 20): 0.0, (2, 30): None})

    assert len(fit) == len(cells)
    for group_key in ("turbine_id", "measurement_date"):
        marginals = fit.groupby(group_key)[["fitted_mw", "measured_avg_mw"]].sum()
        np.testing.assert_allclose(
            marginals.fitted_mw, marginals.measured_avg_mw, rtol=1e-9
        )
    factors = fit.groupby("turbine_id").turbine_factor.first()
    np.testing.assert_allclose(factors.groupby(factors.index // 100).mean(), 1)
    chain_fit = fit[fit.turbine_id < 100]
    np.testing.assert_allclose(
        chain_fit.fitted_mw, chain_fit.measured_avg_mw, rtol=1e-8
    )
