"""Tests that query results match hand-calculated expected values."""

from __future__ import annotations

import math
import threading

import pytest
from tests.samples import HOURLY_SCHEMA, timestamp_at, create_df, values
from windrow.fleet.yields import estimate_annual_energy


def approx_if_numeric(value):
    return pytest.approx(value, abs=1e-8) if type(value) in (int, float) else value


def test_annual_energy_fills_empty_bins_and_requires_wind_climate(spark):
    readings = [
        (1, 0.0, 0.0),
        (1, 0.75, 1.0),
        (1, 1.2, 3.0),
        (1, 9.0, None),
        (2, 1.0, 1.0),
    ]
    yields_df = estimate_annual_energy(
        create_df(
            spark,
            HOURLY_SCHEMA,
            [(n, timestamp_at(0), speed, 0.0, power) for n, speed, power in readings],
        ),
        create_df(
            spark,
            "site_id long, shape double, scale_mps double",
            [(1, 1.0, 0.25 / math.log(2))],
        ),
        create_df(spark, "turbines", [(1, 1, 1)]),
        create_df(spark, "turbine_models", [(1, "A", 3.0)]),
    )
    # Exceedance probability halves every 0.25 m/s, giving bin probabilities of 1/2, 3/8 and 3/32.
    mean_mw = 1 * 3 / 8 + 2 * 3 / 32
    assert values(yields_df, *yields_df.columns) == [
        pytest.approx((1, 1, 3, 1 / 2 + 3 / 32, 8760 * mean_mw, mean_mw / 3)),
        (2, None, 1, None, None, None),
    ]
