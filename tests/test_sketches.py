"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.catalogue import QUERIES
from tests.compare import assert_same_rows, run_sql
from windrow.statements import render_statement

on_sample_and_awkward_data = pytest.mark.parametrize("data", ["medium", "awkward"])


def run_reference_query(data_dir, name):
    return run_sql(data_dir, render_statement(name)).to_pandas()


def to_week_start(timestamps):
    return timestamps.dt.to_period("W").dt.start_time.dt.date


def assert_rank_error_within(estimates, quantiles, population, error):
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert population.min() <= estimate <= population.max()
        assert (population < estimate).sum() <= (quantile + error) * len(population) + 1
        assert (population <= estimate).sum() >= (quantile - error) * len(
            population
        ) - 1


@on_sample_and_awkward_data
def test_weekly_power_quantiles(spark, data_dirs, data):
    readings = run_reference_query(data_dirs[data], "registered_readings").dropna(
        subset="power_output"
    )
    weekly_power = dict(
        list(
            readings.groupby(
                ["site_id", to_week_start(readings.timestamp)]
            ).power_output
        )
    )
    rows = QUERIES["approx_power_quantiles"](spark, data_dirs[data]).collect()
    assert {row[:2]: row.reading_count for row in rows} == {
        k: len(v) for k, v in weekly_power.items()
    }
    for row in rows:
        assert_rank_error_within(
            row[3:], (0.1, 0.5, 0.9), weekly_power[row[:2]], error=0.02
        )


@on_sample_and_awkward_data
def test_arrival_delay_quantiles(spark, data_dirs, data):
    messages = run_reference_query(data_dirs[data], "live_messages")
    delays = (messages.received_at - messages.measured_at).dt.total_seconds()
    hourly_delays = dict(list(delays.groupby(messages.measured_at.dt.floor("h"))))
    rows = QUERIES["approx_arrival_delays"](spark, data_dirs[data]).collect()
    assert {row[0]: row[1:3] for row in rows} == {
        k: (len(v), v.max()) for k, v in hourly_delays.items()
    }
    for row in rows:
        assert_rank_error_within(
            row[3:], (0.5, 0.95, 0.99), hourly_delays[row.hour_start], error=0.001
        )


@on_sample_and_awkward_data
def test_distinct_turbines_and_readings(spark, data_dirs, data):
    keys = run_reference_query(data_dirs[data], "valid_readings")[
        ["turbine_id", "timestamp"]
    ]
    starts = {"day": keys.timestamp.dt.date, "week": to_week_start(keys.timestamp)}
    periods = {
        (p, start): rows for p in starts for start, rows in keys.groupby(starts[p])
    }
    estimates = QUERIES["approx_distinct_readings"](spark, data_dirs[data]).collect()
    assert {row[:2]: row.valid_rows for row in estimates} == {
        k: len(v) for k, v in periods.items()
    }
    for row in estimates:
        exact_counts = periods[row[:2]].turbine_id.nunique(), len(
            periods[row[:2]].drop_duplicates()
        )
        assert row[3:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approximate_medians_of_small_groups_are_exact(spark, data_dirs):
    cleaned_df = QUERIES["cleaned_approx_medians"](spark, data_dirs["awkward"])
    assert_same_rows(
        cleaned_df,
        run_sql(data_dirs["awkward"], render_statement("cleaned_measurements")),
    )


def test_approximate_fleet_median_is_single_value_within_rank_tolerance(
    spark, data_dirs
):
    slots = (
        QUERIES["cleaned_approx_medians"](spark, data_dirs["medium"])
        .toArrow()
        .to_pandas()
    )
    observed = slots[~slots.power_output_was_imputed]
    (fill_value,) = slots[
        ~slots.turbine_id.isin(observed.turbine_id)
    ].power_output.unique()
    median_idx = math.ceil(len(observed) / 2) - 1
    tolerance = math.ceil(len(observed) / 10_000)
    assert (
        fill_value
        in np.sort(observed.power_output)[
            median_idx - tolerance : median_idx + tolerance + 1
        ]
    )
