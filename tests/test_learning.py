"""Tests for the ML models: holdout accuracy, data leakage, and valid output on edge-case input."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from tests.catalogue import QUERIES, started_early
from tests.compare import assert_same_rows, run_sql
from tests.samples import timestamp_at, record, values, write_tables
from windrow.learning.markov import HiddenMarkovModel
from windrow.learning.operating_states import fit_hmm, build_weekly_sequences
from windrow.learning.profiles import build_daily_profiles, fit_centroids
from windrow.operators.impute import impute
from windrow.plans.cleaning import build_grid
from windrow.sources.tables import read_raw, read_table
from windrow.statements import has_statement, render_statement

SPLIT_DATE = "2024-03-18"
SPLIT_HOUR = 14 * 24

# Valid ranges for non-nullable output columns.
VALID_RANGES = {
    "predicted_power_mw": (0, 5),
    "forecast_power_mw": (0, 5),
    "estimated_wind_speed": (0, 60),
    "fault_probability": (0, 1),
    "cluster_id": (0, 5),
    "outlier_score": (0, 100),
}


def result(spark, name, data_dir):
    pdf = QUERIES[name](spark, data_dir).toArrow().to_pandas()
    timestamps = pdf.select_dtypes("datetimetz")
    return pdf.assign(
        **{column: timestamps[column].dt.tz_localize(None) for column in timestamps}
    )


def run_reference_query(data_dir, name):
    return run_sql(data_dir, render_statement(name)).to_pandas()


def write_uniform_fleet(
    data_dir, transform=lambda turbine, hour, speed, power: (speed, power)
):
    """Write 17 days of readings for four identical 3 MW turbines on one site.

    `transform` is applied to each reading and returns the (speed, power) to write.
    """
    records = []
    for turbine, hour in itertools.product(range(1, 5), range(17 * 24)):
        speed = round(8.5 + 8 * math.sin(2 * math.pi * hour / 100) + turbine / 10, 2)
        power = round(3 * min(max((speed - 3) / 9, 0), 1), 3)
        speed, power = transform(turbine, hour, speed, power)
        records.append(record(hour, turbine, speed, 200 + hour % 40, power))
    return write_tables(
        data_dir,
        raw_readings=records,
        turbines=[(turbine, 1, 1, 500 * turbine, 0) for turbine in range(1, 5)],
        turbine_models=[(1, "A", 3.0, 60.0)],
    )


@pytest.fixture(scope="module")
def inexact_results(request, spark, data_dirs):
    with started_early(
        request, lambda name, data: result(spark, name, data_dirs[data])
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_outputs_are_in_range_for_edge_case_and_empty_input(
    request, inexact_results, name, data
):
    output = inexact_results[request.node.nodeid].result()
    assert output.empty == (data == "empty")
    for column in VALID_RANGES.keys() & set(output.columns):
        assert output[column].between(*VALID_RANGES[column]).all()


def test_imputation_outperforms_fleet_mean_on_holdout_days(spark, data_dirs):
    slots = run_reference_query(data_dirs["medium"], "hourly_grid")
    is_holdout = (slots.turbine_id + slots.timestamp.dt.dayofyear) % 10 == 0
    estimates = result(spark, "learned_gap_completion", data_dirs["medium"])
    assert len(estimates) == (is_holdout | slots.wind_speed.isna()).sum()
    fleet_mean = estimates.timestamp.map(
        slots[~is_holdout].groupby("timestamp").wind_speed.mean()
    )
    mae = (estimates.estimated_wind_speed - estimates.wind_speed).abs().mean()
    assert mae < 0.5 * (fleet_mean - estimates.wind_speed).abs().mean()


def test_holdout_speeds_do_not_leak_into_estimates(spark, tmp_path):
    def perturb_holdout_days(turbine, hour, speed, power):
        return (
            50
            if (turbine + timestamp_at(hour).timetuple().tm_yday) % 10 == 0
            else speed
        ), power

    paths = write_uniform_fleet(tmp_path / "a"), write_uniform_fleet(
        tmp_path / "b", perturb_holdout_days
    )
    query = QUERIES["learned_gap_completion"]
    assert_same_rows(*(query(spark, path).drop("wind_speed") for path in paths))


def test_forecast_outperforms_persistence_baseline(spark, data_dirs):
    readings = run_reference_query(data_dirs["medium"], "hourly_readings").dropna(
        subset="power_output"
    )
    forecasts = result(spark, "next_hour_power_forecast", data_dirs["medium"])
    assert len(forecasts) == (readings.timestamp >= SPLIT_DATE).sum()
    outcomes = forecasts.assign(
        timestamp=forecasts.issued_at + np.timedelta64(1, "h")
    ).merge(readings, "left")
    np.testing.assert_array_equal(outcomes.actual_power_mw, outcomes.power_output)
    mse = (forecasts.forecast_power_mw - forecasts.actual_power_mw).pow(2).mean()
    assert (
        mse
        < 0.95 * (forecasts.current_power_mw - forecasts.actual_power_mw).pow(2).mean()
    )


def test_forecast_does_not_depend_on_future_readings(spark, tmp_path):
    def zero_after_split(turbine, hour, speed, power):
        return (0, 0) if hour > SPLIT_HOUR else (speed, power)

    def get_forecasts_at_split(data_dir):
        forecasts_df = QUERIES["next_hour_power_forecast"](spark, data_dir)
        return forecasts_df.where(f"issued_at = '{timestamp_at(SPLIT_HOUR)}'").drop(
            "actual_power_mw"
        )

    paths = write_uniform_fleet(tmp_path / "a"), write_uniform_fleet(
        tmp_path / "b", zero_after_split
    )
    assert_same_rows(*map(get_forecasts_at_split, paths))


def test_clusters_have_lower_sse_than_mean_power_bins(spark, data_dirs):
    days = result(spark, "daily_profile_clusters", data_dirs["medium"])
    days["band"] = (days.avg_power_output_mw.rank(method="first") - 1) * 6 // len(days)
    hourly = run_reference_query(data_dirs["medium"], "cleaned_measurements").merge(
        days
    )

    def compute_sse(group_col):
        centroids = hourly.groupby(
            [group_col, hourly.timestamp.dt.hour]
        ).power_output.transform("mean")
        return (hourly.power_output - centroids).pow(2).sum()

    assert compute_sse("cluster_id") < compute_sse("band")
    assert days.distance_mw.pow(2).sum() == pytest.approx(
        compute_sse("cluster_id"), rel=0.01
    )


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    records = [
        record(0, turbine, power=power) for turbine, power in [(1, 3), (2, 1), (3, 3)]
    ]
    clusters_df = QUERIES["daily_profile_clusters"](
        spark, write_tables(tmp_path, raw_readings=records)
    )
    columns = ("turbine_id", "cluster_id", "distance_mw")
    assert values(clusters_df, *columns) == [(1, 1, 0), (2, 0, 0), (3, 1, 0)]


def test_fit_raises_on_non_convergence(spark, data_dirs):
    tables = [
        read_table(spark, data_dirs["small"], name)
        for name in ("turbines", "turbine_models")
    ]
    grid = build_grid(read_raw(spark, data_dirs["small"]))
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_hmm(build_weekly_sequences(grid, *tables), max_iterations=1)
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_centroids(build_daily_profiles(impute(grid)), max_iterations=1)


def test_injected_operating_states_are_detected_and_cover_every_hour(spark, tmp_path):
    def inject_states(turbine, hour, speed, power):
        if turbine == 1 and hour == 225:
            return speed, None
        scale = {2: 0, 3: 0.4, 4: None}.get(turbine, 1) if 215 <= hour < 245 else 1
        return speed, None if scale is None else power * scale

    intervals = result(
        spark, "operating_state_discovery", write_uniform_fleet(tmp_path, inject_states)
    )

    def get_intervals_at(hour):
        active = intervals[
            (intervals.state_start <= timestamp_at(hour))
            & (timestamp_at(hour) < intervals.state_end)
        ]
        return active.sort_values("turbine_id")

    assert (intervals.groupby("turbine_id").hours.sum() == 17 * 24).all()
    assert list(get_intervals_at(225).state) == [
        "full_load",
        "stopped",
        "derated",
        "no_data",
    ]
    assert list(get_intervals_at(225).hours[1:]) == [30, 30, 30]
    assert (set(get_intervals_at(250).state), set(get_intervals_at(275).state)) == (
        {"partial_load"},
        {"idle"},
    )


def test_forward_backward_matches_summing_over_all_paths():
    model = HiddenMarkovModel(
        np.array([[0.9, 0.1], [0.3, 0.7]]), np.array([[0.6, 0.3, 0.1], [0.1, 0.2, 0.7]])
    )
    symbols = [0, 2, -1, 1, 2]
    posterior = np.zeros((5, 2))
    counts = np.zeros((2, 5))
    for path in itertools.product(range(2), repeat=5):
        observed = [
            (state, symbol) for state, symbol in zip(path, symbols) if symbol >= 0
        ]
        weight = math.prod(
            model.transitions[transition] for transition in itertools.pairwise(path)
        )
        weight *= math.prod(model.emissions[pair] for pair in observed)
        posterior[range(5), path] += weight
        for index in (
            path[0:2],
            path[3:5],
            *((state, 2 + symbol) for state, symbol in observed),
        ):
            counts[index] += weight
    inferred, expected_counts = model.infer(pa.array([symbols]))
    np.testing.assert_allclose(inferred[0], posterior / posterior[0].sum())
    np.testing.assert_allclose(expected_counts, counts / posterior[0].sum())
