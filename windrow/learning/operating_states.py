"""Segment each turbine's history into operating states with a hidden Markov model.

Each hour is encoded as a symbol combining the wind class and the ratio of actual to available
power. Each state is defined by the set of symbols it can plausibly emit. The sets overlap, and
Baum-Welch learns the boundaries between states and how long each persists, so that one noisy or
missing hour does not split an interval. Histories are processed in turbine-weeks; each iteration
is one pass over them that collects a few hundred expected counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.feed import POWER
from windrow.functions.expressions import array, double, named_columns, text
from windrow.functions.times import HOURS_PER_WEEK, hour_start
from windrow.learning.markov import HiddenMarkovModel, split_batches
from windrow.learning.power_model import Curves
from windrow.operators.grid import Grid
from windrow.operators.registry import with_rated_power, left_join_registry
from windrow.operators.series import (
    IS_NOT_OVERLAP,
    assign_overlapping_blocks,
    merge_spans,
)
from windrow.runtime import materialize

STATES = ("idle", "partial_load", "full_load", "derated", "stopped")
NO_DATA = "no_data"

# Wind classes, by typical power as a fraction of rated power. No power is available in a storm.
_CALM, _LIGHT, _MODERATE, _FRESH, _STRONG, _STORM, _UNKNOWN = _WINDS = range(7)
_AVAILABLE_POWER_THRESHOLDS = {_CALM: 0.03, _LIGHT: 0.15, _MODERATE: 0.85, _FRESH: 0.95}
_STORM_THRESHOLD_MPS = 15

# Output is binned in tenths of available power, or of rated power if the wind is unknown.
_NUM_RATIO_BINS = 12

# Inclusive range of ratio bins that each state can emit in each wind class.
_PLAUSIBLE_EMISSION_RANGES = {
    "idle": {_CALM: (0, 11), _LIGHT: (0, 0), _UNKNOWN: (0, 0)},
    "partial_load": {
        _CALM: (8, 11),
        _LIGHT: (5, 11),
        _MODERATE: (7, 11),
        _FRESH: (8, 11),
        _UNKNOWN: (0, 9),
    },
    "full_load": {
        _FRESH: (10, 11),
        _STRONG: (8, 11),
        _STORM: (11, 11),
        _UNKNOWN: (9, 11),
    },
    "derated": {_LIGHT: (1, 7), _MODERATE: (1, 7), _FRESH: (1, 7), _STRONG: (1, 8)},
    "stopped": dict.fromkeys(
        (_LIGHT, _MODERATE, _FRESH, _STRONG, _STORM, _UNKNOWN), (0, 0)
    ),
}

# Emission probability of any other symbol, such as one caused by an anemometer spike.
_IMPLAUSIBLE_EMISSION_WEIGHT = 1e-4

# Overlap with each adjacent week, to give context to hours near the week boundary.
_OVERLAP_HOURS = 12
_SEQUENCE_LENGTH = HOURS_PER_WEEK + 2 * _OVERLAP_HOURS

# An hour with null power gets a state only with observations within this many hours on both sides.
_BRIDGE = 2


def build_weekly_sequences(
    grid: Grid, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Build `symbols` and `powers` arrays per turbine-week from a grid with speed and power."""
    weeks = (
        assign_overlapping_blocks(
            _encode_hourly_symbols(grid, turbines, models),
            _OVERLAP_HOURS,
            _OVERLAP_HOURS,
        )
        .groupBy("turbine_id", "block")
        .agg(
            *named_columns(
                hours="sort_array(collect_list(struct(hour, symbol, power_output)))"
            )
        )
    )
    return materialize(
        weeks.selectExpr(
            "turbine_id",
            "block",
            "hours[0].hour AS first_hour",
            "hours.power_output AS powers",
            f"concat(hours.symbol, array_repeat(-1, {_SEQUENCE_LENGTH} - size(hours))) AS symbols",
        )
    )


def _encode_hourly_symbols(
    grid: Grid, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Add each slot's `symbol`, or -1 if power is null. Rated power defaults to peak output."""
    peak = "max(array_max(readings.power_output))"
    peaks = grid.days.groupBy("turbine_id").agg(*named_columns(peak=peak))
    rating = f"coalesce(rated_power_mw, nullif(peak, 0), {double(POWER.upper)})"
    ratings = left_join_registry(
        peaks, with_rated_power(turbines, models), "rated_power_mw"
    )
    slots = grid.slots(
        grid.calendar(ratings.select("turbine_id", *named_columns(rating=rating)))
    )

    calm_mw = f"{_AVAILABLE_POWER_THRESHOLDS[_CALM]} * rating"
    when_clauses = (
        f"WHEN typical_mw < {threshold} * rating THEN {w}"
        for w, threshold in _AVAILABLE_POWER_THRESHOLDS.items()
    )
    wind_class = (
        f"CASE WHEN typical_mw IS NULL THEN {_UNKNOWN} "
        f"WHEN typical_mw < {calm_mw} AND wind_speed > {_STORM_THRESHOLD_MPS} THEN {_STORM} "
        f"{' '.join(when_clauses)} ELSE {_STRONG} END"
    )
    ratio = f"power_output / greatest(coalesce(typical_mw, rating), {calm_mw})"
    symbol = f"{wind_class} * {_NUM_RATIO_BINS} + least(floor({ratio} * 10), {_NUM_RATIO_BINS - 1})"
    hourly = Curves.fit(grid.readings(), turbines).with_typical_power(slots, turbines)
    return hourly.select(
        "*", *named_columns(symbol=f"if(power_output IS NULL, -1, int({symbol}))")
    )


def fit_hmm(
    sequences: DataFrame, max_iterations: int = 500, tolerance: float = 0.01
) -> HiddenMarkovModel:
    """Fit the HMM with Baum-Welch until no probability changes by more than `tolerance`.

    Raises `RuntimeError` if it does not converge within `max_iterations`.
    """
    emission_mask = np.zeros((len(STATES), len(_WINDS), _NUM_RATIO_BINS))
    for state, bin_ranges in _PLAUSIBLE_EMISSION_RANGES.items():
        for wind_class, (low, high) in bin_ranges.items():
            emission_mask[STATES.index(state), wind_class, low : high + 1] = 1
    emission_mask = emission_mask.reshape(len(STATES), -1)

    def estimate_hmm(
        transition_counts: np.ndarray, emission_counts: np.ndarray
    ) -> HiddenMarkovModel:
        return HiddenMarkovModel(
            _normalize_rows(transition_counts + 1),
            _normalize_rows((emission_counts + 1) * emission_mask)
            + _IMPLAUSIBLE_EMISSION_WEIGHT,
        )

    hmm = estimate_hmm(np.eye(len(STATES)) * 20, np.zeros_like(emission_mask))
    for _ in range(max_iterations):
        prev_hmm = hmm
        hmm = estimate_hmm(
            *np.hsplit(_compute_expected_counts(sequences, hmm), [len(STATES)])
        )
        deltas = (
            hmm.transitions - prev_hmm.transitions,
            hmm.emissions - prev_hmm.emissions,
        )
        if np.abs(np.hstack(deltas)).max() <= tolerance:
            return hmm
    raise RuntimeError(
        f"the operating states did not converge in {max_iterations} iterations"
    )


def decode_state_intervals(sequences: DataFrame, hmm: HiddenMarkovModel) -> DataFrame:
    """Return one row per turbine and run of the same most probable state, covering all hours."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            states, probs = hmm.most_probable(batch["symbols"], _BRIDGE)
            run_ids = (np.diff(states, prepend=-1) != 0).cumsum(axis=1)
            for name, matrix in {
                "states": states,
                "chances": probs,
                "runs": run_ids,
            }.items():
                batch = batch.append_column(name, pa.array(list(matrix)))
            yield batch

    decoded_schema = "states array<bigint>, chances array<double>, runs array<bigint>"
    state = f"coalesce(get({array(map(text, STATES))}, int(states[i])), '{NO_DATA}')"
    weekly_runs = (
        sequences.mapInArrow(decode, f"{sequences.schema.toDDL()}, {decoded_schema}")
        .selectExpr("*", "posexplode(powers) AS (i, power)")
        .selectExpr("*", "first_hour + i AS hour")
        .filter(IS_NOT_OVERLAP)
        .groupBy("turbine_id", "block", *named_columns(run="runs[i]", state=state))
        .agg(
            *named_columns(
                span_start="min(hour)",
                span_end="max(hour)",
                measured_hours="count(power)",
                energy_mwh="sum(power)",
                chance="sum(chances[i]) FILTER (WHERE states[i] >= 0)",
            )
        )
    )
    aggregations = dict.fromkeys(["measured_hours", "energy_mwh", "chance"], "sum")
    intervals = merge_spans(
        weekly_runs, ["turbine_id", "state"], slack=1, **aggregations
    )
    return intervals.select(
        "turbine_id",
        "state",
        *named_columns(
            state_start=hour_start("span_start"),
            state_end=hour_start("span_end + 1"),
            hours="span_end - span_start + 1",
            measured_hours="measured_hours",
            avg_power_mw="try_divide(energy_mwh, measured_hours)",
            confidence="chance / (span_end - span_start + 1)",
        ),
    )


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)


def _compute_expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel
) -> np.ndarray:
    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            _, counts = hmm.infer(batch["symbols"])
            yield pa.record_batch({"cell": np.arange(counts.size), "n": counts.ravel()})

    totals = np.zeros_like(np.hstack([hmm.transitions, hmm.emissions]))
    partial_sums = sequences.select("symbols").mapInArrow(
        compute_counts, "cell bigint, n double"
    )
    for cell, total in partial_sums.groupBy("cell").sum("n").collect():
        totals.flat[cell] = total
    return totals
