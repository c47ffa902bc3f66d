"""Unit tests for each cleaning rule, using inputs small enough to verify manually."""

from __future__ import annotations

import hashlib
import math
from datetime import timedelta

import pytest

from tests.compare import assert_same_rows
from tests.samples import timestamp_at, create_df, raw, record, values
from windrow import Feed, JobConfig, Measure, process
from windrow.operators import impute as imputation
from windrow.operators.grid import Grid
from windrow.operators.impute import impute
from windrow.operators.sanitize import sanitize
from windrow.operators.standardize import rejected_rows, standardize, valid_rows
from windrow.plans import cleaning
from windrow.sources.tables import read_raw

# The malformed strings in this file are synthetic test data.
NUMBER_CASES = {
    **{
        "12": 12.0,
        " +1.5 ": 1.5,
        "\t.5\n": 0.5,
        "4.": 4.0,
        "1e1": 10.0,
        "2d": 2.0,
        "3F": 3.0,
    },
    **{"-0.0": -0.0, "nAn": math.nan, "-INF": -math.inf, "+Infinity": math.inf},
    **{"0x1p3": 8.0, "-0X1.8P1d": -3.0, "-NaN": math.nan, "2\x00": 2.0},
    **dict.fromkeys(
        ["", " ", "\t", "1,5", "0x10", "3 MW", "１２", "-nan", "2\x7f", "1 2"]
    ),
}
ID_CASES = {
    "7": 7,
    " +5\t": 5,
    "005": 5,
    "-3": -3,
    "\x7f7\x01": 7,
    "2147483647": 2**31 - 1,
}
ID_CASES |= dict.fromkeys(["1.0", "1e1", "2147483648", "T7", "７", ""])
TIMESTAMP_CASES = {
    "2024-03-04 05:00:00": timestamp_at(5),
    " 2024-03-04 05:30:00  ": timestamp_at(5.5),
}
TIMESTAMP_CASES |= dict.fromkeys(
    f"2024-{suffix}"
    for suffix in (
        *("3-4 5:00:00", "03-04T05:00:00", "03-04", "03-04 24:00:00", "02-30 00:00:00"),
        *("03-04 05:00:00.0", "03-04 05:00:00Z", "03-04 05:00:00\t"),
    )
)


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        ("power_output", NUMBER_CASES),
        ("turbine_id", ID_CASES),
        ("timestamp", TIMESTAMP_CASES),
    ],
)
def test_parses_strictly_and_preserves_raw_text(spark, field, cases):
    rows = standardize(raw(spark, *([text] * 6 for text in cases))).collect()
    assert {row.source_file: repr(row[field]) for row in rows} == {
        text: repr(value) for text, value in cases.items()
    }
    assert all(
        row[f"raw_{field}"] == (row.source_file.strip(" ") or None) for row in rows
    )


def test_rejects_only_rows_with_invalid_keys(spark):
    typed_df = standardize(
        raw(
            spark,
            record(0.5, power="junk"),
            record(0, turbine=0),
            ("soon", "4"),
            (None, None),
        )
    )
    assert valid_rows(typed_df).count() == 1
    assert values(rejected_rows(typed_df), "turbine_id", "rejection_reason") == [
        (None, "invalid timestamp; invalid turbine_id"),
        (0, "invalid turbine_id"),
        (4, "invalid timestamp"),
    ]


def test_dedupe_keeps_most_complete_row_even_if_out_of_range(spark):
    raw_df = raw(spark, record(0, power=None, file="a"), record(0, power=99, file="b"))
    columns = ("source_file", "power_output", "power_output_was_outlier")
    assert values(cleaning.dedupe_and_sanitize(raw_df), *columns) == [("b", None, True)]


def test_dedupe_breaks_ties_by_file_name_then_smallest_digest(spark):
    powers = [n / 8 for n in range(40)]
    rows = [
        record(0, power=power, file=file)
        for power in powers
        for file in (None, "b", "B")
    ]
    expected_power = min(
        powers, key=lambda p: hashlib.sha256(f"8.0|90.0|{p}|B".encode()).digest()
    )
    for raw_df in (raw(spark, *rows), raw(spark, *rows[::-1], *rows).repartition(7)):
        deduplicated = cleaning.best_readings(raw_df)
        assert values(deduplicated, "source_file", "power_output") == [
            ("B", expected_power)
        ]


def test_dedupe_prefers_blank_to_unparseable_value_as_final_tiebreaker(spark):
    raw_df = raw(
        spark, record(0, power="n/a"), record(0, power=" "), record(0, power="ERR")
    )
    assert values(cleaning.dedupe_and_sanitize(raw_df), "power_output_was_outlier") == [
        (False,)
    ]


@pytest.mark.parametrize(
    ("delivered", "kept", "is_outlier"),
    [
        ((60, 359.9, 5), (60, 359.9, 5), False),
        ((0, "-0.0", 0), (0, 0, 0), False),
        ((None, "", " "), (None, None, None), False),
        ((60.01, 360, 5.001), (None, None, None), True),
        ((-0.01, -1, "-1e-9"), (None, None, None), True),
        (("NaN", "inf", "\t"), (None, None, None), True),
    ],
)
def test_out_of_range_or_unparseable_values_are_nulled_and_flagged(
    spark, delivered, kept, is_outlier
):
    row = cleaning.dedupe_and_sanitize(raw(spark, record(0, 1, *delivered))).first()
    assert (row[2:5], row[-3:]) == (kept, (is_outlier,) * 3)


def test_unaligned_reading_extends_grid_without_filling_a_slot(spark):
    raw_df = raw(spark, record(3, 1, None, None, None), record(48.25, turbine=2))
    slots = cleaning.build_grid(raw_df).slots()
    assert slots.count() == 2 * 3 * 24
    assert values(slots.filter("NOT is_gap_filled"), "turbine_id", "timestamp") == [
        (1, timestamp_at(3))
    ]


def test_imputation_falls_back_to_broader_tiers(spark):
    powers = {
        (1, 0): 1,
        (1, 1): 2,
        (1, 2): 3,
        (1, 3): 4,
        (1, 24): 5,
        (2, 0): 4.5,
        (2, 1): 4.5,
    }
    rows = [
        record(hour, turbine, power=power) for (turbine, hour), power in powers.items()
    ]
    cleaned = cleaning.build_cleaned_readings(
        raw(spark, *rows, record(48.5, turbine=3, power=0))
    )
    noon_df = cleaned.filter(
        "hour(timestamp) = 12 AND power_output_was_imputed AND turbine_id <> 2"
    )
    imputed = [
        power
        for *_, power in values(noon_df, "turbine_id", "timestamp", "power_output")
    ]
    assert imputed == [2, 5, 3, 4, 4, 4]


def test_direction_imputation_uses_circular_mean_and_opposites_cancel(spark):
    directions = {0: 350, 1: 10, 24: 90, 25: 270, 48: 0}
    raw_df = raw(
        spark, *(record(hour, direction=angle) for hour, angle in directions.items())
    )
    imputed = (
        cleaning.build_cleaned_readings(raw_df)
        .filter("wind_direction_was_imputed")
        .collect()
    )
    assert len(imputed) == 72 - 5
    assert all(
        min(row.wind_direction, 360 - row.wind_direction) < 1e-9 for row in imputed
    )
    assert all(0 <= row.wind_direction < 360 for row in imputed)


def test_all_null_measure_stays_null_and_unflagged(spark):
    result = process(raw(spark, record(0, power=None)))
    flags = result.cleaned.select("power_output", "power_output_was_imputed").distinct()
    assert values(flags, *flags.columns) == [(None, False)]
    assert values(result.anomaly_scores, "avg_power_output_mw", "is_anomaly") == [
        (None, False)
    ]


def test_date_range_filters_readings_but_not_turbines_or_rejected_rows(spark):
    raw_df = raw(
        spark,
        record(24, 1, power=1),
        record(0, 1, power=4),
        record(0, 2),
        record(0, -1),
    )
    result = process(raw_df, JobConfig(start_date="2024-03-05", end_date="2024-03-06"))
    columns = ("turbine_id", "records_observed", "avg_power_output_mw")
    assert values(result.daily_summary, *columns) == [
        (1, 0, 1),
        (1, 1, 1),
        (2, 0, 1),
        (2, 0, 1),
    ]
    assert result.rejected.count() == 1


@pytest.mark.parametrize(
    "bound", [{"end_date": "2024-03-01"}, {"start_date": "2024-04-01"}]
)
def test_open_ended_date_range_without_readings_returns_no_rows(spark, bound):
    assert cleaning.build_cleaned_readings(
        raw(spark, record(0)), JobConfig(**bound)
    ).isEmpty()


def test_daily_windows_use_utc_regardless_of_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    summary = cleaning.summarize_daily_power(raw(spark, record(0), record(23)))
    assert values(summary, "window_start", "window_end", "records_observed") == [
        (timestamp_at(0), timestamp_at(24), 2)
    ]


def test_operators_support_custom_feeds(spark):
    oil = Measure("oil_celsius", lower=-40, upper=150)
    feed = Feed((oil,), entity="gearbox", time="read_at", step=timedelta(hours=6))
    rows = [
        ("left", timestamp_at(0), -20.0),
        ("left", timestamp_at(6), 900.0),
        ("left", timestamp_at(18), 120.0),
    ]
    readings = create_df(
        spark, "gearbox string, read_at timestamp, oil_celsius double", rows
    )
    cleaned = impute(Grid.of(sanitize(readings, feed), feed))
    assert values(cleaned, "read_at", oil.name, "is_gap_filled", oil.outlier_flag) == [
        (timestamp_at(0), -20, False, False),
        (timestamp_at(6), -20, False, True),
        (timestamp_at(12), -20, True, False),
        (timestamp_at(18), 120, False, False),
    ]


def test_histogram_medians_for_long_grids_match_sort_based_medians(
    spark, data_dirs, monkeypatch
):
    grid = cleaning.build_grid(read_raw(spark, data_dirs["awkward"]))
    sort_based_df = impute(grid)
    monkeypatch.setattr(imputation, "MAX_SORTED_SLOTS", 0)
    assert_same_rows(impute(grid), sort_based_df)
