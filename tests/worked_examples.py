"""Minimal synthetic inputs and hand-calculated expected results for each report.

A turbine-day with a single reading is imputed from that reading, so its mean equals that value.
When one of nine turbines differs by d from eight identical ones, the fleet mean is offset by d/9
from those eight, the standard deviation is |d|/3, and the outlier's absolute z-score is 8/3.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

from tests.samples import CSV_HEADER, timestamp_at, record


@dataclass(frozen=True)
class QueryExample:
    """Input `tables` and the expected `rows` after filtering by `where` and selecting `show`."""

    tables: dict[str, list[tuple]]
    rows: list[tuple]
    show: str = "*"
    where: str = "true"


def day(day_offset):
    return timestamp_at(24 * day_offset).date()


def days(*powers_by_day):
    """Build one reading per turbine per day, with turbine IDs starting at 1."""
    return [
        record(24 * day_offset, turbine, power=power)
        for day_offset, powers in enumerate(powers_by_day)
        for turbine, power in enumerate(powers, start=1)
    ]


def hours(measure, values, turbine=1):
    """Build consecutive hourly readings for one turbine from the given values of `measure`."""
    return [
        record(hour, turbine, **{measure: value}) for hour, value in enumerate(values)
    ]


def message(message_id, turbine, minute, power):
    return (
        message_id,
        turbine,
        timestamp_at(minute / 60),
        timestamp_at(minute / 60),
        8.0,
        90.0,
        power,
    )


SINGLE_SITE_TURBINES = [(turbine, 1, 1) for turbine in range(1, 6)]
CSV_LINE = f"{timestamp_at(0)},1,8,90,2"

FLEET_EXAMPLES = {
    "stop_availability": QueryExample(
        {
            "turbine_stops": [
                (1, 1, timestamp_at(18), timestamp_at(30)),
                (1, 1, timestamp_at(18), timestamp_at(30)),
                (2, 1, timestamp_at(20), timestamp_at(21)),
            ]
        },
        [(1, day(0), 2, 21600, 0.75), (1, day(1), 1, 21600, 0.75)],
    ),
    # The log spans 100 hours, with turbine 2 in service for 28. The two repairs take 4 and 2 hours;
    # the open-ended stop is neither counted as a repair nor merged with the next fault.
    "model_reliability": QueryExample(
        {
            "turbine_stops": [
                (1, 1, timestamp_at(0), timestamp_at(2), "fault"),
                (2, 1, timestamp_at(1), timestamp_at(4), "FAULT"),
                (3, 1, timestamp_at(10), None, "fault"),
                (4, 1, timestamp_at(50), timestamp_at(52), "fault"),
                (5, 1, timestamp_at(99), timestamp_at(100), "service"),
                (6, 2, timestamp_at(5), timestamp_at(60), "fault"),
            ],
            "turbines": [(1, 1, 1), (2, 1, 1, 0, 0, day(3))],
        },
        [(1, 2, 128, 3, 1, 6, 122 / 3, 3)],
    ),
    # A 6 MW turbine outputs 5.9 MW for ten hours. Loss is null if power or the curve is missing.
    "lost_energy_by_cause": QueryExample(
        {
            "raw_readings": hours("power", [5.9] * 10 + [None])
            + hours("power", [0, 0], turbine=2),
            "turbine_stops": [
                (1, 1, timestamp_at(0), timestamp_at(10), "curtailment"),
                (2, 1, timestamp_at(10), timestamp_at(11), "ice"),
                (3, 2, timestamp_at(0), timestamp_at(2), None),
            ],
            "turbines": SINGLE_SITE_TURBINES[:1],
            "turbine_models": [(1, "A", 6.0, 60.0, [(0.0, 6.0), (25.0, 6.0)])],
        },
        [
            (1, "curtailment", 10, 0, 10, 1),
            (1, "ice", 1, 1, 0, None),
            (2, "unknown", 2, 0, 0, None),
        ],
    ),
    "energy_rollup": QueryExample(
        {
            "raw_readings": days([2, 1]),
            "turbines": SINGLE_SITE_TURBINES[:1],
            "sites": [(1, "A", "north")],
        },
        [
            ("fleet", "all", 2, 48, 72, 69),
            ("region", "north", 1, 24, 48, 46),
            ("region", "unknown", 1, 24, 24, 23),
            ("site", "1", 1, 24, 48, 46),
            ("site", "unknown", 1, 24, 24, 23),
        ],
        "level member turbine_count slot_count energy_mwh imputed_energy_mwh",
    ),
    # 18:00 UTC is 23:30 in India. Abbreviations and offsets are not valid time zone names.
    "local_day_summary": QueryExample(
        {
            "raw_readings": days([2, 1, 1]),
            "turbines": [(1, 1), (2, 2), (3, 3)],
            "sites": [
                (1, "A", None, "Asia/Kolkata"),
                (2, "B", None, "PST"),
                (3, "C", None, "UTC+3"),
            ],
        },
        [
            (1, day(0), "Asia/Kolkata", 19, 1, 38, 2),
            (1, day(1), "Asia/Kolkata", 5, 0, 10, 2),
            (2, day(0), "UTC", 24, 1, 24, 1),
            (3, day(0), "UTC", 24, 1, 24, 1),
        ],
    ),
    # Turbine 5 has the lowest output, but is one hour below the minimum required for ranking.
    "weakest_turbines_per_site": QueryExample(
        {
            "raw_readings": [
                reading
                for turbine, power in enumerate([1, 0.5, 2, 1.5, 0], start=1)
                for reading in hours("power", [power] * (84 if power else 83), turbine)
            ],
            "turbines": SINGLE_SITE_TURBINES,
            "turbine_models": [(1, "A", 2.0)],
        },
        [
            (1, day(0), 1, 2, 84, 0.25),
            (1, day(0), 2, 1, 84, 0.5),
            (1, day(0), 3, 4, 84, 0.75),
        ],
    ),
    # Turbine 2 starts reporting power at hour 1, which does not count as a ramp.
    "site_power_ramps": QueryExample(
        {
            "raw_readings": hours("power", [1, 3, 2.5])
            + hours("power", [None, 5, 1], turbine=2),
            "turbines": SINGLE_SITE_TURBINES,
        },
        [(1, 1, timestamp_at(2), 2, 8, 3.5, -4.5), (1, 2, timestamp_at(1), 1, 1, 3, 2)],
    ),
    "power_curve_bins": QueryExample(
        {
            "raw_readings": [
                record(0, 1, 7.25, 0, 1),
                record(0, 2, 7.7, 0, 3),
                record(1, 1, 7.2),
            ],
            "turbines": SINGLE_SITE_TURBINES,
        },
        [(1, 7, 1, 1, 7.2, 2, 2, None), (1, 7.5, 2, 2, 7.475, 2, 1, sqrt(2))],
    ),
    # Expected power is 2 MW at 8 m/s, 1 MW at 6 m/s and zero beyond the end of the curve.
    "power_curve_shortfall": QueryExample(
        {
            "raw_readings": [
                record(hour, 1, speed, 0, 0.75) for hour, speed in enumerate([8, 6, 13])
            ],
            "turbines": SINGLE_SITE_TURBINES,
            "turbine_models": [(1, "A", 4.0, 60.0, [(12.0, 4.0), (4.0, 0.0)])],
        },
        [(day(0), 1, 3, 2.25, 3, 0.75)],
    ),
    "site_wind_rose": QueryExample(
        {
            "raw_readings": [
                record(0, 1, 4, 345, 1),
                record(1, 1, 6, 14.9, None),
                record(2, 1, 9, 15),
            ],
            "turbines": SINGLE_SITE_TURBINES,
        },
        [(1, 0, 2, 2 / 3, 5, 1), (1, 30, 1, 1 / 3, 9, 2)]
        + [(1, sector, 0, 0, None, 0) for sector in range(60, 360, 30)],
    ),
    # Turbine 2 is exactly north-east of turbine 1, in free-stream wind at 3/4 of rated power.
    "wake_losses": QueryExample(
        {
            "raw_readings": [
                record(0, 1, 8, 50, 1),
                record(0, 2, 8, 50, 3),
                record(1, 1, 8, 74, 2),
            ],
            "turbines": [(1, 1, 1, 0, 0), (2, 1, 2, 500, 500)],
            "turbine_models": [(1, "A", 2.0), (2, "B", 4.0)],
        },
        [(1, 60, 2, 2, 1, 1, 1.5, 1 / 3)],
    ),
}

QUALITY_EXAMPLES = {
    "csv_layout_audit": QueryExample(
        {
            "csv_files": [
                (
                    "a.csv",
                    timestamp_at(0),
                    f'{CSV_HEADER.upper()}\n1,2\n\x1a\n1,2,3,4,"5,5"\n1,2,3,4,5,',
                ),
                ("b.csv", timestamp_at(0), f"{CSV_HEADER},status"),
                ("c.csv", timestamp_at(0), " \n"),
            ]
        },
        [
            ("a.csv", "OK", 3, 1, 1),
            ("b.csv", "EXTRA", 0, 0, 0),
            ("c.csv", "EMPTY", 0, 0, 0),
        ],
    ),
    "csv_layout_recovery": QueryExample(
        {
            "csv_files": [
                ("a", timestamp_at(0), "power_output;turbine_id;timestamp\n1,5;7;t"),
                ("b", timestamp_at(0), "t,8"),
            ]
        },
        [("t", "7", None, None, "1,5", "a"), ("t", "8", None, None, None, "b")],
    ),
    "source_file_accounting": QueryExample(
        {
            "raw_readings": [
                *(record(0), record(0.5), record(0, file="b"), record(1, file="b")),
                *(("?", "0", None, None, None, "b"), record(0, "x", file="b")),
            ]
        },
        [("a.csv", 2, 0, 0, 0, 0, 1, 1), ("b", 4, 2, 1, 2, 1, 0, 1)],
    ),
    # 2 and 2.0 count as the same version, and the out-of-range 9 is excluded from the spread.
    "duplicate_conflicts": QueryExample(
        {
            "raw_readings": [
                record(0, power=power, file="b") for power in (2, "2.0", 3.5, 9)
            ]
            + [record(0, power=None), record(1), record(1, file="b")]
        },
        [(1, timestamp_at(0), 5, 4, 2, 1.5, "b")],
    ),
    "roster_reconciliation": QueryExample(
        {
            "raw_readings": days([1, 1, 1], [1, 1]),
            "turbines": [(1,), (2, 1, 1, 0, 0, None, day(0)), (4,)],
        },
        [
            (1, "OK", 2, 0, timestamp_at(24)),
            (2, "OUT_OF_SERVICE", 2, 1, timestamp_at(24)),
            (3, "UNREGISTERED", 1, 0, timestamp_at(0)),
            (4, "SILENT", 0, 0, None),
        ],
    ),
    # Turbine 1's clock is three minutes ahead; turbine 2 reports kW instead of MW.
    "live_feed_reconciliation": QueryExample(
        {
            "raw_readings": days([2, 2]),
            "live_readings": [
                *(message(minute, 1, minute, 2.0) for minute in (3, 13, 63)),
                *(message(minute, 2, minute, 2000.0) for minute in (0, 10)),
            ],
        },
        [
            (1, day(0), 3, 180, 0, 1, 1, 0, 0, 1),
            (2, day(0), 2, 0, 2, 1, 0, 1998, 1998, 1000),
        ],
    ),
    "outlier_causes": QueryExample(
        {
            "raw_readings": hours(
                "power", [None, " ", "n/a", "NaN", "-inf", -1, 5.1, "-0.0", 5, 1]
            )
        },
        [(1, "power_output", 2, 1, 2, 1, 1, 3)],
        where="measure = 'power_output'",
    ),
    "stuck_sensor_runs": QueryExample(
        {"raw_readings": hours("speed", [7] * 6 + [None] + [7] * 5)},
        [
            (1, "wind_direction", timestamp_at(0), timestamp_at(11), 12, 90),
            (1, "wind_speed", timestamp_at(0), timestamp_at(5), 6, 7),
        ],
    ),
    # The window around 40 has too few readings. The window around 20 holds 4, 5, 6, 7, 20 and 40.
    "wind_speed_spikes": QueryExample(
        {"raw_readings": hours("speed", [40, 5, 20, 7, 6, 4])},
        [(1, timestamp_at(2), 20, 6, 14, 6)],
    ),
    # The other turbines point north on average; turbine 1 deviates by 0 and 90 degrees.
    "vane_misalignment": QueryExample(
        {
            "raw_readings": [
                *hours("direction", [0, 90]),
                *hours("direction", [350, 350], turbine=2),
                *hours("direction", [10, 10], turbine=3),
            ],
            "turbines": SINGLE_SITE_TURBINES,
        },
        [(1, 1, 2, 45, sqrt(0.5))],
        where="turbine_id = 1",
    ),
    "gap_runs": QueryExample(
        {"raw_readings": [record(2), record(10.5), record(30, 1, None, None, None)]},
        [
            (1, timestamp_at(0), timestamp_at(2), 2, True, False),
            (1, timestamp_at(3), timestamp_at(30), 27, False, False),
            (1, timestamp_at(31), timestamp_at(48), 17, False, True),
        ],
    ),
    # Turbines 1 and 3 are connected in space and time only through turbine 2. Turbine 4 exceeds
    # the distance threshold.
    "outage_clusters": QueryExample(
        {
            "raw_readings": [
                record(hour, turbine)
                for turbine in range(1, 5)
                for hour in range(24)
                if not 2 * turbine <= hour < 2 * turbine + 3
            ],
            "turbines": [
                (n, 1, 1, easting, 0)
                for n, easting in enumerate([0, 1000, 2000, 3001], start=1)
            ],
        },
        [
            (
                turbine,
                timestamp_at(2 * turbine),
                timestamp_at(2),
                1,
                timestamp_at(9),
                3,
                9,
            )
            for turbine in (1, 2, 3)
        ]
        + [(4, timestamp_at(8), timestamp_at(8), 4, timestamp_at(11), 1, 3)],
    ),
    "offgrid_hourly_resample": QueryExample(
        {"raw_readings": [record(0, 1, 4, 350, 9), record(0.5, 1, 7, 30, 1)]},
        [(1, timestamp_at(0), 2, 1, 5.5, 10, 1)],
    ),
    "interpolate_short_gaps": QueryExample(
        {"raw_readings": [record(1, power=1), record(4, power=4), record(11)]},
        [
            (1, timestamp_at(0), None, timestamp_at(1), None),
            (1, timestamp_at(2), timestamp_at(1), timestamp_at(4), 2),
            (1, timestamp_at(3), timestamp_at(1), timestamp_at(4), 3),
            (1, timestamp_at(5), timestamp_at(4), timestamp_at(11), None),
        ],
        where="hour(timestamp) < 6",
    ),
    # Turbine 5 is the nearest neighbour; of the three tied at 500 m, the first two are used.
    "neighbour_imputation": QueryExample(
        {
            "raw_readings": [
                record(0, n, speed)
                for n, speed in enumerate([None, 4, 5, 30, 9], start=1)
            ],
            "turbines": [
                (n, 1, 1, x, 0) for n, x in enumerate([0, 500, -500, 500, 100], start=1)
            ],
        },
        [(1, timestamp_at(0), 3, 5, 6)],
        where="hour(timestamp) = 0",
    ),
    # 1, 2 and 4 are predicted as 2, 1 and 1.
    "imputation_backtest": QueryExample(
        {"raw_readings": [*hours("power", [1, 2, 4]), record(24)]},
        [(1, 3, 5 / 3, sqrt(11 / 3), 3)],
    ),
    "approx_frequent_bad_values": QueryExample(
        {"raw_readings": hours("power", [-999, -999, "n/a", 1, None])},
        [("power_output", "-999", 2, 3), ("power_output", "n/a", 1, 3)],
    ),
}

# Turbine 1 has readings on two of the three days, and turbine 2 never reports power.
_TIERED_TABLES = {
    "raw_readings": [
        *hours("power", [3, 4]),
        record(24, power=1),
        record(48, 2, power=None),
    ]
    + hours("power", [0, 0], turbine=3)
}
# One line has 30,000 fields, and another contains only a control character.
_MALFORMED_CSV_TABLES = {
    "csv_files": [
        ("a.csv", timestamp_at(0), f"{CSV_HEADER}\n{CSV_LINE}{',x' * 29_995}\n\x1a\n")
    ]
}

BATCH_EXAMPLES = {
    "csv_ingest": QueryExample(
        _MALFORMED_CSV_TABLES, [(str(timestamp_at(0)), "1", "8", "90", "2", "a.csv")]
    ),
    "csv_to_warehouse": QueryExample(
        _MALFORMED_CSV_TABLES, [(1, 2)], "records_observed avg_power_output_mw"
    ),
    "incremental_file_load": QueryExample(
        _MALFORMED_CSV_TABLES,
        [("a.csv", day(0), 1, 0, timestamp_at(0), timestamp_at(0))],
    ),
    "stream_csv_ingest": QueryExample(
        _MALFORMED_CSV_TABLES, [("a.csv", "valid", 1, 1)]
    ),
    # The file delivered first takes precedence, even though its name sorts last.
    "folder_tree_run": QueryExample(
        {
            "csv_files": [
                ("z é", timestamp_at(0), f"{CSV_HEADER}\n{CSV_LINE}"),
                ("a.csv", timestamp_at(24), f"{CSV_HEADER}\n{CSV_LINE}"),
            ]
        },
        [
            (1, timestamp_at(0), day(0), "2024-03-04/z é/readings.csv", False),
            (1, timestamp_at(1), day(0), None, True),
        ],
        where="hour(timestamp) < 2",
    ),
    # The range ends on 3 March, the day before the base date of these examples.
    "valid_readings_in_range": QueryExample(
        {
            "raw_readings": [
                record(-169),
                record(-168),
                record(-0.5, power=9),
                record(0),
            ]
        },
        [(timestamp_at(-168), 2), (timestamp_at(-0.5), 9)],
        "timestamp power_output",
    ),
    "turbine_roster": QueryExample(
        {"raw_readings": [record(1), record(2.5, "+01"), record(50, 2), record(99, 0)]},
        [
            (1, 2, timestamp_at(1), timestamp_at(2.5), day(0), day(2)),
            (2, 1, timestamp_at(50), timestamp_at(50), day(0), day(2)),
        ],
    ),
    "imputation_tiers": QueryExample(
        _TIERED_TABLES,
        [(day(0), 3, 3, 1), (day(1), 1, 3, 1), (day(2), None, 3, 1)],
        "measurement_date day_power turbine_power fleet_power",
        "turbine_id = 1",
    ),
    "imputation_tier_counts": QueryExample(
        _TIERED_TABLES,
        [
            (day(0), 4, 44, 0, 24, 0),
            (day(1), 1, 23, 24, 24, 0),
            (day(2), 0, 0, 48, 24, 0),
        ],
        "measurement_date observed from_day from_turbine from_fleet unfilled",
        "measure = 'power_output'",
    ),
    "fleet_day_stats": QueryExample(
        {"raw_readings": days([1] * 8 + [4])},
        [(day(0), 9, 9, 1 / 24, 4 / 3, 1, 1, 0, 8)],
    ),
    "registry_limits_run": QueryExample(
        {
            "raw_readings": [record(0, 1, 30, 90, 6), record(0, 2, 30, 90, 6)],
            "turbines": SINGLE_SITE_TURBINES[:1],
            "turbine_models": [(1, "A", 6.0, 25.0)],
        },
        [(1, True, False, 25, 6), (2, False, True, 60, 5)],
        "turbine_id wind_speed_was_outlier power_output_was_outlier speed_limit_mps power_limit_mw",
        "NOT is_gap_filled",
    ),
    # One value of 6 and four of 1 give a mean of 2 and a variance of 5, so only the lower
    # threshold flags the 6.
    "custom_limits_run": QueryExample(
        {"raw_readings": [*days([1] * 4), record(0, 5, 31, 90, 6)]},
        [(1, 0, 4 / sqrt(5), "HIGH")],
        "wind_speed_outliers power_outliers_cleaned anomaly_z_score anomaly_direction",
        "turbine_id = 5 AND records_observed > 0",
    ),
    # Turbine 2 reported only in February, so it is imputed from the fleet's March readings.
    "monthly_run": QueryExample(
        {
            "raw_readings": [
                record(0, 1, power=3),
                record(-200, 2, power=1),
                record(-200, 1, power=1),
            ]
        },
        [(1, 0, 3), (2, 0, 3)],
        "turbine_id records_observed avg_power_output_mw",
        "measurement_date = '2024-03-31'",
    ),
    # Only 24 to 26 February are reprocessed, so the late reading for the 27th is not applied.
    "replace_days": QueryExample(
        {
            "raw_readings": [record(-168, power=1), record(-144, power=1)],
            "late_readings": [
                (*record(hour, power=4, file="0"), 1) for hour in (-168, -144)
            ],
        },
        [(day(-9), 4), (day(-8), 4), (day(-7), 4), (day(-6), 1)],
        "measurement_date avg_power_output_mw",
    ),
    # Each week is imputed only from its own reading.
    "weekly_backfill_resume": QueryExample(
        {"raw_readings": [record(30, power=1), record(200, power=3)]},
        [(day(0), 1)] * 7 + [(day(7), 3)] * 7,
        "week_start avg_power_output_mw",
    ),
    "late_batch_upsert": QueryExample(
        {
            "raw_readings": [record(0, power=None), record(1, power=1)],
            "late_readings": [
                (*record(hour, power=4, file="z"), hour) for hour in range(3)
            ],
        },
        [(timestamp_at(0), 4), (timestamp_at(1), 1), (timestamp_at(2), 4)],
        "timestamp power_output",
    ),
    "late_data_restatement": QueryExample(
        {
            "raw_readings": days([1] * 8 + [4]),
            "late_readings": [
                (*record(h, n, power=1, file="0"), 1)
                for h, n in [(0, 9), (1, 2), (0, 10)]
            ],
        },
        [
            (day(0), 2, "VALUES", 1, 2, 1, 1, "NORMAL", "NORMAL"),
            (day(0), 9, "VERDICT", 1, 1, 4, 1, "HIGH", "NORMAL"),
            (day(0), 10, "ADDED", None, 1, None, 1, None, "NORMAL"),
        ],
    ),
    "ten_minute_cleaning": QueryExample(
        {
            "live_readings": [
                message(2, 1, 0, 3.0),
                message(1, 1, 0, 1.0),
                message(3, 1, 10, 9.0),
            ]
        },
        [
            (timestamp_at(0), 1, False, False),
            (timestamp_at(1 / 6), 1, True, False),
            (timestamp_at(1 / 3), 1, False, True),
        ],
        "measured_at power_output power_output_was_outlier is_gap_filled",
        "measured_at < '2024-03-04 00:30'",
    ),
    # Turbine 1's two messages are first averaged into a single value of 2.
    "stream_sliding_site_power": QueryExample(
        {
            "live_readings": [
                message(1, 1, 0, 1.0),
                message(2, 1, 5, 3.0),
                message(3, 2, 50, 5.0),
            ],
            "turbines": SINGLE_SITE_TURBINES,
        },
        [(timestamp_at(step / 6), 2, 1, 2) for step in range(-5, 0)]
        + [(timestamp_at(0), 3, 2, 3.5)]
        + [(timestamp_at(step / 6), 1, 1, 5) for step in range(1, 6)],
        "window_start message_count turbine_count avg_power_mw",
    ),
    "stream_power_during_stops": QueryExample(
        {
            "live_readings": [
                message(1, 1, 0, 1.0),
                message(2, 1, 30, 0.0),
                message(3, 1, 60, 1.0),
            ],
            "turbine_stops": [
                (1, 1, timestamp_at(0), timestamp_at(1)),
                (2, 1, timestamp_at(-99), None),
                (3, 2, timestamp_at(0), timestamp_at(9)),
            ],
        },
        [(1, 1), (2, 1), (2, 3)],
        "stop_id message_id",
    ),
}
