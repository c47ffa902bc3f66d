"""A small fleet dataset dense with edge cases. All data, including corrupt text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from tests.samples import CSV_HEADER, timestamp_at, record

NAN, INF = math.nan, math.inf
MAX_TURBINE_ID = 2**31 - 1
TURBINE_IDS = [*range(1, 12), MAX_TURBINE_ID]
HOURS = 18 * 24

_BAD_NUMBERS = [
    *(
        None,
        "",
        "  ",
        "\t",
        "n/a",
        "1,5",
        "0x10",
        "0x1p3",
        "3 MW",
        "１２",
        "+NaN",
        "2\x01",
        ".",
    ),
    *(
        "NaN",
        "-inf",
        "Infinity",
        "-999",
        "1e9",
        "5e-4",
        "-0.0",
        "5",
        "60",
        "360",
        "5.001",
    ),
    *("+1.5", " 2.5d", "\t3F ", ".5", "4.", "1e400", "DUMP " * 500),
]
_BAD_TIMES = [
    *(
        None,
        "",
        "timestamp",
        "2024-02-30 00:00:00",
        "2024-03-05 24:00:00",
        "2024-3-5 1:00:00",
    ),
    *(
        "2024-03-05T01:00:00",
        "2024-03-05 01:00:00.0",
        "2024-03-05 01:00:60",
        "2024-03-05",
    ),
]
_BAD_IDS = [None, "", "0", "-3", "1.0", "1e1", "T1", str(MAX_TURBINE_ID + 1)]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    readings = _generate_readings(rng)
    return {
        "raw_readings": readings,
        "late_readings": _generate_late_readings(rng, readings),
        "csv_files": _build_csv_files(),
        "live_readings": _messages(rng),
        "turbines": _turbines(),
        "sites": [
            (1, "Nørre", "north", "America/Chicago"),
            (2, "Nørre", "unknown", "Asia/Kolkata"),
            (3, None, None, "europe/berlin"),
            (4, "Cape", "North", "HST"),
        ],
        "turbine_models": _build_turbine_models(),
        "turbine_stops": _stops(rng),
        "day_reviews": [
            (
                n,
                rng.choice([*TURBINE_IDS, 77]),
                timestamp_at(rng.randrange(HOURS)).date(),
                verdict,
            )
            for n, verdict in enumerate(rng.choices([True, False, None], k=150))
        ],
    }


def _generate_readings(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value: object) -> object:
        return rng.choice(_BAD_NUMBERS) if rng.random() < 0.06 else value

    rows = []
    for turbine in TURBINE_IDS:
        outage_start = rng.randrange(HOURS)
        for hour in range(HOURS):
            is_missing = (
                hour // 24 == 5
                or outage_start <= hour < outage_start + 30
                or hour % 50 < turbine % 7
            )
            if is_missing or (turbine == 9 and hour > 200):
                continue
            wind = (
                8 + 6 * math.sin(hour / 17) + rng.random() + 20 * (rng.random() < 0.01)
            )
            speed = 7.25 if turbine == 2 and 60 < hour < 90 else round(wind, 2)
            direction = (
                (90, 270)[hour % 2] if turbine == 7 else (hour * 3 + turbine % 9) % 360
            )
            power_scale = {3: 0.2, 4: 1.6 if hour > 240 else 1}.get(turbine, 1)
            power = round(min(wind / 6, 3) * power_scale, 3)
            power = "n/a" if turbine == 10 else maybe_corrupt(power)
            file = str(hour // 99)
            rows.append(
                record(
                    hour,
                    turbine,
                    maybe_corrupt(speed),
                    maybe_corrupt(direction),
                    power,
                    file,
                )
            )

    for time, turbine, speed, _, power, file in rng.sample(rows, 300):
        id_variant = rng.choice([turbine, f" +{turbine}", f"00{turbine}\t"])
        measurements = (speed, rng.choice(_BAD_NUMBERS), power)
        rows.append(
            (f" {time} ", id_variant, *measurements, rng.choice([file, "Z", "é"]))
        )
    rows += [
        record(3 + rng.randrange(1, 60) / 60, turbine) for turbine in (1, 1, 2, 55)
    ]
    rows += [("2024-03-03 23:59:59", "1", "NaN", None, "-1", "0")]
    rows += [(time, "1", "1", "2", "3", "bad") for time in _BAD_TIMES]
    for turbine in _BAD_IDS:
        rows += [
            (time, turbine, "1", "2", "99", "bad")
            for time in ("?", str(timestamp_at(1)))
        ]
    # Simulate skew: one hot key holds a third of all rows, with many conflicting values.
    rows += [record(7, 1, power=rng.randrange(400) / 100, file="0") for _ in rows[::2]]
    return rng.sample(rows + rows[:40], len(rows) + 40)


def _generate_late_readings(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    rows = [
        *rng.sample(readings, 60),
        *(
            record(rng.randrange(HOURS), rng.choice(TURBINE_IDS), file="")
            for _ in range(90)
        ),
        *(record(hour, 99) for hour in (-200, -199, HOURS + 2)),
        ("yesterday", "1", "1", "1", "1", "bad"),
    ]
    return [(*row, rng.choice([-1, 0, 7])) for row in rows + rows[-9:]]


def _build_csv_files() -> list[tuple]:
    def build_lines(turbine: int) -> list[str]:
        return [
            f"{timestamp_at(hour)},{turbine},7.5,{hour},{1 + turbine / 8}"
            for hour in range(26)
        ]

    ragged_lines = [
        f"{timestamp_at(1)},3",
        f"{timestamp_at(2)},3,1,2,3,4,",
        f'"{timestamp_at(3)}","3","","1,5", 2 ',
    ]
    ragged_lines += [",,,,", '""', "#,3"]
    contents = {
        "plain.csv": "\n".join([CSV_HEADER, *build_lines(1), CSV_HEADER, ""]),
        "_hidden.csv": "\N{BYTE ORDER MARK}\r\n \t\r\n"
        + "\r\n".join([CSV_HEADER.upper(), *build_lines(2)]),
        ".also hidden": "\r".join(
            [f"{CSV_HEADER},status", *ragged_lines, f'{timestamp_at(4)},3,"a\\",\\,\\n']
        ),
        "week 10: [a]{b}*?+%41.csv.gz": "\n".join(
            [CSV_HEADER.replace(",", ";"), "x;1;2;3;4"]
        ),
        "Størvig.csv": "\n".join(
            [
                ",".join(reversed(CSV_HEADER.split(","))),
                *build_lines(4),
                *build_lines(1),
            ]
        ),
        "escaped~x.csv": "\n".join(build_lines(5)),
        "empty.csv": "",
        "blank.csv": "\n  \n",
        "header_only.csv": '"timestamp", turbine_id ,wind_speed,wind_direction,power_output',
    }
    return [
        (name, timestamp_at(48 + n * 5), content)
        for n, (name, content) in enumerate(contents.items())
    ]


def _messages(rng: random.Random) -> list[tuple]:
    edge_values = [None, NAN, INF, -0.0, -1.0, 5.0, 60.0, 360.0]
    event_keys = [
        (
            turbine,
            timestamp_at(18 + slot / 6)
            + timedelta(microseconds=rng.choice([0] * 6 + [-1, 1])),
        )
        for turbine in (1, 2, 5, 8, 0, -4, 2**40)
        for slot in range(80)
        if rng.random() < 0.7
    ]
    event_keys += [(1, None), (3, None), (2, timestamp_at(71.9))]
    # Simulate a stuck clock: a third of all messages share one timestamp.
    event_keys += [(5, timestamp_at(25))] * (len(event_keys) // 2)
    rows = []
    for message_id, (turbine, time) in zip(
        rng.sample(range(5000), len(event_keys)), event_keys
    ):
        delay = timedelta(seconds=rng.choice([-2.5, 1, 3, 60, 7200, 7200.001, 90000]))
        measurements = [
            rng.choice(edge_values) if rng.random() < 0.6 else 0.5 + i for i in range(3)
        ]
        rows.append(
            (
                message_id,
                turbine,
                time,
                (time or timestamp_at(20)) + delay,
                *measurements,
            )
        )
    return rng.sample(rows + rows[::4], len(rows) + len(rows[::4]))


def _turbines() -> list[tuple]:
    int32_max = 2**31 - 1
    return [
        (1, 1, 1, 0, 0, date(2024, 3, 6), None),
        (2, 1, 1, 600, 800, None, date(2024, 3, 10)),
        (3, 1, 2, -600, -800),
        (4, 1, 3, 0, 0),
        (5, 1, 4, 0, 0),
        (6, 2, 5, 0, 0),
        (7, 2, 99, 1600, 801),
        (8, None, None, 0, 0),
        (9, 3, 1, None, 5),
        (10, 88, 2, int32_max, -int32_max - 1),
        (MAX_TURBINE_ID, 4, 6, int32_max - 1000, -int32_max - 1),
        (2**40, 2, 1, 10, 10),
    ]


def _build_turbine_models() -> list[tuple]:
    malformed_curve = [
        (12.0, 3.0),
        None,
        (3.0, 0.0),
        (7.25, 1.0),
        (7.25, 2.0),
        (9.0, None),
        (INF, 1.0),
    ]
    return [
        (1, "A", 2.0, 20.0, [(3.0, 0.0), (12.0, 2.0), (25.0, 2.0)]),
        (2, "B", 6.5, -1.0, malformed_curve),
        (3, "C", NAN, INF, [(5.0, 1.0), (5.0, 2.0), (NAN, 1.0)]),
        (4, "D", 0.0, None, []),
        (5, None, None, 70.0, None),
        (6, "F", 3.0, 60.0, [(0.0, -1.0), (60.0, 0.0)]),
    ]


def _stops(rng: random.Random) -> list[tuple]:
    rows = []
    for stop_id in range(90):
        start = rng.choice([rng.randrange(18, 32), rng.randrange(HOURS)])
        start += rng.choice([0, 0, 0.5, 0.1234567])
        duration_hours = rng.choice([-1, 0, 0.01, 0.5, 1, 1, 6, 24, 60])
        end = None if stop_id % 30 == 0 else timestamp_at(start + duration_hours)
        cause = rng.choice([" Fault ", "ICE", "", "  ", None])
        rows.append(
            (
                stop_id,
                rng.choice([1, 3, 3, 5, 2**40]),
                timestamp_at(start),
                end,
                cause,
                None,
            )
        )
    return rows + rows[::5]
