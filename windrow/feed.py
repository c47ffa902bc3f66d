"""Telemetry feed definitions: key columns, measures and reporting interval.

The cleaning operators take a `Feed` instead of fixed column names, so the same code cleans the
hourly logger files and the ten-minute live messages.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace
from datetime import timedelta

from windrow.functions.expressions import validate_identifier, double
from windrow.functions.times import DAY, to_micros

SOURCE_COL = "source_file"
DATE_COL = "measurement_date"


@dataclass(frozen=True)
class Measure:
    """A numeric sensor column and its physically valid range.

    `upper` is a number, or the name of a column that holds a per-row limit. A circular measure is
    an angle in degrees: its upper bound is exclusive and it is averaged with a circular mean.
    """

    name: str
    upper: float | str
    lower: float = 0.0
    circular: bool = False

    def __post_init__(self) -> None:
        validate_identifier(self.name, "measure")
        if isinstance(self.upper, str):
            validate_identifier(self.upper, "limit column")

    @property
    def raw(self) -> str:
        """Name of the column that holds the raw, unparsed string."""
        return f"raw_{self.name}"

    @property
    def outlier_flag(self) -> str:
        return f"{self.name}_was_outlier"

    @property
    def imputed_flag(self) -> str:
        return f"{self.name}_was_imputed"

    @property
    def is_possible(self) -> str:
        """SQL range check: null for a null value; false for NaN, which sorts above all numbers."""
        upper = self.upper
        if not isinstance(upper, str):
            upper = double(min(upper, sys.float_info.max))
        upper_op = "<" if self.circular else "<="
        return (
            f"({self.name} >= {double(self.lower)} AND {self.name} {upper_op} {upper})"
        )

    @property
    def if_possible(self) -> str:
        """SQL expression that replaces out-of-range values with null."""
        return f"CASE WHEN {self.is_possible} THEN {self.name} END"


@dataclass(frozen=True)
class Feed:
    """Readings keyed by `entity` and `time`, expected once per `step`, aligned to UTC midnight."""

    measures: tuple[Measure, ...]
    entity: str = "turbine_id"
    time: str = "timestamp"
    step: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        validate_identifier(self.entity, "entity column")
        validate_identifier(self.time, "time column")
        if self.step <= timedelta(0) or DAY % self.step:
            raise ValueError(f"step must divide a day evenly, got {self.step}")

    @property
    def key(self) -> list[str]:
        return [self.entity, self.time]

    @property
    def names(self) -> list[str]:
        """The column names of the measures."""
        return [measure.name for measure in self.measures]

    @property
    def fields(self) -> list[str]:
        """The fields of an input record, in file order."""
        return [self.time, self.entity, *self.names]

    @property
    def slots_per_day(self) -> int:
        return DAY // self.step

    @property
    def is_on_slot(self) -> str:
        """SQL predicate: the timestamp is aligned to the reporting interval."""
        return f"(unix_micros({self.time}) % {to_micros(self.step)} = 0)"

    def only(self, *measures: Measure) -> Feed:
        """Return a copy with only the given measures, matched by name, keeping this feed's limits."""
        names = {measure.name for measure in measures}
        return replace(
            self, measures=tuple(m for m in self.measures if m.name in names)
        )


# Default physical limits: speed in m/s, direction in degrees, power in MW.
SPEED = Measure("wind_speed", upper=60.0)
DIRECTION = Measure("wind_direction", upper=360.0, circular=True)
POWER = Measure("power_output", upper=5.0)

HOURLY_FEED = Feed((SPEED, DIRECTION, POWER))
LIVE_FEED = Feed(HOURLY_FEED.measures, time="measured_at", step=timedelta(minutes=10))


def build_hourly_feed(speed_limit: float | str, power_limit: float | str) -> Feed:
    """Build the hourly feed with custom upper limits, each a number or a column name."""
    return Feed(
        (
            replace(SPEED, upper=speed_limit),
            DIRECTION,
            replace(POWER, upper=power_limit),
        )
    )
