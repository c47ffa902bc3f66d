"""Configuration for a single run of the daily job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from windrow.feed import POWER, SPEED, Feed, build_hourly_feed
from windrow.functions.expressions import date_literal
from windrow.functions.times import DAY

DEFAULT_THRESHOLD = 2.0


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates. A bound of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.is_closed and self.end < self.start:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: date | str | None, end: date | str | None) -> Period:
        """Build a period from dates or ISO date strings. An empty string means unbounded."""
        return cls(
            *(date.fromisoformat(str(day)) if day else None for day in (start, end))
        )

    @property
    def is_closed(self) -> bool:
        return None not in (self.start, self.end)

    def dates(self) -> list[date]:
        """Return every date in the period. Both bounds must be set."""
        return [
            self.start + DAY * offset
            for offset in range((self.end - self.start).days + 1)
        ]

    def contains(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether `date_expr` falls within the period."""
        bounds = ((">=", self.start), ("<=", self.end))
        predicates = [
            f"{date_expr} {op} {date_literal(bound)}" for op, bound in bounds if bound
        ]
        return " AND ".join(predicates) or "true"


ALL_DATES = Period()


@dataclass(frozen=True)
class JobConfig:
    """Limits, anomaly threshold and date range. Invalid settings raise `ValueError` on creation.

    `anomaly_threshold` is in standard deviations from the daily fleet mean. With
    `approximate_medians`, turbine and fleet medians are estimated from fixed-size sketches.
    """

    max_wind_speed_mps: float = SPEED.upper
    rated_power_mw: float = POWER.upper
    anomaly_threshold: float = DEFAULT_THRESHOLD
    start_date: date | str | None = None
    end_date: date | str | None = None
    approximate_medians: bool = False

    def __post_init__(self) -> None:
        for setting in ("max_wind_speed_mps", "rated_power_mw", "anomaly_threshold"):
            value = getattr(self, setting)
            if not value > 0:
                raise ValueError(f"{setting} must be above 0, got {value}")
        Period.parse(self.start_date, self.end_date)

    @property
    def period(self) -> Period:
        return Period.parse(self.start_date, self.end_date)

    @property
    def feed(self) -> Feed:
        """The hourly feed configured with this run's limits."""
        return build_hourly_feed(self.max_wind_speed_mps, self.rated_power_mw)


DEFAULT_CONFIG = JobConfig()
