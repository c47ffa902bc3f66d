"""Date and time helpers. Dates use the session time zone, set to UTC by `configure_session`."""

from __future__ import annotations

from datetime import timedelta

from windrow.functions.expressions import text

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
HOURS_PER_DAY = DAY // HOUR
HOURS_PER_WEEK = WEEK // HOUR

# Non-IANA zone IDs that Spark also accepts: offsets, abbreviations and System V names.
_INVALID_ZONE_PATTERN = r"^((UTC?|GMT)?[+-]|[A-Z]{1,3}$|SystemV/)"

# IANA zone names that look like abbreviations.
_SHORT_ZONES = (
    "CET",
    "EET",
    "GB",
    "GMT",
    "MET",
    "NZ",
    "PRC",
    "ROK",
    "UCT",
    "UTC",
    "WET",
)

# IANA zone names that the JVM does not list, mapped to supported equivalents.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Return an INTERVAL literal for a duration."""
    return f"INTERVAL {to_micros(duration)} MICROSECONDS"


def epoch_hour(timestamp: str) -> str:
    """Return whole hours since the Unix epoch, so consecutive hours are consecutive integers."""
    return f"floor(unix_seconds({timestamp}) / 3600)"


def hour_start(hour: str) -> str:
    """Return the start timestamp of an `epoch_hour`."""
    return f"timestamp_seconds(({hour}) * 3600)"


def floor_time(timestamp: str, step: timedelta) -> str:
    """Round a timestamp down to a multiple of `step`."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_micros(step)}))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return f"(unix_micros({end}) - unix_micros({start})) / 1e6"


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({day}, 'week')"


def valid_zone_or_null(zone: str) -> str:
    """Return `zone` if it exactly matches an IANA time zone name, and null otherwise."""
    # Validate through Spark to guarantee that it can convert to every accepted zone.
    is_supported = f"try_make_timestamp(2000, 1, 1, 0, 0, 0, {zone}) IS NOT NULL"
    is_iana_zone = f"{zone} NOT RLIKE r'{_INVALID_ZONE_PATTERN}' AND {is_supported}"
    allowlist = ", ".join(map(text, [*_SHORT_ZONES, *_ZONE_ALIASES]))
    return f"if({is_iana_zone} OR {zone} IN ({allowlist}), {zone}, NULL)"


def local_date(timestamp: str, zone: str) -> str:
    """Return the local date of a timestamp in a zone validated by `valid_zone_or_null`."""
    aliases = " ".join(
        f"WHEN '{alias}' THEN '{name}'" for alias, name in _ZONE_ALIASES.items()
    )
    return f"to_date(from_utc_timestamp({timestamp}, CASE {zone} {aliases} ELSE {zone} END))"
