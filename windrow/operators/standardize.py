"""Parse raw text into typed rows and split them into valid and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.config import Period
from windrow.feed import DATE_COL, HOURLY_FEED, Feed
from windrow.functions.expressions import struct
from windrow.functions.parsing import (
    blank_to_null,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from windrow.runtime import configure_session


def standardize(raw_df: DataFrame, feed: Feed = HOURLY_FEED) -> DataFrame:
    """Parse each field, using null on failure, and keep the original text in a `raw_` column.

    Columns that are not fields of the feed, such as `source_file`, pass through.
    """
    configure_session(raw_df.sparkSession)
    key_struct = struct(
        parsed_time=parse_timestamp(feed.time), parsed_entity=parse_integer(feed.entity)
    )
    # The generator blocks predicate pushdown. Without it, every filter on the key would get its
    # own copy of the parsing expression.
    keyed_df = raw_df.selectExpr("*", f"inline(array({key_struct}))")
    return keyed_df.selectExpr(
        f"parsed_time AS {feed.time}",
        f"parsed_entity AS {feed.entity}",
        *(f"{parse_number(name)} AS {name}" for name in feed.names),
        *(f"{blank_to_null(name)} AS raw_{name}" for name in feed.fields),
        *(f"`{name}`" for name in raw_df.columns if name not in feed.fields),
    )


def invalid_key_predicates(feed: Feed = HOURLY_FEED) -> dict[str, str]:
    """Map each key column to a null-safe SQL predicate that is true when its value is invalid."""
    return {
        feed.time: f"({feed.time} IS NULL)",
        feed.entity: f"(coalesce({feed.entity}, 0) <= 0)",
    }


def has_invalid_key(feed: Feed = HOURLY_FEED) -> str:
    """Return a null-safe SQL predicate matching rows with any invalid key column."""
    return " OR ".join(invalid_key_predicates(feed).values())


def valid_rows(typed_df: DataFrame, feed: Feed = HOURLY_FEED) -> DataFrame:
    """Keep rows with a timestamp and a positive entity id, and drop the raw key columns.

    Measures are not validated.
    """
    return typed_df.filter(f"NOT ({has_invalid_key(feed)})").drop(
        *(f"raw_{name}" for name in feed.key)
    )


def rejected_rows(typed_df: DataFrame, feed: Feed = HOURLY_FEED) -> DataFrame:
    """Return the rows excluded by `valid_rows`, with every reason listed in `rejection_reason`."""
    reasons = (
        f"if({predicate}, 'invalid {name}', NULL)"
        for name, predicate in invalid_key_predicates(feed).items()
    )
    return typed_df.filter(has_invalid_key(feed)).selectExpr(
        "*", f"concat_ws('; ', {', '.join(reasons)}) AS rejection_reason"
    )


def filter_to_period(
    readings: DataFrame, period: Period, feed: Feed = HOURLY_FEED
) -> DataFrame:
    """Keep readings whose UTC date falls within the period."""
    return readings.filter(period.contains(f"to_date({feed.time})"))


def with_date(readings: DataFrame, feed: Feed = HOURLY_FEED) -> DataFrame:
    """Add each reading's UTC date, which is the partition column for tables."""
    return readings.selectExpr("*", f"to_date({feed.time}) AS {DATE_COL}")
