"""Detect turbines that report power output during a logged stop."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from windrow.feed import POWER
from windrow.functions.expressions import array, date_literal, named_columns, text
from windrow.functions.times import HOURS_PER_DAY, epoch_hour
from windrow.runtime import run_concurrently, force_shuffle_join
from windrow.sources.stored import BatchLog, distinct_partition_values
from windrow.streaming.job import StreamJob
from windrow.streaming.messages import MessageLog

_STOPS_SCHEMA = "stop_id bigint, turbine_id bigint, started_at timestamp, ended_at timestamp, ends_on date"
_ALERTS_SCHEMA = (
    "stop_id bigint, message_id bigint, turbine_id bigint, started_at timestamp, "
    "measured_at timestamp, power_output double"
)


class PowerDuringStops(StreamJob):
    """Joins the live feed with the stream of stops, and appends each match to `alerts`.

    Start the job with both streams, messages first. Each match is emitted exactly once, in the
    first batch where both sides have arrived. Stops are partitioned by end date (`date.max` for
    open stops), so partitions that predate the messages are pruned from the join.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._messages = MessageLog(spark, f"{folder}/messages")
        self._stops = BatchLog(
            spark, f"{folder}/stops", _STOPS_SCHEMA, partition="ends_on"
        )
        self.alerts = BatchLog(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, partition=None
        )

    def shape(self, messages: DataFrame, stops: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks the progress of both."""
        positive_power_messages = messages.filter(
            f"power_output > 0 AND {POWER.is_possible}"
        )
        return positive_power_messages.selectExpr("struct(*) AS message").unionByName(
            stops.selectExpr(
                "struct(stop_id, turbine_id, started_at, ended_at) AS stop"
            ),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join new messages to the stops covering them, and new stops to earlier batches' messages."""
        messages, stops = (
            batch_df.filter(f"{side} IS NOT NULL").select(f"{side}.*")
            for side in ("message", "stop")
        )
        stops_with_end_date = stops.select(
            "*",
            *named_columns(ends_on=f"nvl(to_date(ended_at), {date_literal(date.max)})"),
        )
        new_messages, new_stops = run_concurrently(
            self.spark,
            partial(self._messages.record, messages, batch_id),
            partial(
                self._stops.append_unseen, stops_with_end_date, ["stop_id"], batch_id
            ),
        )
        dates = distinct_partition_values(new_messages)
        matches = _join_messages_to_stops(
            new_messages, self._stops.read(self._stops.partitions_from(dates)), dates
        )
        if batch_id > 0:
            dates = distinct_partition_values(
                _explode_stops_by_date(new_stops, self._messages.partitions()), "day"
            )
            prior_messages = self._messages.read(dates).filter(f"batch_id < {batch_id}")
            matches = matches.unionByName(
                _join_messages_to_stops(prior_messages, new_stops, dates)
            )
        self.alerts.append(matches, batch_id)

    def result(self) -> DataFrame:
        """Return one row per matching (stop, message) pair."""
        return self.alerts.read().drop("batch_id")


def _explode_stops_by_date(stops: DataFrame, dates: Collection[str]) -> DataFrame:
    """Explode each stop into one row per `day` it overlaps in `dates`. Open stops are unbounded."""
    dates_array = f"CAST({array(map(text, sorted(dates)))} AS ARRAY<DATE>)"
    overlaps_day = (
        "day BETWEEN to_date(started_at) AND coalesce(to_date(ended_at), day)"
    )
    return stops.selectExpr(
        "*", f"explode(filter({dates_array}, day -> {overlaps_day})) AS day"
    )


def _join_messages_to_stops(
    messages: DataFrame, stops: DataFrame, dates: Collection[str]
) -> DataFrame:
    """Range-join messages to stops on the given dates, binning by hour to limit comparisons."""
    day_start_hour = f"unix_date(day) * {HOURS_PER_DAY}L"
    first_hour = f"greatest({day_start_hour}, {epoch_hour('started_at')})"
    last_hour = (
        f"least({day_start_hour} + {HOURS_PER_DAY - 1}, {epoch_hour('ended_at')})"
    )
    valid_stops = stops.filter("ended_at IS NULL OR ended_at > started_at")
    stop_hours = _explode_stops_by_date(valid_stops, dates).selectExpr(
        "*", f"explode(sequence({first_hour}, {last_hour})) AS hour"
    )
    return (
        messages.select("*", *named_columns(hour=epoch_hour("measured_at")))
        .join(force_shuffle_join(stop_hours), ["turbine_id", "hour"])
        .filter(
            "measured_at >= started_at AND (ended_at IS NULL OR measured_at < ended_at)"
        )
        .select(
            "stop_id",
            "message_id",
            "turbine_id",
            "started_at",
            "measured_at",
            "power_output",
        )
    )
