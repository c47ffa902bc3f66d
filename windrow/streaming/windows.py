"""Tumbling and sliding windows over the live feed, updated incrementally from stored sums."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from windrow.feed import DATE_COL, LIVE_FEED, POWER, SPEED
from windrow.functions.expressions import named_columns
from windrow.functions.times import HOUR, floor_time, interval
from windrow.operators.registry import inner_join_registry
from windrow.runtime import run_concurrently
from windrow.sources.stored import IncomingBatch, BatchLog, MergeOnReadTable
from windrow.sources.tables import SCHEMAS
from windrow.streaming.job import StreamJob
from windrow.streaming.messages import MessageLog

_HOURS_SCHEMA = (
    "turbine_id bigint, window_start timestamp, on_time_count bigint, late_count bigint, "
    "speed_sum double, speed_count bigint, power_sum double, power_count bigint, "
    "max_power_mw double, measurement_date date"
)
_HOUR_KEY = ["window_start", "turbine_id"]
_SLOTS_SCHEMA = (
    "slot timestamp, turbine_id bigint, n bigint, power double, measurement_date date"
)
_SLOT_KEY = ["slot", "turbine_id"]
_WINDOW_KEY = ["window_start", "site_id"]
_EXCLUDED_MESSAGES_SCHEMA = (
    f"{SCHEMAS['live_readings']}, reason string, received_on date"
)
_SITE_WINDOWS_SCHEMA = (
    "site_id bigint, window_start timestamp, window_end timestamp, message_count bigint, "
    "turbine_count bigint, avg_power_mw double, measurement_date date"
)


class HourlyWindows(StreamJob):
    """Maintains aggregates of on-time messages per turbine and clock hour in `hours`.

    A message is late if it was received more than `allowed_delay` after it was measured. Late
    messages contribute only to `late_count`. Messages that are late or have no measurement time
    are written to the `set_aside` table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allowed_delay: timedelta = 2 * HOUR
    ) -> None:
        super().__init__(spark, folder)
        self._is_late = f"(received_at > measured_at + {interval(allowed_delay)})"
        self._messages = MessageLog(spark, f"{folder}/messages")
        self.hours = MergeOnReadTable(
            spark, f"{folder}/hours", _HOURS_SCHEMA, key=_HOUR_KEY
        )
        self.set_aside = BatchLog(
            spark, f"{folder}/set_aside", _EXCLUDED_MESSAGES_SCHEMA, "received_on"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write hourly aggregates and excluded messages concurrently, as they are independent."""
        run_concurrently(
            self.spark,
            partial(self._revise_hours, batch_df, batch_id),
            partial(self._set_aside, batch_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return one row per turbine and hour with at least one message."""
        return self.hours.read().selectExpr(
            "turbine_id",
            "window_start",
            "on_time_count",
            "late_count",
            "try_divide(speed_sum, speed_count) AS avg_wind_speed",
            "try_divide(power_sum, power_count) AS avg_power_mw",
            "max_power_mw",
        )

    def _revise_hours(self, batch_df: DataFrame, batch_id: int) -> None:
        speed, power = (
            f"if({self._is_late}, NULL, {m.if_possible})" for m in (SPEED, POWER)
        )
        message_metrics = self._messages.record(batch_df, batch_id).select(
            "turbine_id",
            DATE_COL,
            *named_columns(
                window_start=floor_time("measured_at", HOUR),
                on_time_count=f"int(NOT {self._is_late})",
                late_count=f"int({self._is_late})",
                speed_sum=speed,
                speed_count=f"int({speed} IS NOT NULL)",
                power_sum=power,
                power_count=f"int({power} IS NOT NULL)",
                max_power_mw=power,
            ),
        )
        aggregate_by_hour = partial(
            _sum_by_key_and_date, key=_HOUR_KEY, max_power_mw="max(max_power_mw)"
        )
        self.hours.upsert(
            aggregate_by_hour(message_metrics), batch_id, resolve=aggregate_by_hour
        )

    def _set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        excluded_messages = batch_df.filter(
            f"measured_at IS NULL OR {self._is_late}"
        ).selectExpr(
            "*",
            "if(measured_at IS NULL, 'no measured_at', 'late') AS reason",
            "to_date(received_at) AS received_on",
        )
        self.set_aside.append_unseen(excluded_messages, ["message_id"], batch_id)


class SlidingSitePower(StreamJob):
    """Maintains each site's mean power over one-hour `windows` that slide every ten minutes.

    A window's power is the mean of its per-turbine means, so turbines are weighted equally
    regardless of how often they report.
    """

    def __init__(self, spark: SparkSession, folder: str, turbines: DataFrame) -> None:
        super().__init__(spark, folder)
        self._turbines = turbines
        self._messages = MessageLog(spark, f"{folder}/messages")
        self._slots = MergeOnReadTable(
            spark, f"{folder}/slots", _SLOTS_SCHEMA, key=_SLOT_KEY
        )
        self.windows = MergeOnReadTable(
            spark, f"{folder}/site_windows", _SITE_WINDOWS_SCHEMA, key=_WINDOW_KEY
        )

    def shape(self, stream: DataFrame) -> DataFrame:
        """Filter to messages whose power output is within the valid range."""
        return stream.filter(POWER.is_possible)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate new messages into ten-minute slots and recompute the affected windows."""
        message_metrics = self._messages.record(batch_df, batch_id).select(
            "turbine_id",
            DATE_COL,
            *named_columns(
                slot=floor_time("measured_at", LIVE_FEED.step), n="1", power=POWER.name
            ),
        )
        aggregate_by_slot = partial(_sum_by_key_and_date, key=_SLOT_KEY)
        changed_slots = self._slots.upsert(
            aggregate_by_slot(message_metrics), batch_id, resolve=aggregate_by_slot
        )

        max_offset = interval(HOUR - LIVE_FEED.step)
        step = interval(LIVE_FEED.step)
        nearby_slots_expr = f"explode(sequence(slot - {max_offset}, slot + {max_offset}, {step})) AS slot"
        nearby_slots = (
            changed_slots.select("slot").distinct().selectExpr(nearby_slots_expr)
        )
        required_slots = IncomingBatch.of(
            nearby_slots.distinct().selectExpr("slot", f"to_date(slot) AS {DATE_COL}"),
            ["slot"],
        )
        slots = self._slots.versions(
            required_slots.partitions, narrow=required_slots.matches_in
        )
        windows = (
            inner_join_registry(slots, self._turbines, "site_id")
            .selectExpr(
                "*",
                f"explode(sequence(slot - {max_offset}, slot, {step})) AS window_start",
            )
            .groupBy(*_WINDOW_KEY, "turbine_id")
            .agg(
                *named_columns(
                    n="sum(n)", power="sum(power) / sum(n)", batch_id="max(batch_id)"
                )
            )
            .groupBy(*_WINDOW_KEY)
            .agg(
                *named_columns(
                    window_end=f"window_start + {interval(HOUR)}",
                    message_count="sum(n)",
                    turbine_count="count(*)",
                    avg_power_mw="avg(power)",
                    measurement_date="to_date(window_start)",
                    has_changed=f"max(batch_id) = {batch_id}",
                )
            )
        )
        self.windows.upsert(windows.filter("has_changed"), batch_id)

    def result(self) -> DataFrame:
        """Return one row per site and window with at least one valid message."""
        return self.windows.read().drop(DATE_COL)


def _sum_by_key_and_date(
    rows: DataFrame, key: list[str], **agg_overrides: str
) -> DataFrame:
    """Group by key and date, summing each remaining column unless it is in `agg_overrides`."""
    sum_exprs = {name: f"sum({name})" for name in rows.drop(*key, DATE_COL).columns}
    return rows.groupBy(*key, DATE_COL).agg(
        *named_columns(**(sum_exprs | agg_overrides))
    )
