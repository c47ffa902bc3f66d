"""Debounced power-sensor alerts: raised by three consecutive bad messages, cleared by three good.

The rule does not require iterating over a turbine's messages. A message is decisive if it and the
previous two are all bad or all good, and an alert is active exactly while the turbine's latest
decisive message is bad. Any contiguous range of messages can therefore be reduced independently to
a few marker rows, and only those markers are shuffled by turbine.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from windrow.feed import DATE_COL, POWER
from windrow.functions.expressions import date_literal, named_columns, struct
from windrow.operators.summary import TURBINE_DAY_KEY
from windrow.runtime import broadcast_if_small, run_concurrently, materialize
from windrow.sources.stored import IncomingBatch, MergeOnReadTable
from windrow.streaming.job import StreamJob
from windrow.streaming.messages import MessageLog

CONSECUTIVE_MESSAGE_THRESHOLD = 3

_ORDER_COLUMNS = ["measured_at", "message_id"]
_OPENING_STATE_SCHEMA = (
    "turbine_id bigint, past array<struct<measured_at: timestamp, message_id: bigint, "
    "is_bad: boolean, is_decisive: boolean, bad_so_far: bigint>>, measurement_date date"
)
_ALERTS_SCHEMA = (
    "turbine_id bigint, raised_message_id bigint, raised_at timestamp, cleared_at timestamp, "
    "bad_messages bigint, measurement_date date"
)


class SensorAlerts(StreamJob):
    """Maintains one row per alert in `alerts`. Late messages can shift, add or retract alerts.

    Three markers summarize a turbine's history: its last state transition and its last two
    messages. They are stored as the opening state of each turbine-day, and under `date.max` for
    future days. A batch replays each affected turbine from the opening state of its earliest
    changed day.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._messages = MessageLog(spark, f"{folder}/messages")
        self._openings = MergeOnReadTable(
            spark, f"{folder}/openings", _OPENING_STATE_SCHEMA, key=TURBINE_DAY_KEY
        )
        self.alerts = MergeOnReadTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, key=["raised_message_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute alerts for turbines with new messages and write the changes."""
        new_messages = self._messages.record(batch_df, batch_id)
        first_changed_dates = new_messages.groupBy("turbine_id").agg(
            *named_columns(first_day=f"min({DATE_COL})")
        )
        affected_turbines = IncomingBatch.of(
            first_changed_dates, ["turbine_id"], "first_day"
        )
        if not affected_turbines.count:
            return
        replay_start_dates = broadcast_if_small(
            affected_turbines.rows, affected_turbines.count
        )

        def filter_to_replay_range(df: DataFrame) -> DataFrame:
            affected_df = df.filter(affected_turbines.ranges).join(
                replay_start_dates, "turbine_id"
            )
            return affected_df.filter(f"{DATE_COL} >= first_day").drop("first_day")

        dates = self._messages.partitions_from(affected_turbines.partitions)
        opening_states = self._openings.open(
            dates | {str(date.max)}, batch_id, filter_to_replay_range
        )
        prior_markers = IncomingBatch.of(
            _get_prior_markers(opening_states.join(replay_start_dates, "turbine_id")),
            ["raised_message_id"],
        )
        replayed_markers = reduce_to_markers(
            filter_to_replay_range(self._messages.read(dates))
        )
        markers = replayed_markers.unionByName(
            prior_markers.rows, allowMissingColumns=True
        )
        markers = materialize(markers.select(replayed_markers.columns))

        def filter_affected_alerts(alerts: DataFrame) -> DataFrame:
            return filter_to_replay_range(alerts).unionByName(
                prior_markers.matches_in(alerts)
            )

        existing_alerts = self.alerts.open(
            dates | prior_markers.partitions, batch_id, filter_affected_alerts
        )
        run_concurrently(
            self.spark,
            partial(
                self.alerts.revise, existing_alerts, build_alerts(markers), batch_id
            ),
            partial(
                self._openings.revise,
                opening_states,
                filter_to_replay_range(_build_opening_states(markers)),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        """Return all alerts. Active alerts have a null `cleared_at`."""
        return self.alerts.read().drop(DATE_COL)


def reduce_to_markers(messages: DataFrame) -> DataFrame:
    """Reduce complete turbine-days of deduplicated messages to the markers that determine alerts.

    Messages are range-partitioned, so even a burst with identical timestamps is spread across many
    tasks. An alert with a known clear state before and after it in the same partition is final,
    and becomes one marker with its `outcome`. Each partition also keeps a few unresolved markers:
    its outermost state transitions and its boundary messages, which can only be evaluated with the
    adjacent partitions. An unresolved marker's `bad_count` includes the bad messages dropped
    before it.
    """
    partitioned_df = messages.repartitionByRange(
        "turbine_id", *_ORDER_COLUMNS
    ).selectExpr(
        *TURBINE_DAY_KEY,
        *_ORDER_COLUMNS,
        "spark_partition_id() AS stretch",
        f"{POWER.is_possible} IS NOT TRUE AS is_bad",
        "boolean(NULL) AS is_decisive",
        f"bigint({POWER.is_possible} IS NOT TRUE) AS bad_count",
    )
    partition_cols = [*TURBINE_DAY_KEY, "stretch"]
    window_spec = _ordered_window_spec(partition_cols)
    is_final = "changes AND NOT was_alerted AND ending.cleared_at IS NOT NULL"
    return (
        _mark_state_transitions(partitioned_df, partition_cols)
        .select(
            "*",
            *named_columns(
                outcome=f"if({is_final}, ending, NULL)",
                clearings=f"count_if(changes AND NOT is_bad) OVER ({window_spec})",
                near_end=f"lead(is_bad, {CONSECUTIVE_MESSAGE_THRESHOLD - 1}) OVER ({window_spec}) IS NULL",
            ),
        )
        .filter(
            "near_end OR is_decisive IS NULL OR (changes AND (is_bad OR clearings = 1))"
        )
        .selectExpr(
            *TURBINE_DAY_KEY,
            *_ORDER_COLUMNS,
            "is_bad",
            "is_decisive",
            f"bad_so_far - lag(bad_so_far, 1, 0) OVER ({window_spec}) AS bad_count",
            "outcome",
        )
    )


def build_alerts(markers: DataFrame) -> DataFrame:
    """Build one row per alert. Requires the complete set of markers for each turbine."""
    transitions = _mark_state_transitions(
        markers.filter("outcome IS NULL"), ["turbine_id"]
    )
    cross_partition_alerts = transitions.filter("changes AND is_bad").withColumn(
        "outcome", transitions.ending
    )
    alerts = markers.filter("outcome IS NOT NULL").unionByName(
        cross_partition_alerts.select(*markers.columns)
    )
    return alerts.selectExpr(
        *TURBINE_DAY_KEY,
        "message_id AS raised_message_id",
        "measured_at AS raised_at",
        "outcome.*",
    )


def _build_opening_states(markers: DataFrame) -> DataFrame:
    """Return each turbine's end-of-day state (`past`), keyed by its next date or `date.max`."""
    window_spec = _ordered_window_spec(["turbine_id"])
    marker = "struct(measured_at, message_id, is_bad, is_decisive, bad_so_far)"
    last_transition = f"last(if(changes, {marker}, NULL), true) OVER ({window_spec})"
    state_markers = (
        f"array({last_transition}, lag({marker}) OVER ({window_spec}), {marker})"
    )
    next_day = f"lead({DATE_COL}, 1, {date_literal(date.max)}) OVER ({window_spec})"
    return (
        _mark_state_transitions(markers.filter("outcome IS NULL"), ["turbine_id"])
        .select("*", *named_columns(past=state_markers, next_day=next_day))
        .filter(f"next_day <> {DATE_COL}")
        .selectExpr(
            "turbine_id",
            "sort_array(array_distinct(array_compact(past))) AS past",
            f"next_day AS {DATE_COL}",
        )
    )


def _get_prior_markers(opening_states: DataFrame) -> DataFrame:
    """Return the markers summarizing each turbine's history before its `first_day`, if any.

    Any of these markers may have raised a stored alert.
    """
    earliest_states = opening_states.groupBy("turbine_id", "first_day").agg(
        *named_columns(past=f"min_by(past, {DATE_COL})")
    )
    markers = earliest_states.selectExpr("*", "posexplode(past) AS (place, mark)")
    return markers.filter("mark.measured_at < first_day").selectExpr(
        "turbine_id",
        "mark.*",
        "mark.message_id AS raised_message_id",
        "mark.bad_so_far - coalesce(get(past, place - 1).bad_so_far, 0) AS bad_count",
        f"to_date(mark.measured_at) AS {DATE_COL}",
    )


def _ordered_window_spec(partition_cols: Sequence[str]) -> str:
    return (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(_ORDER_COLUMNS)}"
    )


def _mark_state_transitions(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Fill in `is_decisive` where enough preceding rows exist, and flag transitions in `changes`.

    For a message that raises an alert, `ending` holds the alert's clear time and bad message count
    within the window partition.
    """
    window_spec = _ordered_window_spec(partition_cols)
    frame_prefix = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    lagged_flags = (
        f"lag(is_bad, {offset}) OVER ({window_spec})"
        for offset in range(1, CONSECUTIVE_MESSAGE_THRESHOLD)
    )
    match_count = " + ".join(f"int(is_bad = {was_bad})" for was_bad in lagged_flags)
    was_alerted = (
        f"last(if(is_decisive, is_bad, NULL), true) OVER ({frame_prefix} 1 PRECEDING)"
    )
    next_transition = {
        name: f"lead(if(changes, {name}, NULL)) IGNORE NULLS OVER ({window_spec})"
        for name in ("measured_at", "bad_so_far")
    }
    alert_outcome = struct(
        cleared_at=next_transition["measured_at"],
        bad_messages=f"coalesce({next_transition['bad_so_far']}, bad_in_all) - bad_so_far + {CONSECUTIVE_MESSAGE_THRESHOLD}",
    )
    return (
        df.selectExpr(
            *df.drop("is_decisive").columns,
            f"coalesce(is_decisive, {match_count} = {CONSECUTIVE_MESSAGE_THRESHOLD - 1}) AS is_decisive",
            f"sum(bad_count) OVER ({frame_prefix} CURRENT ROW) AS bad_so_far",
            f"sum(bad_count) OVER ({frame_prefix} UNBOUNDED FOLLOWING) AS bad_in_all",
        )
        .select("*", *named_columns(was_alerted=was_alerted))
        .select(
            "*", *named_columns(changes="is_decisive AND NOT is_bad <=> was_alerted")
        )
        .select("*", *named_columns(ending=alert_outcome))
    )
