"""Streaming jobs that track each turbine's latest status and reporting sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from windrow.feed import LIVE_FEED
from windrow.functions.expressions import named_columns
from windrow.functions.times import floor_time, to_micros
from windrow.operators.series import merge_spans
from windrow.operators.summary import TURBINE_DAY_KEY
from windrow.sources.stored import IncomingBatch, MergeOnReadTable
from windrow.streaming.job import StreamJob
from windrow.streaming.messages import MessageLog

_BOARD_SCHEMA = (
    "turbine_id bigint, last_message_id bigint, last_measured_at timestamp, wind_speed double, "
    "wind_direction double, power_output double, wind_speed_at timestamp, "
    "wind_direction_at timestamp, power_output_at timestamp"
)
_SESSION_SEGMENTS_SCHEMA = (
    "turbine_id bigint, span_start bigint, span_end bigint, message_count bigint, "
    "measurement_date date"
)


class StatusBoard(StreamJob):
    """Maintains each turbine's latest message and latest valid value per measure in `board`.

    Messages are ordered by measurement time, then ID. This running maximum is unaffected by
    duplicate or out-of-order messages, so the streaming state is a single row per turbine.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.board = MergeOnReadTable(
            spark, f"{folder}/status", _BOARD_SCHEMA, None, key=["turbine_id"]
        )

    def shape(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per turbine."""
        latest_valid_exprs = {
            m.name: f"max(if({m.is_possible}, struct(measured_at, message_id, {m.name}), NULL))"
            for m in LIVE_FEED.measures
        }
        return (
            stream.filter("measured_at IS NOT NULL")
            .groupBy("turbine_id")
            .agg(
                *named_columns(
                    latest="max(struct(measured_at, message_id))", **latest_valid_exprs
                )
            )
            .selectExpr(
                "turbine_id",
                "latest.message_id AS last_message_id",
                "latest.measured_at AS last_measured_at",
                *(f"{name}.{name}" for name in LIVE_FEED.names),
                *(f"{name}.measured_at AS {name}_at" for name in LIVE_FEED.names),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the status of each turbine in the batch."""
        self.board.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest status, with one row per turbine."""
        return self.board.read()


class ReportingSessions(StreamJob):
    """Sessionizes each turbine's messages. A gap of `session_gap` or more starts a new session.

    Sessions are stored as segments split at midnight, so a late message only updates its own
    turbine-day. Segments are merged on read, which also lets a late message bridge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session_gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, folder)
        self._silence = session_gap
        self._messages = MessageLog(spark, f"{folder}/messages")
        self._pieces = MergeOnReadTable(
            spark,
            f"{folder}/session_pieces",
            _SESSION_SEGMENTS_SCHEMA,
            key=["turbine_id", "span_start"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge new messages into the session segments of their turbine-days."""
        # Messages in a time bucket as wide as the session gap always share a session, so
        # pre-aggregate to one row per turbine and bucket before sorting.
        bucket_spans = (
            self._messages.record(batch_df, batch_id)
            .groupBy(
                *TURBINE_DAY_KEY,
                *named_columns(stretch=floor_time("measured_at", self._silence)),
            )
            .agg(
                *named_columns(
                    span_start="unix_micros(min(measured_at))",
                    span_end="unix_micros(max(measured_at))",
                    message_count="count(*)",
                )
            )
        )
        incoming = IncomingBatch.of(bucket_spans.drop("stretch"), TURBINE_DAY_KEY)
        existing_segments = self._pieces.open(
            incoming.partitions, batch_id, incoming.matches_in
        )
        merged_segments = self._merge(
            incoming.rows.unionByName(existing_segments.drop("batch_id")),
            TURBINE_DAY_KEY,
        )
        self._pieces.revise(existing_segments, merged_segments, batch_id)

    def result(self) -> DataFrame:
        """Return all sessions, including open ones, with the gap since the previous session."""
        previous_end = (
            "lag(span_end) OVER (PARTITION BY turbine_id ORDER BY span_start)"
        )
        return self._merge(self._pieces.read(), ["turbine_id"]).selectExpr(
            "turbine_id",
            "timestamp_micros(span_start) AS session_start",
            "timestamp_micros(span_end) AS session_end",
            "message_count",
            f"(span_start - {previous_end}) / 1e6 AS silence_before_seconds",
        )

    def _merge(self, spans: DataFrame, keys: list[str]) -> DataFrame:
        return merge_spans(
            spans, keys, slack=to_micros(self._silence) - 1, message_count="sum"
        )
