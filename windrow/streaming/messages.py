"""A log of live messages that deduplicates them regardless of how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.feed import DATE_COL, LIVE_FEED
from windrow.operators.standardize import with_date
from windrow.sources.stored import BatchLog
from windrow.sources.tables import SCHEMAS


class MessageLog(BatchLog):
    """Deduplicated messages, partitioned by measurement date and sorted by turbine and message ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, f"{SCHEMAS['live_readings']}, {DATE_COL} date")

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's new messages, skipping those with a null `measured_at`."""
        messages_df = with_date(batch_df.filter("measured_at IS NOT NULL"), LIVE_FEED)
        return self.append_unseen(messages_df, ["turbine_id", "message_id"], batch_id)
