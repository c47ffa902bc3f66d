"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from windrow.runtime import configure_session


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder`. Reuse the folder to resume."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = folder

    def shape(self, *streams: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan. Most jobs take one stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch, which may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.shape(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()
        return self
