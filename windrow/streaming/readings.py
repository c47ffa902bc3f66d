"""Streaming jobs that incrementally maintain the valid and deduplicated readings tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from windrow.config import DEFAULT_CONFIG, JobConfig
from windrow.feed import HOURLY_FEED, SOURCE_COL
from windrow.functions.expressions import named_columns
from windrow.functions.parsing import parse_number
from windrow.operators.dedupe import keep_best
from windrow.operators.gather import repartition_by_key_range
from windrow.operators.sanitize import sanitize
from windrow.operators.standardize import (
    rejected_rows,
    standardize,
    valid_rows,
    with_date,
)
from windrow.plans import schemas
from windrow.runtime import cached, run_concurrently
from windrow.sources.stored import BatchLog, MergeOnReadTable
from windrow.streaming.job import StreamJob

_OUTLIER_FLAGS = [measure.outlier_flag for measure in HOURLY_FEED.measures]


class IngestionJob(StreamJob):
    """Routes valid records to `readings` and invalid ones, with a reason, to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.readings = BatchLog(spark, f"{folder}/readings", schemas.READINGS_SCHEMA)
        self.quarantine = _quarantine_table(spark, folder)

    def shape(self, stream: DataFrame) -> DataFrame:
        """Parse raw records into typed columns."""
        return standardize(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the valid and rejected records, caching the batch so it is parsed only once."""
        with cached(batch_df) as parsed_df:
            run_concurrently(
                self.spark,
                partial(
                    self.readings.append, with_date(valid_rows(parsed_df)), batch_id
                ),
                partial(self.quarantine.append, rejected_rows(parsed_df), batch_id),
            )

    def result(self) -> DataFrame:
        """Return record counts and distinct turbine counts per source file and outcome."""
        valid_df = self.readings.read().selectExpr(
            SOURCE_COL, "'valid' AS outcome", "turbine_id"
        )
        rejected_df = self.quarantine.read().select(
            SOURCE_COL, "rejection_reason", "turbine_id"
        )
        return (
            valid_df.union(rejected_df)
            .groupBy(SOURCE_COL, "outcome")
            .agg(
                *named_columns(
                    record_count="count(*)", turbine_count="count(DISTINCT turbine_id)"
                )
            )
        )


class DeduplicatedReadings(StreamJob):
    """Maintains the top-ranked reading per turbine and timestamp, sanitized, in `readings`.

    Duplicates are ranked on their unsanitized values, so the table also stores each row's raw
    strings. The dates in `config` are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: JobConfig = DEFAULT_CONFIG
    ) -> None:
        super().__init__(spark, folder)
        self.config = config
        schema = ", ".join(
            [schemas.READINGS_SCHEMA, *(f"{flag} boolean" for flag in _OUTLIER_FLAGS)]
        )
        self.readings = MergeOnReadTable(
            spark, f"{folder}/best_readings", schema, key=HOURLY_FEED.key
        )
        self.quarantine = _quarantine_table(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch against the stored readings and upsert the result."""
        self.merge(batch_df, batch_id)

    def merge(self, raw_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge raw records into the table and return the inserted or updated rows."""
        parsed_df = standardize(raw_df)
        deduped_df = self._winners(
            repartition_by_key_range(valid_rows(parsed_df)), gathered=True
        )
        changed_df, _ = run_concurrently(
            self.spark,
            partial(
                self.readings.upsert,
                deduped_df,
                batch_id,
                resolve=self._replay,
                gathered=True,
            ),
            partial(self.quarantine.append, rejected_rows(parsed_df), batch_id),
        )
        return changed_df

    def result(self) -> DataFrame:
        """Return the stored readings without their raw string columns."""
        return self.readings.read().select(
            *HOURLY_FEED.fields, SOURCE_COL, *_OUTLIER_FLAGS
        )

    def _winners(self, parsed_df: DataFrame, gathered: bool = False) -> DataFrame:
        return sanitize(
            keep_best(parsed_df, gathered=gathered), self.config.feed, keep_text=True
        )

    def _replay(self, sanitized_df: DataFrame) -> DataFrame:
        original_values = {
            m.name: expr(parse_number(m.raw)) for m in HOURLY_FEED.measures
        }
        return self._winners(
            sanitized_df.drop(*_OUTLIER_FLAGS).withColumns(original_values)
        )


def _quarantine_table(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(
        spark, f"{folder}/quarantine", schemas.QUARANTINE_SCHEMA, partition=None
    )
