"""Co-locate duplicate readings with one compact shuffle that downstream steps can reuse.

On its own, `keep_best` sorts each input split and shuffles every row with its 32-byte digest, and
any downstream aggregation shuffles again. Pre-partitioned rows are ranked without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from windrow.feed import DATE_COL, HOURLY_FEED, Feed
from windrow.functions.parsing import parse_number
from windrow.functions.times import DAY, floor_time
from windrow.operators.standardize import with_date
from windrow.runtime import estimate_record_count, shuffle_partitions

# Ranking this many readings and packing the deduplicated result takes about 120 MB.
RECORDS_PER_TASK = 500_000


def dedupe_within_batches(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, optionally counting occurrences in `count_as`.

    This removes replayed rows before a shuffle without sorting, using only one batch's memory.
    """

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).flatten()
            indices = np.arange(len(batch))
            counts = np.ones(len(batch), np.int64)
            # Arrow cannot group by nested types, so batches that contain them are not deduplicated.
            if not any(map(pa.types.is_nested, table.schema.types)):
                indexed = table.append_column("#", pa.array(indices))
                groups = indexed.group_by(table.column_names, use_threads=False)
                aggregated = groups.aggregate([("#", "min"), ("#", "count")])
                indices, counts = (
                    aggregated["#_min"].to_numpy(),
                    aggregated["#_count"].to_numpy(),
                )
            deduped = batch.take(indices)
            yield (
                deduped.append_column(count_as, pa.array(counts))
                if count_as
                else deduped
            )

    schema = StructType(list(df.schema))
    return df.mapInArrow(
        dedupe_batches, schema.add(count_as, "long") if count_as else schema
    )


def mask_off_grid_readings(readings: DataFrame, feed: Feed = HOURLY_FEED) -> DataFrame:
    """Mask readings not aligned to a slot, keeping only the entity and date that the grid needs.

    Their timestamps are set to just after midnight, so they become duplicates per entity and day.
    """
    mask_exprs = {name: "NULL" for name in readings.columns if name != feed.entity}
    mask_exprs[feed.time] = f"{floor_time(feed.time, DAY)} + INTERVAL 1 MICROSECOND"
    return readings.withColumns(
        {
            c: expr(f"if(NOT {feed.is_on_slot}, {mask}, `{c}`)")
            for c, mask in mask_exprs.items()
        }
    )


def repartition_by_entity_day(
    readings: DataFrame,
    feed: Feed = HOURLY_FEED,
    also_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate within batches, add the date, and repartition by entity, date and `also_by`.

    Large inputs get more partitions than the session's shuffle setting. Spark can coalesce small
    partitions but not split large ones, which would spill to disk in every downstream sort.
    """
    dated = with_date(dedupe_within_batches(readings, count_as), feed)
    keys = (feed.entity, DATE_COL, *also_by)
    num_partitions = ceil(estimate_record_count(readings) / RECORDS_PER_TASK)
    if num_partitions <= shuffle_partitions(readings.sparkSession):
        return dated.repartition(*keys)
    return dated.repartition(num_partitions, *keys)


def repartition_by_key_range(
    valid_df: DataFrame, feed: Feed = HOURLY_FEED
) -> DataFrame:
    """Deduplicate within batches, add the date, and range-partition by date and key for writing.

    Measures are shuffled only as `raw_` text, which must be complete, and are parsed afterwards.
    """
    raw_df = with_date(dedupe_within_batches(valid_df.drop(*feed.names)), feed)
    parsed_cols = {
        measure.name: expr(parse_number(measure.raw)) for measure in feed.measures
    }
    repartitioned = raw_df.repartitionByRange(DATE_COL, *feed.key)
    return repartitioned.withColumns(parsed_cols).select(*valid_df.columns, DATE_COL)
