"""Shuffle large numbers of small records as packed binary blocks and process them by group.

Each Spark row costs tens of bytes and about a microsecond, which is too much overhead for one
record per word of a corpus. Instead, a task emits a single (`group`, `block`) row for each group it
has records for.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from windrow.llm.workers import (
    Columns,
    arrow_schema,
    to_record_batch,
    returning_memory,
    ship_library,
)

BLOCKS_SCHEMA = "group long, block binary"


def pack_blocks(groups: np.ndarray, dtype: np.dtype, *fields: np.ndarray) -> Columns:
    """Serialize records with the given fields into one block per group, as `BLOCKS_SCHEMA` columns."""
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    records = np.empty(len(order), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = np.broadcast_to(values, len(order))[order]
    groups = groups[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    # Transpose the bytes so that unused high bytes form runs, which compress well in the shuffle.
    record_bytes = records.view(np.uint8).reshape(len(records), dtype.itemsize)
    blocks = [
        record_bytes[start:stop].T.tobytes()
        for start, stop in pairwise([*starts, len(records)])
    ]
    return groups[starts], blocks


def unpack_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize blocks into a single array of records, in no particular order."""
    columns = [np.zeros((dtype.itemsize, 0), np.uint8)] + [
        np.frombuffer(block, np.uint8).reshape(dtype.itemsize, -1)
        for block in blocks["block"].to_pylist()
    ]
    return np.concatenate(columns, axis=1).T.ravel().view(dtype)


def apply_per_group(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each `group`. The caller must keep group sizes bounded."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(table: pa.Table) -> pa.Table:
        with returning_memory():
            return pa.table(to_record_batch(func(table), output_schema))

    return df.groupBy("group").applyInArrow(process_group, schema)


def apply_per_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Like `apply_per_group`, but `func` receives each group's rows from both DataFrames."""
    ship_library(left_df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        with returning_memory():
            return pa.table(to_record_batch(func(left, right), output_schema))

    return (
        left_df.groupBy("group")
        .cogroup(right_df.groupBy("group"))
        .applyInArrow(process_cogroup, schema)
    )
