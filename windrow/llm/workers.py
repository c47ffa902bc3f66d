"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.arrays import split_by_weight, find_run_boundaries
from windrow.runtime import new_temp_path
from windrow.sources.folders import write_file

Columns = Sequence[pa.Array | np.ndarray | list]

# Keep slices small: vectorized code uses tens of bytes of memory per byte of text in a slice.
SLICE_BYTES = 2**20

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship windrow to the executors, unless it was imported from an archive they already have."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = f"{new_temp_path(spark, 'windrow')}.zip"
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused Arrow memory after the block; an idle worker would otherwise retain it."""
    yield
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain lists of columns in `schema` order."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            yield from (
                to_record_batch(columns, output_schema) for columns in func(batches)
            )

    return df.mapInArrow(process_partition, schema)


def add_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Append the columns in `schema`, computed by calling `func` on each batch slice."""
    ship_library(df.sparkSession)
    added_schema = arrow_schema(schema)
    base_schema = df.drop(*added_schema.names).schema

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for batch in slice_batches(batches, sized_by):
                columns = (
                    batch.select(base_schema.names).columns
                    + to_record_batch(func(batch), added_schema).columns
                )
                yield pa.record_batch(
                    columns, names=base_schema.names + added_schema.names
                )

    return df.mapInArrow(
        process_partition,
        StructType(base_schema.fields + StructType.fromDDL(schema).fields),
    )


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about `limit` bytes of `column`. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_by_weight(sizes, limit):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches already sorted by `keys` so that no group spans multiple batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(group_bounds(batch, *keys)[-2])
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = batch.slice(last_group_start)
    if pending is not None:
        yield pending


def group_bounds(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the boundaries of each run of equal values in the integer columns `keys`."""
    return find_run_boundaries(*(batch[key].to_numpy() for key in keys))
