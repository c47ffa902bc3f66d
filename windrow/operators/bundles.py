"""Pack hourly rows into daily arrays, so joins and aggregations shuffle one row instead of 24.

Joining on site and hour scatters a turbine's hours across partitions, and joining on turbine
scatters a site's turbines. The more tasks there are, the less effective partial aggregation is
before the next shuffle. Packing keeps a day's hours colocated throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from windrow.feed import HOURLY_FEED
from windrow.functions.expressions import array, named_columns
from windrow.functions.times import DAY, to_micros
from windrow.operators.grid import explode_readings
from windrow.runtime import materialize, force_shuffle_join

SITE_DAY_KEY = ["site_id", "day"]

_HOUR_MICROS = f"{to_micros(HOURLY_FEED.step)}L"


def pack_rows(df: DataFrame, *value_cols: str) -> DataFrame:
    """Pack `timestamp` and `value_cols` into arrays, grouped by `day` and all other columns.

    No shuffle is needed: a day that spans Arrow batches produces one packed row per batch, and a
    grid emits each day's rows consecutively. `day` is the timestamp minus its whole hours since
    midnight, so any timestamp can be restored exactly.
    """
    group_cols = [*df.drop("timestamp", *value_cols).columns, "day"]
    array_cols = ["slot", *value_cols]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                group_cols, use_threads=False
            )
            aggregated = grouped.aggregate([(name, "list") for name in array_cols])
            packed = aggregated.select(
                [*group_cols, *(f"{name}_list" for name in array_cols)]
            )
            yield from packed.rename_columns([*group_cols, *array_cols]).to_batches()

    slot_expr = (
        f"int(pmod(unix_micros(timestamp), {to_micros(DAY)}) DIV {_HOUR_MICROS})"
    )
    hourly = df.select(
        "*",
        *named_columns(
            slot=slot_expr, day=f"unix_micros(timestamp) - {slot_expr} * {_HOUR_MICROS}"
        ),
    )
    hourly = hourly.select(*group_cols, *array_cols)
    ddl_fields = (
        f"{name} array<{dtype}>" if name in array_cols else f"{name} {dtype}"
        for name, dtype in hourly.dtypes
    )
    daily = hourly.mapInArrow(pack_batches, ", ".join(ddl_fields))
    return daily.select(*group_cols, struct(*array_cols).alias("readings"))


def unpack_rows(daily: DataFrame) -> DataFrame:
    """Explode packed rows into hourly rows, with the hour as `slot` and any columns added since."""
    return explode_readings(daily).select(
        "*", *named_columns(timestamp=f"timestamp_micros(day + slot * {_HOUR_MICROS})")
    )


def aggregate_site_hours(
    hourly: DataFrame,
    output_col: str,
    value_expr: str,
    agg_func: Callable[[str], str] = "avg({})".format,
) -> DataFrame:
    """Aggregate `value_expr` over unpacked rows by `SITE_DAY_KEY` and slot.

    `output_col` is an array with one aggregate per slot. The result is materialized so that Spark
    can split a large site's skewed partitions when joining to it.
    """
    slots = range(HOURLY_FEED.slots_per_day)
    slot_aggs = array(
        agg_func(f"if(slot = {slot}, {value_expr}, NULL)") for slot in slots
    )
    return force_shuffle_join(
        materialize(
            hourly.groupBy(*SITE_DAY_KEY).agg(*named_columns(**{output_col: slot_aggs}))
        )
    )
