"""Helpers for building small test datasets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.sources.tables import SCHEMAS

CSV_HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output"
HOURLY_SCHEMA = (
    "turbine_id int, timestamp timestamp, wind_speed double, wind_direction double, "
    "power_output double"
)

# A Monday.
START_TIME = datetime(2024, 3, 4)


def timestamp_at(hours: float) -> datetime:
    """Return `START_TIME` plus the given number of hours."""
    return START_TIME + timedelta(hours=hours)


def record(
    hours: float,
    turbine: object = 1,
    speed: object = 8,
    direction: object = 90,
    power: object = 2,
    file: str = "a.csv",
) -> tuple[str | None, ...]:
    """Build a raw record with each non-null field converted to a string."""
    fields = (timestamp_at(hours), turbine, speed, direction, power, file)
    return tuple(None if field is None else str(field) for field in fields)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame using a DDL schema or input table name, padding short rows with nulls."""
    return spark.createDataFrame(create_arrow_table(SCHEMAS.get(schema, schema), rows))


def raw(spark: SparkSession, *records: Sequence) -> DataFrame:
    return create_df(spark, "raw_readings", records)


def write_tables(data_dir: Path, part: int = 0, **tables: Iterable[Sequence]) -> str:
    """Add a Parquet file to each input table in `data_dir`; omitted tables get a zero-row file."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), table_dir / ".unfinished"
        )
        (table_dir / ".unfinished").rename(table_dir / f"part-{part}.parquet")
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
