"""Readers for the input tables, each stored as `<name>.parquet` (file or folder) in a data folder.

Schemas are fixed, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.runtime import configure_session

_RAW_RECORD_SCHEMA = (
    "timestamp string, turbine_id string, wind_speed string, wind_direction string, "
    "power_output string, source_file string"
)

SCHEMAS = {
    "raw_readings": _RAW_RECORD_SCHEMA,
    "late_readings": f"{_RAW_RECORD_SCHEMA}, batch_no int",
    "csv_files": "file_name string, delivered_at timestamp, content string",
    "live_readings": (
        "message_id bigint, turbine_id bigint, measured_at timestamp, received_at timestamp, "
        "wind_speed double, wind_direction double, power_output double"
    ),
    "turbines": (
        "turbine_id bigint, site_id bigint, model_id bigint, east_m int, north_m int, "
        "commissioned_on date, retired_on date"
    ),
    "sites": "site_id bigint, site_name string, grid_region string, time_zone string",
    "turbine_models": (
        "model_id bigint, model_name string, rated_power_mw double, max_wind_speed_mps double, "
        "power_curve array<struct<wind_speed: double, power_mw: double>>"
    ),
    "turbine_stops": (
        "stop_id bigint, turbine_id bigint, started_at timestamp, ended_at timestamp, "
        "cause string, remark string"
    ),
    "day_reviews": "review_id bigint, turbine_id bigint, measurement_date date, is_faulty boolean",
}

# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES = 32 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by its name in `SCHEMAS`."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw string records that most jobs take as input."""
    return read_table(spark, data_dir, "raw_readings")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    reader = configure_session(spark).readStream.option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    # A streaming path must be a folder or a glob; the braces make a glob that also matches one file.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}}}.parquet")
