"""Queries that run the streaming jobs over all available input in a data folder.

Each job stores its tables and checkpoint in a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.plans.queries import unpack_to_landing_folder
from windrow.runtime import new_temp_path
from windrow.sources.csv_files import stream_csv
from windrow.sources.tables import read_table, stream_table
from windrow.streaming.daily_scores import DailyScores
from windrow.streaming.readings import DeduplicatedReadings, IngestionJob
from windrow.streaming.sensor_alerts import SensorAlerts
from windrow.streaming.status import ReportingSessions, StatusBoard
from windrow.streaming.stop_checks import PowerDuringStops
from windrow.streaming.windows import HourlyWindows, SlidingSitePower


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files from a landing folder and count each file's stored records by outcome."""
    job = IngestionJob(spark, new_temp_path(spark, "intake"))
    return job.catch_up(
        stream_csv(spark, unpack_to_landing_folder(spark, data_dir))
    ).result()


def stream_best_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return the deduplicated, sanitized readings."""
    job = DeduplicatedReadings(spark, new_temp_path(spark, "best-readings"))
    return job.catch_up(stream_table(spark, data_dir, "raw_readings")).result()


def stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw records and return the stored daily anomaly results."""
    job = DailyScores(spark, new_temp_path(spark, "daily-scores"))
    return job.catch_up(stream_table(spark, data_dir, "raw_readings")).result()


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed by turbine and hour, counting late messages separately."""
    job = HourlyWindows(spark, new_temp_path(spark, "hourly-windows"))
    return job.catch_up(_stream_live_readings(spark, data_dir)).result()


def stream_sliding_site_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's power over a one-hour window that slides every ten minutes."""
    turbines_df = read_table(spark, data_dir, "turbines")
    job = SlidingSitePower(spark, new_temp_path(spark, "site-power"), turbines_df)
    return job.catch_up(_stream_live_readings(spark, data_dir)).result()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's sessions of continuous reporting."""
    job = ReportingSessions(spark, new_temp_path(spark, "sessions"))
    return job.catch_up(_stream_live_readings(spark, data_dir)).result()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's last-seen time and latest valid values."""
    job = StatusBoard(spark, new_temp_path(spark, "status-board"))
    return job.catch_up(_stream_live_readings(spark, data_dir)).result()


def stream_power_during_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live messages that report power output during a logged turbine stop."""
    job = PowerDuringStops(spark, new_temp_path(spark, "power-during-stops"))
    stops_df = stream_table(spark, data_dir, "turbine_stops")
    return job.catch_up(_stream_live_readings(spark, data_dir), stops_df).result()


def stream_sensor_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return power sensor alerts with the times they were raised and cleared."""
    job = SensorAlerts(spark, new_temp_path(spark, "sensor-alerts"))
    return job.catch_up(_stream_live_readings(spark, data_dir)).result()


def _stream_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "live_readings")
