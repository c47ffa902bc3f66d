"""Cleaning, scoring and monitoring of turbine fleet telemetry on Apache Spark."""

from windrow.config import JobConfig, Period
from windrow.feed import Feed, Measure
from windrow.plans.cleaning import Result, process
from windrow.plans.publish import publish, publish_tables, run
from windrow.runtime import session_builder
from windrow.sources.csv_files import read_csv
from windrow.sources.warehouse import Warehouse

__all__ = [
    "Feed",
    "JobConfig",
    "Measure",
    "Period",
    "Result",
    "Warehouse",
    "process",
    "publish",
    "publish_tables",
    "read_csv",
    "run",
    "session_builder",
]
