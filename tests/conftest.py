"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_fleet import build_edge_case_tables
from tests.samples import write_tables
from windrow.runtime import configure_session, session_builder

# Collected timestamps are naive local times, so use UTC to match the values in the tests.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    builder = session_builder("windrow-tests").master("local[*]").config(map=spark_conf)
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield configure_session(session)


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return paths to the sample fleet at two scale factors, edge-case data and empty tables."""
    samples_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{samples_dir}/sf0.001",
        "medium": f"{samples_dir}/sf0.01",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **build_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
