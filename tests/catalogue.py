"""Registry of all library queries, and a helper for running small test queries concurrently."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "plans",
    "quality",
    "anomalies",
    "fleet",
    "sketches",
    "learning",
    "streaming",
)
_MODULES = [
    importlib.import_module(f"windrow.{package}.queries") for package in _PACKAGES
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and function.__annotations__["return"] == "DataFrame"
    and not name.startswith("_")
}

# These register tables under the same names, so only one of them can run at a time.
PUBLISHING_QUERIES = {
    "csv_to_warehouse",
    "daily_anomalies",
    "folder_tree_run",
    "monthly_run",
    "publish_run_counts",
    "rejected_records",
    "replace_days",
}


@contextmanager
def started_early(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `run_case(**params)` for every selected test that uses the requesting fixture.

    On small inputs, single-threaded query planning dominates Spark's runtime, so running cases
    concurrently is much faster. Yields the futures keyed by test node id.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            test.nodeid: pool.submit(run_case, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
