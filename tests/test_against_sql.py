"""Every query with a reference SQL statement matches that statement's result in DuckDB."""

from __future__ import annotations

import threading
from contextlib import nullcontext

import pytest

from tests.catalogue import PUBLISHING_QUERIES, QUERIES, started_early
from tests.compare import assert_same_rows, run_sql
from windrow.statements import has_statement, render_statement


@pytest.fixture(scope="module")
def query_results(request, spark, data_dirs):
    catalog_lock = threading.Lock()

    def run_query(name, data):
        with catalog_lock if name in PUBLISHING_QUERIES else nullcontext():
            return QUERIES[name](spark, data_dirs[data]).toArrow()

    with started_early(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_query_matches_reference_sql(request, query_results, data_dirs, name, data):
    expected = run_sql(data_dirs[data], render_statement(name))
    assert_same_rows(query_results[request.node.nodeid].result(), expected)
    if data == "awkward":
        assert expected.num_rows > 0
