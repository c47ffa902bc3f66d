"""Tests that micro-batch cost depends on the incoming data, not on the stored history."""

from __future__ import annotations

import pytest

from tests.catalogue import started_early
from tests.compare import assert_same_rows
from tests.samples import timestamp_at, create_df, record
from tests.test_streams import JOBS

DAYS = 6
# Historical date partitions that the final micro-batch must not read.
OLD_PARTITION_GLOBS = [f"*={timestamp_at(24 * day).date()}" for day in range(DAYS - 2)]


def build_stream_rows(hours, turbines):
    """Build rows for each streaming table, varying power so that the medians can change."""
    samples = [(hour, n, 1.0 + hour / 100) for hour in hours for n in turbines]
    return {
        "raw_readings": [record(hour, n, power=power) for hour, n, power in samples],
        "live_readings": [
            (10 * h + n, n, timestamp_at(h), timestamp_at(h), 8.0, 90.0, power)
            for h, n, power in samples
        ],
        "turbine_stops": [
            (10 * hour + n, n, timestamp_at(hour), timestamp_at(hour + 1))
            for hour, n, _ in samples
        ],
    }


HISTORY = build_stream_rows(range(3, 24 * DAYS, 6), [1, 2, 3])
ONE_ROW = build_stream_rows([24 * DAYS - 2], [2])


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("costs")

    def run_job(name):
        job_class, stream_tables, static_tables = JOBS[name]
        stream_tables = [
            table.replace("csv_files", "raw_readings") for table in stream_tables
        ]
        lookup_dfs = [
            create_df(spark, table, [(n, 1) for n in (1, 2, 3)])
            for table in static_tables
        ]
        job, single_batch_job = (
            job_class(spark, str(root / name / run), *lookup_dfs) for run in "ab"
        )

        def build_batch(*datasets):
            input_dfs = (
                create_df(spark, t, [row for d in datasets for row in d[t]])
                for t in stream_tables
            )
            return job.shape(*input_dfs)

        job.apply(build_batch(HISTORY), 0)
        partition_dirs = (
            path
            for pattern in OLD_PARTITION_GLOBS
            for path in (root / name).rglob(pattern)
        )
        file_backups = {
            file: file.read_bytes()
            for path in partition_dirs
            for file in path.rglob("*.parquet")
        }
        for file in file_backups:
            file.write_text("made up for the test: reading this as Parquet fails")
        job.apply(build_batch(ONE_ROW), 1)
        for file, content in file_backups.items():
            file.write_bytes(content)

        single_batch_job.apply(build_batch(HISTORY, ONE_ROW), 0)
        return (
            len(file_backups),
            job.result().toArrow(),
            single_batch_job.result().toArrow(),
        )

    with started_early(request, run_job) as results:
        yield results


@pytest.mark.parametrize("name", JOBS)
def test_single_row_batch_does_not_read_old_partitions(request, outcomes, name):
    corrupted_file_count, incremental_result, single_batch_result = outcomes[
        request.node.nodeid
    ].result()
    # StatusBoard stores only the latest state, so it has no historical partitions.
    assert (corrupted_file_count == 0) == (name == "stream_latest_state")
    assert_same_rows(incremental_result, single_batch_result)
