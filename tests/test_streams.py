"""Tests that streams converge to the batch result regardless of order, batching and restarts."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_fleet import build_edge_case_tables
from tests.catalogue import started_early
from tests.compare import assert_same_rows
from tests.faults import Stopped
from tests.samples import timestamp_at, create_df, raw, record, values, write_tables
from windrow.feed import LIVE_FEED
from windrow.operators.standardize import with_date
from windrow.runtime import materialize
from windrow.sources.csv_files import stream_csv, unpack_archive
from windrow.sources.tables import stream_table
from windrow.statements import render_statement
from windrow.streaming.daily_scores import DailyScores
from windrow.streaming.readings import DeduplicatedReadings, IngestionJob
from windrow.streaming.sensor_alerts import (
    SensorAlerts,
    build_alerts,
    reduce_to_markers,
)
from windrow.streaming.status import ReportingSessions, StatusBoard
from windrow.streaming.stop_checks import PowerDuringStops
from windrow.streaming.windows import HourlyWindows, SlidingSitePower

# Maps each statement name to its job class, streaming tables and static lookup tables.
JOBS = {
    "stream_daily_scores": (DailyScores, ["raw_readings"], []),
    "stream_best_readings": (DeduplicatedReadings, ["raw_readings"], []),
    "stream_csv_ingest": (IngestionJob, ["csv_files"], []),
    "stream_hourly_windows": (HourlyWindows, ["live_readings"], []),
    "stream_sliding_site_power": (SlidingSitePower, ["live_readings"], ["turbines"]),
    "stream_reporting_sessions": (ReportingSessions, ["live_readings"], []),
    "stream_latest_state": (StatusBoard, ["live_readings"], []),
    "stream_power_during_stops": (
        PowerDuringStops,
        ["live_readings", "turbine_stops"],
        [],
    ),
    "stream_sensor_fault_alerts": (SensorAlerts, ["live_readings"], []),
}
NUM_MICRO_BATCHES = 3


def with_failure_after_writes(job_class):
    class FailingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise Stopped

    return FailingJob


@pytest.fixture(scope="module")
def stream_results(request, spark, tmp_path_factory):
    """Run each job on shuffled input, restarting for each batch and failing once mid-batch."""
    tables = {
        n: random.Random(5).sample(rows, len(rows))
        for n, rows in build_edge_case_tables().items()
    }
    root = tmp_path_factory.mktemp("streams")

    def prepare_input_stream(folder, table, batch_index):
        rows = tables[table][batch_index::NUM_MICRO_BATCHES]
        if table == "csv_files":
            return stream_csv(
                spark, unpack_archive(create_df(spark, table, rows), str(folder))
            )
        return stream_table(
            spark, write_tables(folder, batch_index, **{table: rows}), table
        )

    def run_job(name):
        job_class, stream_tables, static_tables = JOBS[name]
        job_args = (
            spark,
            str(root / name / "job"),
            *(create_df(spark, n, tables[n]) for n in static_tables),
        )
        for batch_index in range(NUM_MICRO_BATCHES):
            streams = [
                prepare_input_stream(root / name / table, table, batch_index)
                for table in stream_tables
            ]
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    with_failure_after_writes(job_class)(*job_args).catch_up(*streams)
            job = job_class(*job_args).catch_up(*streams)
        return job.result().toArrow()

    with started_early(request, run_job) as results:
        yield results


def create_messages_df(spark, power_by_minute, delay_hours=0):
    """Create live readings for turbine 1, using the measurement minute as the message ID."""
    return create_df(
        spark,
        "live_readings",
        [
            (
                minute,
                1,
                timestamp_at(minute / 60),
                timestamp_at(minute / 60 + delay_hours),
                8.0,
                90.0,
                power,
            )
            for minute, power in power_by_minute.items()
        ],
    )


def test_late_row_retracts_anomaly_and_invalid_keys_are_quarantined_once(
    spark, tmp_path
):
    job = DailyScores(spark, str(tmp_path))
    job.apply(
        raw(spark, record(0, 9, power=5, file="b"), *(record(0, n) for n in range(8))),
        0,
    )
    assert values(job.anomalies.read(), "turbine_id") == [(9,)]
    for _ in range(2):
        job.apply(raw(spark, record(0, 9, file="a"), record(0, -1)), 1)
    assert job.anomalies.read().isEmpty()
    assert values(job.best.quarantine.read(), "turbine_id") == [(-1,), (0,)]


def test_duplicate_or_lower_ranked_row_does_not_rewrite_readings(spark, tmp_path):
    job = DeduplicatedReadings(spark, str(tmp_path))
    job.apply(raw(spark, record(0), record(1)), 0)
    paths_before = set((tmp_path / "best_readings").rglob("*"))
    job.apply(raw(spark, record(0), record(1, power=None)), 1)
    assert set((tmp_path / "best_readings").rglob("*")) == paths_before


def test_late_and_null_timestamp_messages_are_quarantined_once(spark, tmp_path):
    null_timestamp_df = create_df(
        spark, "live_readings", [(99, 1, None, timestamp_at(0))]
    )
    batch_df = (
        create_messages_df(spark, {0: 1.0}, 2)
        .union(create_messages_df(spark, {10: 3.0}, 2.01))
        .union(null_timestamp_df)
    )
    job = HourlyWindows(spark, str(tmp_path))
    for batch_id in range(2):
        job.apply(batch_df, batch_id)
    assert values(job.result(), "on_time_count", "late_count", "max_power_mw") == [
        (1, 1, 1)
    ]
    assert values(job.set_aside.read(), "reason") == [("late",), ("no measured_at",)]


def test_late_message_merges_sessions_across_midnight(spark, tmp_path):
    job = ReportingSessions(spark, str(tmp_path))
    job.apply(create_messages_df(spark, {-15: 1.0, 15: 1.0}), 0)
    assert values(job.result(), "message_count", "silence_before_seconds") == [
        (1, None),
        (1, 1800),
    ]
    job.apply(create_messages_df(spark, {-14: None}), 1)
    assert values(job.result(), "message_count", "silence_before_seconds") == [
        (3, None)
    ]


def test_late_valid_message_retracts_alert(spark, tmp_path):
    job = SensorAlerts(spark, str(tmp_path))
    job.apply(
        create_messages_df(spark, {-20: None, -10: 9.0, 0: -1.0, 10: 1.0, 20: None}), 0
    )
    assert values(job.result(), "raised_at", "cleared_at", "bad_messages") == [
        (timestamp_at(0), None, 4)
    ]
    job.apply(create_messages_df(spark, {-5: 1.0}), 1)
    assert job.result().isEmpty()


def test_alerts_replayed_from_stored_state_match_single_batch(spark, tmp_path):
    rng = random.Random(3)
    batches = [[] for _ in range(6)]
    for message_id in range(1500):
        hour = rng.randrange(24 * 12)
        turbine = int(rng.random() ** 2 * 40)
        late_batch_id = rng.randrange(6) if rng.random() < 0.02 else 0
        message = (
            message_id,
            turbine,
            timestamp_at(hour),
            timestamp_at(hour),
            8.0,
            90.0,
            rng.choice([None, 1.0]),
        )
        batches[max(hour // 50, late_batch_id)].append(message)

    incremental_job, single_batch_job = (
        SensorAlerts(spark, str(tmp_path / run)) for run in "ab"
    )
    for batch_id, batch in enumerate(batches):
        incremental_job.apply(create_df(spark, "live_readings", batch), batch_id)
    single_batch_job.apply(create_df(spark, "live_readings", sum(batches, [])), 0)
    assert_same_rows(incremental_job.result(), single_batch_job.result())


def test_median_change_recomputes_imputed_days(spark, tmp_path):
    job = DailyScores(spark, str(tmp_path))

    def apply_and_get_means(batch_id, *records):
        job.apply(raw(spark, *records), batch_id)
        daily_rows = values(
            job.result(), "turbine_id", "measurement_date", "avg_power_output_mw"
        )
        return [mean for *_, mean in daily_rows]

    # Turbine 2 has no measured power at all, and turbine 1 has none on the first day.
    assert apply_and_get_means(0, record(0, 2, power=None), record(24, 1, power=3)) == [
        3,
        3,
        3,
        3,
    ]
    assert apply_and_get_means(1, record(24, 1, power=2, file="0")) == [2, 2, 2, 2]
    assert apply_and_get_means(2, record(72, 3, power=1)) == [2] * 4 + [1] * 8


def test_flapping_sensor_matches_reference_with_few_unresolved_markers(spark):
    power_by_minute = dict(enumerate(random.Random(8).choices([None, 1.0], k=4000)))
    expected, recent, alert = [], [], None
    for minute, power in power_by_minute.items():
        recent = [*recent[-2:], power]
        if alert is None and recent == [None] * 3:
            alert = [minute, None, 2]
            expected.append(alert)
        if alert and power is None:
            alert[2] += 1
        if alert and recent == [1.0] * 3:
            alert[1], alert = timestamp_at(minute / 60), None

    markers_df = materialize(
        reduce_to_markers(
            with_date(create_messages_df(spark, power_by_minute), LIVE_FEED)
        )
    )
    actual = values(
        build_alerts(markers_df), "raised_message_id", "cleared_at", "bad_messages"
    )
    assert actual == [tuple(alert) for alert in expected]
    assert markers_df.filter("outcome IS NULL").count() < 50 < len(expected)


def test_running_stream_ingests_new_files_and_keeps_latest_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        0,
        live_readings=[(1, 1, timestamp_at(2), timestamp_at(2), 8.0, 90.0, 9.0)],
    )
    job = StatusBoard(spark, str(tmp_path / "job"))
    query = job.start(stream_table(spark, data_dir, "live_readings"), every="1 second")
    try:
        query.processAllAvailable()
        write_tables(
            tmp_path / "data",
            1,
            live_readings=[(2, 1, timestamp_at(1), timestamp_at(3), 5.0, 10.0, 1.0)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    columns = ("last_message_id", "wind_speed", "power_output", "power_output_at")
    assert values(job.result(), *columns) == [(1, 8, 1, timestamp_at(1))]
