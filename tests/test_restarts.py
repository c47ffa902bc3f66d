"""Tests that stored tables and batch jobs neither lose nor duplicate rows after a restart."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.faults import stopping_before
from tests.samples import CSV_HEADER, START_TIME, timestamp_at, create_df, values
from windrow.plans.backfill import backfill
from windrow.plans.file_load import FileLoader
from windrow.plans.late_data import upsert_late_readings
from windrow.sources.folders import PersistentFlag
from windrow.sources.stored import BatchLog, MergeOnReadTable
from windrow.sources.tables import read_raw, read_table
from windrow.statements import render_statement

ROWS = "day int, key int, value string"


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path / "t"), ROWS, "day", key=["key"])
    table.upsert(create_df(spark, ROWS, [(1, 1, "a"), (2, 2, "b"), (2, 3, "c")]), 0)
    initial_files = list_parquet_files(tmp_path)
    updates_df = create_df(spark, ROWS, [(2, 2, "B"), (2, 3, "c"), (3, 4, "d")])
    for _ in range(2):
        assert values(table.upsert(updates_df, 1), "value") == [("B",), ("d",)]
        assert values(table.read(), "key", "value") == [
            (1, "a"),
            (2, "B"),
            (3, "c"),
            (4, "d"),
        ]
    files_after_upsert = list_parquet_files(tmp_path)
    assert (
        initial_files < files_after_upsert
        and spark.read.parquet(table.path).count() == 5
    )
    assert (
        table.upsert(updates_df, 2).isEmpty()
        and list_parquet_files(tmp_path) == files_after_upsert
    )


@pytest.mark.parametrize("partition", ["day", None])
def test_compaction_limits_file_count_and_recovers_from_interruption(
    spark, tmp_path, partition
):
    table = MergeOnReadTable(
        spark, str(tmp_path / "t"), ROWS, partition, max_batches=2, key=["key"]
    )
    for batch_id in range(8):
        updates_df = create_df(
            spark, ROWS, [(1, batch_id, "once"), (1, 99, str(batch_id))]
        )
        if batch_id in (3, 5):
            with stopping_before(MergeOnReadTable, "_write", when=lambda *_: True):
                table.upsert(updates_df, batch_id)
            table.upsert(updates_df, batch_id)
        table.upsert(updates_df, batch_id)
    assert values(table.read(), "key", "value") == [
        *((n, "once") for n in range(8)),
        (99, "7"),
    ]
    assert len(table.read().inputFiles()) == 2


def test_revise_deletes_only_rows_in_scope(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path / "t"), ROWS, "day", key=["day", "key"]
    )
    table.upsert(
        create_df(spark, ROWS, [(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (3, 2, "d")]), 0
    )
    initial_files = list_parquet_files(tmp_path / "t" / "day=1")
    desired_df = create_df(spark, ROWS, [(1, 1, "a")])
    table.revise(
        table.open(table.partitions(), 1, lambda df: df.filter("key = 1")),
        desired_df,
        1,
    )
    assert values(table.read(), "value") == [("a",), ("d",)]
    table.revise(table.open(table.partitions(), 2, lambda df: df), desired_df, 2)
    assert values(table.read(), "value") == [("a",)]
    table.upsert(create_df(spark, ROWS, [(2, 1, "b")]), 3)
    assert values(table.read(), "value") == [("a",), ("b",)]
    assert list_parquet_files(tmp_path / "t" / "day=1") == initial_files


def test_late_data_upsert_resumes_from_first_incomplete_batch(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    inputs = (
        read_raw(spark, data_dir),
        read_table(spark, data_dir, "late_readings"),
        str(tmp_path),
    )
    with stopping_before(
        PersistentFlag, "set", when=lambda flag: flag.path.endswith("batch_0")
    ):
        upsert_late_readings(*inputs)
    committed_files = list_parquet_files(tmp_path / "quarantine" / "batch_id=-1")

    merged_df = upsert_late_readings(*inputs).read().drop("measurement_date")
    assert_same_rows(
        merged_df, run_sql(data_dir, render_statement("late_batch_upsert"))
    )
    assert committed_files and committed_files <= list_parquet_files(
        tmp_path / "quarantine"
    )
    total_rejects, initial_rejects = (
        run_sql(
            data_dir, render_statement("rejected_records", input_records=source)
        ).num_rows
        for source in ("records_with_late", "input_records")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine").count()
        == total_rejects - initial_rejects
        > 0
    )


def test_backfill_skips_completed_weeks_and_rewrites_incomplete_week(
    spark, data_dirs, tmp_path
):
    raw_df = read_raw(spark, data_dirs["awkward"])
    scores_dir = tmp_path / "scores"
    with stopping_before(
        PersistentFlag, "set", when=lambda flag: flag.path.endswith("2024-03-11")
    ):
        backfill(raw_df, str(tmp_path))
    committed_files = list_parquet_files(scores_dir / "measurement_date=2024-03-04")
    uncommitted_files = list_parquet_files(scores_dir / "measurement_date=2024-03-11")

    expected = run_sql(data_dirs["awkward"], render_statement("weekly_backfill_resume"))
    assert_same_rows(
        backfill(raw_df, str(tmp_path)).read().select(*expected.column_names), expected
    )
    assert committed_files and committed_files <= list_parquet_files(scores_dir)
    assert uncommitted_files and not uncommitted_files & list_parquet_files(scores_dir)


def test_files_are_loaded_exactly_once_despite_failure_before_ledger_append(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    content = f"{CSV_HEADER}\n{timestamp_at(0)},1,8,90,2\n{timestamp_at(5)},1,8,90,2\nnever,1,8,90,2\n"
    (landing_dir / "b.csv").write_text(content)
    loader = FileLoader(spark, str(tmp_path / "tables"), files_per_load=2)
    with stopping_before(BatchLog, "append", when=lambda log, *_: log is loader.ledger):
        loader.load_new_files(str(landing_dir), START_TIME.date())
    assert loader.readings.read().count() == 2

    (landing_dir / "a.csv").write_text(content)
    (landing_dir / "empty.csv").touch()
    assert loader.load_new_files(str(landing_dir), START_TIME.date()) == 3
    assert loader.load_new_files(str(landing_dir), START_TIME.date()) == 0
    assert (loader.readings.read().count(), loader.quarantine.read().count()) == (4, 2)
    assert values(loader.ledger.read(), "file_name", "valid_rows", "last_reading") == [
        ("a.csv", 2, timestamp_at(5)),
        ("b.csv", 2, timestamp_at(5)),
        ("empty.csv", 0, None),
    ]
