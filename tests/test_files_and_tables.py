"""Tests for reading CSV files and publishing tables."""

from __future__ import annotations

import logging
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

import windrow
from tests.samples import CSV_HEADER, timestamp_at, create_df, raw, record, values
from windrow import (
    JobConfig,
    Warehouse,
    process,
    publish,
    publish_tables,
    read_csv,
    run,
)
from windrow.plans.publish import column_counts, table_counts
from windrow.sources.csv_files import read_csv_by_names
from windrow.sources.folders import file_names

SECOND_DAY_CONFIG = JobConfig(start_date="2024-03-05", end_date="2024-03-05")


def build_fleet_records(first_turbine_power):
    """Build two days of records for nine turbines, all but the first producing 1 MW."""
    powers = [first_turbine_power, *[1] * 8]
    return [
        record(hour, n, power=p)
        for hour in (0, 24)
        for n, p in enumerate(powers, start=1)
    ]


def write_csv(path, records):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join([CSV_HEADER, *(",".join(fields[:5]) for fields in records)])
    )
    return str(path)


def test_reads_fields_by_position_and_tolerates_ragged_rows(spark, tmp_path):
    file = tmp_path / "odd name+1.csv"
    file.write_text('e,d,c,b,a\r\n1,2\r\n \r\n1,"",, 4 ,"5,5",6\r\ne,d,c,b,a')
    assert [
        tuple(row) for row in read_csv(spark, str(tmp_path), full_paths=False).collect()
    ] == [
        ("1", "2", None, None, None, file.name),
        ("1", None, None, " 4 ", "5,5", file.name),
        ("e", "d", "c", "b", "a", file.name),
    ]


def test_reads_multiple_paths_and_globs_and_raises_if_any_is_missing(spark, tmp_path):
    first, second = (
        write_csv(tmp_path / site / "day.csv", [record(0)]) for site in "ab"
    )
    records = read_csv(spark, [first, f"{tmp_path}/b/*.csv"])
    assert values(records, "source_file") == [(f"file:{first}",), (f"file:{second}",)]
    for missing in ("c.csv", "c/*.csv"):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read_csv(spark, [first, f"{tmp_path}/{missing}"])


def test_file_with_malformed_lines_is_still_splittable(spark, tmp_path):
    # Synthetic malformed input: a line of 30,000 quoted fields, and one with an unmatched quote
    # and a null byte.
    lines = [
        CSV_HEADER,
        '"wide"' + ',"x"' * 29_999,
        '\x00"stray',
        *map(str, range(50_000)),
    ]
    (tmp_path / "big.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    records = read_csv(session, str(tmp_path))
    assert records.rdd.getNumPartitions() > 5
    assert sorted(row.timestamp for row in records.collect()) == sorted(
        ["wide", *lines[2:]]
    )


def test_lists_empty_files_and_reads_only_requested_files(spark, tmp_path):
    write_csv(tmp_path / "new [1]*.csv", [record(0)])
    for name in ("empty.csv", ".unfinished", "_SUCCESS"):
        (tmp_path / name).touch()
    (tmp_path / "old.csv.gz").write_text(
        "made up for the test: opening this as gzip fails"
    )
    assert set(file_names(spark, str(tmp_path))) == {
        "new [1]*.csv",
        "empty.csv",
        "old.csv.gz",
    }
    assert read_csv_by_names(spark, str(tmp_path), ["new [1]*.csv"]).count() == 1


def test_same_named_files_are_distinguished_by_full_path_by_default(spark, tmp_path):
    for folder, power in (("monday", 1), ("tuesday", 2)):
        write_csv(
            tmp_path / folder / "logger.csv",
            [record(h, power=power + h / 99) for h in range(24)],
        )
    cleaned = run(spark, f"{tmp_path}/*/logger.csv").cleaned
    assert set(values(cleaned, "source_file")) == {
        (f"file:{tmp_path}/monday/logger.csv",)
    }


def test_publish_tables_accepts_custom_dataframes(spark, tmp_path):
    cleaned, rejected = (
        create_df(spark, "measurement_date date, n int", [(timestamp_at(0).date(), 1)]),
    ) * 2
    scores = create_df(spark, "is_anomaly boolean", [(True,), (False,), (None,)])
    warehouse = Warehouse(spark, str(tmp_path / "a folder"), "own_rows")
    publish_tables(warehouse, cleaned, scores, rejected)
    counts = column_counts(warehouse).filter("column_name <> 'n'")
    assert values(counts, "table_name", "is_partition", "row_count") == [
        ("cleaned_measurements", True, 1),
        ("rejected_records", False, 1),
        ("turbine_daily_anomalies", False, 1),
        ("turbine_daily_summary", False, 3),
    ]


def test_catalog_and_warehouse_reads_stay_consistent_when_location_changes(
    spark, tmp_path
):
    old_df, new_df = (
        create_df(spark, "measurement_date date, n int", [(timestamp_at(24).date(), n)])
        for n in (1, 4)
    )
    first, second = (
        Warehouse(spark, str(tmp_path / folder), "moved") for folder in "ab"
    )
    first.replace("figures", old_df)
    with pytest.raises(ValueError, match="another folder"):
        second.replace_dates("figures", new_df, SECOND_DAY_CONFIG.period)
    second.replace("figures", new_df)
    catalog_df = spark.table("moved.figures")
    assert values(catalog_df, "n") == values(second.read("figures"), "n") == [(4,)]
    with pytest.raises(ValueError, match="another folder"):
        first.read("figures")


def test_job_publishes_four_queryable_tables(spark, tmp_path, caplog):
    path = write_csv(
        tmp_path / "in" / "week.csv", [*build_fleet_records(4), record(0, turbine="x")]
    )
    with caplog.at_level(logging.INFO, "windrow"):
        run(spark, path, warehouse=Warehouse(spark, str(tmp_path), "end_to_end"))
    expected = {
        "cleaned_measurements": 9 * 2 * 24,
        "turbine_daily_summary": 9 * 2,
        "turbine_daily_anomalies": 2,
        "rejected_records": 1,
    }
    for table, row_count in expected.items():
        assert spark.table(f"end_to_end.{table}").count() == row_count
        assert f"end_to_end.{table}: {row_count} rows" in caplog.text
        partition_cols = [
            c.name
            for c in spark.catalog.listColumns(f"end_to_end.{table}")
            if c.isPartition
        ]
        assert partition_cols == (
            [] if table == "rejected_records" else ["measurement_date"]
        )


def test_rerun_overwrites_tables_even_if_dropped_from_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "forgetful")
    records = raw(spark, *build_fleet_records(4))
    publish(process(records), warehouse)
    spark.sql("DROP TABLE forgetful.turbine_daily_summary")
    publish(process(records, SECOND_DAY_CONFIG), warehouse)
    assert values(table_counts(warehouse), "row_count", "date_partitions") == [
        (0, 0),
        (1, 1),
        (9, 1),
        (9 * 24, 1),
    ]


def test_partition_overwrite_keeps_other_dates_and_removes_stale_anomalies(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "corrected")
    publish(process(raw(spark, *build_fleet_records(4))), warehouse)
    spark.sql("DROP TABLE corrected.turbine_daily_summary")
    corrected_path = write_csv(
        tmp_path / "in" / "corrected.csv", build_fleet_records(1)
    )
    for _ in range(2):
        run(spark, corrected_path, SECOND_DAY_CONFIG, warehouse, keep_other_dates=True)
        summary = spark.table("corrected.turbine_daily_summary").filter(
            "turbine_id = 1"
        )
        assert values(summary, "window_start", "avg_power_output_mw") == [
            (timestamp_at(0), 4),
            (timestamp_at(24), 1),
        ]
        anomalies = spark.table("corrected.turbine_daily_anomalies")
        assert values(anomalies, "window_start") == [(timestamp_at(0),)]
        assert warehouse.read("turbine_daily_anomalies").count() == 1


@pytest.mark.parametrize("name", ["", "1st", "a.b", "a b", "a`; --", "a\n", "../up"])
def test_rejects_unsafe_identifiers_before_writing(spark, tmp_path, name):
    with pytest.raises(ValueError, match="database"):
        Warehouse(spark, str(tmp_path), name)
    with pytest.raises(ValueError, match="table"):
        Warehouse(spark, str(tmp_path)).replace(name, create_df(spark, "n int", []))
    assert not list(tmp_path.iterdir())


def test_cli_publishes_tables_and_cleans_up_checkpoints(tmp_path):
    write_csv(tmp_path / "in" / "week.csv", build_fleet_records(4))
    environment = os.environ | {
        "PYTHONPATH": str(Path(windrow.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell",
    }
    command = [
        sys.executable,
        "-m",
        "windrow",
        "--input",
        "in/*.csv",
        "--warehouse-dir",
        "out",
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
    assert "wind_energy.turbine_daily_anomalies: 2 rows" in result.stderr
    assert len(list((tmp_path / "out" / "wind_energy.db").iterdir())) == 4
    assert (tmp_path / "shared").exists()
    assert not any(path.is_file() for path in (tmp_path / "shared").rglob("*"))
