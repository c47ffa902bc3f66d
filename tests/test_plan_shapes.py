"""Tests for physical plan properties that affect performance on large inputs."""

from __future__ import annotations

import re

import pytest

from tests.samples import raw, record, values
from windrow import JobConfig, Warehouse, process, publish
from windrow.operators.ranking import top_per_group
from windrow.plans import cleaning
from windrow.runtime import materialize_lookup
from windrow.sources.tables import read_raw


@pytest.fixture
def records(spark, data_dirs):
    return read_raw(spark, data_dirs["small"])


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_keys_are_parsed_once_and_unused_columns_are_pruned(records, plan_of):
    plan = plan_of(cleaning.valid_readings(records).select("turbine_id", "timestamp"))
    assert plan.count("try_cast") == 2
    assert "ReadSchema: struct<timestamp:string,turbine_id:string>" in plan


def test_duplicates_and_off_hour_rows_are_dropped_before_single_shuffle(
    records, plan_of
):
    _, map_side = plan_of(cleaning.hourly_readings(records)).split("Exchange")
    assert "partial_min" in map_side
    assert re.search(r"Filter .*% 3600000000", map_side)


def test_dense_series_is_exploded_last_without_rescanning_input(records, plan_of):
    plan = plan_of(cleaning.build_cleaned_readings(records))
    post_explode_plan = plan[: plan.index("Generate explode")]
    assert not re.search("Exchange|Join", post_explode_plan)
    assert not re.search("FileScan|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize("config", [JobConfig(), JobConfig(start_date="2024-03-04")])
def test_process_and_publish_scan_input_once(spark, tmp_path, config):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    input_df = raw(
        spark, record(0), record(-24, 2), *[record(0, "x", power="-0.0")] * 2
    )
    warehouse = Warehouse(spark, str(tmp_path), "scanned_once")
    publish(
        process(input_df.mapInArrow(count_rows, input_df.schema), config), warehouse
    )
    assert rows_scanned.value == 4
    assert (
        str(values(warehouse.read("rejected_records"), "power_output"))
        == "[(-0.0,), (-0.0,)]"
    )
    assert set(values(warehouse.read("turbine_daily_summary"), "turbine_id")) == {
        (1,),
        (2,),
    }


def test_top_per_group_applies_limit_before_and_after_shuffle(records, plan_of):
    stages = plan_of(top_per_group(records, ["source_file"], "timestamp", 3)).split(
        "Exchange"
    )
    assert ["WindowGroupLimit" in stage for stage in stages] == [True, True]


@pytest.mark.parametrize(("rows", "is_broadcast"), [(1000, True), (2_000_000, False)])
def test_lookup_is_broadcast_only_when_small(spark, plan_of, rows, is_broadcast):
    joined_df = spark.range(10**10).join(materialize_lookup(spark.range(rows)), "id")
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
