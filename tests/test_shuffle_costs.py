"""Tests that readings are shuffled as few times as possible and derivable data is not shuffled."""

from __future__ import annotations

import re
from dataclasses import replace
from importlib import import_module

import pytest

from tests.samples import (
    HOURLY_SCHEMA,
    timestamp_at,
    create_df,
    raw,
    record,
    values,
    write_tables,
)
from windrow.config import JobConfig
from windrow.fleet.yields import compute_wake_deficits
from windrow.learning.wind_field import impute_wind_speeds
from windrow.operators.bundles import pack_rows, unpack_rows
from windrow.operators.gather import dedupe_within_batches
from windrow.operators.impute import compute_fill_values, count_slots_by_tier
from windrow.operators.proximity import SpatialGrid
from windrow.plans import cleaning, queries
from windrow.plans.variants import grid_with_model_limits
from windrow.quality.deliveries import find_conflicting_versions
from windrow.runtime import estimate_record_count
from windrow.sieve import split_by_bloom_filter
from windrow.sources.csv_files import read_csv
from windrow.sources.stored import IncomingBatch, MergeOnReadTable
from windrow.sources.tables import read_raw
from windrow.streaming.readings import DeduplicatedReadings

RECORDS = [record(hour, n, power=n) for hour in (0, 1, 1.5, 48) for n in (1, 2)]
TURBINES = [(1, 1, 1, 0, 0), (2, 1, 1, 0, 500)]

DEDUPLICATING_QUERIES = [
    "plans.late_data_restatement",
    "streaming.stream_daily_scores",
    "plans.late_batch_upsert",
    "learning.multivariate_reading_outliers",
    "plans.replace_days",
    "plans.publish_run_counts",
    "streaming.stream_best_readings",
    "anomalies.publish_caller_tables",
    "quality.neighbour_imputation",
    "plans.cleaned_approx_medians",
    "plans.registry_limits_run",
    "plans.cleaned_measurements",
    "plans.hourly_grid",
    "fleet.wake_losses",
    "plans.imputation_tiers",
    "plans.imputation_tier_counts",
    "learning.next_hour_power_forecast",
    "learning.learned_gap_completion",
    "plans.monthly_run",
]

PUBLISHING_QUERIES = [
    "plans.publish_run_counts",
    "anomalies.publish_caller_tables",
    "plans.monthly_run",
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written during a test."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(capture_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(capture_plan(df))))
    return plans


@pytest.fixture
def no_broadcasts(spark):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_value)


def measure_shuffle_writes(df, metric="shuffleRecordsWritten"):
    """Execute the DataFrame and sum `metric` over all shuffle exchanges in its plan."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return total


def test_days_are_deduplicated_and_packed_in_one_shuffle(spark, stored_plans):
    grid = cleaning.build_grid(raw(spark, *RECORDS, record(72.5, 3)))
    assert [plan.count("Exchange") for plan in stored_plans] == [1]
    assert (grid.readings().count(), grid.entities().count()) == (6, 3)
    assert grid.span.end == timestamp_at(72).date()


def test_dedupe_within_batches_merges_only_exact_duplicates(spark):
    power_expr = "array(0D, double('-0.0'), double('nan'), NULL)[int(id % 4)] AS power"
    deduped_df = dedupe_within_batches(
        spark.range(400, numPartitions=1).selectExpr(power_expr), "n"
    )
    assert sorted((str(power), n) for power, n in deduped_df.collect()) == [
        (power, 100) for power in ("-0.0", "0.0", "None", "nan")
    ]


@pytest.mark.parametrize(("words", "most"), [(1, 1000), (1024, 110)])
def test_bloom_filter_split_keeps_all_rows_and_matches_even_when_saturated(
    spark, words, most
):
    df = create_df(spark, "id int", [(n,) for n in range(1000)])
    candidates, unmatched = (
        values(part, "id")
        for part in split_by_bloom_filter(df, spark.range(100), words)
    )
    assert sorted(candidates + unmatched) == values(df, "id")
    assert candidates[:100] == [(n,) for n in range(100)] and len(candidates) <= most


def test_initial_load_shuffles_once_on_write_and_never_on_read(
    spark, tmp_path, stored_plans
):
    job = DeduplicatedReadings(spark, str(tmp_path))
    job.apply(raw(spark, *RECORDS, *RECORDS), 0)
    assert [plan.count("Exchange") for plan in stored_plans if "sha2" in plan] == [1]
    assert "Exchange" not in get_executed_plan(job.result())
    assert job.result().count() == len(RECORDS)


def test_stored_rows_unaffected_by_upsert_are_not_shuffled(
    spark, tmp_path, no_broadcasts
):
    table = MergeOnReadTable(
        spark, f"{tmp_path}/t", "id bigint, n int", partition=None, key=["id"]
    )
    updates_df = spark.range(0, 1000, 111).selectExpr("id", "1 AS n")
    table.upsert(spark.range(1000).selectExpr("id", "0 AS n"), 0)
    table.upsert(updates_df, 1)
    assert values(table.read(), "id", "n") == [
        (n, int(n % 111 == 0)) for n in range(1000)
    ]
    assert measure_shuffle_writes(table.read()) < 100
    assert (
        measure_shuffle_writes(
            IncomingBatch.of(updates_df, ["id"], None).matches_in(spark.range(1000))
        )
        < 100
    )


def test_days_imputed_from_own_readings_are_not_reshuffled(spark):
    records = [record(h, 1, h / 97, h / 7, h / 997) for h in range(1, 2400)]
    cleaned_df = cleaning.build_cleaned_readings(raw(spark, *records))
    assert measure_shuffle_writes(cleaned_df, "dataSize") < 10 * len(records)
    assert cleaned_df.filter("power_output IS NOT NULL").count() == 2400


def test_roster_determines_turbines_in_calendar(spark):
    grid = cleaning.build_grid(raw(spark, *RECORDS))
    calendar_df = replace(
        grid, roster=create_df(spark, "turbine_id int", [(2,), (3,)])
    ).calendar()
    assert values(calendar_df, "turbine_id") == [(2,)] * 3 + [(3,)] * 3


def test_version_count_shuffles_only_readings_with_duplicate_keys(spark, no_broadcasts):
    raw_df = raw(spark, *map(record, range(1000)), record(5, power=3), record(6))
    conflicts_df = find_conflicting_versions(cleaning.valid_readings(raw_df))
    assert measure_shuffle_writes(conflicts_df) < 100
    assert values(conflicts_df, "timestamp", "row_count", "version_count") == [
        (timestamp_at(5), 2, 2)
    ]


def test_nearest_neighbour_search_shuffles_candidates_once(spark):
    candidates_df = spark.range(1000).selectExpr(
        "id", "int(id * 400) AS east_m", "int(id % 2) AS north_m"
    )
    query_df = create_df(spark, "east_m int, north_m int", [(500, 0)])
    nearest_df = SpatialGrid.of(candidates_df).nearest(
        query_df, candidates_df, on=[], count=2, ties="id"
    )
    assert measure_shuffle_writes(nearest_df) < 1100
    assert values(nearest_df, "place", "id") == [(1, 1), (2, 2)]


def test_day_packing_reuses_registry_join_partitioning(
    spark, no_broadcasts, stored_plans
):
    turbines_df = create_df(spark, "turbines", [*TURBINES, (2**32 + 1, 1, 1)])
    models_df = create_df(spark, "turbine_models", [(1, "small", 1.5, 30.0)])
    grid = grid_with_model_limits(raw(spark, *RECORDS), turbines_df, models_df)
    assert "Exchange" not in stored_plans[0].partition("Join")[0]
    assert values(grid.readings(), "power_output") == [(None,)] * 3 + [(1.0,)] * 3


@pytest.mark.parametrize(("slots", "tasks_per_date"), [(24 * 400, 1), (24 * 20, 2)])
def test_dates_are_partitioned_by_slot_count_even_if_empty(
    spark, monkeypatch, slots, tasks_per_date
):
    monkeypatch.setattr("windrow.operators.grid.SLOTS_PER_TASK", slots)
    records = [record(hour, n, power=n / 10) for hour in (0, 48) for n in range(1, 41)]
    result = cleaning.process(raw(spark, *records))
    columns = result.cleaned.columns
    assert values(result.cleaned_by_date, *columns) == values(result.cleaned, *columns)
    partitions_df = result.cleaned_by_date.selectExpr(
        "measurement_date", "spark_partition_id()"
    )
    counts_df = partitions_df.distinct().groupBy("measurement_date").count()
    assert values(counts_df, "count") == [(tasks_per_date,)] * 3


def test_partial_percentile_sketches_are_not_shuffled(spark, stored_plans):
    cleaned_df = cleaning.build_cleaned_readings(
        raw(spark, *RECORDS), JobConfig(approximate_medians=True)
    )
    plans = "".join(stored_plans)
    assert "percentile_approx" in plans
    assert not re.search(r"Exchange.*\n.*partial_percentile_approx", plans)
    assert set(values(cleaned_df, "turbine_id", "power_output")) == {(1, 1.0), (2, 2.0)}


def test_stored_grid_has_low_size_overhead(spark):
    days_df = cleaning.build_grid(raw(spark, *map(record, range(2400)))).days
    assert measure_shuffle_writes(days_df.repartition(2), "dataSize") < 70 * 2400


def test_separately_stored_fields_are_realigned_by_slot(spark):
    records = [
        record(5, speed=None, file="b.csv"),
        record(2, power=None, file=None),
        record(24.5),
    ]
    grid = cleaning.build_grid(raw(spark, *records))
    assert grid.days.select("readings.*").columns == ["slot", *grid.carried]
    columns = "timestamp", "wind_speed", "power_output", "source_file"
    expected = [
        (timestamp_at(2), 8.0, None, None),
        (timestamp_at(5), None, 2.0, "b.csv"),
    ]
    assert values(grid.readings(), *columns) == expected
    assert values(grid.slots().filter("NOT is_gap_filled"), *columns) == expected
    assert (
        values(grid.slots().filter("is_gap_filled"), *columns[1:]) == [(None,) * 3] * 46
    )


def test_waked_and_free_stream_readings_are_joined_by_day(spark, no_broadcasts):
    readings = [
        (n, timestamp_at(hour), 8.0, 0.0, float(n))
        for hour in range(960)
        for n in (1, 2)
    ]
    models_df = create_df(spark, "turbine_models", [(1, "small", 4.0, 30.0)])
    deficits_df = compute_wake_deficits(
        create_df(spark, HOURLY_SCHEMA, readings),
        create_df(spark, "turbines", TURBINES),
        models_df,
    )
    assert measure_shuffle_writes(deficits_df) < 200
    columns = "turbine_id", "upwind_turbine_id", "compared_hours", "deficit"
    assert values(deficits_df, *columns) == [(1, 2, 960, 0.5)]


def test_pack_round_trip_preserves_duplicates_nulls_and_off_hour_timestamps(spark):
    timestamps = [
        timestamp_at(0),
        timestamp_at(0),
        timestamp_at(1.5),
        timestamp_at(23),
        timestamp_at(24),
        timestamp_at(-600_001),
        None,
    ]
    df = create_df(
        spark, HOURLY_SCHEMA, [(n, ts, n) for ts in timestamps for n in (1, None)]
    )
    restored_df = unpack_rows(pack_rows(df, "wind_speed"))
    assert values(restored_df, *df.columns) == values(df, *df.columns)


def test_daily_fill_values_join_calendar_without_shuffling_readings(spark):
    grid = cleaning.build_grid(raw(spark, *map(record, range(2400))))
    medians_df = compute_fill_values(grid).select("day_wind_speed", "day_power_output")
    assert measure_shuffle_writes(medians_df, "dataSize") < 8 * 2400
    assert values(medians_df, *medians_df.columns) == [(8.0, 2.0)] * 100


def test_imputation_tiers_are_counted_without_joining_readings(spark):
    counts_df = count_slots_by_tier(
        cleaning.build_grid(raw(spark, *map(record, range(1, 2400))))
    )
    totals_df = counts_df.selectExpr(
        "sum(observed) AS observed", "sum(from_day) AS from_day"
    )
    assert measure_shuffle_writes(totals_df, "dataSize") < 18 * 2400
    assert values(totals_df, "observed", "from_day") == [(3 * 2399, 3)]


def test_missing_speeds_are_joined_to_site_wind_by_day(spark, no_broadcasts):
    wind_series = [(timestamp_at(hour), float(hour % 17)) for hour in range(960)]
    readings = [(1, *sample) for sample in wind_series] + [
        (2, ts) for ts, _ in wind_series
    ]
    imputed_df = impute_wind_speeds(
        create_df(spark, HOURLY_SCHEMA, readings),
        create_df(spark, "turbines", TURBINES),
    )
    site_exchange = re.search(
        r"Exchange hashpartitioning\(site_id.*", get_executed_plan(imputed_df)
    )
    assert "timestamp" not in site_exchange.group()
    assert values(imputed_df, "timestamp", "estimated_wind_speed") == wind_series


@pytest.mark.parametrize("turbines", [40, 160])
def test_partition_size_stays_bounded_as_fleet_grows(
    spark, tmp_path, monkeypatch, turbines
):
    monkeypatch.setattr("windrow.operators.gather.RECORDS_PER_TASK", 500, raising=False)
    records = [
        record(hour, n, power=(n * 48 + hour) * 7919 % 50_000 / 10_000)
        for n in range(1, turbines + 1)
        for hour in range(48)
    ]
    raw_df = read_raw(spark, write_tables(tmp_path, raw_readings=records))
    grid, _ = cleaning.build_grid_and_rejects(
        raw_df, JobConfig(start_date=str(timestamp_at(0).date()))
    )
    partition_sizes = grid.readings().rdd.glom().map(len).collect()
    assert sum(partition_sizes) == len(records)
    assert max(partition_sizes) <= 1000


def test_record_count_is_estimated_from_file_sources_only(spark, tmp_path):
    lines = (f"{timestamp_at(hour)},1234,10.5,180,2.125\n" for hour in range(1000))
    (tmp_path / "a.csv").write_text("".join(lines))
    csv_df = read_csv(spark, str(tmp_path))
    in_memory_df = raw(spark, *RECORDS)
    assert estimate_record_count(in_memory_df) == 0
    assert 900 <= estimate_record_count(csv_df.unionByName(in_memory_df)) <= 1100


def test_hourly_grid_does_not_shuffle_outlier_flags_or_raw_text(
    spark, tmp_path, stored_plans
):
    # Synthetic data: conflicting versions, some with unparseable or out-of-range values.
    versions = [
        ("ERR", 2),
        (None, 2),
        ("", "2.0"),
        (None, 3),
        (99, None),
        (8, 1),
        (8, 4),
    ]
    records = [record(h, 1, v, 90, p) for h in range(7) for v, p in versions[: h + 1]]
    slots_df = queries.hourly_grid(spark, write_tables(tmp_path, raw_readings=records))
    assert not re.search(
        "raw_|_was_outlier", stored_plans[0].partition("MapInArrow")[0]
    )
    flagged_df = cleaning.build_grid(raw(spark, *records)).slots()
    assert values(slots_df, *slots_df.columns) == values(flagged_df, *slots_df.columns)


def test_tier_counts_pack_values_without_metadata_columns(
    spark, tmp_path, stored_plans
):
    records = [
        record(0, speed=None),
        record(24, speed=None, power=9),
        record(0, 2, None, 90, None),
    ]
    counts_df = queries.imputation_tier_counts(
        spark, write_tables(tmp_path, raw_readings=records)
    )
    pack_expr = re.search("collect_list.*", stored_plans[0]).group()
    assert not re.search("source_file|_was_outlier", pack_expr)
    assert [row[1:] for row in values(counts_df, *counts_df.columns)] == [
        ("power_output", 1, 23, 0, 24, 0),
        ("wind_direction", 2, 46, 0, 0, 0),
        ("wind_speed", 0, 0, 0, 0, 48),
        ("power_output", 0, 0, 24, 24, 0),
        ("wind_direction", 1, 23, 24, 0, 0),
        ("wind_speed", 0, 0, 0, 0, 48),
    ]


def test_days_imputed_from_own_readings_are_counted_map_side(spark):
    records = [record(24 * day) for day in range(3)]
    counts_df = count_slots_by_tier(cleaning.build_grid(raw(spark, *records)))
    assert re.search(
        r"if \(is_ready.*null else wind_speed_tally", get_executed_plan(counts_df)
    )
    assert set(values(counts_df, "observed", "from_day")) == {(1, 23)}
