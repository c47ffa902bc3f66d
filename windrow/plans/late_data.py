"""Upserts and restatements for data that arrives after its dates were processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from windrow.feed import DATE_COL, HOURLY_FEED, POWER
from windrow.functions.expressions import double, named_columns
from windrow.operators.dedupe import keep_best
from windrow.operators.grid import Grid, to_struct_of_arrays
from windrow.operators.standardize import rejected_rows, standardize, with_date
from windrow.operators.summary import TURBINE_DAY_KEY
from windrow.plans import schemas
from windrow.plans.cleaning import (
    dedupe_by_turbine_day,
    best_readings,
    build_grid,
    sanitize_and_pack_days,
    score_grid,
    valid_readings,
)
from windrow.runtime import run_concurrently
from windrow.sieve import split_by_bloom_filter
from windrow.sources.folders import PersistentFlag
from windrow.sources.stored import BatchLog, MergeOnReadTable

# The initial load's batch ID sorts before any 32-bit `batch_no`.
_INITIAL_BATCH_ID = -(2**31) - 1

# Daily means within this tolerance are treated as equal.
_MEAN_TOLERANCE_MW = 1e-9


def upsert_late_readings(
    raw_df: DataFrame, late_df: DataFrame, output_dir: str
) -> MergeOnReadTable:
    """Write deduplicated `raw_df` to `output_dir`, then upsert `late_df` by ascending `batch_no`.

    A late row replaces a stored row only if it ranks higher in deduplication order, so the result
    matches loading all rows at once. Each batch writes only its inserts and updates, and
    quarantines rows with invalid keys. Completed steps are recorded and skipped on rerun.
    """
    spark = raw_df.sparkSession
    table = MergeOnReadTable(
        spark,
        f"{output_dir}/best_readings",
        schemas.READINGS_SCHEMA,
        key=HOURLY_FEED.key,
    )
    quarantine = BatchLog(
        spark, f"{output_dir}/quarantine", schemas.QUARANTINE_SCHEMA, partition=None
    )

    initial_load_done = PersistentFlag(spark, f"{output_dir}/finished/initial_load")
    if not initial_load_done.is_set():
        table.upsert(
            best_readings(raw_df, gathered=True), _INITIAL_BATCH_ID, gathered=True
        )
        initial_load_done.set()

    for (batch_no,) in sorted(late_df.select("batch_no").distinct().collect()):
        batch_done = PersistentFlag(spark, f"{output_dir}/finished/batch_{batch_no}")
        if batch_done.is_set():
            continue
        batch_df = late_df.filter(f"batch_no = {batch_no}").drop("batch_no")
        run_concurrently(
            spark,
            partial(
                table.upsert,
                with_date(best_readings(batch_df)),
                batch_no,
                resolve=keep_best,
            ),
            partial(quarantine.append, rejected_rows(standardize(batch_df)), batch_no),
        )
        batch_done.set()
    return table


def find_restatements(raw_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Return the turbine-days that `late_df` adds, reclassifies or updates with new values.

    Only turbine-days that may have late rows are deduplicated again. All are rescored, because
    changes propagate to other turbines and dates through medians and fleet statistics.
    """
    old_grid = build_grid(raw_df, only=[POWER])
    valid_late_df = with_date(valid_readings(late_df.select(*raw_df.columns)))
    affected_keys_df = valid_late_df.select(*TURBINE_DAY_KEY)
    candidates_df, _ = split_by_bloom_filter(
        with_date(valid_readings(raw_df)), affected_keys_df
    )
    _, unaffected_df = split_by_bloom_filter(old_grid.days, affected_keys_df)
    repacked_df = sanitize_and_pack_days(
        dedupe_by_turbine_day(candidates_df.unionByName(valid_late_df).drop(DATE_COL)),
        old_grid.feed,
    )
    new_days_df = unaffected_df.unionByName(to_struct_of_arrays(repacked_df))

    before_df, after_df = run_concurrently(
        raw_df.sparkSession,
        lambda: _prefixed_daily_metrics(old_grid, "old"),
        lambda: _prefixed_daily_metrics(
            Grid.of_days(new_days_df, old_grid.feed), "new"
        ),
    )
    mean_changed = (
        f"coalesce(abs(new_avg_power_mw - old_avg_power_mw) > {double(_MEAN_TOLERANCE_MW)}, "
        "NOT new_avg_power_mw <=> old_avg_power_mw)"
    )
    change_type_expr = (
        "CASE WHEN old_direction IS NULL THEN 'ADDED' "
        "WHEN new_direction <> old_direction THEN 'VERDICT' "
        f"WHEN new_records_observed <> old_records_observed OR {mean_changed} THEN 'VALUES' END"
    )
    metrics = ("records_observed", "avg_power_mw", "direction")
    return (
        after_df.join(before_df, TURBINE_DAY_KEY, "left")
        .select(
            DATE_COL,
            "turbine_id",
            *named_columns(change_type=change_type_expr),
            *(f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")),
        )
        .filter("change_type IS NOT NULL")
    )


def _prefixed_daily_metrics(grid: Grid, prefix: str) -> DataFrame:
    return score_grid(grid).selectExpr(
        *TURBINE_DAY_KEY,
        f"records_observed AS {prefix}_records_observed",
        f"avg_power_output_mw AS {prefix}_avg_power_mw",
        f"anomaly_direction AS {prefix}_direction",
    )
