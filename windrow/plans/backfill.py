"""Backfill historical anomaly scores in independent weekly runs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from windrow.config import DEFAULT_CONFIG, JobConfig, Period
from windrow.feed import DATE_COL, POWER
from windrow.functions.expressions import date_literal, named_columns
from windrow.functions.times import DAY, WEEK, week_start
from windrow.operators.grid import Grid
from windrow.plans import schemas
from windrow.plans.cleaning import (
    dedupe_by_turbine_day,
    sanitize_and_pack_days,
    score_grid,
    valid_readings,
)
from windrow.runtime import run_concurrently, materialize_with_metrics
from windrow.sources.folders import PersistentFlag
from windrow.sources.stored import PartitionedTable


def backfill(
    raw_df: DataFrame,
    output_dir: str,
    config: JobConfig = DEFAULT_CONFIG,
    max_concurrent_weeks: int = 6,
) -> PartitionedTable:
    """Score the full history by week (Monday to Sunday) and write it to a table in `output_dir`.

    Every turbine appears in every week, and each week is imputed from its own readings only. The
    input is parsed once and staged in weekly partitions, so each run reads only its own partition.
    Reruns skip completed weeks and overwrite partially written ones. The date range in `config`
    is ignored.
    """
    spark = raw_df.sparkSession
    feed = config.feed.only(POWER)
    staging_schema = f"{schemas.PACKED_POWER_SCHEMA}, week_start date"
    staging_table = PartitionedTable(
        spark, f"{output_dir}/staged", staging_schema, "week_start"
    )
    scores_table = PartitionedTable(
        spark, f"{output_dir}/scores", f"week_start date, {schemas.SCORES_SCHEMA}"
    )

    staging_done = PersistentFlag(spark, f"{output_dir}/finished/staging")
    if not staging_done.is_set():
        packed_df = sanitize_and_pack_days(
            dedupe_by_turbine_day(valid_readings(raw_df)), feed
        )
        staging_table.put(
            packed_df.select("*", *named_columns(week_start=week_start(DATE_COL)))
        )
        staging_done.set()

    turbines_df, week_range = materialize_with_metrics(
        staging_table.read()
        .groupBy("turbine_id")
        .agg(*named_columns(first_week="min(week_start)", last_week="max(week_start)")),
        start="min(first_week)",
        end="max(last_week)",
    )

    def score_week(monday: date) -> None:
        week_done = PersistentFlag(spark, f"{output_dir}/finished/week_{monday}")
        if week_done.is_set():
            return
        week = Period(monday, monday + WEEK - DAY)
        grid = Grid(
            feed,
            staging_table.read([str(monday)]),
            week,
            turbines_df.select("turbine_id"),
        )
        scores_table.put(
            score_grid(grid, config).select(
                "*", *named_columns(week_start=date_literal(monday))
            )
        )
        week_done.set()

    mondays = (
        Period(**week_range).dates()[:: WEEK // DAY] if week_range["start"] else []
    )
    run_concurrently(
        spark,
        *(partial(score_week, day) for day in mondays),
        at_once=max_concurrent_weeks,
    )
    return scores_table
