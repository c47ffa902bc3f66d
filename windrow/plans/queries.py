"""Entry points that run the batch jobs and their stages on the input tables in a data directory.

Jobs that write tables use a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from windrow.config import JobConfig
from windrow.feed import DATE_COL, DIRECTION, HOURLY_FEED, POWER, SOURCE_COL, SPEED
from windrow.functions.expressions import date_literal, named_columns, text
from windrow.operators.impute import TIERS, compute_fill_values, count_slots_by_tier
from windrow.operators.standardize import rejected_rows, standardize
from windrow.operators.summary import summarize_fleet
from windrow.plans import cleaning
from windrow.plans.backfill import backfill
from windrow.plans.file_load import FileLoader
from windrow.plans.late_data import upsert_late_readings, find_restatements
from windrow.plans.publish import (
    ANOMALIES_TABLE,
    CLEANED_TABLE,
    REJECTED_TABLE,
    SUMMARY_TABLE,
    publish,
    run,
    table_counts,
)
from windrow.plans.schemas import VERDICT_COLUMNS
from windrow.plans.variants import clean_live_feed, clean_with_model_limits
from windrow.runtime import new_temp_path
from windrow.sources.csv_files import read_csv, unpack_archive
from windrow.sources.folders import children
from windrow.sources.tables import read_raw, read_table
from windrow.sources.warehouse import Warehouse

MARCH = JobConfig(start_date="2024-03-01", end_date="2024-03-31")
LEAP_WEEK = JobConfig(start_date="2024-02-26", end_date="2024-03-03")
LATE_DAYS = JobConfig(start_date="2024-02-24", end_date="2024-02-26")
CUSTOM_LIMITS = JobConfig(
    max_wind_speed_mps=30,
    rated_power_mw=6,
    anomaly_threshold=1.5,
    end_date="2024-04-02",
)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived CSV files as raw string records, each with its source file name."""
    return read_csv(spark, unpack_to_landing_folder(spark, data_dir), full_paths=False)


def standardize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw record into typed columns, keeping the original strings."""
    return standardize(read_raw(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return records with an invalid timestamp or turbine ID, including the reason."""
    warehouse = _new_warehouse(spark)
    rejected_df = rejected_rows(standardize_readings(spark, data_dir))
    warehouse.replace(REJECTED_TABLE, rejected_df, by_date=False)
    return warehouse.read(REJECTED_TABLE)


def valid_readings_in_range(
    spark: SparkSession, data_dir: str, config: JobConfig = LEAP_WEEK
) -> DataFrame:
    """Return typed readings with a valid key in the configured date range, before cleaning."""
    return cleaning.valid_readings(read_raw(spark, data_dir), config).select(
        *HOURLY_FEED.fields, SOURCE_COL
    )


def turbine_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turbines and date range that a run would cover."""
    return cleaning.summarize_run_extent(
        cleaning.valid_readings(read_raw(spark, data_dir))
    )


def dedupe_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete reading per turbine and timestamp."""
    return cleaning.best_readings(read_raw(spark, data_dir))


def sanitize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, then null and flag out-of-range and unparseable values."""
    return cleaning.dedupe_and_sanitize(read_raw(spark, data_dir))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per turbine and hour, with gaps flagged but not imputed."""
    return cleaning.build_grid(read_raw(spark, data_dir), with_flags=False).slots()


def imputation_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-, turbine- and fleet-level fill values for each turbine-day."""
    labels = {SPEED.name: "speed", DIRECTION.name: "direction", POWER.name: "power"}
    return compute_fill_values(
        cleaning.build_grid(read_raw(spark, data_dir))
    ).selectExpr(
        DATE_COL,
        "turbine_id",
        *(
            f"{tier}_{name} AS {tier}_{label}"
            for tier in TIERS
            for name, label in labels.items()
        ),
    )


def imputation_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours observed and the hours imputed by each tier, per date and measure."""
    grid = cleaning.build_grid(
        read_raw(spark, data_dir), only=HOURLY_FEED.measures, with_flags=False
    )
    return count_slots_by_tier(grid)


def cleaned_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled, imputed hourly series with quality flags."""
    return cleaning.build_cleaned_readings(read_raw(spark, data_dir))


def cleaned_approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned series, using approximate turbine and fleet medians."""
    return cleaning.build_cleaned_readings(
        read_raw(spark, data_dir), JobConfig(approximate_medians=True)
    )


def registry_limits_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned series, using each turbine model's speed and power limits."""
    return clean_with_model_limits(
        read_raw(spark, data_dir),
        read_table(spark, data_dir, "turbines"),
        read_table(spark, data_dir, "turbine_models"),
    )


def ten_minute_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the live messages into a gap-filled ten-minute series."""
    return clean_live_feed(read_table(spark, data_dir, "live_readings"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return power statistics and completeness for each turbine-day."""
    return cleaning.summarize_daily_power(read_raw(spark, data_dir))


def daily_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each turbine-day against the fleet for that date."""
    return cleaning.daily_scores(read_raw(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return only the anomalous turbine-days."""
    warehouse = _new_warehouse(spark)
    anomalies_df = daily_anomaly_scores(spark, data_dir).filter("is_anomaly")
    warehouse.replace(ANOMALIES_TABLE, anomalies_df)
    return warehouse.read(ANOMALIES_TABLE)


def fleet_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet power output, completeness and anomaly direction counts per date."""
    return summarize_fleet(daily_anomaly_scores(spark, data_dir))


def custom_limits_run(
    spark: SparkSession, data_dir: str, config: JobConfig = CUSTOM_LIMITS
) -> DataFrame:
    """Return scores and outlier counts using custom limits, anomaly threshold and date range."""
    grid = cleaning.build_grid(read_raw(spark, data_dir), config, only=[SPEED, POWER])
    outlier_count_expr = f"count_if({SPEED.outlier_flag})"
    return cleaning.score_grid(
        grid, config, wind_speed_outliers=outlier_count_expr
    ).select(
        DATE_COL,
        "turbine_id",
        "records_observed",
        "wind_speed_outliers",
        "power_outliers_cleaned",
        "avg_power_output_mw",
        "anomaly_z_score",
        "lower_anomaly_bound_mw",
        "upper_anomaly_bound_mw",
        "is_anomaly",
        "anomaly_direction",
    )


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job on the archived CSV files and return the published summary."""
    warehouse = _new_warehouse(spark)
    run(
        spark,
        unpack_to_landing_folder(spark, data_dir),
        warehouse=warehouse,
        full_paths=False,
    )
    return warehouse.read(SUMMARY_TABLE)


def folder_tree_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on `<date>/<name>/readings.csv` and return each published hour's source path."""
    archive_df = read_table(spark, data_dir, "csv_files")
    warehouse = _new_warehouse(spark)
    root = unpack_archive(
        archive_df, new_temp_path(spark, "tree"), "{date}/{name}/readings.csv"
    )
    globs = [
        f"{root}/{day}/*/readings.csv"
        for day in children(spark, root)
        if day[0].isdigit()
    ]
    run(spark, globs or root, warehouse=warehouse)
    relative_path_expr = (
        f"substring_index({SOURCE_COL}, {text(f'/{posixpath.basename(root)}/')}, -1)"
    )
    return warehouse.read(CLEANED_TABLE).select(
        *HOURLY_FEED.key,
        DATE_COL,
        *named_columns(source_path=relative_path_expr),
        "is_gap_filled",
    )


def publish_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables from the loaded readings and return row and partition counts."""
    warehouse = _new_warehouse(spark)
    publish(cleaning.process(read_raw(spark, data_dir)), warehouse)
    return table_counts(warehouse)


def monthly_run(
    spark: SparkSession, data_dir: str, config: JobConfig = MARCH
) -> DataFrame:
    """Publish the four tables for one month of a longer history and return its summary."""
    warehouse = _new_warehouse(spark)
    publish(cleaning.process(read_raw(spark, data_dir), config), warehouse)
    return warehouse.read(SUMMARY_TABLE)


def replace_days(
    spark: SparkSession, data_dir: str, config: JobConfig = LATE_DAYS
) -> DataFrame:
    """Publish all dates, reprocess a date range with late data, and return the anomaly results."""
    warehouse = _new_warehouse(spark)
    raw_df = read_raw(spark, data_dir)
    combined_df = raw_df.unionByName(
        read_table(spark, data_dir, "late_readings").drop("batch_no")
    )
    publish(cleaning.process(raw_df), warehouse)
    publish(cleaning.process(combined_df, config), warehouse, only=config.period)
    return warehouse.read(SUMMARY_TABLE).select(*VERDICT_COLUMNS)


def late_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each late batch in order and return the stored, deduplicated readings."""
    late_df = read_table(spark, data_dir, "late_readings")
    table = upsert_late_readings(
        read_raw(spark, data_dir), late_df, new_temp_path(spark, "late-batches")
    )
    return table.read().drop(DATE_COL)


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turbine-days added or changed by late-arriving data."""
    return find_restatements(
        read_raw(spark, data_dir), read_table(spark, data_dir, "late_readings")
    )


def weekly_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history week by week and return the stored anomaly results."""
    scores_table = backfill(read_raw(spark, data_dir), new_temp_path(spark, "backfill"))
    return scores_table.read().select("week_start", *VERDICT_COLUMNS)


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and load the archived files one delivery date at a time, and return the ledger."""
    archive_df = read_table(spark, data_dir, "csv_files")
    work_dir = new_temp_path(spark, "file-load")
    loader = FileLoader(spark, work_dir)
    for (day,) in sorted(
        archive_df.selectExpr("to_date(delivered_at)").distinct().collect()
    ):
        daily_files_df = archive_df.filter(
            f"to_date(delivered_at) = {date_literal(day)}"
        )
        loader.load_new_files(
            unpack_archive(daily_files_df, f"{work_dir}/landing"), day
        )
    return loader.ledger.read().drop("batch_id")


def unpack_to_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack all archived CSV files into a new landing directory and return its path."""
    return unpack_archive(
        read_table(spark, data_dir, "csv_files"), new_temp_path(spark, "landing")
    )


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_temp_path(spark, "warehouse"))
