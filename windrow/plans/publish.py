"""The end-to-end job, from CSV files to four published tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from windrow.config import DEFAULT_CONFIG, JobConfig, Period
from windrow.feed import DATE_COL
from windrow.functions.expressions import named_columns, explode_cases, text
from windrow.plans.cleaning import Result, process
from windrow.runtime import run_concurrently
from windrow.sources.csv_files import read_csv
from windrow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Names of the published tables.
CLEANED_TABLE = "cleaned_measurements"
SUMMARY_TABLE = "turbine_daily_summary"
ANOMALIES_TABLE = "turbine_daily_anomalies"
REJECTED_TABLE = "rejected_records"


def run(
    spark: SparkSession,
    paths: str | Sequence[str],
    config: JobConfig = DEFAULT_CONFIG,
    warehouse: Warehouse | None = None,
    keep_other_dates: bool = False,
    full_paths: bool = True,
) -> Result:
    """Process CSV files, directories or globs; given a warehouse, publish and log the row counts.

    Publishing fully overwrites the tables. With `keep_other_dates` it overwrites only the run's
    date partitions, which requires both a start and an end date. `source_file` holds each file's
    path, to distinguish files with the same name in different directories, or just the file name
    if `full_paths` is false.
    """
    if keep_other_dates and not config.period.is_closed:
        raise ValueError("keeping other dates needs both a start date and an end date")
    result = process(read_csv(spark, paths, full_paths=full_paths), config)
    if warehouse is not None:
        publish(result, warehouse, config.period if keep_other_dates else None)
        for table, row_count, partition_count in table_counts(warehouse).collect():
            log.info(
                "%s.%s: %d rows, %d date partitions",
                warehouse.database,
                table,
                row_count,
                partition_count,
            )
    return result


def publish(result: Result, warehouse: Warehouse, only: Period | None = None) -> None:
    """Write a run's outputs to the warehouse using `publish_tables`."""
    outputs = result.cleaned_by_date, result.anomaly_scores, result.rejected
    publish_tables(warehouse, *outputs, only, gathered=True)


def publish_tables(
    warehouse: Warehouse,
    cleaned_df: DataFrame,
    scores_df: DataFrame,
    rejected_df: DataFrame,
    only: Period | None = None,
    gathered: bool = False,
) -> None:
    """Overwrite the four tables, or just their date partitions in the closed period `only`.

    The summary table gets all of `scores_df`, and the anomaly table the rows where `is_anomaly` is
    true; no other column is required. Rejected records have no reliable date, so their table is
    unpartitioned and always fully overwritten. Set `gathered` if `cleaned_df` is already
    partitioned by date, to write it without repartitioning.
    """
    overwrite = (
        warehouse.replace
        if only is None
        else partial(warehouse.replace_dates, period=only)
    )
    run_concurrently(
        warehouse.spark,
        partial(overwrite, CLEANED_TABLE, cleaned_df, gathered=gathered),
        partial(overwrite, SUMMARY_TABLE, scores_df),
        partial(overwrite, ANOMALIES_TABLE, scores_df.filter("is_anomaly")),
        partial(warehouse.replace, REJECTED_TABLE, rejected_df, by_date=False),
    )


def column_counts(warehouse: Warehouse) -> DataFrame:
    """Return the partition flag, row count and non-null count per published table and column."""

    def profile_columns(table: str) -> DataFrame:
        df = warehouse.table(table)
        partition_cols = warehouse.partition_columns(table)
        column_metrics = {
            column: {
                "is_partition": str(column in partition_cols),
                "row_count": "count(*)",
                "non_null_count": f"count(`{column}`)",
            }
            for column in df.columns
        }
        return df.select(
            *named_columns(table_name=text(table)),
            explode_cases("column_name", column_metrics),
        )

    return _union_table_reports(warehouse, profile_columns)


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows and non-empty date partitions of each published table."""

    def profile_table(table: str) -> DataFrame:
        partition_count_expr = (
            "0L" if table == REJECTED_TABLE else f"count(DISTINCT {DATE_COL})"
        )
        aggregates = named_columns(
            table_name=text(table),
            row_count="count(*)",
            date_partitions=partition_count_expr,
        )
        return warehouse.read(table).agg(*aggregates)

    return _union_table_reports(warehouse, profile_table)


def _union_table_reports(
    warehouse: Warehouse, build_report: Callable[[str], DataFrame]
) -> DataFrame:
    tasks = (
        partial(build_report, table)
        for table in (CLEANED_TABLE, SUMMARY_TABLE, ANOMALIES_TABLE, REJECTED_TABLE)
    )
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, *tasks))
