"""Incremental daily anomaly scoring over a stream of raw records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sort_array

from windrow.config import DEFAULT_CONFIG, JobConfig, Period
from windrow.feed import DATE_COL, POWER
from windrow.functions.expressions import named_columns
from windrow.operators.grid import Grid, pack_days
from windrow.operators.impute import (
    impute_slots,
    has_day_fill_values,
    with_day_fill_values,
)
from windrow.operators.medians import exact_medians
from windrow.operators.summary import TURBINE_DAY_KEY, score_days, summarize_days
from windrow.plans import schemas
from windrow.plans.publish import ANOMALIES_TABLE, SUMMARY_TABLE
from windrow.runtime import run_concurrently, materialize, force_shuffle_join
from windrow.sources.stored import IncomingBatch, PartitionedTable, MergeOnReadTable
from windrow.streaming.job import StreamJob
from windrow.streaming.readings import DeduplicatedReadings

_TURBINE_STATE_SCHEMA = (
    "turbine_id int, powers array<struct<value: double, n: bigint>>, measured_dates array<date>, "
    "median double"
)


class DailyScores(StreamJob):
    """Keeps `summary` and `anomalies` equal to a batch run over all records seen so far.

    A new value can change a median, which affects every day imputed from it. The job therefore
    maintains power value counts per turbine and for the fleet, to compute medians without scanning
    the history. Each batch rescores only the dates it changes or adds, plus those on which a
    turbine whose median changed has no measured power. The date range in `config` is ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: JobConfig = DEFAULT_CONFIG
    ) -> None:
        super().__init__(spark, folder)
        self.config = config
        self.best = DeduplicatedReadings(spark, folder, config)
        self.summary = PartitionedTable(
            spark, f"{folder}/{SUMMARY_TABLE}", schemas.SCORES_SCHEMA
        )
        self.anomalies = PartitionedTable(
            spark, f"{folder}/{ANOMALIES_TABLE}", schemas.SCORES_SCHEMA
        )
        self._feed = config.feed.only(POWER)
        self._days = MergeOnReadTable(
            spark, f"{folder}/days", schemas.PACKED_POWER_SCHEMA, key=TURBINE_DAY_KEY
        )
        unpartitioned_table = partial(MergeOnReadTable, spark, partition=None)
        self._turbines = unpartitioned_table(
            f"{folder}/turbines", _TURBINE_STATE_SCHEMA, key=["turbine_id"]
        )
        self._fleet = unpartitioned_table(
            f"{folder}/fleet", "value double, n bigint", key=["value"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch, update the turbine-days and medians, and rescore the affected dates."""
        upserted_df = self.best.merge(batch_df, batch_id)
        changed_days = IncomingBatch.of(
            upserted_df.select(*TURBINE_DAY_KEY).distinct(), TURBINE_DAY_KEY
        )
        if not changed_days.count:
            return
        updated_df = self._count_powers(self._repack(changed_days, batch_id), batch_id)
        previous_fleet_median, fleet_median = self._fleet_medians(batch_id)
        median_changed_df = self._moved_turbines(
            updated_df, previous_fleet_median != fleet_median
        )

        stored_dates = self._days.partitions()
        all_dates = _date_range(stored_dates)
        changed_dates = changed_days.partitions
        added_dates = all_dates - _date_range(stored_dates - changed_dates)
        self._score(
            changed_dates
            | added_dates
            | _unmeasured_dates(median_changed_df, all_dates),
            fleet_median,
        )

    def result(self) -> DataFrame:
        """Return the anomaly result for every turbine-day."""
        return self.summary.read().select(*schemas.VERDICT_COLUMNS)

    def _repack(self, changed_days: IncomingBatch, batch_id: int) -> DataFrame:
        """Repack the changed turbine-days; return new rows with `sign` 1 and old rows with -1."""
        # If none of the dates were packed before, all their readings belong to changed days.
        key_filter = (
            changed_days.matches_in
            if changed_days.partitions & self._days.partitions()
            else None
        )
        readings_df = self.best.readings.versions(
            changed_days.partitions, narrow=key_filter
        )
        power_df = readings_df.select(
            *self._feed.key, DATE_COL, POWER.name, POWER.outlier_flag
        )
        packed_df = pack_days(power_df, self._feed, gathered=True)
        days_df = materialize(packed_df.withColumn("readings", sort_array("readings")))
        existing_df = self._days.open(
            changed_days.partitions, batch_id, changed_days.matches_in
        )
        self._days.revise(existing_df, days_df, batch_id)
        return days_df.withColumn("sign", lit(1)).union(
            existing_df.select(*days_df.columns, lit(-1))
        )

    def _count_powers(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        """Apply signed turbine-day deltas to the value counts; return the turbines that changed."""
        values_df = deltas_df.selectExpr(
            "turbine_id", "explode(readings.power_output) AS value", "sign AS n"
        )
        values_df = values_df.filter("value IS NOT NULL")
        dates_df = deltas_df.selectExpr(
            "turbine_id", DATE_COL, "if(power_output_tally > 0, sign, 0) AS n"
        )

        incoming = IncomingBatch.of(
            deltas_df.select("turbine_id").distinct(), ["turbine_id"], None
        )
        existing_df = self._turbines.open(None, batch_id, incoming.matches_in)
        state_df = _build_turbine_state(
            values_df.union(existing_df.selectExpr("turbine_id", "inline(powers)")),
            dates_df.union(
                existing_df.selectExpr("turbine_id", "explode(measured_dates)", "1")
            ),
        )
        updated_df, _ = run_concurrently(
            self.spark,
            partial(self._turbines.revise, existing_df, state_df, batch_id),
            partial(
                self._fleet.upsert, _sum_by_value(values_df), batch_id, _sum_by_value
            ),
        )
        previous_medians_df = existing_df.selectExpr(
            "turbine_id", "struct(median) AS before"
        )
        return updated_df.join(previous_medians_df, "turbine_id", "left")

    def _fleet_medians(self, batch_id: int) -> tuple[float | None, float | None]:
        """Return the fleet median before and after a batch."""
        counts_df = self._fleet.read().withColumn("is_after", lit(True))
        counts_df = counts_df.union(
            self._fleet.read(before=batch_id).withColumn("is_after", lit(False))
        )
        medians = dict(
            exact_medians(
                counts_df.filter("n > 0"), ["is_after"], "value", weight="n"
            ).collect()
        )
        return medians.get(False), medians.get(True)

    def _moved_turbines(
        self, updated_df: DataFrame, fleet_median_changed: bool
    ) -> DataFrame:
        """Return `measured_dates` for turbines that are new or whose imputation median changed."""
        median_changed_df = updated_df.filter("NOT before <=> struct(median)").select(
            "measured_dates"
        )
        if not fleet_median_changed:
            return median_changed_df
        return median_changed_df.union(
            self._turbines.read().filter("median IS NULL").select("measured_dates")
        )

    def _score(self, dates: set[str], fleet_median: float | None) -> None:
        medians_df = self._turbines.read().selectExpr(
            "turbine_id", f"median AS turbine_{POWER.name}"
        )
        grid = Grid(
            self._feed, self._days.read(dates), Period.parse(min(dates), max(dates))
        )
        calendar_df = grid.calendar(medians_df, unless=has_day_fill_values(grid))
        calendar_df = calendar_df.filter(col(DATE_COL).cast("string").isin(dates))
        fleet_median_col = lit(fleet_median).cast("double").alias(f"fleet_{POWER.name}")
        imputed_df = impute_slots(
            grid, with_day_fill_values(grid, calendar_df).select("*", fleet_median_col)
        )
        scores_df = score_days(
            materialize(summarize_days(imputed_df)), self.config.anomaly_threshold
        )
        run_concurrently(
            self.spark,
            partial(self.summary.put, scores_df),
            partial(self.anomalies.put, scores_df.filter("is_anomaly"), covering=dates),
        )


def _sum_by_value(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("value").agg(*named_columns(n="sum(n)"))


def _build_turbine_state(values_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Aggregate signed counts into one row per turbine. Each has at most one value per hour."""
    power_counts_df = (
        values_df.groupBy("turbine_id", "value")
        .agg(*named_columns(n="sum(n)"))
        .filter("n > 0")
        .groupBy("turbine_id")
        .agg(
            *named_columns(
                powers="sort_array(collect_list(struct(value, n)))", total="sum(n)"
            )
        )
    )
    sorted_values_expr = (
        "flatten(transform(powers, power -> array_repeat(power.value, int(power.n))))"
    )
    return (
        dates_df.groupBy(*TURBINE_DAY_KEY)
        .agg(*named_columns(n="sum(n)"))
        .groupBy("turbine_id")
        .agg(
            *named_columns(
                measured_dates=f"sort_array(collect_list(if(n > 0, {DATE_COL}, NULL)))"
            )
        )
        .join(force_shuffle_join(power_counts_df), "turbine_id", "left")
        .select(
            "*",
            *named_columns(median=f"get({sorted_values_expr}, int((total - 1) DIV 2))"),
        )
    )


def _date_range(dates: set[str]) -> set[str]:
    return (
        set(map(str, Period.parse(min(dates), max(dates)).dates())) if dates else set()
    )


def _unmeasured_dates(turbines_df: DataFrame, dates: set[str]) -> set[str]:
    """Return the subset of `dates` on which at least one of the turbines has no measured power."""
    explode_expr = (
        "explode(array_append(CAST(measured_dates AS ARRAY<STRING>), 'any')) AS day"
    )
    counts = dict(turbines_df.selectExpr(explode_expr).groupBy("day").count().collect())
    return {day for day in dates if counts.get(day) != counts.get("any")}
