"""Pipeline stages from raw string records to scored turbine-days, each usable on its own.

    raw -> valid -> deduplicated -> sanitized -> grid -> cleaned -> daily summary -> scores

Stages up to `dedupe_and_sanitize` are lazy. Building a grid reads and parses the input once and
materializes it in packed form, which all later stages reuse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from windrow.config import ALL_DATES, DEFAULT_CONFIG, JobConfig
from windrow.feed import DATE_COL, HOURLY_FEED, POWER, SOURCE_COL, Feed, Measure
from windrow.functions.expressions import named_columns, struct
from windrow.operators.dedupe import (
    dedupe_order,
    keep_best,
    nullify_redundant_text,
    value_tie_breakers,
)
from windrow.operators.gather import (
    mask_off_grid_readings,
    repartition_by_entity_day,
    repartition_by_key_range,
)
from windrow.operators.grid import Grid, pack_days
from windrow.operators.impute import impute, compute_required_fill_values
from windrow.operators.ranking import first_per_key
from windrow.operators.sanitize import sanitize
from windrow.operators.standardize import (
    has_invalid_key,
    rejected_rows,
    standardize,
    valid_rows,
    filter_to_period,
)
from windrow.operators.summary import score_days, summarize_days
from windrow.runtime import materialize


@dataclass(frozen=True)
class Result:
    """The outputs of one run, each computed on first access from a single pass over `raw`."""

    raw: DataFrame
    config: JobConfig

    @cached_property
    def _parsed(self) -> tuple[Grid, DataFrame]:
        return build_grid_and_rejects(self.raw, self.config)

    @cached_property
    def _calendar(self) -> DataFrame:
        return compute_required_fill_values(
            self._parsed[0], self.config.approximate_medians
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """One imputed and flagged row per turbine and hour."""
        return impute(self._parsed[0], calendar=self._calendar)

    @cached_property
    def cleaned_by_date(self) -> DataFrame:
        """The rows of `cleaned`, partitioned for writing to a date-partitioned table."""
        return impute(self._parsed[0], calendar=self._calendar, gathered=True)

    @cached_property
    def daily_summary(self) -> DataFrame:
        """Power statistics and completeness per turbine and date."""
        return materialize(summarize_days(self.cleaned))

    @property
    def anomaly_scores(self) -> DataFrame:
        """The daily summary with anomaly scores and classifications."""
        return score_days(self.daily_summary, self.config.anomaly_threshold)

    @property
    def anomalies(self) -> DataFrame:
        """The turbine-days flagged as anomalies."""
        return self.anomaly_scores.filter("is_anomaly")

    @property
    def rejected(self) -> DataFrame:
        """Records with an invalid key, regardless of the run's period."""
        return self._parsed[1]


def process(raw_df: DataFrame, config: JobConfig = DEFAULT_CONFIG) -> Result:
    """Clean, summarize and score raw string records without writing any tables."""
    return Result(raw_df, config)


def valid_readings(raw_df: DataFrame, config: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return typed rows with a valid key in the run's period, including duplicates."""
    return filter_to_period(valid_rows(standardize(raw_df)), config.period)


def best_readings(
    raw_df: DataFrame, config: JobConfig = DEFAULT_CONFIG, gathered: bool = False
) -> DataFrame:
    """Deduplicate valid rows by turbine and timestamp, keeping parsed values and raw strings.

    If `gathered` is set, add the date column and partition the rows for a date-partitioned write.
    """
    valid_df = valid_readings(raw_df, config)
    return keep_best(
        repartition_by_key_range(valid_df) if gathered else valid_df, gathered=gathered
    )


def dedupe_values(raw_df: DataFrame, config: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deduplicate more cheaply than `best_readings`, keeping only raw strings `sanitize` needs."""
    return keep_best(nullify_redundant_text(valid_readings(raw_df, config)))


def dedupe_by_turbine_day(valid_df: DataFrame, with_text: bool = True) -> DataFrame:
    """Deduplicate readings per time slot, adding the date and partitioning by turbine-day.

    Readings that are not on the hour collapse into one placeholder row per turbine-day. Raw
    strings (`with_text`) are only needed to compute outlier flags.
    """
    pruned_df = (
        nullify_redundant_text(valid_df)
        if with_text
        else valid_df.drop(*(m.raw for m in HOURLY_FEED.measures))
    )
    tie_breakers = None if with_text else value_tie_breakers()
    return keep_best(
        repartition_by_entity_day(mask_off_grid_readings(pruned_df)),
        tie_breakers=tie_breakers,
        gathered=True,
    )


def dedupe_and_sanitize(
    raw_df: DataFrame, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Deduplicate readings, then null and flag out-of-range values."""
    return sanitize(dedupe_values(raw_df, config), config.feed)


def hourly_readings(
    raw_df: DataFrame, config: JobConfig = DEFAULT_CONFIG, gathered: bool = False
) -> DataFrame:
    """Return the key and measure columns of sanitized readings that fall exactly on the hour.

    Setting `gathered` partitions by turbine-day, which halves the shuffle at the cost of a pass
    through Python workers.
    """
    feed = config.feed
    if gathered:
        hourly_df = sanitize(
            dedupe_by_turbine_day(
                valid_readings(raw_df, config).filter(feed.is_on_slot)
            ),
            feed,
        )
    else:
        hourly_df = dedupe_and_sanitize(raw_df, config).filter(feed.is_on_slot)
    return hourly_df.select(*feed.key, *feed.names)


def sanitize_and_pack_days(
    deduped_df: DataFrame,
    feed: Feed,
    with_source: bool = False,
    also_by: Sequence[str] = (),
    with_flags: bool = True,
) -> DataFrame:
    """Sanitize the output of `dedupe_by_turbine_day` and pack the feed's measures by turbine-day.

    Outlier flags and the source file are optionally included.
    """
    source_cols = [SOURCE_COL] if with_source else []
    flag_cols = (
        [measure.outlier_flag for measure in feed.measures] if with_flags else []
    )
    columns = [*feed.key, DATE_COL, *feed.names, *source_cols, *flag_cols, *also_by]
    return pack_days(
        sanitize(deduped_df, feed).select(*columns), feed, also_by, gathered=True
    )


def build_grid(
    raw_df: DataFrame,
    config: JobConfig = DEFAULT_CONFIG,
    only: Sequence[Measure] = (),
    with_flags: bool = True,
) -> Grid:
    """Build the hourly grid for a run. Passing `only` drops other measures and the source file.

    The grid includes every turbine with a valid row, even if it has none in the run's period.
    Outliers are always nulled, but only flagged if `with_flags` is set, which is more expensive.
    """
    if config.period != ALL_DATES:
        return build_grid_and_rejects(raw_df, config, only, with_flags)[0]
    feed = config.feed.only(*only) if only else config.feed
    deduped_df = dedupe_by_turbine_day(
        valid_readings(raw_df, config), with_text=with_flags
    )
    return Grid.of_days(
        sanitize_and_pack_days(
            deduped_df, feed, with_source=not only, with_flags=with_flags
        ),
        feed,
    )


def build_grid_and_rejects(
    raw_df: DataFrame,
    config: JobConfig = DEFAULT_CONFIG,
    only: Sequence[Measure] = (),
    with_flags: bool = True,
) -> tuple[Grid, DataFrame]:
    """Return the `build_grid` result and the rejected records from a single scan of the input.

    All records share one shuffle, pruned to the values needed downstream. Valid records in the
    run's period are deduplicated and packed. Those outside it keep only their turbine ID, for the
    roster. Rejected records keep only their raw strings and a duplicate count.
    """
    feed = config.feed.only(*only) if only else config.feed
    typed_df = standardize(raw_df)
    in_scope = f"NOT ({has_invalid_key()}) AND {config.period.contains(f'to_date({feed.time})')}"
    projections = {
        name: f"if({in_scope}, `{name}`, NULL)" for name in valid_rows(typed_df).columns
    } | {
        feed.entity: f"if({has_invalid_key()}, NULL, {feed.entity})",
        "rejected": f"if({has_invalid_key()}, {_raw_record_struct(raw_df)}, NULL)",
    }
    tagged_df = mask_off_grid_readings(
        nullify_redundant_text(typed_df.select(*named_columns(**projections)))
    )
    deduped_df = first_per_key(
        repartition_by_entity_day(tagged_df, also_by=["rejected"], count_as="folded"),
        [DATE_COL, *feed.key, "rejected"],
        dedupe_order(),
        copies="sum(if(rejected IS NULL, 0, folded))",
    )
    packed_df = sanitize_and_pack_days(
        deduped_df,
        feed,
        with_source=not only,
        also_by=["rejected", "copies"],
        with_flags=with_flags,
    )

    combined_grid = Grid.of_days(packed_df, feed, config.period)
    days_df = combined_grid.days.filter(f"{DATE_COL} IS NOT NULL").drop(
        "rejected", "copies"
    )
    roster_df = combined_grid.days.select(feed.entity).dropna().distinct()
    rejected_df = _explode_copies(combined_grid.days).select("rejected.*")
    grid = replace(
        combined_grid,
        days=days_df,
        roster=None if config.period == ALL_DATES else roster_df,
    )
    return grid, rejected_rows(standardize(rejected_df))


def _explode_copies(df: DataFrame, chunk_size: int = 65_536) -> DataFrame:
    """Repeat each row `copies` times, exploding in two stages to limit array size."""
    chunks_df = df.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(1, copies, {chunk_size})) AS first"
    )
    return chunks_df.selectExpr(
        "*", f"explode(sequence(first, least(first + {chunk_size - 1}, copies)))"
    )


def _raw_record_struct(raw_df: DataFrame) -> str:
    """Return SQL that rebuilds a standardized record's original columns as a struct."""
    return struct(
        **{
            n: f"raw_{n}" if n in HOURLY_FEED.fields else f"`{n}`"
            for n in raw_df.columns
        }
    )


def build_cleaned_readings(
    raw_df: DataFrame, config: JobConfig = DEFAULT_CONFIG, only: Sequence[Measure] = ()
) -> DataFrame:
    """Build the gap-filled, imputed hourly series for all measures, or those in `only`."""
    return impute(build_grid(raw_df, config, only), config.approximate_medians)


def summarize_daily_power(
    raw_df: DataFrame, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the daily summary, skipping the unused wind measures."""
    return summarize_days(build_cleaned_readings(raw_df, config, only=[POWER]))


def daily_scores(raw_df: DataFrame, config: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compute the daily summary with anomaly scores, skipping the unused wind measures."""
    return score_grid(build_grid(raw_df, config, only=[POWER]), config)


def score_grid(
    grid: Grid, config: JobConfig = DEFAULT_CONFIG, **extra_aggregates: str
) -> DataFrame:
    """Impute, summarize and score a grid that includes the power measure."""
    summary_df = summarize_days(
        impute(grid, config.approximate_medians), **extra_aggregates
    )
    return score_days(materialize(summary_df), config.anomaly_threshold)


def summarize_run_extent(valid_df: DataFrame) -> DataFrame:
    """Return each turbine's row count and time range, along with the grid's overall date range."""
    turbine_stats_df = materialize(
        valid_df.groupBy("turbine_id").agg(
            *named_columns(
                valid_rows="count(*)",
                first_seen="min(timestamp)",
                last_seen="max(timestamp)",
            )
        )
    )
    return turbine_stats_df.withColumns(
        {
            "grid_start": turbine_stats_df.selectExpr(
                "to_date(min(first_seen))"
            ).scalar(),
            "grid_end": turbine_stats_df.selectExpr("to_date(max(last_seen))").scalar(),
        }
    )
