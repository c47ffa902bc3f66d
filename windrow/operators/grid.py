"""Build the dense time grid of every entity, date and slot.

The grid is stored as one row per entity and day, with that day's readings packed into an array.
Missing days and fill values are added at that grain, and slots are exploded only in the last
step. The dense series is therefore never joined, and arrays are bounded by the slots in one day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType

from windrow.config import ALL_DATES, Period
from windrow.feed import DATE_COL, HOURLY_FEED, Feed, Measure
from windrow.functions.angles import vector_sum
from windrow.functions.expressions import date_literal, named_columns, struct
from windrow.functions.times import DAY, to_micros
from windrow.operators.standardize import filter_to_period
from windrow.runtime import (
    materialize_lookup,
    materialize_with_metrics,
    force_shuffle_join,
    configure_session,
)

# Sorting this many exploded slots, as a partitioned write does, takes about 250 MB.
SLOTS_PER_TASK = 1_500_000


def tally(measure: Measure) -> str:
    """Return the column name for a measure's daily value count, or vector sum if circular."""
    return f"{measure.name}_tally"


def pack_days(
    readings: DataFrame,
    feed: Feed = HOURLY_FEED,
    also_by: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrame:
    """Aggregate uniquely keyed readings into one row per entity, date and `also_by` columns.

    The `readings` array holds the non-key columns of readings aligned exactly to a slot. Off-grid
    readings are excluded, but their entity and date still get a row. Set `gathered` if the input
    is already partitioned using its date column, to avoid another shuffle.
    """
    slot = f"int(pmod(unix_micros({feed.time}), {to_micros(DAY)}) DIV {to_micros(feed.step)})"
    keys = (*feed.key, *also_by)
    payload = {
        name: f"`{name}`" for name in readings.columns if name not in (*keys, DATE_COL)
    }
    reading = struct(slot=slot, **payload)
    daily_aggs = {
        tally(measure): (
            vector_sum(measure.name) if measure.circular else f"count({measure.name})"
        )
        for measure in feed.measures
    }
    masked = {name: f"if({feed.is_on_slot}, {name}, NULL)" for name in feed.names}
    date = {DATE_COL: DATE_COL if gathered else f"to_date({feed.time})"}
    return (
        readings.select(*keys, *named_columns(**(date | payload | masked)))
        .groupBy(feed.entity, DATE_COL, *also_by)
        .agg(
            *named_columns(
                readings=f"collect_list(if({feed.is_on_slot}, {reading}, NULL))",
                **daily_aggs,
            )
        )
    )


def to_struct_of_arrays(days: DataFrame) -> DataFrame:
    """Convert `readings` to a struct of arrays, which compresses better than an array of structs.

    `readings.<field>` resolves to the same array in both layouts.
    """
    arrays = {name: f"readings.`{name}`" for name in _reading_field_names(days)}
    return days.withColumn("readings", expr(struct(**arrays)))


def explode_readings(days: DataFrame) -> DataFrame:
    """Explode to one row per reading, with its `slot`, its other fields and the daily columns."""
    exploded = days.selectExpr("*", "posexplode(readings.slot) AS (reading, slot)")
    fields = {
        name: f"readings.`{name}`[reading]"
        for name in _reading_field_names(days)
        if name != "slot"
    }
    return exploded.select("*", *named_columns(**fields)).drop("readings", "reading")


def _reading_field_names(days: DataFrame) -> list[str]:
    data_type = days.schema["readings"].dataType
    return (
        data_type.elementType if isinstance(data_type, ArrayType) else data_type
    ).names


@dataclass(frozen=True)
class Grid:
    """Packed daily readings, plus the entities and date range that the dense grid must cover.

    `span` has both bounds set, or is None if the grid has no dates. `roster` has one row per
    entity and may include extra columns; if omitted, the entities are taken from `days`.
    """

    feed: Feed
    days: DataFrame
    span: Period | None
    roster: DataFrame | None = None

    @classmethod
    def of(
        cls,
        readings: DataFrame,
        feed: Feed = HOURLY_FEED,
        period: Period = ALL_DATES,
        roster: DataFrame | None = None,
    ) -> Grid:
        """Pack and materialize sanitized readings, inferring missing `period` bounds from them."""
        configure_session(readings.sparkSession)
        return cls.of_days(
            pack_days(filter_to_period(readings, period, feed), feed),
            feed,
            period,
            roster,
        )

    @classmethod
    def of_days(
        cls,
        days: DataFrame,
        feed: Feed = HOURLY_FEED,
        period: Period = ALL_DATES,
        roster: DataFrame | None = None,
    ) -> Grid:
        """Build a grid like `of`, from days that are already packed and filtered to the period."""
        days, bounds = materialize_with_metrics(
            to_struct_of_arrays(days), start=f"min({DATE_COL})", end=f"max({DATE_COL})"
        )
        start = period.start or bounds["start"]
        end = period.end or bounds["end"]
        return cls(feed, days, Period(start, end) if start and end else None, roster)

    @property
    def carried(self) -> list[str]:
        """The payload column names of each packed reading."""
        return [name for name in _reading_field_names(self.days) if name != "slot"]

    @property
    def slots_per_entity(self) -> int:
        """The maximum number of readings per entity in this grid."""
        return len(self.span.dates()) * self.feed.slots_per_day if self.span else 0

    def entities(self) -> DataFrame:
        """Return one row per entity in the grid."""
        return (
            self.days.select(self.feed.entity).distinct()
            if self.roster is None
            else self.roster
        )

    def calendar(
        self, per_entity: DataFrame | None = None, unless: str | None = None
    ) -> DataFrame:
        """Return one row per entity and date, with null `readings` on missing days.

        `per_entity` supplies extra columns and must have one row for each entity in `days`. These
        columns may be left null on days matching the SQL predicate `unless`, so that days needing
        no enrichment can bypass the shuffle.
        """
        entity = self.feed.entity
        span = self.span or ALL_DATES
        if per_entity is None:
            entities = self.entities()
        elif self.roster is None:
            entities = per_entity
        else:
            entities = self.roster.join(per_entity, entity, "left")
        dates = f"sequence({date_literal(span.start)}, {date_literal(span.end)})"
        date_spine = entities.selectExpr("*", f"explode({dates}) AS {DATE_COL}")
        unless = "true" if per_entity is None else unless
        has_roster_cols = self.roster is not None and self.roster.columns != [entity]
        if unless is None or has_roster_cols or self.span is None:
            return date_spine.join(
                force_shuffle_join(self.days), [entity, DATE_COL], "left"
            )

        flagged = self.days.select("*", *named_columns(is_ready=f"({unless}) IS TRUE"))
        payload_cols = self.days.drop(entity, DATE_COL).columns
        masked = flagged.withColumns(
            {c: expr(f"if(is_ready, NULL, `{c}`)") for c in payload_cols}
        )
        joined = date_spine.join(force_shuffle_join(masked), [entity, DATE_COL], "left")
        ready_days = flagged.filter(f"is_ready AND {span.contains(DATE_COL)}")
        if self.roster is not None:
            unmatched_entities = (
                self.days.select(entity).distinct().join(self.roster, entity, "anti")
            )
            ready_days = ready_days.join(
                materialize_lookup(unmatched_entities), entity, "anti"
            )
        remaining_days = joined.filter("is_ready IS NOT TRUE")
        return remaining_days.unionByName(ready_days, allowMissingColumns=True).drop(
            "is_ready"
        )

    def readings(self) -> DataFrame:
        """Return only the slots that have a reading. This requires no join."""
        exploded = explode_readings(
            self.days.select(self.feed.entity, DATE_COL, "readings")
        )
        payload_cols = (f"`{name}`" for name in self.carried)
        return exploded.selectExpr(
            self._slot_time, DATE_COL, self.feed.entity, *payload_cols
        )

    def slots(
        self, calendar: DataFrame | None = None, gathered: bool = False
    ) -> DataFrame:
        """Return one row per calendar slot, with its reading (or nulls) and `is_gap_filled`.

        If `gathered`, rows are repartitioned for a date-partitioned write. The shuffle runs before
        the explode, because one array per column compresses better than individual rows.
        """
        calendar = self.calendar() if calendar is None else calendar
        internal_cols = {"readings", *map(tally, self.feed.measures)}
        daily_cols = [
            f"`{name}`"
            for name in calendar.columns
            if name not in {DATE_COL, *internal_cols}
        ]
        payload_cols = [f"`{name}`" for name in self.carried]
        days = calendar.selectExpr(
            DATE_COL,
            *daily_cols,
            "readings.slot AS filled",
            *(f"readings.{name}" for name in payload_cols),
        )
        exploded = (self._gather_dates(days) if gathered else days).selectExpr(
            "*", f"explode(sequence(0, {self.feed.slots_per_day - 1})) AS slot"
        )
        indexed = exploded.selectExpr(
            "*", "int(coalesce(array_position(filled, slot), 0)) - 1 AS reading"
        )
        return indexed.selectExpr(
            self._slot_time,
            DATE_COL,
            *daily_cols,
            *(f"get({name}, reading) AS {name}" for name in payload_cols),
            "reading < 0 AS is_gap_filled",
        )

    def _gather_dates(self, days: DataFrame) -> DataFrame:
        """Repartition by date, combining small dates and splitting large ones across partitions.

        Partitions are sized by slot count: an empty day takes few bytes but explodes to as many
        rows as any other.
        """
        num_dates = self.slots_per_entity // self.feed.slots_per_day
        slots_per_date = max(self.entities().count(), 1) * self.feed.slots_per_day
        num_buckets = ceil(slots_per_date / SLOTS_PER_TASK)
        dates_per_task = max(SLOTS_PER_TASK // slots_per_date, 1)
        parallelism = days.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            ceil(num_dates * num_buckets / dates_per_task), parallelism
        )
        bucket_id = f"unix_date({DATE_COL}) * {num_buckets}L + pmod(hash({self.feed.entity}), {num_buckets})"
        return days.repartitionById(
            num_partitions, expr(f"int(pmod({bucket_id}, {num_partitions}))")
        )

    @property
    def _slot_time(self) -> str:
        epoch_micros = f"unix_date({DATE_COL}) * {to_micros(DAY)}L + slot * {to_micros(self.feed.step)}L"
        return f"timestamp_micros({epoch_micros}) AS {self.feed.time}"
