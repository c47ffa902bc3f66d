"""Parquet tables with idempotent writes for restartable jobs.

Each table supports a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, lit, map_from_arrays, struct

from windrow.feed import DATE_COL
from windrow.functions.expressions import named_columns, text
from windrow.runtime import (
    run_concurrently,
    fits_broadcast,
    materialize,
    materialize_with_metrics,
)
from windrow.sieve import split_by_bloom_filter
from windrow.sources.folders import children, exists

# Sorted files are queried by key range, and a Parquet page is the smallest unit that can be read.
_SORTED_PAGE_ROWS = 2000


def distinct_partition_values(df: DataFrame, partition: str = DATE_COL) -> set[str]:
    """Return the distinct values of a partition column, formatted as in folder names."""
    values_df = df.select(partition).distinct().selectExpr(f"string({partition})")
    return {value for (value,) in values_df.collect()}


@dataclass(frozen=True)
class IncomingBatch:
    """Incoming `rows`, with the partitions and value ranges used to prune lookups on `columns`."""

    rows: DataFrame
    columns: Sequence[str]
    count: int
    partitions: set[str] | None
    ranges: str

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], partition: str | None = DATE_COL
    ) -> IncomingBatch:
        """Materialize `df`, collecting its partition values and the min and max of `columns`."""
        bound_exprs = {
            f"{agg}_{c}": f"string({agg}({c}))"
            for c in columns
            for agg in ("min", "max")
        }
        partitions_expr = f"array_join(collect_set(string({partition or 'NULL'})), ' ')"
        materialized_df, metrics = materialize_with_metrics(
            df, count="count(*)", partitions=partitions_expr, **bound_exprs
        )
        predicates = [
            f"{c} BETWEEN {text(metrics[f'min_{c}'])} AND {text(metrics[f'max_{c}'])}"
            for c in columns
            if metrics["count"]
        ]
        partitions = set(metrics["partitions"].split()) if partition else None
        return cls(
            materialized_df,
            columns,
            metrics["count"],
            partitions,
            " AND ".join(predicates) or "false",
        )

    def matches_in(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows that match this batch. Range predicate pushdown skips most others."""
        keys_df = self.rows.select(*self.columns)
        candidates_df = stored_df.filter(self.ranges)
        if fits_broadcast(keys_df, self.count):
            keys_df = broadcast(keys_df)
        else:
            candidates_df, _ = split_by_bloom_filter(candidates_df, keys_df)
        return candidates_df.join(keys_df, list(self.columns), "semi")


@dataclass(frozen=True)
class _ParquetFolder:
    spark: SparkSession
    path: str
    schema: str
    partition: str | None = DATE_COL

    def partitions(self) -> set[str]:
        """Return the partition values that have a folder."""
        return self._values(self.path, self.partition)

    def partitions_from(self, dates: Collection[str]) -> set[str]:
        """Return the partitions on or after the earliest of `dates`, or none if `dates` is empty."""
        return {value for value in self.partitions() if dates and value >= min(dates)}

    def _values(self, folder: str, column: str) -> set[str]:
        names = children(self.spark, folder)
        return {
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        }

    def _read(self, schema: str, partitions: Collection[str] | None) -> DataFrame:
        """Read the requested partitions without listing the rest of the table."""
        folders = (
            [self.path]
            if partitions is None
            else map(self._folder_of, sorted(partitions))
        )
        return self._read_folders(schema, [f for f in folders if exists(self.spark, f)])

    def _read_folders(self, schema: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._no_rows(schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _no_rows(self, schema: str) -> DataFrame:
        empty_df = self.spark.sql(
            f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))"
        )
        return empty_df.limit(0)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(self._no_rows(self.schema).schema)

    def _folder_of(self, partition: str) -> str:
        return f"{self.path}/{self.partition}={partition}"

    def _overwrite_partitions(
        self,
        df: DataFrame,
        *partition_cols: str,
        order: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
        balanced_df = (
            df if gathered else df.hint("rebalance", *filter(None, [self.partition]))
        )
        sorted_df = balanced_df.sortWithinPartitions(*partition_cols, *order)
        writer = sorted_df.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        if order:
            writer.option("parquet.page.row.count.limit", _SORTED_PAGE_ROWS)
        writer.parquet(self.path, mode="overwrite")


class PartitionedTable(_ParquetFolder):
    """A plain Parquet table that is updated by overwriting whole partitions."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions. A table that was never written reads as empty."""
        return self._read(self.schema, partitions)

    def put(
        self, df: DataFrame, covering: Collection[str] = (), gathered: bool = False
    ) -> set[str]:
        """Overwrite the partitions present in `df`, which must not derive from this table.

        Partitions in `covering` that receive no rows are truncated and returned. Set `gathered` to
        skip the shuffle when `df` is already clustered by the partition column.
        """
        empty_partitions = (
            set(covering) - distinct_partition_values(df, self.partition)
            if covering
            else set()
        )
        for folder in map(self._folder_of, empty_partitions):
            if exists(self.spark, folder):
                self._no_rows(self.schema).drop(self.partition).write.parquet(
                    folder, "overwrite"
                )
        self._overwrite_partitions(self._conform(df), self.partition, gathered=gathered)
        return empty_partitions


class BatchLog(_ParquetFolder):
    """A plain, append-only Parquet table. Replaying a batch overwrites the previous attempt.

    Rows are partitioned by `partition` and `batch_id`. A partitioned log expects a replayed batch
    to have the same rows, as streaming micro-batches do; with `partition=None` they may differ.
    """

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        single_file: bool = False,
        order: Sequence[str] = (),
    ) -> None:
        """Append a batch. Use `single_file` to write a small, unpartitioned batch atomically."""
        df = self._conform(df)
        if self.partition is None:
            repartitioned_df = (
                df.repartition(1) if single_file else df.hint("rebalance")
            )
            repartitioned_df.write.parquet(
                f"{self.path}/batch_id={batch_id}", mode="overwrite"
            )
        else:
            batch_df = df.selectExpr("*", f"{batch_id}L AS batch_id")
            self._overwrite_partitions(
                batch_df, self.partition, "batch_id", order=order
            )

    def append_unseen(self, df: DataFrame, key: list[str], batch_id: int) -> DataFrame:
        """Deduplicate on `key`, then append and return the rows not seen in earlier batches.

        Duplicates must share a partition. Keys that increase over time are very cheap to check.
        """
        incoming = IncomingBatch.of(df.dropDuplicates(key), key, self.partition)
        existing_df = self.read(incoming.partitions).filter(f"batch_id < {batch_id}")
        new_df = incoming.rows.join(incoming.matches_in(existing_df), key, "anti")
        self.append(new_df, batch_id, order=key)
        return self.read_batch(incoming.partitions, batch_id)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions, including the `batch_id` column."""
        return self._read(f"{self.schema}, batch_id bigint", partitions)

    def read_batch(self, partitions: Collection[str], batch_id: int) -> DataFrame:
        """Read the rows that one batch appended to the given partitions."""
        return self.read([f"{value}/batch_id={batch_id}" for value in partitions]).drop(
            "batch_id"
        )


@dataclass(frozen=True)
class MergeOnReadTable(_ParquetFolder):
    """A table with one row per `key`. Batches write only changed rows; use `read` to merge them.

    A changed row stores the batch ID of its previous version in `replaces`, and reads filter out
    superseded versions. Batches must arrive in ascending order, and the last may be replayed. A key
    must stay in one partition. A partition with more than `max_batches` batches is compacted into a
    new `generation` folder. Older generations are never read again; the table's owner removes them.
    """

    key: Sequence[str] = field(kw_only=True)
    max_batches: int = 32

    def read(
        self, partitions: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally as they were `before` a given batch."""
        return self.versions(partitions, before).drop("batch_id")

    def versions(
        self,
        partitions: Collection[str] | None = None,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Like `read`, plus each row's `batch_id`. `narrow` must keep all or none of a key's versions."""
        histories = self._histories(partitions, before)
        metadata_schema = (
            "replaces bigint, is_withdrawn boolean, generation int, batch_id bigint"
        )

        def read_changelog(folders: list[str]) -> DataFrame:
            df = self._read_folders(f"{self.schema}, {metadata_schema}", folders)
            return narrow(df) if narrow else df

        current_df = read_changelog(
            [f for folders in histories for f in folders]
        ).filter("NOT is_withdrawn")
        # Skip each partition's first batch, which has no earlier versions to supersede.
        if delta_folders := [f for folders in histories for f in folders[1:]]:
            updates_df = read_changelog(delta_folders).filter("replaces IS NOT NULL")
            superseded_df = updates_df.select(
                *self.key, *named_columns(batch_id="replaces")
            )
            candidates_df, unaffected_df = (
                (current_df, current_df.limit(0))
                if narrow
                else split_by_bloom_filter(current_df, superseded_df)
            )
            current_df = unaffected_df.unionByName(
                candidates_df.join(superseded_df, superseded_df.columns, "anti")
            )
        return current_df.select(*self._no_rows(self.schema).columns, "batch_id")

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Upsert rows with unique keys, and return those that were inserted or changed.

        If given, `resolve` handles conflicts: it receives the union of the incoming and matching
        stored rows and returns one row per key. Set `gathered` to skip the shuffle on an initial
        load that is already range-partitioned by partition column and key.
        """
        df = self._conform(df)
        if not exists(self.spark, self.path):
            self._write(_as_first_version(df), lit(0), batch_id, gathered)
            return self.read()
        incoming = IncomingBatch.of(df, self.key, self.partition)
        existing_df = self.open(incoming.partitions, batch_id, incoming.matches_in)
        combined_df = incoming.rows.unionByName(existing_df.drop("batch_id"))
        return self.revise(
            existing_df, resolve(combined_df) if resolve else incoming.rows, batch_id
        )

    def open(
        self,
        partitions: Collection[str] | None,
        batch_id: int,
        narrow: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Compact partitions as needed, then load the stored rows that a batch will `revise`."""
        scopes = [None] if self.partition is None else [[value] for value in partitions]
        run_concurrently(
            self.spark, *(partial(self._compact, scope, batch_id) for scope in scopes)
        )
        existing_df = self.versions(partitions, batch_id, narrow)
        # Spark optimizes away joins to a known-empty DataFrame, but a checkpoint would prevent that.
        return (
            materialize(existing_df)
            if any(self._histories(partitions, batch_id))
            else existing_df
        )

    def revise(
        self, existing_df: DataFrame, desired_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Replace the rows in `existing_df` with `desired_df`; return inserted and changed rows."""
        key = list(self.key)
        desired_df = self._conform(desired_df)
        row_struct = struct(*desired_df.columns)
        old_df = existing_df.select(
            *key, row_struct.alias("old"), col("batch_id").alias("replaces")
        )
        joined_df = old_df.join(
            desired_df.select(*key, row_struct.alias("new")), key, "full"
        )
        changes = joined_df.filter("NOT old <=> new").select(
            "replaces",
            *named_columns(is_withdrawn="new IS NULL", row="coalesce(new, old)"),
        )
        changes = IncomingBatch.of(
            changes.select("row.*", "replaces", "is_withdrawn"), [], self.partition
        )
        if changes.count:
            self._append(changes.rows, batch_id, changes.partitions)
        return changes.rows.filter("NOT is_withdrawn").select(*desired_df.columns)

    def _append(
        self, changes_df: DataFrame, batch_id: int, partitions: Collection[str] | None
    ) -> None:
        generations = [lit(self._batches(root)[0]) for root in self._homes(partitions)]
        if self.partition is None:
            generation = generations[0]
        else:
            generation_by_partition = map_from_arrays(
                lit(sorted(partitions)), array(generations)
            )
            generation = generation_by_partition[col(self.partition).cast("string")]
        self._write(changes_df, generation, batch_id)

    def _compact(self, partition: list[str] | None, batch_id: int) -> None:
        """Compact into a new generation if needed. Safe to interrupt: its one batch commits atomically."""
        generation, batches = self._batches(*self._homes(partition))
        if len(batches) > self.max_batches and batch_id not in batches:
            snapshot_df = _as_first_version(self.read(partition))
            self._write(snapshot_df, lit(generation + 1), max(batches))

    def _write(
        self,
        changes_df: DataFrame,
        generation: Column,
        batch_id: int,
        gathered: bool = False,
    ) -> None:
        output_df = changes_df.withColumns(
            {"generation": generation, "batch_id": lit(batch_id)}
        )
        partition_cols = filter(None, [self.partition, "generation", "batch_id"])
        self._overwrite_partitions(
            output_df, *partition_cols, order=self.key, gathered=gathered
        )

    def _histories(
        self, partitions: Collection[str] | None, before: int | None
    ) -> list[list[str]]:
        """List each partition's batch folders, oldest first, optionally only `before` a batch."""
        partition_batches = (
            sorted(self._batches(root)[1].items()) for root in self._homes(partitions)
        )
        return [
            [f for n, f in batches if before is None or n < before]
            for batches in partition_batches
        ]

    def _homes(self, partitions: Collection[str] | None) -> list[str]:
        """Return the root folders of all or selected partitions, or the table path if unpartitioned."""
        if self.partition is None:
            return [self.path]
        values = self.partitions() if partitions is None else partitions
        return list(map(self._folder_of, sorted(values)))

    def _batches(self, root: str) -> tuple[int, dict[int, str]]:
        """Return the latest non-empty generation and its mapping of batch ID to folder."""
        for generation in sorted(
            map(int, self._values(root, "generation")), reverse=True
        ):
            folder = f"{root}/generation={generation}"
            if batch_ids := self._values(folder, "batch_id"):
                return generation, {
                    int(batch_id): f"{folder}/batch_id={batch_id}"
                    for batch_id in batch_ids
                }
        return 0, {}


def _as_first_version(df: DataFrame) -> DataFrame:
    return df.select("*", *named_columns(replaces="bigint(NULL)", is_withdrawn="false"))
