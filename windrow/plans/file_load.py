"""Incremental, exactly-once loading of delivered CSV files."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from windrow.functions.expressions import named_columns
from windrow.operators.standardize import (
    has_invalid_key,
    rejected_rows,
    standardize,
    valid_rows,
    with_date,
)
from windrow.plans import schemas
from windrow.runtime import cached, run_concurrently
from windrow.sources.csv_files import delivered_name, read_csv_by_names
from windrow.sources.folders import file_names
from windrow.sources.stored import BatchLog

_LEDGER_SCHEMA = (
    "file_name string, load_date date, valid_rows bigint, rejected_rows bigint, "
    "first_reading timestamp, last_reading timestamp"
)


class FileLoader:
    """Maintains `readings`, `quarantine` and a `ledger` of loaded files as tables in `output_dir`.

    A load is committed by its ledger entry, which is written last as a single file. If a load
    fails before that, the next one reuses its ID and overwrites any partial output. Only about
    `files_per_load` file names are held in memory at a time, however many files have landed.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, files_per_load: int = 20_000
    ) -> None:
        self.spark = spark
        self.files_per_load = files_per_load
        make_batch_log = partial(BatchLog, spark, partition=None)
        self.readings = make_batch_log(
            f"{output_dir}/readings", schemas.READINGS_SCHEMA
        )
        self.quarantine = make_batch_log(
            f"{output_dir}/quarantine", schemas.QUARANTINE_SCHEMA
        )
        self.ledger = make_batch_log(f"{output_dir}/ledger", _LEDGER_SCHEMA)

    def load_new_files(self, landing_dir: str, load_date: date) -> int:
        """Load the files in `landing_dir` that are not yet in the ledger and return their count."""
        ledger_df = self.ledger.read()
        (load_id,) = ledger_df.selectExpr("coalesce(max(batch_id) + 1, 0)").first()
        pending_files = self._waiting(landing_dir, ledger_df)
        loaded_count = 0
        while names := list(islice(pending_files, self.files_per_load)):
            self._load(landing_dir, names, load_id, load_date)
            load_id = load_id + 1
            loaded_count = loaded_count + len(names)
        return loaded_count

    def _waiting(self, landing_dir: str, ledger_df: DataFrame) -> Iterator[str]:
        """Yield file names missing from the ledger, paging through a single directory listing."""
        listing = file_names(self.spark, landing_dir)
        while page := list(islice(listing, self.files_per_load)):
            ledger_keys = list(map(delivered_name, page))
            candidates_df = ledger_df.filter(
                ledger_df.file_name.between(min(ledger_keys), max(ledger_keys))
            )
            matched_df = candidates_df.join(
                broadcast(self._table_of(page)), "file_name", "semi"
            )
            loaded_keys = set(
                matched_df.select("file_name").toArrow()["file_name"].to_pylist()
            )
            yield from (
                name for name, key in zip(page, ledger_keys) if key not in loaded_keys
            )

    def _table_of(self, names: list[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"file_name": list(map(delivered_name, names))})
        )

    def _load(
        self, landing_dir: str, names: list[str], load_id: int, load_date: date
    ) -> None:
        raw_df = read_csv_by_names(self.spark, landing_dir, names)
        with cached(standardize(raw_df)) as typed_df:
            run_concurrently(
                self.spark,
                partial(self.readings.append, with_date(valid_rows(typed_df)), load_id),
                partial(self.quarantine.append, rejected_rows(typed_df), load_id),
            )
            entries_df = _build_ledger_rows(self._table_of(names), typed_df)
            entries_df = entries_df.withColumn("load_date", lit(load_date))
            self.ledger.append(entries_df, load_id, single_file=True)


def _build_ledger_rows(files_df: DataFrame, typed_df: DataFrame) -> DataFrame:
    valid_timestamp = f"if({has_invalid_key()}, NULL, timestamp)"
    file_stats_df = typed_df.groupBy(*named_columns(file_name="source_file")).agg(
        *named_columns(
            valid_rows=f"count({valid_timestamp})",
            rejected_rows=f"count_if({has_invalid_key()})",
            first_reading=f"min({valid_timestamp})",
            last_reading=f"max({valid_timestamp})",
        )
    )
    return files_df.join(file_stats_df, "file_name", "left").fillna(
        0, ["valid_rows", "rejected_rows"]
    )
