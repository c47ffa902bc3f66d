"""Published Parquet tables registered in the session catalog."""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from windrow.config import Period
from windrow.feed import DATE_COL
from windrow.functions.expressions import validate_identifier, text
from windrow.sources.folders import qualify_path, make_folder
from windrow.sources.stored import PartitionedTable

DEFAULT_DATABASE = "wind_energy"


class Warehouse:
    """A database whose tables are stored in `<folder>/<database>.db/<table>`.

    `folder` defaults to the session's warehouse directory. The tables are external, so a run can
    reuse an earlier run's files even if that session's catalog was not persisted.
    Overwriting a whole table registers it at this location. If it is registered elsewhere, reading
    the table or overwriting its date partitions raises `ValueError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str = DEFAULT_DATABASE,
    ) -> None:
        self.spark = spark
        self.database = validate_identifier(database, "database")
        root = folder or spark.conf.get("spark.sql.warehouse.dir")
        self._folder = f"{root}/{database.lower()}.db"

    def replace(
        self, table: str, df: DataFrame, by_date: bool = True, gathered: bool = False
    ) -> None:
        """Overwrite a whole table, partitioning by date if `by_date` is set and `df` has that column.

        Set `gathered` to skip the shuffle when `df` is already clustered by date.
        """
        name = self._name(table)
        path = self._make_room(table)
        partition_cols = [DATE_COL] if by_date and DATE_COL in df.columns else []
        # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
        balanced_df = df if gathered else df.hint("rebalance", *partition_cols)
        balanced_df.write.saveAsTable(
            name,
            "parquet",
            "overwrite",
            partition_cols or None,
            path=path,
            partitionOverwriteMode="static",
        )

    def replace_dates(
        self, table: str, df: DataFrame, period: Period, gathered: bool = False
    ) -> None:
        """Overwrite only the date partitions in a closed period, dropping any that get no rows."""
        name = self._name(table)
        path = self._make_room(table)
        if self.spark.catalog.tableExists(name):
            self._check_location(table)
        schema = ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)
        empty_partitions = PartitionedTable(self.spark, path, schema).put(
            df.filter(period.contains(DATE_COL)),
            [str(day) for day in period.dates()],
            gathered,
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet "
            f"PARTITIONED BY ({DATE_COL}) LOCATION {text(path)}"
        )
        self.spark.catalog.recoverPartitions(name)
        for day in empty_partitions:
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({DATE_COL} = {text(day)})"
            )
        self.spark.catalog.refreshTable(name)

    def table(self, table: str) -> DataFrame:
        """Load the table by name from the catalog."""
        self._check_location(table)
        return self.spark.table(self._name(table))

    def partition_columns(self, table: str) -> list[str]:
        """Return the table's partition columns from the catalog."""
        return self._described(table).get("partition_columns", [])

    def read(self, table: str) -> DataFrame:
        """Read the table by path, with any date column first. The result outlives the catalog entry."""
        schema = self.table(table).schema
        df = self.spark.read.schema(schema).parquet(f"{self._folder}/{table.lower()}")
        return df.select(*sorted(schema.names, key=lambda name: name != DATE_COL))

    def _described(self, table: str) -> dict:
        description_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self._name(table)} AS JSON"
        )
        return json.loads(description_df.collect()[0][0])

    def _check_location(self, table: str) -> None:
        location = qualify_path(self.spark, unquote(self._described(table)["location"]))
        if location != qualify_path(self.spark, f"{self._folder}/{table.lower()}"):
            raise ValueError(
                f"the catalog has {self._name(table)} in another folder, {location}"
            )

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{validate_identifier(table, 'table')}`"

    def _make_room(self, table: str) -> str:
        """Create the database if it does not exist, and return the table's fully qualified path."""
        folder = make_folder(self.spark, self._folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {text(folder)}"
        )
        return f"{folder}/{table.lower()}"
