"""Spark session configuration, shared temporary storage, checkpointing and caching."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from windrow.functions.expressions import named_columns

# Settings that must be applied before the session starts. The last two reduce the cost of building
# query plans and let streaming queries reuse generated code across micro-batches.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Telemetry compresses to a few bytes per record and a packed day explodes into many rows, so
# Spark's default minimum partition sizes would leave most cores idle on a daily load. Its default
# maximum sizes allow up to 20 million records per task, causing sorts to spill; these allow at
# most 3 million. Listing a few hundred date partitions is faster on the driver than in a Spark job.
# The default Parquet timestamp type (INT96) has no statistics, so time filters cannot skip data.
_TUNING_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

# Conservative size estimate for one numeric or short string field.
_FIELD_BYTES = 16

# About 3 million CSV records, which take roughly 500 MB to sort.
_TEXT_BYTES_PER_PARTITION = 128 * 2**20

# Approximate record size in text and compressed columnar files, respectively.
_TEXT_RECORD_BYTES, _COLUMNAR_RECORD_BYTES = 40, 6


def session_builder(app_name: str = "windrow") -> SparkSession.Builder:
    """Return a builder with the recommended startup settings. The caller sets master and catalog."""
    return SparkSession.builder.appName(app_name).config(map=_STARTUP_SETTINGS)


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply tuning defaults for any unset options."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for conf_key, value in _TUNING_DEFAULTS.items():
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(conf_key, max(cores, input_bytes // _TEXT_BYTES_PER_PARTITION))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_record_count(rows: DataFrame) -> int:
    """Estimate the record count of the source files of `rows` from their already listed sizes.

    No data is read. Non-file sources have no reliable size and are treated as empty.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    record_count = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else None
        if (
            relation is not None
            and relation.getClass().getSimpleName() == "HadoopFsRelation"
        ):
            is_text = relation.toString() in ("text", "csv", "json")
            record_bytes = _TEXT_RECORD_BYTES if is_text else _COLUMNAR_RECORD_BYTES
            record_count += relation.sizeInBytes() // record_bytes
    return record_count


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="windrow-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if posixpath.normpath(urlsplit(checkpoint_dir).path or "/") not in (
        sc.getCheckpointDir() or ""
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **figures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *named_columns(**figures)))
    return materialized_df, observation.get


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joining to a larger, possibly skewed table.

    It is broadcast if its size, estimated from the row count, is within the broadcast threshold.
    Otherwise the join shuffles and Spark can split skewed partitions, which it cannot do while
    one side is an unmaterialized aggregate.
    """
    materialized_df, metrics = materialize_with_metrics(rows, rows="count(*)")
    return broadcast_if_small(materialized_df, metrics["rows"])


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` narrow rows fit within the broadcast threshold."""
    return rows.hint("broadcast") if fits_broadcast(rows, row_count) else rows


def fits_broadcast(rows: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` narrow rows fit within the session's broadcast threshold."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit or " ")
    return row_count * len(rows.columns) * _FIELD_BYTES <= threshold_bytes


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark underestimates the size of rows with or derived from arrays."""
    return rows.hint("merge")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
