"""Build training shards that preserve the corpus's source mix, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from windrow.llm.prefix_sums import prefix_sums
from windrow.runtime import shuffle_partitions

# Number of ranking blocks per shuffle partition. Does not affect the result.
_BLOCKS_PER_PARTITION = 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    stratify_by: str = "source",
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` index within it, by stratified interleaving.

    Rows are ranked within each source by a seeded hash of `key`. Sorting all rows by rank divided
    by source size spreads every source evenly over one global sequence, which is split into shards
    whose row counts differ by at most one. Any contiguous range of the sequence, including any
    shard or part of one, holds each source in proportion. Each source's ranks get a seeded
    fractional offset; otherwise all single-row sources would land in the middle shard.

    Null sources and keys are treated like any other value. Rows with duplicate keys are all kept,
    in arbitrary relative order. With fewer rows than shards, some shards are empty. No source is
    sorted in a single task. All columns are shuffled twice, so prefer a narrow DataFrame.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    num_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    passthrough = df.drop("shard", "slot")
    hashed = df.select(
        struct(passthrough["*"]).alias("row"),
        col(key).alias("key"),
        col(stratify_by).alias("stratum"),
        _uniform_hash(lit(seed), col(key)).alias("draw"),
    )
    ranked = prefix_sums(
        hashed,
        col("stratum"),
        floor(col("draw") * num_blocks),
        ["draw", "key"],
        peers=lit(1),
    )
    rank_offset = _uniform_hash(lit(seed), col("stratum"))
    normalized = ranked.select(
        "row",
        "stratum",
        ((col("peers_before") + rank_offset) / col("peers_total")).alias("fraction"),
    )
    interleaved = prefix_sums(
        normalized,
        lit(0),
        floor(col("fraction") * num_blocks),
        ["fraction", "stratum"],
        rows=lit(1),
    )
    shard_expr = f"(rows_before * {num_shards} DIV rows_total)"
    shard_start_expr = (
        f"(({shard_expr} * rows_total + {num_shards - 1}) DIV {num_shards})"
    )
    return interleaved.selectExpr(
        "row.*",
        f"int({shard_expr}) AS shard",
        f"rows_before - {shard_start_expr} AS slot",
    )


def write_shards(df: DataFrame, output_dir: str, rows_per_file: int = 100_000) -> None:
    """Write sharded rows to a new directory as Parquet under `shard=<n>/part=<m>`, sorted by slot.

    Part `m` starts at slot `m * rows_per_file`, so multiple tasks can write one shard in parallel.
    """
    with_part = df.withColumn("part", expr(f"slot DIV {rows_per_file}"))
    ordered = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)


def _uniform_hash(*cols: Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)
