"""Shards are balanced, contiguous, stratified by source and deterministic for a given seed."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import plan
from tests.samples import create_df, values
from windrow.llm.sharding import assign_shards, write_shards

ROWS = "doc_id long, source string"
MIXTURE = {"web": 1500, "books": 407, None: 90, "code": 6}


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(spark, ROWS, enumerate(Counter(MIXTURE).elements()))


def test_shards_are_balanced_contiguous_and_stratified(rows):
    assignments = values(assign_shards(rows, 7), "shard", "slot", "source")
    for shard in range(7):
        shard_rows = [row for row in assignments if row[0] == shard]
        assert [slot for _, slot, _ in shard_rows] in (
            list(range(286)),
            list(range(287)),
        )
        source_counts = Counter(source for *_, source in shard_rows)
        assert all(
            abs(source_counts[name] - size / 7) <= 2 for name, size in MIXTURE.items()
        )
    assert len(assignments) == sum(MIXTURE.values())


def test_assignment_depends_on_seed_not_partitioning(rows):
    def get_assignments(df, seed):
        return values(assign_shards(df, 7, seed), "doc_id", "shard", "slot")

    assert (
        get_assignments(rows, 1)
        == get_assignments(rows.repartition(9), 1)
        != get_assignments(rows, 2)
    )


def test_single_row_sources_are_distributed_across_shards(spark):
    df = create_df(
        spark, ROWS, [(n, f"site{n}" if n < 200 else "web") for n in range(1000)]
    )
    shard_counts = (
        assign_shards(df, 4).filter("source <> 'web'").groupBy("shard").count()
    )
    assert [30 < count < 70 for _, count in values(shard_counts, "shard", "count")] == [
        True
    ] * 4


def test_handles_null_and_duplicate_keys_column_conflicts_and_small_or_empty_input(
    spark,
):
    schema = f"{ROWS}, shard string, draw int, _block int"
    df = create_df(spark, schema, [(None, None, "x", 1, 2), *[(4, "a", "x", 1, 2)] * 2])
    assignments = values(assign_shards(df, 40), "shard", "slot", "draw", "_block")
    assert assignments == [(shard, 0, 1, 2) for shard in (0, 13, 26)]
    assert assign_shards(df.limit(0), 40).isEmpty()


def test_plan_has_no_python_udfs_or_single_partition_exchange(rows):
    query_plan = plan(assign_shards(rows, 7))
    assert not any(
        keyword in query_plan for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_written_parts_are_in_slot_order(spark, rows, tmp_path):
    write_shards(assign_shards(rows, 2), f"{tmp_path}/shards", rows_per_file=600)
    part = spark.read.parquet(f"{tmp_path}/shards/shard=1/part=1")
    assert [row.slot for row in part.collect()] == list(range(600, 1001))
