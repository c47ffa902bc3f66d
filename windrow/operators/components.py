"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from windrow.functions.expressions import named_columns
from windrow.runtime import materialize_lookup, shared_folder
from windrow.sources.folders import scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` linked to another by the integer edges (`a`, `b`).

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. This removes a constant fraction of the nodes on average, so even a long chain takes
    O(log n) iterations, each on a smaller graph. Each label is the id of a node in that component.
    """
    spark = edges.sparkSession
    with scratch_folder(spark, shared_folder(spark)) as temp_dir:
        iteration = 0
        current_edges, num_edges = _write_symmetric_edges(
            edges, f"{temp_dir}/{iteration}"
        )
        labels = current_edges.selectExpr("a AS node", "a AS component").distinct()
        while num_edges:
            node_hash, neighbour_hash = (
                f"xxhash64({iteration}, a)",
                f"xxhash64({iteration}, b)",
            )
            representative_expr = f"if({node_hash} < min({neighbour_hash}), a, min_by(b, {neighbour_hash}))"
            representatives = materialize_lookup(
                current_edges.groupBy("a").agg(
                    *named_columns(leader=representative_expr)
                )
            )
            labels = _map_to_representatives(labels, "component", representatives)
            contracted = _map_to_representatives(
                _map_to_representatives(
                    current_edges.filter("a < b"), "a", representatives
                ),
                "b",
                representatives,
            )
            iteration += 1
            current_edges, num_edges = _write_symmetric_edges(
                contracted, f"{temp_dir}/{iteration}"
            )
        return materialize_lookup(labels)


def _write_symmetric_edges(edges: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write distinct edges in both directions, without self-loops; return them and their count.

    Uses Parquet rather than a checkpoint. A checkpoint would inherit Spark's size estimate, whose
    number of digits triples with every iteration until query planning stalls.
    """
    symmetric_edges = (
        edges.filter("a <> b").selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()
    )
    observation = Observation()
    symmetric_edges.observe(
        observation, *named_columns(links="count(*)")
    ).write.parquet(path)
    return (
        edges.sparkSession.read.schema(symmetric_edges.schema).parquet(path),
        observation.get["links"],
    )


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    select_exprs = {name: name for name in df.columns} | {
        column: f"coalesce(leader, {column})"
    }
    return df.join(representatives.toDF(column, "leader"), column, "left").select(
        *named_columns(**select_exprs)
    )
