"""Approximate nearest neighbour search by cosine similarity, merged across per-shard HNSW graphs.

Input rows have an integer `vec_id` and an `embedding`. Rows are dropped if the id is null or the
embedding is null, empty, all zero or contains a null or non-finite value. Only embeddings of the
same dimension are compared. Other columns are ignored.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from windrow.llm.arrays import sizes_to_offsets, ranges
from windrow.llm.exchange import apply_per_group, apply_per_cogroup
from windrow.llm.hnsw import NO_NODE, HnswGraph
from windrow.llm.workers import Columns
from windrow.runtime import materialize, shuffle_partitions

_INDEX_SCHEMA = (
    "shard long, dimensions int, vectors array<double>, vec_ids array<array<long>>, "
    "layer_sizes array<int>, neighbours array<int>"
)

# Approximate number of queries that a task runs against one shard.
_QUERIES_PER_BLOCK = 20_000


def build_index(
    vectors_df: DataFrame,
    shard_rows: int = 10_000,
    links: int = 16,
    candidates: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Build an HNSW index with one row of flat arrays per shard, ready to store as a table.

    Vectors are hash-partitioned by id, so dense clusters cannot cause skew. Duplicate vectors in a
    shard share one node with a list of `vec_ids`; edges among them would disconnect the graph.
    """
    if shard_rows < 1 or candidates < 1 or links < 2:
        raise ValueError(
            "shard_rows and candidates must be at least 1, and links at least 2"
        )
    valid_df = _filter_valid_vectors(vectors_df)
    num_shards = max(-(-vectors_df.count() // shard_rows), 1)
    shard = pmod(xxhash64("vec_id"), lit(num_shards))
    keyed_df = valid_df.withColumn("group", struct(shard.alias("shard"), "dimensions"))
    return materialize(
        apply_per_group(
            _repartition_by_group(keyed_df),
            partial(_build_shard_index, links, candidates, seed),
            _INDEX_SCHEMA,
        )
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    beam: int = 128,
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Every shard is searched with beam width `beam`; a wider beam improves recall but costs more. The
    score is the double-precision cosine similarity of the original vectors, with ties broken by the
    smaller id. `exclude_self` removes a query's own id from its results. Duplicate ids, in either
    the index or the queries, are deduplicated by keeping the highest score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    max_shard = index_df.agg(zeroifnull(F.max("shard"))).first()[0]
    num_blocks = max(-(-queries_df.count() // _QUERIES_PER_BLOCK), 1)
    group_key = struct(
        col("shard").cast("long"), "dimensions", col("block").cast("long")
    )
    replicated_index_df = index_df.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    replicated_queries_df = (
        _filter_valid_vectors(queries_df)
        .withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))
        .withColumn("shard", explode(sequence(lit(0), lit(max_shard))))
    )
    candidates_df = apply_per_cogroup(
        _repartition_by_group(replicated_index_df.withColumn("group", group_key)),
        _repartition_by_group(replicated_queries_df.withColumn("group", group_key)),
        partial(_search_shard, k, max(beam, k + 1), exclude_self),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = typed_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.withColumn("dimensions", size("embedding"))


def _repartition_by_group(rows: DataFrame) -> DataFrame:
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    return rows.repartition(shuffle_partitions(rows.sparkSession), "group")


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by exact powers of two to avoid overflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (vectors / norms[:, None]).astype(np.float32)


def _build_shard_index(
    links: int, candidates: int, seed: int, rows: pa.Table
) -> Columns:
    vectors, node_ids = np.unique(_embedding_matrix(rows), axis=0, return_inverse=True)
    permutation = np.random.default_rng(seed).permutation(len(vectors))
    vectors = vectors[permutation]
    node_ids = np.argsort(permutation)[node_ids]
    node_ids, ids = np.unique([node_ids, rows["vec_id"].to_numpy()], axis=1)
    vec_ids = pa.ListArray.from_arrays(sizes_to_offsets(np.bincount(node_ids)), ids)

    graph = HnswGraph.build(
        _normalize_vectors(*_rescale_vectors(vectors)), links, candidates, seed
    )
    arrays = vectors.ravel(), vec_ids, graph.layer_sizes, graph.neighbours
    list_columns = [
        pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    return [rows["group"][0]["shard"].as_py()], [vectors.shape[1]], *list_columns


def _search_shard(
    k: int, beam: int, exclude_self: bool, shard: pa.Table, queries: pa.Table
) -> Columns:
    if not len(shard) or not len(queries):
        return [], [], []
    flat_vectors, layer_sizes, neighbours = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "layer_sizes", "neighbours")
    )
    query_vectors, query_norms = _rescale_vectors(_embedding_matrix(queries))
    vectors, norms = _rescale_vectors(flat_vectors.reshape(-1, query_vectors.shape[1]))
    graph = HnswGraph(layer_sizes, neighbours)
    candidate_nodes = graph.search(
        _normalize_vectors(vectors, norms),
        _normalize_vectors(query_vectors, query_norms),
        beam,
    )

    vec_ids = shard["vec_ids"][0].values
    ids = vec_ids.flatten().to_numpy()
    id_counts = pc.list_value_length(vec_ids).to_numpy()
    # Only a node's k smallest ids can rank; keep one extra in case the query's own id is excluded.
    offsets = sizes_to_offsets(id_counts)
    capped_counts = np.minimum(id_counts, k + 1)
    results = []
    for query_id, query, norm, nodes in zip(
        queries["vec_id"].to_numpy(), query_vectors, query_norms, candidate_nodes
    ):
        nodes = nodes[nodes != NO_NODE]
        similarities = (vectors[nodes] * query).sum(axis=1) / (norms[nodes] * norm)
        candidate_ids = ids[ranges(offsets[nodes], capped_counts[nodes])]
        scores = np.repeat(similarities, capped_counts[nodes])
        order = np.lexsort([candidate_ids, -scores])
        order = order[np.sort(np.unique(candidate_ids[order], return_index=True)[1])]
        top_k = (order[candidate_ids[order] != query_id] if exclude_self else order)[:k]
        results.append(
            (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
        )
    return [np.concatenate(column) for column in zip(*results)]
