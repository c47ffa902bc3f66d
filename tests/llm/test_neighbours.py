"""HNSW search achieves high recall against brute force and returns exact scores."""

from __future__ import annotations

import numpy as np
import pytest

from tests.samples import create_df, values
from windrow.llm import hnsw
from windrow.llm.hnsw import NO_NODE, HnswGraph
from windrow.llm.neighbours import build_index, search

VECTORS_SCHEMA = "vec_id long, embedding array<double>, shard string"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_recall_across_shards_with_dense_cluster_and_duplicates(spark):
    points = np.random.default_rng(0).normal(size=(9000, 48))
    points[1::3] = points[1] + points[1::3] / 50
    points[2::6] = points[2]
    vectors = create_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    results = search(
        build_index(vectors, shard_rows=3000), vectors.filter("vec_id % 50 = 0")
    )
    results = np.array(values(results, "query_id", "rank", "vec_id", "score")).reshape(
        180, 5, 4
    )

    hits, unit_vectors = 0, l2_normalize(points)
    for query_id, rows in zip(range(0, 9000, 50), results):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ids = rows[:, 2].astype(int)
        cosines[query_id] = -2
        assert rows[:, 3] == pytest.approx(cosines[ids], abs=1e-14)
        hits += len(set(ids) & set(np.argsort(-cosines, kind="stable")[:5]))
    assert hits / (180 * 5) >= 0.97


def test_layers_shrink_and_edges_stay_within_layer():
    points = l2_normalize(np.random.default_rng(1).normal(size=(2000, 8))).astype(
        np.float32
    )
    graph = HnswGraph.build(points, links=8, candidates=32)
    adjacency = graph.neighbours.reshape(-1, 16)
    assert (
        graph.layer_sizes[0]
        == 2000
        > 4 * graph.layer_sizes[1]
        > 16 * graph.layer_sizes[2]
    )
    for layer in np.split(adjacency, np.cumsum(graph.layer_sizes)[:-1]):
        assert NO_NODE <= layer.min() and layer.max() < len(layer)
    assert graph.search(points, points, beam=16)[:, 0].tolist() == list(range(2000))


def test_graph_build_comparisons_scale_subquadratically(monkeypatch):
    comparisons, original_scores = [], hnsw._scores

    def scores_spy(vectors, nodes, queries):
        comparisons[-1] += (nodes != NO_NODE).sum()
        return original_scores(vectors, nodes, queries)

    monkeypatch.setattr(hnsw, "_scores", scores_spy)
    points = l2_normalize(np.random.default_rng(2).normal(size=(16_000, 8))).astype(
        np.float32
    )
    for count in (4000, 16_000):
        comparisons.append(0)
        HnswGraph.build(points[:count], links=8, candidates=32)
    assert comparisons[1] < 5 * comparisons[0] and comparisons[1] < 16_000**2 / 20


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid = [
        (9, [1.0, 0.0]),
        (8, [2.0, 0.0]),
        (8, [2.0, 0.0]),
        (7, [1e300, 0.0]),
        (6, [0.0, 1.0]),
    ]
    bad_id_or_dim = [(None, [1.0, 0.0]), (20, [1.0, 0.0, 0.0])]
    vectors = create_df(
        spark, VECTORS_SCHEMA, [*enumerate(invalid), *valid, *bad_id_or_dim]
    )
    results = search(build_index(vectors, shard_rows=5), vectors)
    assert values(results.select("query_id").distinct(), "query_id") == [
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert values(results.filter("query_id = 9"), "rank", "vec_id", "score") == [
        (1, 7, 1.0),
        (2, 8, 1.0),
        (3, 6, 0.0),
    ]


def test_search_handles_saved_and_empty_indexes(spark, tmp_path):
    vectors = create_df(spark, VECTORS_SCHEMA, [(1, [1.0, 2.0])])
    build_index(vectors).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    assert values(search(index, vectors, exclude_self=False), "vec_id") == [(1,)]
    assert search(index, vectors).isEmpty()
    assert search(build_index(vectors.limit(0)), vectors).isEmpty()
