"""Tests that compare the generic operators with brute-force implementations."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import pytest

from tests.samples import timestamp_at, create_df, values
from windrow.operators.components import connected_components
from windrow.operators.medians import BUCKETS, exact_medians
from windrow.operators.proximity import SpatialGrid
from windrow.operators.series import (
    lead_one_hour,
    lag_one_hour,
    with_window_columns,
    merge_spans,
)

POINTS_SCHEMA = "n int, hour int, east_m int, north_m int"


@pytest.mark.parametrize("buckets", [16, BUCKETS])
def test_medians_are_exact_for_any_distribution(spark, buckets):
    rng = random.Random(1)
    groups = {
        "single": [3.0],
        "even": [4.0, 1.0, 3.0, 2.0],
        "mostly zero": [0.0, -0.0] * 300 + [rng.random() for _ in range(500)],
        "crowded": [1 + rng.random() * 1e-12 for _ in range(1001)],
        "above the range": [rng.uniform(1e3, 1e9) for _ in range(400)],
        "both signs": [-1.7e308, 1.7e308, *(rng.gauss(-5, 50) for _ in range(400))],
    }
    rows = [(name, x) for name, group in groups.items() for x in (*group, None)]
    df = create_df(spark, "name string, x double", [*rows, ("only nulls", None)])
    medians_df = exact_medians(df, ["name"], "x", buckets=buckets)
    assert dict(medians_df.collect()) == {
        n: statistics.median_low(g) for n, g in groups.items()
    }


@pytest.mark.parametrize(("slack", "block"), [(0, None), (0, 10), (1, 7), (5, 3)])
def test_merge_spans_is_independent_of_block_size(spark, slack, block):
    rng = random.Random(2)
    starts = [rng.randrange(-400, 400) for _ in range(120)]
    spans = sorted((start, start + rng.choice([0, 0, 1, 4, 40])) for start in starts)
    expected = []
    for start, end in spans:
        if expected and start <= expected[-1][1] + slack:
            prev_start, prev_end, count = expected[-1]
            expected[-1] = (prev_start, max(prev_end, end), count + 1)
        else:
            expected.append((start, end, 1))
    schema = "key int, span_start bigint, span_end bigint, n bigint"
    df = create_df(spark, schema, [(1, *span, 1) for span in spans])
    merged_df = merge_spans(df, ["key"], slack, block, n="sum")
    assert values(merged_df, "span_start", "span_end", "n") == expected


def test_lag_and_lead_cross_block_boundaries_but_not_gaps(spark):
    hours = set(range(400)) - {7, 200, 201}
    rows = [(1, timestamp_at(n), n) for n in hours]
    df = create_df(spark, "turbine_id int, timestamp timestamp, n int", rows)
    windowed_df = with_window_columns(
        df, 1, 1, earlier=lag_one_hour("n"), later=lead_one_hour("n")
    )
    assert values(windowed_df, "n", "earlier", "later") == [
        (n, *(adjacent if adjacent in hours else None for adjacent in (n - 1, n + 1)))
        for n in sorted(hours)
    ]


def generate_skewed_points():
    """Return numbered points: a lattice, duplicates, and dense clusters about one radius apart."""
    rng = random.Random(3)
    coords = [
        (200 * rng.randrange(-12, 12), 200 * rng.randrange(-12, 12)) for _ in range(90)
    ]
    for east, north, width in [
        (9000, 0, 12),
        (10010, 0, 12),
        (9000, 1012, 12),
        (8000, -900, 400),
    ]:
        for _ in range(120):
            coords.append((east + rng.randrange(width), north + rng.randrange(width)))
    return [(n, n % 2, *coord) for n, coord in enumerate(coords + coords[:30])]


def squared_distance(a, b):
    return (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2


def test_grid_cells_are_subdivided_only_for_dense_points(spark):
    points = generate_skewed_points()
    assert (
        SpatialGrid.of(create_df(spark, POINTS_SCHEMA, points[:90] * 40)).roomy_side
        == 1024
    )
    assert SpatialGrid.of(create_df(spark, POINTS_SCHEMA, points)).roomy_side <= 8


@pytest.mark.parametrize("roomy_side", [1024, 4])
def test_nearest_neighbours_match_brute_force(spark, roomy_side):
    points = generate_skewed_points()
    query_points = points[60:230]
    candidates = points[:60] + points[230:]
    expected = {
        (*query[1:], rank, n)
        for query in query_points
        for rank, (distance_sq, n) in enumerate(
            sorted(
                (squared_distance(query, c), c[0])
                for c in candidates
                if c[1] == query[1]
            ),
            1,
        )
        if rank <= 3 and distance_sq <= 1000**2
    }
    dfs = (
        create_df(spark, POINTS_SCHEMA, [*rows, (-1, 0, None, 0)])
        for rows in (query_points, candidates)
    )
    nearest_df = SpatialGrid(1000, roomy_side).nearest(
        *dfs, on=["hour"], count=3, ties="n"
    )
    assert values(nearest_df, "hour", "east_m", "north_m", "place", "n") == sorted(
        expected
    )


@pytest.mark.parametrize("roomy_side", [1024, 4])
def test_nearest_by_sector_matches_brute_force(spark, roomy_side):
    points, expected = generate_skewed_points(), {}
    for a, b in itertools.product(points, repeat=2):
        if 0 < squared_distance(a, b) <= 1000**2:
            bearing = math.degrees(math.atan2(b[2] - a[2], b[3] - a[3]))
            sector_key = (*a[2:], (bearing + 15) // 30 % 12 * 30)
            expected.setdefault(sector_key, []).append((squared_distance(a, b), b[0]))
    nearest_df = SpatialGrid(1000, roomy_side).nearest_by_sector(
        create_df(spark, POINTS_SCHEMA, points), "n"
    )
    assert values(nearest_df, *nearest_df.columns) == sorted(
        (*k, min(v)[1]) for k, v in expected.items()
    )


@pytest.mark.parametrize("roomy_side", [1024, 4])
def test_grid_cell_links_match_brute_force(spark, roomy_side):
    grid = SpatialGrid(1000, roomy_side)
    node_by_cell = {}
    points = [
        (
            node_by_cell.setdefault((hour, *(c // grid.close_side for c in coords)), n),
            hour,
            *coords,
        )
        for n, hour, *coords in generate_skewed_points()
    ]
    expected = {
        (a[0], b[0])
        for a, b in itertools.product(points, repeat=2)
        if a[0] < b[0] and a[1] == b[1] and squared_distance(a, b) <= 1000**2
    }
    edges_df = grid.links(
        create_df(spark, POINTS_SCHEMA, points).withColumnRenamed("n", "node"), ["hour"]
    )
    assert sorted(tuple(sorted(edge)) for edge in edges_df.collect()) == sorted(
        expected
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(10_000, 70_000), 60_000)
    star = [(-1, leaf) for leaf in range(1000, 1200)]
    edges = [*itertools.pairwise(chain), *star, *star, (5000, 5001), (7000, 7000)]
    labels_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    members = {}
    for node, component in labels_df.collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [-1, *range(1000, 1200)],
        [5000, 5001],
        sorted(chain),
    ]
    assert all(label in nodes for label, nodes in members.items())
