"""Exact radius searches on planar coordinates, without comparing all nearby pairs.

Points are bucketed into square grid cells, and only neighbouring cells are joined. Real towers are
spaced rotor lengths apart, so one level is normally enough. If the registry has many positions in
one cell, cells are subdivided level by level, as in a quadtree. Each level prunes cells by the
bounding box of their points and refines only those that could still affect the result.

Coordinates are the integers `east_m` and `north_m`, so distance comparisons are exact. All
distances are squared. Rows with a null coordinate never match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product

from pyspark.sql import DataFrame

from windrow.functions.angles import SECTOR_DEGREES, sector_centre
from windrow.functions.expressions import array, named_columns, struct
from windrow.operators.ranking import first_per_key, top_per_group
from windrow.runtime import materialize, force_shuffle_join

POSITION_COLUMNS = ["east_m", "north_m"]
NEIGHBOUR_RADIUS_M = 1000

# A cell with more distinct positions than this is subdivided before its points are compared.
_MAX_POINTS_PER_CELL = 32
_CELL_SPLIT_FACTOR = 4

_POINT_BBOX = struct(west="east_m", east="east_m", south="north_m", north="north_m")
_BBOX_AGGREGATE = struct(
    west="min(east_m)", east="max(east_m)", south="min(north_m)", north="max(north_m)"
)


def cell_coordinates(cell_size: int) -> dict[str, str]:
    """Return SQL expressions for the `x` and `y` of a row's grid cell at the given cell size."""
    return {"x": f"floor(east_m / {cell_size})", "y": f"floor(north_m / {cell_size})"}


@dataclass(frozen=True)
class SpatialGrid:
    """A search radius and a cell size (`roomy_side`) at which no cell exceeds the point limit."""

    radius_m: int
    roomy_side: int

    @classmethod
    def of(cls, turbines: DataFrame, radius_m: int = NEIGHBOUR_RADIUS_M) -> SpatialGrid:
        """Scan the registry for the largest cell size at which no cell exceeds the point limit."""
        cell_sizes = array(str(2**power) for power in range(radius_m.bit_length() + 1))
        positions = turbines.select(*POSITION_COLUMNS).dropna().distinct()
        cell_counts = (
            positions.selectExpr("*", f"explode({cell_sizes}) AS side")
            .groupBy(
                "side",
                *named_columns(x="floor(east_m / side)", y="floor(north_m / side)"),
            )
            .agg(*named_columns(n="count(*)"))
        )
        (min_dense_size,) = (
            cell_counts.filter(f"n > {_MAX_POINTS_PER_CELL}")
            .selectExpr("min(side)")
            .first()
        )
        return cls(
            radius_m,
            min_dense_size // 2 if min_dense_size else 2 ** radius_m.bit_length(),
        )

    @property
    def close_side(self) -> int:
        """A cell size at which all points in a cell are within the radius of each other."""
        return 2 ** max(int(self.radius_m / math.sqrt(2)).bit_length() - 1, 0)

    def nearest(
        self,
        queries: DataFrame,
        targets: DataFrame,
        on: Sequence[str],
        count: int,
        ties: str,
    ) -> DataFrame:
        """Find up to `count` nearest `targets` within the radius of each distinct query position.

        Targets must match on the join keys `on`. Each row has the query position, the target's
        other columns and its rank in `place`. Ties go to the smaller value of the `ties` column.
        """
        query_keys = [*on, *POSITION_COLUMNS]
        payload_cols = targets.drop(*query_keys).columns
        cell_sizes = self._sides_from(2 ** self.radius_m.bit_length())
        targets = targets.dropna(subset=POSITION_COLUMNS).select(
            "*", *named_columns(**cell_coordinates(cell_sizes[-1]))
        )
        # Only the first `count` targets at a position can be nearest neighbours. Partition by cell
        # before ranking them so that the search can reuse the shuffle.
        targets = top_per_group(
            targets.repartition(*on, "x", "y"),
            [*on, "x", "y", *POSITION_COLUMNS],
            ties,
            count,
        )
        if len(cell_sizes) > 1:
            targets = materialize(targets)

        query_points = (
            queries.select(*query_keys).dropna(subset=POSITION_COLUMNS).distinct()
        )
        neighbour_cells = _offset_cells(
            cell_coordinates(cell_sizes[0]), list(product((-1, 0, 1), repeat=2))
        )
        candidate_cells = query_points.selectExpr("*", neighbour_cells)
        for parent_size, child_size in pairwise(cell_sizes):
            subcells = candidate_cells.join(
                _occupied_subcells(targets, on, parent_size, child_size),
                [*on, "x", "y"],
            )
            candidate_cells = self._promising(subcells, query_keys, count)

        target_points = targets.select(
            *on, *payload_cols, "x", "y", *named_columns(offer=_POINT_BBOX)
        )
        candidates = (
            candidate_cells.join(force_shuffle_join(target_points), [*on, "x", "y"])
            .select(
                *query_keys,
                *payload_cols,
                *named_columns(distance=_min_squared_distance(_POINT_BBOX, "offer")),
            )
            .filter(f"distance <= {self.radius_m**2}")
        )
        return top_per_group(candidates, query_keys, f"distance, {ties}", count).drop(
            "distance"
        )

    def nearest_by_sector(self, points: DataFrame, ties: str) -> DataFrame:
        """Return the nearest point's `ties` value for each distinct position and bearing `sector`.

        Points at the same position are excluded, and ties go to the smaller value. The search
        starts at the finest cell size and expands only for sectors that are still unmatched, so
        only points on the edge of a dense cluster search a wide area.
        """
        positions = materialize(
            points.dropna(subset=POSITION_COLUMNS)
            .groupBy(*POSITION_COLUMNS)
            .agg(*named_columns(**{ties: f"min({ties})"}))
        )
        query_keys = [*POSITION_COLUMNS, "sector"]
        sectors = f"explode(sequence(0, 359, {SECTOR_DEGREES})) AS sector"
        unmatched = positions.selectExpr(*POSITION_COLUMNS, sectors)
        results = []
        # Round so that an exact diagonal does not fall just below its sector boundary.
        bearing = "round(degrees(atan2(offer.east - east_m, offer.north - north_m)), 9)"
        for cell_size in reversed(self._sides_from(2 ** self.radius_m.bit_length())):
            neighbour_cells = _offset_cells(
                cell_coordinates(cell_size), list(product((-1, 0, 1), repeat=2))
            )
            targets = positions.select(
                ties, *named_columns(**cell_coordinates(cell_size), offer=_POINT_BBOX)
            )
            candidates = (
                unmatched.select(*POSITION_COLUMNS)
                .distinct()
                .selectExpr("*", neighbour_cells)
                .join(force_shuffle_join(targets), ["x", "y"])
                .select(
                    *POSITION_COLUMNS,
                    ties,
                    *named_columns(
                        sector=sector_centre(bearing),
                        distance=_min_squared_distance(_POINT_BBOX, "offer"),
                    ),
                )
                .filter(f"distance BETWEEN 1 AND {min(cell_size, self.radius_m) ** 2}")
            )
            nearest = first_per_key(candidates, query_keys, ["distance", ties]).join(
                unmatched, query_keys, "semi"
            )
            results.append(materialize(nearest.select(*query_keys, ties)))
            unmatched = unmatched.join(results[-1], query_keys, "anti")
        return reduce(DataFrame.union, results)

    def links(self, points: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return node pairs (`a`, `b`) with points that match on `on` and lie within the radius.

        Points with equal `on` keys in the same `close_side` cell must have the same `node`. A pair
        is not refined further once any two of its subcells are guaranteed to be within the radius.
        """
        cell_sizes = self._sides_from(self.close_side)
        max_offset = math.ceil(self.radius_m / self.close_side)
        forward_offsets = [
            offset
            for offset in product(range(-max_offset, max_offset + 1), repeat=2)
            if offset > (0, 0)
        ]
        root_cells = _occupied_subcells(
            points, [*on, "node"], cell_sizes[0], cell_sizes[0]
        )
        pairs = root_cells.selectExpr(
            *on,
            "node AS a",
            "part AS part_a",
            _offset_cells({"x": "x", "y": "y"}, forward_offsets),
        ).join(
            root_cells.selectExpr(*on, "node AS b", "part AS part_b", "x", "y"),
            [*on, "x", "y"],
        )

        is_possible_match = (
            f"{_min_squared_distance('part_a.box', 'part_b.box')} <= {self.radius_m**2}"
        )
        is_definite_match = (
            f"{_max_squared_distance('part_a.box', 'part_b.box')} <= {self.radius_m**2}"
        )
        edges = []
        for parent_size, child_size in pairwise([*cell_sizes, 1]):
            pairs = materialize(
                pairs.filter(is_possible_match).select(
                    *on, "a", "b", "part_a", "part_b"
                )
            )
            edges.append(pairs.filter(is_definite_match).select("a", "b").distinct())
            pairs = pairs.join(edges[-1], ["a", "b"], "anti")
            subcells = _occupied_subcells(points, on, parent_size, child_size)
            for cell_col in ("part_a", "part_b"):
                expanded = pairs.select("*", f"{cell_col}.x", f"{cell_col}.y").join(
                    subcells, [*on, "x", "y"]
                )
                pairs = expanded.drop(cell_col, "x", "y").withColumnRenamed(
                    "part", cell_col
                )
        edges.append(pairs.filter(is_definite_match).select("a", "b").distinct())
        return reduce(DataFrame.union, edges)

    def _sides_from(self, initial_size: int) -> list[int]:
        cell_sizes = [initial_size]
        while cell_sizes[-1] > self.roomy_side:
            cell_sizes.append(max(cell_sizes[-1] // _CELL_SPLIT_FACTOR, 1))
        return cell_sizes

    def _promising(
        self, subcells: DataFrame, query_keys: list[str], count: int
    ) -> DataFrame:
        """Prune cells beyond the radius or the distance guaranteed to contain `count` targets."""
        running_window = f"PARTITION BY {', '.join(query_keys)} ORDER BY far"
        full_window = (
            f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        min_distance = _min_squared_distance(_POINT_BBOX, "part.box")
        max_distance = _max_squared_distance(_POINT_BBOX, "part.box")
        return (
            subcells.select("*", *named_columns(near=min_distance, far=max_distance))
            .filter(f"near <= {self.radius_m**2}")
            .selectExpr(
                "*",
                f"if(sum(part.n) OVER ({running_window}) >= {count}, far, NULL) AS suffices",
            )
            .selectExpr("*", f"min(suffices) OVER ({full_window}) AS horizon")
            .filter("horizon IS NULL OR near <= horizon")
            .select(*query_keys, "part.x", "part.y")
        )


def _occupied_subcells(
    points: DataFrame, on: Sequence[str], parent_size: int, child_size: int
) -> DataFrame:
    """Return each non-empty subcell as a `part` struct, keyed by its parent cell's `x` and `y`."""
    child_coords = {
        f"inner_{axis}": sql for axis, sql in cell_coordinates(child_size).items()
    }
    subcell = struct(x="inner_x", y="inner_y", n="count(*)", box=_BBOX_AGGREGATE)
    bucketed = points.select(
        *on,
        *POSITION_COLUMNS,
        *named_columns(**cell_coordinates(parent_size), **child_coords),
    )
    subcells = bucketed.groupBy(*on, "x", "y", *child_coords).agg(
        *named_columns(part=subcell)
    )
    return force_shuffle_join(subcells.drop(*child_coords))


def _offset_cells(origin: dict[str, str], offsets: Sequence[tuple[int, int]]) -> str:
    """Return a SQL generator for the `x` and `y` of the cell at each offset from `origin`."""
    cells = (
        struct(x=f"{origin['x']} + {dx}", y=f"{origin['y']} + {dy}")
        for dx, dy in offsets
    )
    return f"inline({array(cells)})"


def _min_squared_distance(a: str, b: str) -> str:
    return " + ".join(
        f"pow(greatest(double({a}.{low}) - {b}.{high}, double({b}.{low}) - {a}.{high}, 0), 2)"
        for low, high in (("west", "east"), ("south", "north"))
    )


def _max_squared_distance(a: str, b: str) -> str:
    return " + ".join(
        f"pow(greatest(double({a}.{high}) - {b}.{low}, double({b}.{high}) - {a}.{low}), 2)"
        for low, high in (("west", "east"), ("south", "north"))
    )
