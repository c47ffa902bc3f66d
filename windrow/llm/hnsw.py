"""A hierarchical navigable small-world (HNSW) graph in flat arrays (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so layer `l` holds the ids below `layer_sizes[l]`
and node 0 is the entry point. Similarity is the dot product of unit vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from windrow.llm.arrays import sizes_to_offsets, ranges

NO_NODE = -1

# Maximum number of nodes linked, or queries searched, per batch.
_BATCH_SIZE = 256

# Nodes inserted in the same batch cannot find each other, so a batch is limited to one new node
# per this many existing nodes.
_GROWTH = 8

# Sentinel for an empty beam slot. It sorts last and counts as expanded.
_EMPTY_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. `neighbours` stores fixed-width adjacency lists by layer, bottom first."""

    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, links: int, candidates: int, seed: int = 0
    ) -> HnswGraph:
        """Build a graph by inserting unit vectors in the given order, which should be random.

        Each new node searches the existing graph from the top layer down. In every layer it belongs
        to, it is linked bidirectionally to up to `links` of the `candidates` nearest nodes found.
        """
        samples = np.random.default_rng(seed).exponential(size=len(vectors))
        levels = (samples / np.log(links)).astype(int)
        sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
        graph = cls(sizes, np.full(sizes.sum() * 2 * links, NO_NODE, np.int32))
        start = 1
        while start < len(vectors):
            stop = min(start + np.clip(start // _GROWTH, 1, _BATCH_SIZE), len(vectors))
            graph._insert(vectors, np.arange(start, stop), candidates)
            start = stop
        return graph

    def search(self, vectors: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found per query, nearest first, padded with NO_NODE."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            entries = np.zeros(len(batch), np.int32)
            for layer in self.layers[:0:-1]:
                entries = _search_layer(vectors, layer, batch, entries, 1)[:, 0]
            results.append(_search_layer(vectors, self.layers[0], batch, entries, beam))
        return np.concatenate(results)

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """Per-layer views of `neighbours`, bottom first, with one adjacency row per node."""
        adjacency = self.neighbours.reshape(self.layer_sizes.sum(), -1)
        return np.split(adjacency, sizes_to_offsets(self.layer_sizes)[1:-1])

    def _insert(self, vectors: np.ndarray, nodes: np.ndarray, candidates: int) -> None:
        entries = np.zeros(len(nodes), np.int32)
        for layer in self.layers[::-1]:
            layer_nodes = nodes[nodes < len(layer)]
            beam = candidates if len(layer_nodes) else 1
            nearest = _search_layer(vectors, layer, vectors[nodes], entries, beam)
            entries = nearest[:, 0]
            if len(layer_nodes):
                _link_nodes(vectors, layer, layer_nodes, nearest[: len(layer_nodes)])


def _link_nodes(
    vectors: np.ndarray, layer: np.ndarray, nodes: np.ndarray, nearest: np.ndarray
) -> None:
    """Fill half of each new node's slots, add reverse edges, and prune lists that overflow."""
    max_degree = layer.shape[1]
    layer[nodes, : max_degree // 2] = selected = _select_neighbours(
        vectors, nodes, nearest, max_degree // 2
    )

    source_idx, slot = np.nonzero(selected != NO_NODE)
    order = np.argsort(selected[source_idx, slot], kind="stable")
    targets, new_edge_counts = np.unique(selected[source_idx, slot], return_counts=True)
    old_degrees = (layer[targets] != NO_NODE).sum(axis=1)
    candidates = np.pad(
        layer[targets], [(0, 0), (0, new_edge_counts.max())], constant_values=NO_NODE
    )
    rows = np.repeat(np.arange(len(targets)), new_edge_counts)
    candidates[rows, ranges(old_degrees, new_edge_counts)] = nodes[source_idx[order]]
    layer[targets] = candidates[:, :max_degree]

    degrees = old_degrees + new_edge_counts
    overflow_rows = np.argsort(-degrees, kind="stable")[: (degrees > max_degree).sum()]
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        rows = overflow_rows[start : start + _BATCH_SIZE]
        layer[targets[rows]] = _select_neighbours(
            vectors, targets[rows], candidates[rows, : degrees[rows[0]]], max_degree
        )


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, limit: int
) -> np.ndarray:
    """Select up to `limit` diverse neighbours for each node from its candidates.

    In order of increasing distance, a candidate is preferred if it is closer to the node than to
    every previously preferred candidate. Remaining slots are filled with the nearest of the rest.
    """
    scores = _scores(vectors, candidates, vectors[nodes])
    order = np.argsort(-scores, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    candidate_vectors = vectors[candidates]
    occludes = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
        > scores[:, None, :]
    )
    preferred = candidates != NO_NODE
    for rank in range(candidates.shape[1] - 1):
        preferred[:, rank + 1 :] &= ~(
            occludes[:, rank, rank + 1 :] & preferred[:, rank, None]
        )
    selected = np.take_along_axis(
        candidates, np.argsort(~preferred, axis=1, kind="stable"), 1
    )[:, :limit]
    return np.pad(
        selected, [(0, 0), (0, limit - selected.shape[1])], constant_values=NO_NODE
    )


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Beam search one layer, expanding each query's nearest unexpanded node until none remain."""
    query_idx = np.arange(len(queries))
    beams = np.full((len(queries), beam), _EMPTY_KEY)
    beams[:, :1] = _encode_beam_keys(vectors, entries[:, None], queries)
    # Each query has one visited flag per node, preceded by an extra flag for NO_NODE.
    visited = np.zeros(len(queries) * (len(layer) + 1), bool)
    visited_offsets = query_idx * (len(layer) + 1) + 1
    visited[visited_offsets + entries] = True
    while True:
        next_slot = (beams & 1).argmin(axis=1)
        active = np.flatnonzero(beams[query_idx, next_slot] & 1 == 0)
        if not len(active):
            return _decode_node_ids(beams)
        beams[active, next_slot[active]] |= 1
        neighbours = layer[_decode_node_ids(beams[active, next_slot[active]])]
        visited_idx = visited_offsets[active, None] + neighbours
        neighbours = np.where(visited.take(visited_idx), NO_NODE, neighbours)
        visited[visited_idx] = True

        merged = np.hstack(
            [beams[active], _encode_beam_keys(vectors, neighbours, queries[active])]
        )
        merged.sort(axis=1)
        beams[active] = merged[:, :beam]


def _encode_beam_keys(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Pack beam entries into sort keys: distance (32 bits), node id (31), expanded flag (1)."""
    distances = np.maximum(1 - _scores(vectors, nodes, queries), 0, dtype=np.float32)
    keys = distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
    return np.where(nodes == NO_NODE, _EMPTY_KEY, keys)


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1


def _scores(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute the similarity of each query to the corresponding row of `nodes`."""
    products = (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes == NO_NODE, -np.inf, products)
