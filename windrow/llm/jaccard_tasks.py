"""Executor-side stages of the Jaccard join: compute signatures, then prune and verify pairs.

The rows of each tile arrive contiguously, sorted by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from windrow.llm.arrays import split_by_weight, sizes_to_offsets, ranges
from windrow.llm.minhash import SimilarityConfig, jaccard
from windrow.llm.workers import (
    SLICE_BYTES,
    Columns,
    group_bounds,
    slice_batches,
    align_batches_to_groups,
)

TILE_KEYS = ("bucket", "low_block", "high_block")

_PAIR_BATCH_SIZE = 2**16


def sign(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each document's id, shingle set digest, size in bytes and MinHash signature."""
    for batch in slice_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        non_empty = [shingles for shingles in shingle_sets if len(shingles)]
        signatures = iter(similarity.signatures(non_empty) if non_empty else ())
        yield (
            batch["doc_id"],
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            pc.binary_length(batch["text"]),
            [
                next(signatures).tobytes() if len(shingles) else None
                for shingles in shingle_sets
            ],
        )


def _unpack_signatures(batch: pa.RecordBatch) -> np.ndarray:
    packed = b"".join(batch["signature"].to_pylist())
    return np.frombuffer(packed, np.uint16).reshape(len(batch), -1)


def band(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each text's id, size and LSH buckets, one per band."""
    for batch in batches:
        keys = similarity.buckets(_unpack_signatures(batch)).ravel()
        buckets = pa.FixedSizeListArray.from_arrays(keys, similarity.bands)
        yield batch["original"], batch["size"], buckets


def prune(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Keep rows that are in a candidate pair. `partners` is a bitmap over subsequent output rows."""
    for batch in align_batches_to_groups(batches, *TILE_KEYS):
        bounds = group_bounds(batch, *TILE_KEYS)
        for start, stop in split_by_weight(np.diff(bounds) ** 2, _PAIR_BATCH_SIZE):
            tiles = batch.slice(bounds[start], bounds[stop] - bounds[start])
            left, right = _find_candidate_pairs(similarity, tiles)
            is_candidate = np.zeros(len(tiles), bool)
            is_candidate[left] = is_candidate[right] = True
            output_idx = np.cumsum(is_candidate) - 1
            rows = output_idx[left]
            offsets = output_idx[right] - output_idx[left] - 1
            bits = np.zeros((is_candidate.sum(), offsets.max(initial=0) + 1), bool)
            bits[rows, offsets] = True
            partners = [
                packed.tobytes().rstrip(b"\0") for packed in np.packbits(bits, axis=1)
            ]
            yield [
                *tiles.select([*TILE_KEYS, "original", "copies"])
                .filter(is_candidate)
                .columns,
                partners,
            ]


def _find_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    bounds = group_bounds(tiles, *TILE_KEYS)
    rows = np.arange(len(tiles))
    num_following = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    left = np.repeat(rows, num_following)
    right = ranges(rows + 1, num_following)
    bucket, low_block, high_block, block = (
        tiles[name].to_numpy() for name in (*TILE_KEYS, "block")
    )
    # Pairs within a block are compared only in the diagonal tile (the block paired with itself).
    side = np.where(low_block == high_block, rows, block)
    class_id = tiles["class_id"].to_numpy()
    eligible = np.flatnonzero(
        (side[left] != side[right]) & (class_id[left] != class_id[right])
    )
    return similarity.prune(
        _unpack_signatures(tiles),
        bucket % similarity.bands,
        left[eligible],
        right[eligible],
    )


def follow_pivots(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign each text to its pivot if within half the maximum distance, otherwise to itself."""
    for batch in slice_batches(batches):
        text_idx = np.arange(len(batch))
        pivots = batch["pivot_text"].dictionary_encode()
        shingle_sets = similarity.shingle_sets(
            pa.concat_arrays([batch["text"], pivots.dictionary])
        )
        pivot_similarity = jaccard(
            shingle_sets, text_idx, len(batch) + pivots.indices.to_numpy()
        )
        is_close = pivot_similarity > (1 + similarity.threshold) / 2
        yield batch["original"], pc.if_else(is_close, batch["pivot"], batch["original"])


def verify(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield, per tile, each linked text's count of similar documents and smallest reachable id."""
    for batch in align_batches_to_groups(batches, *TILE_KEYS):
        bounds = group_bounds(batch, *TILE_KEYS)
        tile_bytes = np.diff(
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[bounds]
        )
        for start, stop in split_by_weight(tile_bytes, SLICE_BYTES):
            tiles = batch.slice(bounds[start], bounds[stop] - bounds[start])
            yield _verify_links(similarity, tiles)


def _verify_links(similarity: SimilarityConfig, tiles: pa.RecordBatch) -> Columns:
    shingle_sets = [
        shingles
        for batch in slice_batches([tiles])
        for shingles in similarity.shingle_sets(batch["text"])
    ]
    partners = tiles["partners"].to_pylist()
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for start, stop in pairwise(group_bounds(tiles, *TILE_KEYS).tolist()):
        offsets = [
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).nonzero()[0]
            for bitmap in partners[start:stop]
        ]
        left = np.repeat(np.arange(stop - start), [len(row) for row in offsets])
        right = left + np.concatenate(offsets) + 1
        is_match = (
            jaccard(shingle_sets[start:stop], left, right) >= similarity.threshold
        )
        src = np.concatenate([left[is_match], right[is_match]])
        dst = np.concatenate([right[is_match], left[is_match]])
        np.add.at(link_counts[start:stop], src, copies[start:stop][dst])
        roots[start:stop] = start + _connected_components(stop - start, src, dst)
    originals = tiles["original"].to_numpy()
    return (
        originals[link_counts > 0],
        link_counts[link_counts > 0],
        originals[roots[link_counts > 0]],
    )


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
