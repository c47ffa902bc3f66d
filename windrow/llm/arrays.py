"""NumPy utilities for hashing, sliding windows, and flattened ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from numpy.typing import ArrayLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of the `width` values from each position, zero-padding the end."""
    modulus = 256**hashes.itemsize
    padded = np.append(hashes, np.zeros(width - 1, hashes.dtype))
    return _rolling_reduce(
        padded,
        width,
        lambda left, right, n: left * pow(GOLDEN_RATIO_64, n, modulus) + right,
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the `width` values from each position; trailing windows are partial."""
    padded = np.append(
        values, np.full(width - 1, np.iinfo(values.dtype).max, values.dtype)
    )
    return _rolling_reduce(
        padded, width, lambda left, right, _: np.minimum(left, right)
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every window in O(log width) steps using `combine(left, right, right_width)`."""
    if width == 1:
        return values
    half_width = width // 2
    half_windows = _rolling_reduce(values, half_width, combine)
    combined = combine(
        half_windows[:-half_width], half_windows[half_width:], half_width
    )
    return combine(combined[:-1], values[width - 1 :], 1) if width % 2 else combined


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any of the half-open ranges."""
    start_counts, stop_counts = (
        np.bincount(indices, minlength=size + 1) for indices in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each weighing under `limit` excluding its last element."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
