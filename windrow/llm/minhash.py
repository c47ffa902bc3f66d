"""Shingle sets, MinHash signatures, Bayesian candidate pruning, and exact Jaccard similarity.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa

from windrow.llm.arrays import distinct, mix64, sizes_to_offsets, rolling_hashes
from windrow.llm.words import TokenizedTexts

# Number of bands compared between updates of a candidate pair's posterior.
_BANDS_PER_STEP = 4

# Maximum number of document-by-shingle matrix cells held in memory at once.
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for near-duplicate detection.

    Texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. Words are split on ASCII whitespace, with A-Z lowercased; a
    shorter text is a single shingle. `tolerance` bounds both the probability that a pair at the
    threshold shares no band, and the posterior probability that a pruned pair is a near-duplicate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_values: int = 5
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if self.shingle_words < 1 or self.band_values < 1:
            raise ValueError("shingle_words and band_values must be at least 1")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands required to meet `tolerance`."""
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-self.threshold**self.band_values)
        )

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = TokenizedTexts(texts, lower=True)
        width = self.shingle_words
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, width)
        sets = []
        for start, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if stop - start < width:
                sets.append(rolling_hashes(hashes[start:stop], width)[:1])
            else:
                sets.append(distinct(shingles[start : stop - width + 1]))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of 16-bit MinHash values per set. All sets must be non-empty."""
        shingles = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32)
        offsets = sizes_to_offsets([len(members) for members in sets])[:-1]
        factors = np.random.default_rng(self.seed).integers(
            0, 2**32, self.values, np.uint32
        )
        min_hashes = [
            np.minimum.reduceat(shingles * factor, offsets) for factor in factors | 1
        ]
        return mix64(np.stack(min_hashes, axis=1).astype(np.uint64)).astype(np.uint16)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute an LSH bucket key per signature and band. `key % bands` is the band index."""
        keys = np.zeros((len(signatures), self.bands), np.uint64)
        for offset in range(self.band_values):
            keys = mix64(keys + signatures[:, offset :: self.band_values] + 1)
        keys = (keys >> 2).astype(np.int64)
        return keys - keys % self.bands + np.arange(self.bands)

    def posterior(self, matches: int, compared: int) -> float:
        """Return P(similarity >= threshold), given that `matches` of `compared` values are equal.

        A uniform prior gives a beta posterior, whose upper tail equals this binomial sum.
        """
        trials = compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        return sum(
            math.exp(math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q)
            for k in range(matches + 1)
        )

    @cached_property
    def steps(self) -> list[tuple[int, int, int]]:
        """The (start band, exclusive end band, minimum cumulative matches) of each pruning step."""
        steps = []
        for start_band in range(0, self.bands, _BANDS_PER_STEP):
            end_band = min(start_band + _BANDS_PER_STEP, self.bands)
            compared = end_band * self.band_values
            min_matches = bisect_left(
                range(compared),
                self.tolerance,
                key=partial(self.posterior, compared=compared),
            )
            steps.append((start_band, end_band, min_matches))
        return steps

    def prune(
        self,
        signatures: np.ndarray,
        band: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that may be near-duplicates and that first collide in `band`.

        Signatures are compared incrementally, and a pair is dropped once its posterior is too low.
        Assigning each pair to its first shared band means it is verified once, without a shuffle.
        """
        by_value = signatures.T.copy()
        by_band = self.buckets(signatures).T.copy()
        matches = np.zeros(len(left), np.int32)
        for start_band, end_band, min_matches in self.steps:
            collided_earlier = np.zeros(len(left), bool)
            pair_band = band[left]
            for band_index, keys in enumerate(by_band[start_band:end_band], start_band):
                collided_earlier |= (keys.take(left) == keys.take(right)) & (
                    band_index < pair_band
                )
            new_pairs = np.flatnonzero(~collided_earlier)
            left = left[new_pairs]
            right = right[new_pairs]
            matches = matches[new_pairs]

            for values in by_value[
                start_band * self.band_values : end_band * self.band_values
            ]:
                matches += values.take(left) == values.take(right)
            candidates = np.flatnonzero(matches >= min_matches)
            left = left[candidates]
            right = right[candidates]
            matches = matches[candidates]
        return left, right


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs of non-empty sets."""
    sizes = np.array([len(members) for members in sets])
    if len(left) <= 4 * len(sets):
        overlaps = np.array(
            [len(np.intersect1d(sets[a], sets[b], True)) for a, b in zip(left, right)]
        )
    else:
        overlaps = _intersection_sizes(sets, sizes)[left, right]
    return overlaps / (sizes[left] + sizes[right] - overlaps)


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as `incidence @ incidence.T`, valid off the diagonal."""
    members = np.concatenate(sets)
    order = np.argsort(members)
    members = members[order]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.append(False, members[1:] == members[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    set_indices = set_indices[is_shared]

    overlaps = np.zeros((len(sets), len(sets)))
    chunk_width = _MAX_MATRIX_CELLS // len(sets)
    for start_col in range(0, columns.max(initial=-1) + 1, chunk_width):
        low, high = np.searchsorted(columns, [start_col, start_col + chunk_width])
        incidence = np.zeros((len(sets), columns[high - 1] - start_col + 1), np.float32)
        incidence[set_indices[low:high], columns[low:high] - start_col] = 1
        overlaps += incidence @ incidence.T
    return overlaps
