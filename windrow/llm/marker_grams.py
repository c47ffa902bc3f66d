"""Selection of byte n-grams that predict a label, used to initialise convolutional filters.

With randomly initialised filters, gradient descent misses a single discriminative word among
thousands of others, because max-pooling gives that word no gradient. Initialising the filters from
n-gram counts (Li et al., EMNLP 2017) solves this.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from windrow.llm.arrays import distinct, find_run_boundaries

# Minimum fraction of the texts containing a marker that must be positive examples.
_MIN_PRECISION = 0.95


def select_marker_ngrams(
    positives: Sequence[bytes], negatives: Sequence[bytes], width: int, limit: int
) -> list[bytes]:
    """Select up to `limit` n-grams of `width` bytes (at most 8) that are rare outside `positives`.

    Greedily picks the n-gram that covers the most positive texts not yet covered. Selection stops
    once chance alone could explain that coverage, so small samples yield no markers.
    """
    doc_ngrams = [_distinct_ngrams(text, width) for text in positives]
    positive_bytes = sum(map(len, positives))
    negative_bytes = sum(map(len, negatives))
    if not any(map(len, doc_ngrams)) or not negative_bytes:
        return []
    all_ngrams = np.concatenate(doc_ngrams)
    all_ngrams.sort()
    bounds = find_run_boundaries(all_ngrams)
    support_threshold = math.log(len(bounds)) / math.log1p(
        negative_bytes / positive_bytes
    )
    is_frequent = np.diff(bounds) > support_threshold
    ngrams, positive_counts = (
        all_ngrams[bounds[:-1][is_frequent]],
        np.diff(bounds)[is_frequent],
    )

    negative_counts = np.zeros_like(positive_counts)
    for text in negatives:
        negative_counts[_find_ngram_indices(ngrams, _distinct_ngrams(text, width))] += 1
    is_precise = positive_counts >= _MIN_PRECISION * (positive_counts + negative_counts)
    # This score is less than 1, so it only breaks ties in coverage.
    ngrams, tiebreaker = ngrams[is_precise], (positive_counts - negative_counts)[
        is_precise
    ] / (len(positives) + 1)

    doc_matches = [_find_ngram_indices(ngrams, ngram_set) for ngram_set in doc_ngrams]
    ngram_indices = np.concatenate(doc_matches)
    doc_indices = np.repeat(np.arange(len(doc_matches)), list(map(len, doc_matches)))
    markers = []
    while len(ngram_indices) and len(markers) < limit:
        best = (np.bincount(ngram_indices, minlength=len(ngrams)) + tiebreaker).argmax()
        covered_docs = doc_indices[ngram_indices == best]
        if len(covered_docs) <= support_threshold:
            break
        markers.append(int(ngrams[best]).to_bytes(width, "little"))
        is_uncovered = ~np.isin(doc_indices, covered_docs)
        ngram_indices = ngram_indices[is_uncovered]
        doc_indices = doc_indices[is_uncovered]
    return markers


def _distinct_ngrams(text: bytes, width: int) -> np.ndarray:
    """Return a text's distinct n-grams as sorted little-endian integers."""
    windows = np.ndarray(
        max(len(text) - width + 1, 0), "<u8", text + bytes(8), strides=1
    )
    return distinct(windows & (256**width - 1))


def _find_ngram_indices(vocab: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the indices of `ngrams` in the sorted `vocab`, skipping any that are missing."""
    indices = np.searchsorted(vocab, ngrams)
    in_bounds = indices < len(vocab)
    return indices[in_bounds][vocab[indices[in_bounds]] == ngrams[in_bounds]]
