"""The vectorized array helpers match plain Python reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from windrow.llm.arrays import split_by_weight, rolling_hashes, rolling_min
from windrow.llm.exchange import pack_blocks, unpack_blocks
from windrow.llm.words import PUNCTUATION, TokenizedTexts

TEXTS_STRATEGY = st.lists(st.none() | st.text("aB é.\n\x00", max_size=40), max_size=6)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()), PUNCTUATION, lower=True)
    expected = [re.findall("[abé]+", (text or "").lower()) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.values().to_pylist() == [
        word.encode() for tokens in expected for word in tokens
    ]


@no_deadline
@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), min_size=1))
def test_hashes_match_iff_words_are_equal(words):
    hashes = TokenizedTexts(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@no_deadline
@given(TEXTS_STRATEGY, st.randoms())
def test_removal_keeps_unmasked_words_and_spans_round_trip(texts, rng):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    filtered_texts = words.without(mask)
    assert TokenizedTexts(filtered_texts).values() == words.values().filter(~mask)
    assert filtered_texts.is_null().to_pylist() == [text is None for text in texts]
    assert words.in_spans(words.spans(mask)).tolist() == mask.tolist()


@no_deadline
@given(st.lists(st.integers(1, 3)), st.integers(1, 9))
def test_rolling_min_and_hashes_respect_window_width(numbers, width):
    values = np.array(numbers, np.uint64)
    windows = [tuple(numbers[start : start + width]) for start in range(len(numbers))]
    hashes = rolling_hashes(values, width).tolist()
    assert rolling_min(values, width).tolist() == list(map(min, windows))
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_split_by_weight_ends_range_after_oversized_element():
    assert list(split_by_weight(np.array([1, 1, 50, 1, 1]), 10)) == [(0, 3), (3, 5)]
    assert list(split_by_weight(np.array([], int), 10)) == []


def test_packed_records_round_trip_by_group():
    dtype = np.dtype([("key", "i8"), ("origin", "u4")])
    groups, blocks = pack_blocks(
        np.array([700, 2, 700]), dtype, np.array([-1, 5, 2**40]), 9
    )
    records = [
        unpack_blocks(pa.table({"block": [block]}), dtype).tolist() for block in blocks
    ]
    assert dict(zip(groups.tolist(), records)) == {
        2: [(5, 9)],
        700: [(-1, 9), (2**40, 9)],
    }
