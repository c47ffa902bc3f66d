"""Vectorized word tokenization for batches of texts, backed by flat arrays."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windrow.llm.arrays import GOLDEN_RATIO_64, mix64, sizes_to_offsets, ranges

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_TYPE = "array<struct<start: long, length: long>>"

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across all texts.

    A null text has no words. `lower` lowercases A-Z only. Word `i` occupies the byte range
    `starts[i]:ends[i]`, and text `t` contains the word range `first[t]:first[t + 1]`.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        self._texts = texts
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # The padding terminates the last word and allows an 8-byte read from any offset in it.
        data = b" ".join([*encoded_texts, b" " * 8])
        self._data = data.translate(_LOWER_CASE) if lower else data
        self._text_starts = sizes_to_offsets(
            np.array([len(text) + 1 for text in encoded_texts], np.int64)
        )
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self._text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(self._edges, len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        sizes = self.ends - self.starts
        head_chunks = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(head_chunks + sizes.view(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = chunks[self.starts[word_indices] + byte_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(sizes[word_indices] - byte_offsets, 8)
        ]
        tail_chunks = mix64(tail_chunks + mix64(byte_offsets.view(np.uint64)))
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_chunks, sizes_to_offsets(tail_counts)[:-1])
        )
        return hashes

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the text of each word range given by `starts` and `lengths`."""
        byte_ranges = zip(
            self.starts[starts].tolist(), self.ends[starts + lengths - 1].tolist()
        )
        return [self._data[start:stop] for start, stop in byte_ranges]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word boolean or integer values within each text."""
        return np.diff(sizes_to_offsets(values)[self.first])

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word mask to (`start`, `length`) spans per text, in zero-based word offsets."""
        starts, stops = self.runs(mask)
        span_fields = [starts - self.first[self.owner[starts]], stops - starts]
        flat_spans = pa.StructArray.from_arrays(span_fields, ["start", "length"])
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.first), flat_spans)

    def in_spans(self, spans: pa.ListArray) -> np.ndarray:
        """Convert per-text spans to a word mask. This is the inverse of `spans`."""
        flat_spans = spans.flatten()
        text_indices = pc.list_parent_indices(spans).to_numpy()
        starts = self.first[text_indices] + flat_spans.field("start").to_numpy()
        mask = np.zeros(len(self), bool)
        mask[ranges(starts, flat_spans.field("length").to_numpy())] = True
        return mask

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the original texts with each run of masked words and one space after it removed."""
        texts = self._texts.cast(pa.binary()).to_pylist()
        starts, stops = self.runs(mask)
        text_indices = self.owner[starts]
        byte_starts = (self.starts[starts] - self._text_starts[text_indices]).tolist()
        byte_stops = (self.ends[stops - 1] - self._text_starts[text_indices]).tolist()
        run_offsets = np.searchsorted(starts, self.first).tolist()
        for row in np.unique(text_indices).tolist():
            text, low, high = texts[row], run_offsets[row], run_offsets[row + 1]
            retained_ranges = zip(
                byte_stops[low:high], [*byte_starts[low + 1 : high], len(text)]
            )
            segments = (
                text[start:stop].removeprefix(b" ") for start, stop in retained_ranges
            )
            texts[row] = text[: byte_starts[low]] + b"".join(segments)
        return pa.array(texts, pa.binary()).view(pa.string())

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop index of each run of masked words. Runs never cross texts."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.first] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )
