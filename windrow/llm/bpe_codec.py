"""Worker-side BPE tokenization: chunk encoding, chunk boundary repair, and decoding.

Token ids are packed as 4-byte little-endian integers.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Sequence
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from windrow.llm.arrays import sizes_to_offsets

ID_BYTES = 4

# Matches the first space after a word.
_WORD_BOUNDARY = re.compile(r" (?<=\S )")

# Word cache limits. Each entry takes about 200 bytes.
_MAX_CACHED_WORDS = 600_000
_MAX_WORD_LENGTH = 40


def validate_tokenizer(tokenizer_json: str) -> None:
    """Raise `ValueError` unless the tokenizer is a plain BPE that never merges across a space."""
    model = json.loads(tokenizer_json)["model"]
    if model["type"] != "BPE" or model.get("dropout"):
        raise ValueError("the tokenizer must be a BPE model without dropout")
    sample_text = "It's one of the\t 12 tests,  in a\n\n row: déjà vu. "
    ids = _load(tokenizer_json).encode(sample_text, add_special_tokens=False).ids
    if Encoder(tokenizer_json).encode(sample_text) != struct.pack(
        f"<{len(ids)}I", *ids
    ):
        raise ValueError(
            "the tokenizer must encode a text as it does its words one by one"
        )


@lru_cache(maxsize=1)
def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordCache(dict):
    """Bounded cache of token ids by word. A cache miss encodes the word with `prefix` prepended."""

    def __init__(self, tokenizer: Tokenizer, prefix: str, limit: int):
        self._tokenizer = tokenizer
        self._prefix = prefix
        self._limit = limit

    def __missing__(self, word: str) -> bytes:
        ids = self._tokenizer.encode(self._prefix + word, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_WORD_LENGTH:
            self[word] = packed
        if len(self) > self._limit:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(self._limit // 4):
                self.popitem()
        return packed


class Encoder:
    """BPE encoder with per-word caching, built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        self._first_words = _WordCache(
            _load(tokenizer_json), "", _MAX_CACHED_WORDS // 8
        )
        self._later_words = _WordCache(_load(tokenizer_json), " ", _MAX_CACHED_WORDS)

    def encode(self, text: str) -> bytes:
        """Encode a standalone text as packed token ids."""
        first, *rest = _WORD_BOUNDARY.split(text)
        return self._first_words[first] + b"".join(
            map(self._later_words.__getitem__, rest)
        )

    def join(self, chunks: Sequence[str], encodings: Sequence[bytes]) -> bytes:
        """Merge independently encoded chunks into the token ids of the concatenated text."""
        text = "".join(chunks)
        ids = bytearray(b"".join(encodings[:1]))
        encoded_end = start = len("".join(chunks[:1]))
        for chunk, encoding in zip(chunks[1:], encodings[1:]):
            # Defer chunks inside a long word until it ends, to avoid re-encoding it for each chunk.
            if _WORD_BOUNDARY.search(chunk) or start + len(chunk) == len(text):
                drop_bytes, boundary_ids, skip_bytes = self._repair(
                    text, encoded_end, start, chunk, ids, encoding
                )
                ids[len(ids) - drop_bytes :] = boundary_ids + encoding[skip_bytes:]
                encoded_end = start + len(chunk)
            start += len(chunk)
        return bytes(ids)

    def _repair(
        self,
        text: str,
        encoded_end: int,
        start: int,
        chunk: str,
        left_ids: bytearray,
        right_ids: bytes,
    ) -> tuple[int, bytes, int]:
        """Re-encode an expanding window around a chunk boundary until it matches both sides.

        The left side is `text[:encoded_end]` and the right side is the chunk at `start`. A side
        matches if it has a token boundary at the window's edge and the window's outermost token is
        unchanged. Every adjacent token pair has then been produced by BPE, so the merged sequence
        is the encoding of the full text. Returns the number of bytes to drop from `left_ids`, the
        ids to insert, and the number of bytes to skip in `right_ids`.
        """
        n_words = 2
        while True:
            tail = _get_preceding_words(text, encoded_end, n_words)
            head = _first_words(chunk, n_words)
            tail_ids = self.encode(tail)
            head_ids = self.encode(head)
            boundary_ids = self.encode(tail + text[encoded_end:start] + head)
            left_matches = left_ids.endswith(tail_ids) and boundary_ids.startswith(
                tail_ids[:ID_BYTES]
            )
            right_matches = right_ids.startswith(head_ids) and boundary_ids.endswith(
                head_ids[-ID_BYTES:]
            )
            if (left_matches or len(tail) == encoded_end) and (
                right_matches or len(head) == len(chunk)
            ):
                return len(tail_ids), boundary_ids, len(head_ids)
            n_words *= 2


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """Return one encoder per worker process, so its word caches are reused across tasks."""
    return Encoder(tokenizer_json)


def decode_ids(tokenizer_json: str, encodings: Sequence[bytes]) -> pa.Array:
    """Decode packed id sequences to text, keeping special tokens and skipping unknown ids."""
    tokenizer = _load(tokenizer_json)
    vocabulary = _load_vocabulary(tokenizer_json)
    ids = np.frombuffer(b"".join(encodings), "<u4")
    offsets = sizes_to_offsets([len(encoding) // ID_BYTES for encoding in encodings])
    all_in_vocab = ids.max(initial=0) < len(vocabulary) and not vocabulary.null_count
    if tokenizer.decoder is None and all_in_vocab:
        # Without a decoder the library just joins tokens with spaces, which Arrow does faster.
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, vocabulary.take(ids)), " "
        )
    rows = (ids[start:stop].tolist() for start, stop in pairwise(offsets))
    return pa.array([tokenizer.decode(row, skip_special_tokens=False) for row in rows])


@lru_cache(maxsize=1)
def _load_vocabulary(tokenizer_json: str) -> pa.Array:
    tokenizer = _load(tokenizer_json)
    return pa.array(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))


def _first_words(text: str, n_words: int) -> str:
    match = next(islice(_WORD_BOUNDARY.finditer(text), n_words - 1, None), None)
    return text[: match.start()] if match else text


def _get_preceding_words(text: str, stop: int, n_words: int) -> str:
    start = stop
    while n_words and (start := text.rfind(" ", 0, start)) > 0:
        n_words -= not text[start - 1].isspace()
    return text[max(start, 0) : stop]
