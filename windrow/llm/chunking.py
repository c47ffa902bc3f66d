"""Content-defined chunking, which splits identical passages the same way in every document."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from windrow.llm.arrays import sizes_to_offsets, rolling_hashes

# Rolling hash window size in bytes.
_HASH_WINDOW = 16


def split_into_chunks(texts: Sequence[bytes], mean_bytes: int) -> list[list[bytes]]:
    """Split each UTF-8 text at character boundaries where a rolling hash falls below a threshold.

    Word boundaries are ignored. All chunks but a text's last are at least `mean_bytes // 4` bytes.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    min_bytes = max(mean_bytes // 4, 1)
    hashes = rolling_hashes(data.astype(np.uint32), _HASH_WINDOW)
    candidates = np.flatnonzero(hashes <= (2**32 - 1) // max(mean_bytes - min_bytes, 1))
    candidates = candidates[data[candidates] & 0xC0 != 0x80]

    offsets = sizes_to_offsets([len(text) for text in texts])
    chunks = []
    for text, offset, text_candidates in zip(
        texts, offsets, np.split(candidates, np.searchsorted(candidates, offsets[1:]))
    ):
        boundaries = [0]
        for position in (text_candidates - offset).tolist():
            # Skip candidates whose hash window extends into the next text.
            if boundaries[-1] + min_bytes <= position <= len(text) - _HASH_WINDOW:
                boundaries.append(position)
        chunks.append(
            [
                text[start:stop]
                for start, stop in pairwise([*boundaries, len(text)])
                if stop > start
            ]
        )
    return chunks
