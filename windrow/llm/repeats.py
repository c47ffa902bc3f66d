"""Substring deduplication: remove passages that occur earlier in the corpus.

Documents are hash-partitioned into small shards once. Fingerprints then narrow down the candidates:

1. Each window of words has an anchor (a minimizer): the minimum hash of its shorter n-grams. Equal
   windows have equal anchors, and adjacent windows usually share one, so few anchors need to be
   compared across shards.
2. Only windows with a shared anchor are compared by fingerprint, to find each first occurrence.
3. Consecutive repeated windows are merged into passages, whose text is fetched from their first
   occurrence.

Each shard compiles its candidate passages into Aho-Corasick automata and streams all its documents
through them. Words are removed only on an exact text match, never on a hash alone. Each shard
receives only its own candidates, so the work is linear in the corpus size. It also emits each
fingerprint once, so a passage found in a third of all documents costs just one record per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from windrow.llm.arrays import (
    coverage_mask,
    split_by_weight,
    distinct,
    mix64,
    sizes_to_offsets,
    find_run_boundaries,
    rolling_hashes,
    rolling_min,
)
from windrow.llm.exchange import (
    BLOCKS_SCHEMA,
    pack_blocks,
    apply_per_group,
    apply_per_cogroup,
    unpack_blocks,
)
from windrow.llm.words import SPANS_TYPE, TokenizedTexts
from windrow.llm.workers import Columns
from windrow.runtime import force_shuffle_join, shuffle_partitions

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)

# `start` is a word offset within a shard, whose documents are sorted by id.
_ANCHOR_DTYPE = np.dtype([("anchor", "u4"), ("shard", "u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "u4")])
_WINDOW_DTYPE = np.dtype(
    [("fingerprint", "u8"), ("doc_id", "i8"), ("shard", "u4"), ("start", "u4")]
)
_REPEAT_DTYPE = np.dtype(
    [("start", "u4"), ("first_shard", "u4"), ("first_start", "u4")]
)

# Anchors and fingerprints are compared in hash buckets, each sized for this many shards' records.
_SHARDS_PER_BUCKET = 4

# Word budget per automaton. An automaton uses about 250 bytes per passage word.
_AUTOMATON_WORDS = 400_000

# Maximum windows per passage. Longer runs are split into passages that overlap by about a window.
_PASSAGE_WINDOWS = 2048


def remove_repeats(
    docs: DataFrame, window: int = 20, shard_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every word covered by a run of `window` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means in a
    document with a smaller `doc_id`, or at a smaller offset in the same document. Windows are
    matched against the original input. Adds `n_words`, `n_removed`, `removed_spans` and
    `kept_text`, which preserves the formatting of the remaining text.

    Null texts have no words and stay null. Rows with a null `doc_id` are excluded from matching and
    keep their full text. Rows that share an id are ordered by text, so the second of two identical
    rows counts as a repeat. A task holds one shard in memory, about `shard_bytes` of text; the
    shard size does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    row_bytes = zeroifnull(octet_length("text")) + 64
    total_bytes = docs.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    num_partitions = shuffle_partitions(docs.sparkSession)
    finder = _RepeatFinder(
        window,
        shards=max(
            -(-total_bytes // shard_bytes), min(num_partitions, total_bytes // 2**16), 1
        ),
    )

    added_schema = StructType.fromDDL(_RESULT_SCHEMA)
    shard_hash = xxhash64(coalesce(col("doc_id").cast("long"), xxhash64("text")))
    # Every step below reuses this shuffle, which Spark writes only once.
    sharded = docs.select(
        pmod(shard_hash, lit(finder.shards)).alias("group"),
        col("doc_id").cast("long"),
        "text",
        struct(docs.drop("text", *added_schema.names)["*"]).alias("others"),
    ).repartition(num_partitions, "group")

    anchors = apply_per_group(sharded, finder.anchors, BLOCKS_SCHEMA)
    shared_anchors = apply_per_group(anchors, _find_shared_anchors, BLOCKS_SCHEMA)
    windows = apply_per_cogroup(sharded, shared_anchors, finder.windows, BLOCKS_SCHEMA)
    repeats = apply_per_group(windows, _find_repeated_windows, BLOCKS_SCHEMA)
    requests = apply_per_group(
        repeats, finder.requests, "group long, start long, length long, reader long"
    )
    passages = apply_per_cogroup(
        sharded,
        requests.drop("reader").distinct(),
        finder.fetch,
        "group long, start long, length long, doc_id long, passage binary",
    )
    remote_passages = requests.join(
        force_shuffle_join(passages), ["group", "start", "length"]
    ).selectExpr("reader AS group", "doc_id", "start", "passage")
    schema = StructType(
        [sharded.schema["others"], sharded.schema["text"], *added_schema]
    )
    result = apply_per_cogroup(sharded, remote_passages, finder.remove, schema)
    return result.select("others.*", "text", *added_schema.names)


class _Shard:
    """One shard's documents in corpus order, with words indexed consecutively across them."""

    def __init__(self, rows: pa.Table, window: int):
        self.number = rows["group"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = TokenizedTexts(self.rows["text"].combine_chunks())
        self._window = window

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.words.hashes()

    @cached_property
    def room(self) -> np.ndarray:
        """The maximum length of a passage starting at each word; 0 if its `doc_id` is null."""
        has_doc_id = self.rows["doc_id"].is_valid().to_numpy()
        return self.words.remaining() * np.repeat(has_doc_id, self.words.counts)

    @cached_property
    def starts(self) -> np.ndarray:
        """The word offsets at which a full window starts."""
        return np.flatnonzero(self.room >= self._window)

    @cached_property
    def fingerprints(self) -> np.ndarray:
        return rolling_hashes(self.hashes, self._window)[self.starts]

    def anchors(self) -> np.ndarray:
        ngram_size = (self._window + 1) // 2
        min_hashes = rolling_min(
            rolling_hashes(self.hashes, ngram_size), self._window - ngram_size + 1
        )
        return mix64(min_hashes[self.starts])

    def first_starts(self) -> np.ndarray:
        """For each window, return the offset of its fingerprint's first occurrence in the shard."""
        order = np.argsort(self.fingerprints)
        bounds = find_run_boundaries(self.fingerprints[order])
        first_starts = np.empty_like(self.starts)
        first_starts[order] = np.repeat(
            np.minimum.reduceat(self.starts[order], bounds[:-1]), np.diff(bounds)
        )
        return first_starts

    def doc_ids(self, starts: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].fill_null(0).to_numpy()[self.words.owner[starts]]


@dataclass(frozen=True)
class _RepeatFinder:
    """The per-shard steps of substring deduplication."""

    window: int
    shards: int

    def anchors(self, rows: pa.Table) -> Columns:
        shard = _Shard(rows, self.window)
        anchors = shard.anchors()
        anchors = distinct(anchors[find_run_boundaries(anchors)[:-1]])
        return pack_blocks(self._bucket(anchors), _ANCHOR_DTYPE, anchors, shard.number)

    def windows(self, rows: pa.Table, anchor_blocks: pa.Table) -> Columns:
        """Emit the shard's first window per fingerprint, if another shard shares its anchor."""
        shard = _Shard(rows, self.window)
        shared_anchors = pa.array(
            unpack_blocks(anchor_blocks, _SHARED_ANCHOR_DTYPE)["anchor"]
        )
        has_shared_anchor = pc.is_in(
            shard.anchors().astype(np.uint32), shared_anchors
        ).to_numpy(zero_copy_only=False)
        is_candidate = has_shared_anchor & (shard.first_starts() == shard.starts)
        starts = shard.starts[is_candidate]
        # Bucket by a second hash, so fingerprints only need to be unique within a bucket.
        buckets = self._bucket(rolling_hashes(mix64(shard.hashes), self.window)[starts])
        fields = (
            shard.fingerprints[is_candidate],
            shard.doc_ids(starts),
            shard.number,
            starts,
        )
        return pack_blocks(buckets, _WINDOW_DTYPE, *fields)

    def requests(self, blocks: pa.Table) -> Columns:
        """Build fetch requests for the passages in other shards that this shard may repeat."""
        repeats = unpack_blocks(blocks, _REPEAT_DTYPE)
        repeats = repeats[np.argsort(repeats["start"])]
        starts, first_shards, first_starts = (
            repeats[name].astype(np.int64) for name in _REPEAT_DTYPE.names
        )
        run_starts, lengths = self._runs(starts, (first_shards << 32) + first_starts)
        requesting_shard = np.full(len(run_starts), blocks["group"][0].as_py())
        return (
            first_shards[run_starts],
            first_starts[run_starts],
            lengths,
            requesting_shard,
        )

    def fetch(self, rows: pa.Table, requests: pa.Table) -> Columns:
        shard = _Shard(rows, self.window)
        group, starts, lengths = (
            requests[name].to_numpy() for name in ("group", "start", "length")
        )
        return (
            group,
            starts,
            lengths,
            shard.doc_ids(starts),
            shard.words.excerpts(starts, lengths),
        )

    def remove(self, rows: pa.Table, remote_passages: pa.Table) -> Columns:
        shard = _Shard(rows, self.window)
        words = shard.words
        is_removed = coverage_mask(
            len(words), *self._later_occurrences(shard, remote_passages)
        )
        passthrough_cols = [
            shard.rows[name].combine_chunks() for name in ("others", "text")
        ]
        result_cols = (
            words.per_text(is_removed),
            words.spans(is_removed),
            words.without(is_removed),
        )
        return *passthrough_cols, words.counts, *result_cols

    def _later_occurrences(
        self, shard: _Shard, remote_passages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges where a remote or local passage recurs after its origin."""
        remote_words = TokenizedTexts(remote_passages["passage"].combine_chunks())
        all_words = pa.concat_arrays([shard.words.values(), remote_words.values()])
        word_ids, remote_word_ids = np.split(
            all_words.dictionary_encode().indices.to_numpy(), [len(shard.words)]
        )

        first_starts = shard.first_starts()
        is_repeat = first_starts < shard.starts
        run_starts, lengths = self._runs(
            shard.starts[is_repeat], first_starts[is_repeat]
        )
        starts, lengths = np.unique(
            [first_starts[is_repeat][run_starts], lengths], axis=1
        )
        passages = [
            word_ids[start : start + length] for start, length in zip(starts, lengths)
        ]
        passages += [
            remote_word_ids[start:stop] for start, stop in pairwise(remote_words.first)
        ]
        lengths = np.append(lengths, remote_words.counts)
        origin_ids = np.append(
            shard.doc_ids(starts), remote_passages["doc_id"].to_numpy()
        )
        origin_starts = np.append(starts, remote_passages["start"].to_numpy())

        # An automaton keeps the last of any duplicate passages, so sort the earliest origin last.
        order = np.lexsort([origin_starts, origin_ids])[::-1]
        matches = (
            _find_passages(word_ids, [passages[index] for index in order])
            if passages
            else ()
        )
        passage_ids, match_starts = np.fromiter(matches, np.dtype((np.int64, 2))).T
        passage_ids = order[passage_ids]
        doc_ids = shard.doc_ids(match_starts)
        is_same_doc = doc_ids == origin_ids[passage_ids]
        is_later = np.where(
            is_same_doc,
            match_starts > origin_starts[passage_ids],
            doc_ids > origin_ids[passage_ids],
        )
        is_valid = is_later & (shard.room[match_starts] >= lengths[passage_ids])
        return (
            match_starts[is_valid],
            match_starts[is_valid] + lengths[passage_ids[is_valid]],
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) % -(-self.shards // _SHARDS_PER_BUCKET)

    def _runs(
        self, starts: np.ndarray, origins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge windows that are consecutive both in this shard and at their origin.

        Returns the index of each run's first window and the run's length in words.
        """
        run_keys = np.stack([starts, origins]) - np.arange(len(starts))
        bounds = find_run_boundaries(*run_keys, origins // _PASSAGE_WINDOWS)
        return bounds[:-1], np.diff(bounds) + self.window - 1


def _find_shared_anchors(blocks: pa.Table) -> Columns:
    """Find the anchors that occur in multiple shards and route them back to each of those shards."""
    records = unpack_blocks(blocks, _ANCHOR_DTYPE)
    keys = np.sort((records["anchor"].astype(np.uint64) << 32) + records["shard"])
    shard_counts = np.diff(find_run_boundaries(keys >> 32))
    keys = keys[np.repeat(shard_counts > 1, shard_counts)]
    return pack_blocks(keys.astype(np.uint32), _SHARED_ANCHOR_DTYPE, keys >> 32)


def _find_repeated_windows(blocks: pa.Table) -> Columns:
    """Map each repeated window to the shard and offset of its fingerprint's first occurrence."""
    records = unpack_blocks(blocks, _WINDOW_DTYPE)
    order = np.argsort(np.ascontiguousarray(records["fingerprint"]))
    fingerprint, doc_id, shard, start = (
        records[name][order] for name in _WINDOW_DTYPE.names
    )
    bounds = find_run_boundaries(fingerprint)
    # A shard emits each fingerprint once and each `doc_id` is in one shard, so ids cannot tie.
    is_first = doc_id == np.repeat(
        np.minimum.reduceat(doc_id, bounds[:-1]), np.diff(bounds)
    )
    first_index = np.repeat(np.flatnonzero(is_first), np.diff(bounds))[~is_first]
    return pack_blocks(
        shard[~is_first],
        _REPEAT_DTYPE,
        start[~is_first],
        shard[first_index],
        start[first_index],
    )


def _find_passages(
    word_ids: np.ndarray, passages: list[np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield (passage index, start) for every match in `word_ids`. Passages are word id arrays."""
    num_digits = max(
        -(-int(max(map(np.max, [word_ids, *passages]))).bit_length() // 6), 1
    )
    encoded_text = _encode_word_ids(word_ids, num_digits)
    for batch_start, batch_stop in split_by_weight(
        np.array(list(map(len, passages))), _AUTOMATON_WORDS
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        offsets = sizes_to_offsets(
            [len(passage) * num_digits for passage in passages[batch_start:batch_stop]]
        ).tolist()
        encoded_passages = _encode_word_ids(
            np.concatenate(passages[batch_start:batch_stop]), num_digits
        )
        for index, (start, stop) in enumerate(pairwise(offsets), batch_start):
            automaton.add_word(encoded_passages[start:stop], index)
        automaton.make_automaton()
        for end, index in automaton.iter(encoded_text):
            yield index, (end + 1) // num_digits - len(passages[index])


def _encode_word_ids(word_ids: np.ndarray, num_digits: int) -> str:
    """Encode word ids in fixed-width base 64, flagging each first digit to keep matches aligned.

    The automaton scans a node's edges linearly, so it is fastest on a small alphabet.
    """
    char_codes = (
        (word_ids[:, None] >> np.arange(0, 6 * num_digits, 6, word_ids.dtype)) & 63
    ).astype(np.uint8)
    char_codes[:, 0] += 64
    return char_codes.tobytes().decode("ascii")
