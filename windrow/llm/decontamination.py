"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from windrow.llm.prefix_sums import prefix_sums
from windrow.llm.suffix_automaton import ROOT, SuffixAutomaton
from windrow.llm.words import PUNCTUATION, SPANS_TYPE, TokenizedTexts
from windrow.llm.workers import Columns, add_columns
from windrow.runtime import materialize, materialize_with_metrics

_MATCHES_SCHEMA = (
    f"n_words long, n_hit long, longest_match long, hit_spans {SPANS_TYPE}, item_ids array<string>, "
    "clean_text string"
)

# Per-item overhead added to the text size, so the byte limit also bounds the number of items.
_ITEM_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    automaton_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Flag the words in each document that overlap a benchmark item (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. The documents
    stream through a suffix automaton of the items, which tracks the longest match at every word.
    A word is a hit if it is part of a match of at least `window` words, or of a whole shorter item.

    Adds `n_words`, `n_hit`, `longest_match` (the longest match that produced a hit), `hit_spans`,
    `item_ids` (distinct, as sorted strings), `clean_text` (the text with hits removed) and
    `contaminated` (true if there are hits and they cover at least `max_coverage` of the words).

    Null texts have no words and stay null. Items without words match nothing; items with a null id
    produce hits but are omitted from `item_ids`. Rows are evaluated independently, so duplicate
    rows get identical results. The corpus is never shuffled. Each automaton indexes about
    `automaton_bytes` of items and uses 100 times that in memory; a larger benchmark is processed in
    multiple passes, with the same result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    annotated_df = docs.withColumns(
        {
            "longest_match": lit(0).cast("long"),
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for i, items in enumerate(_split_benchmark(benchmark, automaton_bytes)):
        annotated_df = _scan_for_matches(
            materialize(annotated_df) if i else annotated_df, _Matcher(items, window)
        )
    threshold = Fraction(max_coverage).limit_denominator(10**6)
    n_hit, n_words = col("n_hit"), col("n_words")
    return annotated_df.withColumn(
        "contaminated",
        (n_hit > 0) & (n_hit * threshold.denominator >= n_words * threshold.numerator),
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in one or more chunks, each exceeding `max_bytes` by at most one item."""
    size = zeroifnull(octet_length("text")) + _ITEM_BYTES
    items = benchmark.select(col("item_id").cast("string"), "text", size.alias("size"))
    items, metrics = materialize_with_metrics(items, size="coalesce(sum(size), 0)")
    if metrics["size"] <= max_bytes:
        yield items.toArrow()
        return
    num_chunks = -(-metrics["size"] // max_bytes)
    block = pmod(xxhash64("item_id", "text"), lit(num_chunks))
    with_offsets = materialize(
        prefix_sums(items, lit(0), block, ["item_id"], size=col("size"))
    )
    for chunk_id in range(num_chunks):
        yield with_offsets.filter(f"size_before DIV {max_bytes} = {chunk_id}").toArrow()


def _scan_for_matches(df: DataFrame, matcher: _Matcher) -> DataFrame:
    """Scan the texts with one matcher and merge the results into the existing match columns."""
    matcher_bc = df.sparkSession.sparkContext.broadcast(matcher)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], PUNCTUATION, lower=True)
        longest = batch["longest_match"].to_pylist()
        item_ids = [set(ids) for ids in batch["item_ids"].to_pylist()]
        hit_mask = words.in_spans(batch["hit_spans"])
        for row, stop, length, match_length, matched_ids in matcher_bc.value.windows_in(
            words
        ):
            hit_mask[stop - length : stop] = True
            longest[row] = max(longest[row], match_length)
            item_ids[row] |= matched_ids
        sorted_ids = [sorted(ids - {None}) for ids in item_ids]
        counts = words.counts, words.per_text(hit_mask), longest
        return *counts, words.spans(hit_mask), sorted_ids, words.without(hit_mask)

    return add_columns(df, scan_batch, _MATCHES_SCHEMA)


class _Matcher:
    """A suffix automaton over benchmark items, with their windows (n-grams) indexed by state."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"].combine_chunks(), PUNCTUATION, lower=True)
        encoded = words.values().dictionary_encode()
        sequences = pa.ListArray.from_arrays(words.first, encoded.indices).to_pylist()
        self._vocabulary = encoded.dictionary
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min([window, *filter(None, map(len, sequences))])

        # state -> window length -> ids of the items that contain the window
        self._windows: dict[int, dict[int, set]] = defaultdict(dict)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            length, state = min(window, len(sequence)), ROOT
            for prefix_length, symbol in enumerate(sequence, 1):
                state = automaton.suffix_state(
                    automaton.moves[state][symbol], min(prefix_length, length)
                )
                if prefix_length >= length:
                    self._windows[state].setdefault(length, set()).add(item_id)

        # For each state, the first state on its suffix-link chain that has a window.
        self._nearest = [ROOT] * len(automaton.link)
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.length.__getitem__
        ):
            inherited = self._nearest[automaton.link[state]]
            self._nearest[state] = state if state in self._windows else inherited

    def windows_in(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int, set]]:
        """Yield (row, end offset, window length, full match length, item ids) per window match."""
        symbols = pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy()
        # An out-of-vocabulary word resets the automaton to its root, so the runs between such
        # words are independent, and runs shorter than the shortest window can be skipped.
        starts, stops = words.runs(symbols >= 0)
        is_long_enough = stops - starts >= self._shortest
        starts = starts[is_long_enough]
        stops = stops[is_long_enough]
        for row, start, stop in zip(
            words.owner[starts].tolist(), starts.tolist(), stops.tolist()
        ):
            matches = self._automaton.longest_matches(symbols[start:stop].tolist())
            for end, (state, match_length) in enumerate(matches, start + 1):
                while (state := self._nearest[state]) != ROOT:
                    for length, item_ids in self._windows[state].items():
                        if length <= match_length:
                            yield row, end, length, match_length, item_ids
                    state = self._automaton.link[state]
