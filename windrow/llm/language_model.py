"""Score texts with a neural language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended; null texts are
treated as empty. The vocabulary is uncapped: it has every training token plus one entry for unknown
tokens. To normalise over it, a token's probability is factored in two: a log-bilinear network
predicts its class, and its probability within the class is proportional to its count plus one. Each
frequent word has its own class, and the rest are binned into classes by frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from windrow.llm.arrays import sizes_to_offsets, ranges
from windrow.llm.log_bilinear import LogBilinear, Trainer
from windrow.llm.words import TokenizedTexts
from windrow.llm.workers import Columns, map_batches, slice_batches
from windrow.runtime import materialize, materialize_with_metrics, force_shuffle_join

# Class ids for the end token and for words outside the common vocabulary, including unknown words.
_END, _RARE = 0, 1

# Bytes of text that a task processes at a time when counting words.
_COUNT_BYTES = 16 * 2**20


class _CommonWords:
    """The bounded vocabulary subset broadcast to every task: words, counts and class ids."""

    def __init__(self, word_counts: pa.Table, own_classes: int):
        self._words = word_counts["word"].combine_chunks()
        counts = word_counts["count"].to_numpy()
        # The top `own_classes` words get one class each; the rest are binned by log2 of their count.
        frequency_bins = np.unique(
            np.log2(counts[own_classes:]).astype(int), return_inverse=True
        )[1]
        singleton_ids = np.arange(len(counts[:own_classes]))
        # Append a sentinel so that index -1 covers all other words.
        self.classes = np.append(
            _RARE + 1 + np.append(singleton_ids, len(singleton_ids) + frequency_bins),
            _RARE,
        )
        self.counts = np.append(counts, 0)

    def places(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's common-vocabulary index, or -1. Hash matches are verified by value."""
        hashes, first_indices = self._index
        indices = first_indices[hashes.get_indexer(words.hashes())]
        is_match = pc.equal(
            self._words.take(pa.array(indices, mask=indices < 0)), words.values()
        )
        return np.where(is_match.fill_null(False), indices, -1)

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        hashes, first_indices = np.unique(
            TokenizedTexts(self._words).hashes(), return_index=True
        )
        return pd.Index(hashes), np.append(first_indices, -1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` has each `word` and its `count`, and stays distributed."""

    vocabulary: DataFrame
    train_tokens: int
    end_count: int
    smoothed_total: int
    common: Broadcast[_CommonWords]
    class_masses: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    context_size: int = 2,
    embedding_dim: int = 16,
    own_classes: int = 1024,
    common_words: int = 2**19,
    phases: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in `docs` and train the network on them for one epoch.

    The network takes `context_size` tokens, each embedded in `embedding_dim` dimensions. Texts are
    split by hash into `phases` rounds; in each, all tasks start from the same weights and their
    results are averaged. The weights therefore depend on the partitioning, while the counts do not.
    Only the `common_words` most frequent words, of at most 64 bytes, are broadcast. If `docs` is
    empty, every token is unknown.
    """
    texts = docs.select("text")
    partial_counts = map_batches(texts, _count_words, "word binary, count long")
    vocabulary, totals = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens="coalesce(sum(count), 0)",
        entries="count(*)",
        ends="coalesce(sum(if(length(word) = 0, count, 0)), 0)",
    )
    common_vocab = _CommonWords(
        _collect_most_frequent(vocabulary, common_words), own_classes
    )

    # A class's mass is the sum of its tokens' add-one smoothed counts.
    smoothed_total = totals["tokens"] + totals["entries"] + 1
    class_masses = np.bincount(common_vocab.classes, common_vocab.counts + 1)
    class_masses[_END] = totals["ends"] + 1
    class_masses[_RARE] += max(smoothed_total - class_masses.sum(), 0)

    vocab_bc = docs.sparkSession.sparkContext.broadcast(common_vocab)
    network = LogBilinear.untrained(
        class_masses / class_masses.sum(), context_size, embedding_dim, seed
    )
    squared_grads = np.full_like(network.weights, 1e-5)
    for phase in range(phases):
        phase_texts = texts.where(
            pmod(xxhash64(lit(seed), "text"), lit(phases)) == phase
        )
        train_fn = partial(
            _train_partition, vocab_bc, network, squared_grads, [seed, phase]
        )
        weighted_states = map_batches(phase_texts, train_fn, "sums binary").rdd.map(
            lambda row: np.frombuffer(row.sums)
        )
        state_sum = weighted_states.treeAggregate(np.zeros(1), np.add, np.add)
        if state_sum[0]:
            weights, squared_grads = (
                (state_sum[1:] / state_sum[0]).astype(np.float32).reshape(2, -1)
            )
            network = network.with_weights(weights)
    return LanguageModel(
        vocabulary,
        totals["tokens"],
        totals["ends"],
        smoothed_total,
        vocab_bc,
        class_masses,
        network,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

    Both scores are the log10 probability of the whole text: `score` under the model, and
    `base_score` under an add-one smoothed unigram baseline. Rows with null or duplicate ids are
    scored normally, and other columns are ignored. Texts are not shuffled; only their rare words
    are, to look up their counts.
    """
    # Materialize so that the generated row ids stay stable across task retries and recomputation.
    scored = materialize(
        map_batches(
            docs.select(col("doc_id").cast("long"), "text"),
            partial(_score, model.common, model.network, model.class_masses),
            "doc_id long, n_words long, log_counts double, log_shares double, rare array<binary>",
        ).withColumn("row", monotonically_increasing_id())
    )
    rare_word_stats = (
        scored.select("row", explode("rare").alias("word"))
        .join(force_shuffle_join(model.vocabulary), "word")
        .groupBy("row")
        .agg(count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs"))
    )
    n_tokens = col("n_words") + 1
    n_known_words = col("n_words") - col("n_rare") + zeroifnull("known")
    log_counts = (
        col("log_counts") + zeroifnull("logs") + math.log10(model.end_count + 1)
    )
    return (
        scored.withColumn("n_rare", size("rare"))
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (n_known_words + int(model.end_count > 0)).alias("n_known"),
            (log_counts - n_tokens * math.log10(model.smoothed_total)).alias(
                "base_score"
            ),
            (log_counts + col("log_shares")).alias("score"),
        )
    )


def _collect_most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` short words, most frequent first, dropping ties that exceed the limit.

    The count cutoff comes from a histogram, because a sort with a limit would collect `limit` rows
    from every task. The histogram is small: N tokens have fewer than sqrt(2N) distinct counts.
    """
    short_words = vocabulary.where(length("word").between(1, 64))
    histogram = short_words.groupBy("count").agg(count("*").alias("words")).toArrow()
    counts, n_words = (
        c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
    )
    cutoff = counts[np.cumsum(n_words) > limit].max(initial=0)
    frequent_words = short_words.where(col("count") > int(cutoff)).toArrow()
    return frequent_words.sort_by([("count", "descending"), ("word", "ascending")])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial word counts. The end token is represented by the empty string."""
    for batch in slice_batches(batches, limit=_COUNT_BYTES):
        words = [
            TokenizedTexts(chunk["text"], lower=True).values()
            for chunk in slice_batches([batch])
        ]
        yield pc.value_counts(pa.chunked_array(words)).flatten()
        yield [b""], [len(batch)]


def _build_examples(
    words: TokenizedTexts, classes: np.ndarray, network: LogBilinear
) -> tuple[np.ndarray, ...]:
    """Return the context and target class ids for every token, including end tokens."""
    targets = np.insert(classes, words.first[1:], _END)
    position = ranges(np.zeros_like(words.counts), words.counts + 1)
    context_columns = [
        np.where(position >= lag, np.roll(targets, lag), len(network.prior))
        for lag in range(1, network.context + 1)
    ]
    return np.stack(context_columns, axis=1), targets


def _train_partition(
    vocab_bc: Broadcast[_CommonWords],
    network: LogBilinear,
    squared_grads: np.ndarray,
    seed: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Train on a partition and yield one row: the example count and count-weighted trainer state."""
    trainer = Trainer(network, squared_grads, [*seed, TaskContext.get().partitionId()])
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], lower=True)
        trainer.learn(
            *_build_examples(
                words, vocab_bc.value.classes[vocab_bc.value.places(words)], network
            )
        )
    if trainer.examples:
        state = np.concatenate([[1.0], trainer.model.weights, trainer.squares])
        yield [[(state * trainer.examples).tobytes()]]


def _score(
    vocab_bc: Broadcast[_CommonWords],
    network: LogBilinear,
    class_masses: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield each text's partial scores and its rare words, whose counts are joined in later."""
    log_counts = np.log10(vocab_bc.value.counts + 1)
    log_masses = np.log10(class_masses)
    for batch in slice_batches(batches, limit=2 * 2**20):
        words = TokenizedTexts(batch["text"], lower=True)
        indices = vocab_bc.value.places(words)
        contexts, targets = _build_examples(
            words, vocab_bc.value.classes[indices], network
        )
        log_shares = (
            network.log_probabilities(contexts, targets) / math.log(10)
            - log_masses[targets]
        )
        rare_words = words.values().filter(indices < 0)
        yield (
            batch["doc_id"],
            words.counts,
            np.bincount(words.owner, log_counts[indices], len(batch)).astype(float),
            np.add.reduceat(log_shares, sizes_to_offsets(words.counts + 1)[:-1]),
            pa.ListArray.from_arrays(
                sizes_to_offsets(words.per_text(indices < 0)), rare_words
            ),
        )
