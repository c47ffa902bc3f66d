"""Test that the language model is normalized, counts tokens exactly and learns word order."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.samples import create_df, values
from windrow.llm.language_model import score_texts, train_language_model
from windrow.llm.log_bilinear import LogBilinear


@pytest.fixture
def network():
    template = LogBilinear.untrained(np.array([0.4, 0.3, 0.2, 0.1]), context=2, size=3)
    return LogBilinear(
        template.prior,
        2,
        3,
        np.random.default_rng(0).normal(size=len(template.weights)),
    )


def test_probabilities_sum_to_one_in_every_context(network):
    for context in ([4, 4], [0, 4], [3, 1]):
        log_probs = network.log_probabilities(np.array([context] * 4), np.arange(4))
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_contrastive_loss_gradient_matches_finite_difference(network):
    contexts = np.array([[4, 4], [1, 4], [1, 1]])
    targets = np.array([1, 1, 0])
    noise = [2, 1, 2]

    def compute_loss():
        scores = (
            network.inputs[contexts].reshape(3, -1)
            @ network.positions
            @ network.outputs.T
        )
        odds = np.exp(scores + network.bias) / (len(noise) * network.prior)
        return (
            np.log1p(1 / odds[range(3), targets]).sum() + np.log1p(odds[:, noise]).sum()
        ) / 3

    gradient = network.gradient(contexts, targets, np.array(noise))
    initial_loss = compute_loss()
    step = np.random.default_rng(1).normal(0, 1e-7, len(gradient))
    network.weights += step
    assert compute_loss() - initial_loss == pytest.approx(gradient @ step, rel=1e-4)


def test_learned_word_order_generalizes_to_held_out_texts(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"ask{n} reply{n}" for n in rng.choices(range(20), k=100))
        for _ in range(900)
    ]
    model = train_language_model(documents(spark, texts[2:]))
    held_out = documents(spark, [texts[0], " ".join(reversed(texts[0].split()))])
    (_, base_score, ordered_score), (_, _, reversed_score) = values(
        score_texts(held_out, model), "doc_id", "base_score", "score"
    )
    assert reversed_score < base_score < ordered_score / 0.7


def test_rare_word_counts_are_exact_and_class_masses_sum_to_total(spark):
    train_texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 300) for seed in range(20))]
    texts = [*train_texts, "AN An an never-seen", generate_text(99, 30_000)]
    model = train_language_model(
        documents(spark, train_texts), own_classes=5, common_words=60, phases=0
    )
    scored = score_texts(documents(spark, texts), model).orderBy("doc_id").collect()

    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    assert model.train_tokens == counts.total() and model.class_masses.sum() == total
    for text, row in zip(texts, scored, strict=True):
        frequencies = [counts[token] for token in tokenize(text)]
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / total) for c in frequencies)
        )
        # An untrained network predicts the class priors, so its score equals the base score.
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    docs = create_df(
        spark, DOCS_SCHEMA, [(None, "a"), (1, "a b"), (1, "a b")]
    ).withColumn("row", lit(0))
    model = train_language_model(docs, common_words=0)
    assert values(score_texts(docs, model), "doc_id", "n_known") == [
        (None, 2),
        (1, 3),
        (1, 3),
    ]
    assert score_texts(docs.limit(0), model).isEmpty()
    empty_model_scores = score_texts(docs, train_language_model(docs.limit(0)))
    assert (
        values(empty_model_scores.filter("score < 0"), "n_known", "base_score")
        == [(0, 0)] * 3
    )
