"""Tests for byte-level CNN training, full-text coverage and gradient correctness."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, TABLE_SCHEMAS, documents, generate_text
from tests.samples import create_df, values
from windrow.llm import quality
from windrow.llm.byte_cnn import WIDTH, ByteCnn, ByteChunks
from windrow.llm.marker_grams import select_marker_ngrams
from windrow.llm.quality import fit_quality, fit_veto, score_quality


def test_gradients_match_finite_differences():
    rng, model = np.random.default_rng(0), ByteCnn()
    model.weights = {
        name: rng.normal(0, 0.2, w.shape) for name, w in model.weights.items()
    }
    texts, labels = [generate_text(1, 90).encode(), b"", b"$$$ ###"], np.array(
        [1, 0, 0]
    )

    def compute_loss():
        probabilities = model.probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradients(texts, labels).items():
        loss_before = compute_loss()
        step = rng.normal(0, 1e-8, gradient.shape)
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("size", [6, 195, 196, 197, 388, 389, 5000])
def test_chunks_cover_all_ngrams(size):
    def extract_ngrams(data):
        return {
            bytes(data[start : start + WIDTH]) for start in range(len(data) - WIDTH + 1)
        }

    text = np.random.default_rng(size).bytes(size)
    assert extract_ngrams(text) <= set().union(
        *map(extract_ngrams, ByteChunks([text]).rows)
    )


def test_detects_spam_at_end_of_long_text(spark):
    # Synthetic spam: a run of symbols appended to otherwise clean text.
    texts = [
        generate_text(n, 20 + n % 9 * 40) + " $$$ !!!" * (n % 2) for n in range(200)
    ]
    labels = create_df(
        spark, TABLE_SCHEMAS["labels"], [(n, 1 - n % 2) for n in range(200)]
    )
    model = fit_quality(documents(spark, texts), labels, steps=150)
    long_text = generate_text(999, 3000)
    scored = score_quality(documents(spark, [long_text, long_text + " $$$ !!!"]), model)
    assert values(scored, "doc_id", "accepted") == [(0, True), (1, False)]

    edge_case_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn("score", lit("old"))
    scores = [
        score
        for _, score in values(score_quality(edge_case_df, model), "doc_id", "score")
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-6
    )


def generate_toxic_text(seed: int, size: int) -> str:
    """Generate otherwise clean synthetic text with one insult in the middle."""
    insult = ["nitwit", "dimwit", "numbskull"][seed % 3]
    return f"{generate_text(seed, size)} {insult} {generate_text(seed + 5000, size)}"


def test_single_toxic_word_rejects_held_out_text_of_any_length(spark):
    texts = [
        generate_text(n, 200) if n % 8 else generate_toxic_text(n, 100)
        for n in range(400)
    ]
    labels = create_df(
        spark, TABLE_SCHEMAS["labels"], [(n, 1, int(n % 8 == 0)) for n in range(400)]
    )
    model = fit_quality(documents(spark, texts), labels, steps=50)
    veto_model = fit_veto(documents(spark, texts), labels)

    cases = list(enumerate([3, 30, 300, 10_000] * 3, 1000))
    held_out = (
        [generate_toxic_text(*case) for case in cases]
        + [generate_text(*case) for case in cases]
        + EDGE_CASE_TEXTS
    )
    scored = score_quality(documents(spark, held_out), model, veto=veto_model)
    assert values(scored.filter("NOT accepted"), "doc_id") == [
        (n,) for n in range(len(cases))
    ]


def test_marker_ngrams_cover_positives_and_ignore_noise():
    positives = [generate_toxic_text(n, 50).encode() for n in range(60)]
    negatives = [generate_text(n, 100).encode() for n in range(100, 600)]
    markers = select_marker_ngrams(positives, negatives, WIDTH, 32)
    assert (
        len(markers) == 3
        and select_marker_ngrams(positives, negatives, WIDTH, 2) == markers[:2]
    )
    assert [
        text
        for text in positives + negatives
        if any(ngram in text for ngram in markers)
    ] == positives
    assert select_marker_ngrams(negatives[:60], negatives[60:], WIDTH, 32) == []
    for tiny_sample in ([], [b""], [b"short"]):
        assert (
            select_marker_ngrams(tiny_sample, negatives, WIDTH, 32)
            == select_marker_ngrams(positives, tiny_sample, WIDTH, 32)
            == []
        )


def test_training_sample_respects_limits_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda texts, *_: texts)
    docs = documents(spark, [f"{n:010}" for n in range(100)])
    labels = create_df(
        spark,
        TABLE_SCHEMAS["labels"],
        [(n, [0, 1, None, 7][n % 4]) for n in range(300)] * 2,
    )
    sample = fit_quality(docs, labels, max_examples=20)
    assert len(set(sample)) == 20 and all(int(text) % 4 < 2 for text in sample)
    assert (
        fit_quality(docs.repartition(7), labels, max_examples=20, max_bytes=55)
        == sample[:5]
    )


def test_score_defaults_to_half_without_training_examples(spark):
    docs = documents(spark, ["some text"])
    model = fit_quality(docs, create_df(spark, TABLE_SCHEMAS["labels"], []))
    assert values(score_quality(docs, model), "score") == [(0.5,)]
    assert score_quality(docs.limit(0), model).isEmpty()
    assert not fit_veto(docs, create_df(spark, TABLE_SCHEMAS["labels"], [])).is_trained
