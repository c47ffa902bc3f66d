"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.samples import create_df, values
from windrow.llm import jaccard_join
from windrow.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from windrow.llm.minhash import SimilarityConfig


def brute_force_clusters(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, link_counts))


def build_skewed_corpus():
    base = generate_text(1, 200)
    chain_words = words(2, 400)
    return [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        *(replace_random_words(base, 1 + seed % 5, seed) for seed in range(90)),
        *[base] * 30,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(
            f"{generate_text(3, 60)} {generate_text(seed, 10)}"
            for seed in range(100, 140)
        ),
        *(
            replace_random_words(generate_text(4, 30_000), 50, seed)
            for seed in range(2)
        ),
    ]


@pytest.mark.parametrize("block_texts", [1024, 8])
def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(jaccard_join, "_BLOCK_TEXTS", block_texts)
    texts = build_skewed_corpus()
    docs = documents(spark, texts)
    expected = brute_force_clusters(texts)
    assert values(cluster_by_jaccard(docs), "doc_id", "class_id", "n_links") == expected
    assert values(drop_near_duplicates(docs), "doc_id") == sorted(
        {row[1:2] for row in expected}
    )


def test_finds_isolated_pairs_in_hot_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_TEXTS", 4)
    # All texts share most of their words, but only each a/b pair meets the similarity threshold.
    paired_texts = [
        f"{generate_text(3, 100)} {generate_text(n, 16)} {suffix}"
        for n in range(100, 160)
        for suffix in "ab"
    ]
    deduplicated = drop_near_duplicates(documents(spark, paired_texts))
    assert values(deduplicated, "doc_id") == [(n,) for n in range(0, 120, 2)]


def test_counts_links_in_large_clique_without_enumerating_pairs(spark):
    docs = documents(spark, [f"{generate_text(8, 60)} {n}" for n in range(3000)])
    assert set(values(cluster_by_jaccard(docs), "class_id", "n_links")) == {(0, 2999)}
    assert (
        jaccard_join._SimilarityJoin(docs, SimilarityConfig())
        .cliques()
        .select("class_id")
        .distinct()
        .count()
        == 1
    )


def test_similarity_threshold_is_inclusive(spark):
    tokens = words(5, 104)
    texts = [" ".join(part) for part in (tokens, tokens[:84], tokens[21:])]
    assert values(
        cluster_by_jaccard(documents(spark, texts)), "doc_id", "class_id"
    ) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    text = generate_text(6, 50)
    docs = create_df(
        spark, DOCS_SCHEMA, [(None, text), (1, text), (1, text), (2, text), (3, None)]
    )
    docs = docs.withColumn("class_id", lit("mine"))
    assert values(cluster_by_jaccard(docs), "doc_id", "n_links") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]
    deduplicated = values(drop_near_duplicates(docs), "doc_id", "class_id")
    assert deduplicated == [(doc_id, "mine") for doc_id in (None, 1, 1, 3)]
    assert cluster_by_jaccard(docs.limit(0)).isEmpty()


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**14 * (1 - grid) ** 6
    tail = density[grid >= 0.8].sum() / density.sum()
    assert SimilarityConfig().posterior(14, 20) == pytest.approx(tail, rel=1e-3)


def test_pruning_drops_dissimilar_pair_and_keeps_similar_pair_in_one_band():
    config = SimilarityConfig()
    base = generate_text(7, 1000)
    shingles = config.shingle_sets(
        pa.array(
            [base, replace_random_words(base, 15, 1), replace_random_words(base, 75, 2)]
        )
    )
    signatures = config.signatures(shingles)
    candidates_by_band = [
        config.prune(signatures, np.full(3, band), np.array([0, 0]), np.array([1, 2]))[
            1
        ]
        for band in range(config.bands)
    ]
    assert np.concatenate(candidates_by_band).tolist() == [1]
