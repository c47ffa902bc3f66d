"""Validate corpus queries on the sample tables against SQL, brute force or held-out rows."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import write_corpus
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.samples import values
from windrow.llm import queries
from windrow.statements import render_statement


@pytest.fixture(scope="module")
def data(data_dirs):
    return data_dirs["medium"]


@pytest.fixture(scope="module")
def texts(data):
    return (
        pq.read_table(f"{data}/documents.parquet").sort_by("doc_id")["text"].to_pylist()
    )


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.benchmark_overlap]
)
def test_query_matches_reference_sql(spark, data, query):
    assert_same_rows(
        query(spark, data), run_sql(data, render_statement(query.__name__))
    )


def test_similar_documents_match_brute_force(spark, data, texts):
    result = queries.similar_documents(spark, data)
    assert values(result, "doc_id", "class_id", "n_links") == brute_force_clusters(
        texts
    )


def test_shards_are_full_with_correct_sizes_and_checksums(spark, data, texts):
    shards = queries.interleaved_shards(spark, data)
    assert values(shards, "shard", "slot") == [
        divmod(n, len(texts) // 40) for n in range(len(texts))
    ]
    assert values(shards, "doc_id", "size", "text_crc32") == [
        (n, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for n, text in enumerate(texts)
    ]


def test_token_digests_match_reference_tokenizer(spark, data, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    rows = queries.token_round_trip(spark, data).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded).hexdigest()


def test_nearest_embeddings_meet_recall_target(spark, data):
    table = pq.read_table(f"{data}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    nearest_ids = np.argsort(-points[::50] @ points.T / np.linalg.norm(points, axis=1))[
        :, 1:6
    ]
    expected = {
        (50 * row, vec_id) for row, ids in enumerate(nearest_ids) for vec_id in ids
    }
    actual = values(queries.nearest_embeddings(spark, data), "query_id", "vec_id")
    assert len(expected.intersection(actual)) >= 0.95 * len(expected)


def test_predicts_quality_of_held_out_documents(spark, data):
    labels = queries.read_corpus_table(spark, data, "labels")
    scored = (
        queries.quality_scores(spark, data).filter("held_out").join(labels, "doc_id")
    )
    (_, false_pos_rate), (_, recall) = sorted(
        scored.groupBy("quality").avg("predicted").collect()
    )
    assert false_pos_rate <= 0.1 and recall >= 0.97


def test_unigram_baseline_matches_sql_and_model_beats_it_on_held_out_data(spark, data):
    scores = queries.language_model_scores(spark, data)
    assert_same_rows(
        scores.drop("score"), run_sql(data, render_statement("unigram_scores"))
    )
    score, base_score = (
        scores.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < score < 0


@pytest.mark.parametrize(
    "query",
    [
        queries.similar_documents,
        queries.interleaved_shards,
        queries.repeated_passages,
        queries.token_round_trip,
        queries.nearest_embeddings,
        queries.quality_scores,
        queries.language_model_scores,
        queries.benchmark_overlap,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
