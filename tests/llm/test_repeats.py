"""Substring deduplication matches a brute-force sliding-window implementation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    plan,
    generate_text,
)
from tests.samples import create_df, values
from windrow.llm.repeats import remove_repeats


def brute_force_deduplicate(texts, window):
    seen, deduplicated = set(), []
    for text in texts:
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed]
        )
    return deduplicated


def assert_matches_brute_force(spark, texts, window, shard_bytes):
    docs = documents(spark, texts)
    result = remove_repeats(docs, window, shard_bytes).orderBy("doc_id").collect()
    expected = brute_force_deduplicate(texts, window)
    assert [(row.kept_text or "").encode().split() for row in result] == expected
    assert [row.n_words - row.n_removed for row in result] == list(map(len, expected))


@pytest.mark.parametrize("shard_bytes", [2**22, 20_000])
def test_duplicates_shared_passages_and_long_texts_match_brute_force(
    spark, shard_bytes
):
    base_text = generate_text(1, 300)
    boilerplate = generate_text(2, 25)
    long_text = generate_text(3, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base_text, seed % 4, seed) for seed in range(40)),
        *(
            f"{generate_text(seed, 30)}\n{boilerplate}\t{generate_text(-seed, 5)}"
            for seed in range(10, 70)
        ),
        *[
            f"{'y' * 200_000} {boilerplate}",
            f"{long_text} {long_text}",
            replace_random_words(long_text, 3, 0),
        ]
        * 2,
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, 20, shard_bytes)


@pytest.mark.parametrize("window", [1, 6, 11])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "aa"], k=rng.randrange(40))) for _ in range(100)
    ]
    assert_matches_brute_force(spark, texts, window, 1000)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, ["a b c", "Title\n\nx a  b\nc y.\n", None])
    result = values(
        remove_repeats(docs, window=3), "doc_id", "kept_text", "removed_spans"
    )
    assert result == [(0, "a b c", []), (1, "Title\n\nx y.\n", [(2, 3)]), (2, None, [])]


def test_handles_null_and_duplicate_ids_column_conflicts_and_empty_input(spark):
    docs = create_df(spark, DOCS_SCHEMA, [(None, "a b c"), (1, "a b c"), (1, "a b c")])
    docs = docs.withColumns({"group": lit("mine"), "n_removed": lit("old")})
    result = values(remove_repeats(docs, window=2), "doc_id", "n_removed", "group")
    assert result == [(None, 0, "mine"), (1, 0, "mine"), (1, 3, "mine")]
    assert remove_repeats(docs.limit(0)).isEmpty()


def test_input_is_scanned_once(spark, data_dirs):
    docs = spark.read.parquet(f"{data_dirs['small']}/documents.parquet")
    assert plan(remove_repeats(docs)).count("FileScan") == 1
