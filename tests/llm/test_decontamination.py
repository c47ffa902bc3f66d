"""Test decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    documents,
    plan,
    generate_text,
)
from tests.samples import create_df, values
from windrow.llm.decontamination import find_contamination
from windrow.llm.suffix_automaton import SuffixAutomaton


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    for end, (_, length) in enumerate(automaton.longest_matches(text.encode()), 1):
        match_lengths = (
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in items)
        )
        assert length == max(match_lengths, default=0)


@pytest.mark.parametrize("automaton_bytes", [2**20, 400])
def test_hits_and_item_ids_match_brute_force(spark, automaton_bytes):
    rng, window_size = random.Random(0), 6
    items = [rng.choices("abc", k=size) for size in [0, 4, 5, 5, 6, 7, *[15] * 12]]
    texts = [rng.choices("aaabbbcccd", k=rng.randrange(40)) for _ in range(200)]
    benchmark = create_df(
        spark, TABLE_SCHEMAS["benchmark"], enumerate(map(" ".join, items))
    )
    docs = documents(spark, [", ".join(text).upper() for text in texts])
    result = find_contamination(
        docs, benchmark, window_size, automaton_bytes=automaton_bytes
    )

    for text, row in zip(texts, result.orderBy("doc_id").collect(), strict=True):
        hit_indices, item_ids = set(), set()
        for item_id, item in enumerate(items):
            width = min(window_size, len(item))
            for start in range(len(text) - width + 1):
                if width and "".join(text[start : start + width]) in "".join(item):
                    hit_indices.update(range(start, start + width))
                    item_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(text),
            len(hit_indices),
            sorted(item_ids),
        )
        clean_words = [
            word for index, word in enumerate(text) if index not in hit_indices
        ]
        assert row.clean_text.lower().replace(",", "").split() == clean_words


def test_match_length_and_coverage_thresholds(spark):
    item = generate_text(1, 15)
    texts = [f"{item} {generate_text(2, count)}" for count in (285, 286, 30_000)] + [
        item.rsplit(" ", 3)[0]
    ]
    result = find_contamination(
        documents(spark, texts),
        create_df(spark, TABLE_SCHEMAS["benchmark"], [(1, item)]),
    )
    assert values(result, "doc_id", "longest_match", "contaminated") == [
        (0, 15, True),
        (1, 15, False),
        (2, 15, False),
        (3, 0, False),
    ]


def test_handles_edge_case_rows_column_collisions_and_empty_tables(spark):
    docs = create_df(spark, DOCS_SCHEMA, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    docs = docs.withColumn("n_hit", lit("x"))
    benchmark = create_df(
        spark,
        TABLE_SCHEMAS["benchmark"],
        [(None, "ONE"), (1, None), *[(2, "one!")] * 2],
    )
    result = find_contamination(docs, benchmark)
    hits = values(result.filter("contaminated"), "text", "n_hit", "item_ids")
    assert hits == [("one", 1, ["2"])] * 2
    assert "Exchange" not in plan(result)
    empty_benchmark_result = find_contamination(docs, benchmark.limit(0))
    assert values(empty_benchmark_result, "clean_text") == values(docs, "text")
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
