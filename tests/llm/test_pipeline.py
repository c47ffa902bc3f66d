"""Each pipeline stage catches its injected defects and leaves clean documents unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    write_corpus,
)
from tests.samples import create_df, values
from windrow.llm.queries import read_corpus_table
from windrow.runtime import materialize

CLEAN_DOCS = {n: generate_text(n, 100 + n) for n in range(60)}
# Synthetic low-quality text that simulates web scraping noise.
LOW_QUALITY_DOCS = {n: generate_text(n, 60).replace(" ", "$$$ ") for n in range(60, 90)}
# Synthetic toxic content in otherwise clean text. The last ten documents are unlabelled.
TOXIC_DOCS = {
    n: f"{generate_text(n, n)} nitwit {generate_text(n + 300, 40)}"
    for n in range(300, 345)
}
PASSAGE = " ".join(CLEAN_DOCS[5].split()[10:70])
ITEM = generate_text(500, 30)
OTHER_ITEM = generate_text(501, 14)
INJECTED_DOCS = {
    100: CLEAN_DOCS[1],
    101: replace_random_words(CLEAN_DOCS[2], 1, 0),
    102: f"{generate_text(102, 80)}\n{PASSAGE} {generate_text(202, 80)}",
    103: f"{generate_text(103, 80)} {ITEM}",
    104: f"{OTHER_ITEM} {generate_text(104, 900)}",
    105: PASSAGE,
}
LONG_DOCS = {n: generate_text(n, 600) for n in range(400, 440)}
CORPUS = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS | TOXIC_DOCS | LONG_DOCS
LABELLED_IDS = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *LONG_DOCS, *list(TOXIC_DOCS)[:-10]]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(n, text, "xx", "web", len(text)) for n, text in CORPUS.items()],
        labels=[
            (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
            for n in LABELLED_IDS
        ],
        benchmark=[(1, ITEM), (2, OTHER_ITEM)],
    )


def test_each_stage_applies_expected_changes(spark, data):
    stage_changes = [
        dict.fromkeys(LOW_QUALITY_DOCS | TOXIC_DOCS),
        {100: None, 101: None},
        {102: f"{generate_text(102, 80)}\n{generate_text(202, 80)}", 105: None},
        {103: None, 104: generate_text(104, 900)},
    ]
    docs, expected = read_corpus_table(spark, data), CORPUS
    input_dtypes = docs.dtypes
    for (_, stage), changes in zip(STAGES, stage_changes):
        docs = materialize(stage(spark, docs, data))
        expected = {n: text for n, text in (expected | changes).items() if text}
        assert docs.dtypes == input_dtypes
        assert values(docs, "doc_id", "text", "n_chars") == [
            (n, text, len(text)) for n, text in expected.items()
        ]
    assert values(run(spark, data).filter("n_tokens > 0"), "doc_id") == [
        (n,) for n in expected
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(spark, data, stage):
    docs = read_corpus_table(spark, data)
    edge_case_df = create_df(
        spark,
        "doc_id long, text string",
        [(n, text) for n in (None, 7) for text in EDGE_CASE_TEXTS],
    )
    column_names = ["score", "veto_score", "class_id", "n_words", "contaminated", "box"]
    extra_columns = dict.fromkeys(column_names, lit("mine"))
    input_df = docs.unionByName(edge_case_df, allowMissingColumns=True).withColumns(
        extra_columns
    )
    result = stage(spark, input_df, data)
    assert result.dtypes == input_df.dtypes
    assert set(values(result, *extra_columns)) == {("mine",) * len(extra_columns)}


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).isEmpty()
