"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing the
`labels` and `benchmark` tables. All stages but the last preserve the input columns and return an
empty result for empty input. See each stage's operator for how null and duplicate ids are handled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, when

from windrow.llm import bpe
from windrow.llm.decontamination import find_contamination
from windrow.llm.jaccard_join import drop_near_duplicates
from windrow.llm.quality import score_quality
from windrow.llm.queries import (
    default_tokenizer_path,
    fit_quality_classifier,
    read_corpus_table,
    fit_toxicity_classifier,
)
from windrow.llm.repeats import remove_repeats
from windrow.runtime import new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier accepts. Null text is scored as an empty string.

    Drops low-quality documents, and toxic ones if the labels support training for toxicity. If no
    document has a quality label, the classifier cannot be trained and all documents are kept.
    """
    classifier = fit_quality_classifier(docs, sf_dir)
    if not classifier.is_trained:
        return docs
    scored = score_quality(
        _pack_metadata(docs), classifier, veto=fit_toxicity_classifier(docs, sf_dir)
    )
    return scored.filter("accepted").select(_unpack_metadata(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id. All texts without words are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occur earlier, and drop documents that lose all their words."""
    deduplicated = remove_repeats(_pack_metadata(docs))
    return deduplicated.filter("n_removed = 0 OR n_removed < n_words").select(
        _unpack_metadata(docs, "kept_text")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the matches from the rest."""
    annotated = find_contamination(
        _pack_metadata(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return annotated.filter("NOT contaminated").select(
        _unpack_metadata(docs, "clean_text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, packed `token_ids` and decoded-text SHA-256."""
    decoded = bpe.encode(docs, default_tokenizer_path(), with_decoded=True)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    output_dir = new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct to avoid collisions with operator columns."""
    return docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("box"))


def _unpack_metadata(docs: DataFrame, text_col: str = "text") -> list[Column]:
    """Restore the columns of `docs` with text from `text_col`, updating `n_chars` if it changed."""
    columns = {name: col("box")[name] for name in docs.columns} | {
        "text": col(text_col)
    }
    if "n_chars" in columns:
        length = F.length(text_col).cast(docs.schema["n_chars"].dataType)
        text_changed = col(text_col) != col("text")
        columns["n_chars"] = when(text_changed, length).otherwise(columns["n_chars"])
    return [column.alias(name) for name, column in columns.items()]
