"""Queries that run the corpus operators on a data directory and return easily compared reports.

Tables: `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality and optionally
toxic), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from windrow.llm import bpe, neighbours
from windrow.llm.byte_cnn import ByteCnn
from windrow.llm.decontamination import find_contamination
from windrow.llm.jaccard_join import cluster_by_jaccard
from windrow.llm.language_model import score_texts, train_language_model
from windrow.llm.quality import fit_quality, fit_veto, score_quality
from windrow.llm.repeats import remove_repeats
from windrow.llm.sharding import assign_shards
from windrow.runtime import configure_session


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE tokenizer file under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(num_folds: int) -> Column:
    """Return a predicate for the one fold in `num_folds` that is held out from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 2


def fit_quality_classifier(docs_df: DataFrame, data_dir: str) -> ByteCnn:
    """Train the quality classifier on the labels in `data_dir`, holding out a quarter of them."""
    labels_df = read_corpus_table(docs_df.sparkSession, data_dir, "labels")
    return fit_quality(docs_df, labels_df.filter(~held_out(4)))


def fit_toxicity_classifier(docs_df: DataFrame, data_dir: str) -> ByteCnn | None:
    """Train on `toxic` with a 25% holdout; return None if it is missing or nothing is learned."""
    labels_df = read_corpus_table(docs_df.sparkSession, data_dir, "labels")
    if "toxic" not in labels_df.columns:
        return None
    network = fit_veto(docs_df, labels_df.filter(~held_out(4)))
    return network if network.is_trained else None


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and matches at Jaccard similarity 0.8 on 5-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir))


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal row count, reporting position, size and checksum."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        "source",
    )
    return assign_shards(docs_df, 40).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans; return each document's word counts and remaining-text hash."""
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs_df = read_corpus_table(spark, data_dir)
    return bpe.encode(docs_df, default_tokenizer_path(), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding self, for each vector id divisible by 50."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and its prediction at threshold 0.7."""
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return score_quality(docs_df, fit_quality_classifier(docs_df, data_dir)).select(
        "doc_id",
        held_out(4).alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    docs_df = read_corpus_table(spark, data_dir)
    model = train_language_model(docs_df.filter(~held_out(7)))
    return score_texts(docs_df, model).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with a count and hash of matched items."""
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs_df, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
