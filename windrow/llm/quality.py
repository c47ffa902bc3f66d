"""Document quality classification with a byte-level CNN trained on labelled examples."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, length, lit, xxhash64

from windrow.llm.byte_cnn import FILTERS, WIDTH, ByteCnn, train
from windrow.llm.marker_grams import select_marker_ngrams
from windrow.llm.workers import Columns, add_columns
from windrow.runtime import materialize


def fit_quality(
    docs_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 6000,
    max_bytes: int = 32 * 2**20,
    steps: int = 500,
    seed: int = 0,
) -> ByteCnn:
    """Train a classifier on the binary column `label` of `labels`, joined on `doc_id`.

    Training uses a seeded sample of untruncated labelled texts, capped at `max_examples` rows and
    `max_bytes` bytes; only that sample is collected to the driver. The result is independent of row
    order and partitioning. Labels other than 0 or 1 and labels with no matching document are
    ignored, multiple labels for a document are averaged, and null text is treated as empty. With no
    training examples, the network scores every text 0.5.
    """
    return train(
        *_sample_training_data(docs_df, labels, label, max_examples, max_bytes, seed),
        steps,
        seed,
    )


def fit_veto(
    docs_df: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 6000,
    max_bytes: int = 32 * 2**20,
    steps: int = 500,
    seed: int = 0,
) -> ByteCnn:
    """Train like `fit_quality`, for cases where one word in otherwise good text implies label 1.

    Filters are initialised from n-grams that distinguish the sample's positive examples. If there
    are too few examples to select any, the network is returned untrained and rejects nothing.
    """
    texts, targets = _sample_training_data(
        docs_df, labels, label, max_examples, max_bytes, seed
    )
    positives, negatives = (
        list(compress(texts, mask)) for mask in (targets > 0.5, targets <= 0.5)
    )
    markers = select_marker_ngrams(positives, negatives, WIDTH, FILTERS)
    if not markers:
        return ByteCnn(seed)
    return train(texts, targets, steps, seed, network=ByteCnn.watching(markers, seed))


def score_quality(
    docs_df: DataFrame,
    network: ByteCnn,
    threshold: float = 0.7,
    veto: ByteCnn | None = None,
    veto_threshold: float = 0.7,
) -> DataFrame:
    """Add `score` (the full text's probability of label 1) and `accepted` (`score >= threshold`).

    An optional `veto` network adds `veto_score` and rejects rows at or above `veto_threshold`.
    Null text is scored as empty. Rows are scored independently, without a shuffle.
    """
    networks = {"score": network} | ({"veto_score": veto} if veto else {})

    def score_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        return [model.probabilities(texts) for model in networks.values()]

    scored_df = add_columns(
        docs_df, score_batch, ", ".join(f"{name} double" for name in networks)
    )
    is_accepted = col("score") >= threshold
    if veto:
        is_accepted &= col("veto_score") < veto_threshold
    return scored_df.withColumn("accepted", is_accepted)


def _sample_training_data(
    docs_df: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    max_bytes: int,
    seed: int,
) -> tuple[list[bytes], np.ndarray]:
    """Collect a deterministic sample of texts and labels within the row and byte limits."""
    valid_labels_df = labels.filter(col(label).isin(0, 1))
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(avg(label).alias("label"))
    matched_df = mean_labels_df.join(docs_df.select("doc_id"), "doc_id", "semi")
    hashed_df = matched_df.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    sampled_labels_df = broadcast(
        hashed_df.orderBy("draw", "doc_id").limit(max_examples)
    )
    examples_df = materialize(
        docs_df.select("doc_id", coalesce("text", lit("")).cast("binary").alias("text"))
        .join(sampled_labels_df, "doc_id")
        .groupBy("draw", "doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    sizes = examples_df.select("doc_id", "draw", length("text").alias("size")).toArrow()
    sizes = sizes.filter(pc.field("size") <= max_bytes).sort_by("draw")
    selected_ids = sizes.filter(
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ).select(["doc_id"])
    selected_ids_df = broadcast(docs_df.sparkSession.createDataFrame(selected_ids))
    sample = examples_df.join(selected_ids_df, "doc_id").toArrow().sort_by("draw")
    return sample["text"].to_pylist(), sample["label"].to_numpy()
