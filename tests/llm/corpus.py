"""Helpers for building small test corpora with edge cases. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.samples import create_arrow_table, create_df

DOCS_SCHEMA = "doc_id long, text string"
TABLE_SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï 字 🙂 \x00 a b",
    "x" * 5000,
    "la " * 300,
]

_SYLLABLES = [
    "an",
    "be",
    "co",
    "dé",
    "el",
    "fi",
    "go",
    "hu",
    "in",
    "ja",
    "ko",
    "lu",
    "mi",
    "no",
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 6))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words in the text."""
    parts = text.split()
    for index in random.Random(seed).sample(range(len(parts)), n_replacements):
        parts[index] = f"edit{seed}"
    return " ".join(parts)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with ids starting at 0, shuffled across three partitions."""
    return create_df(spark, DOCS_SCHEMA, enumerate(texts)).repartition(3)


def write_corpus(data_dir: Path, **tables: Sequence) -> str:
    """Write all corpus tables to `data_dir` and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
