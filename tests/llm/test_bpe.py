"""Test chunk-deduplicated BPE encoding and decoding against the `tokenizers` library."""

from __future__ import annotations

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.samples import create_df, values
from windrow.llm.bpe import decode, encode
from windrow.llm.bpe_codec import Encoder, validate_tokenizer
from windrow.llm.chunking import split_into_chunks

# Fragments whose normalization, pre-tokenization or special-token matching changes when split.
TEXT_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "'s",
        "'ll",
        "the",
        "ing",
        "12",
        "!?",
        "ΟΔΟΣ",
        "İ",
        "字",
    ],
    *[" ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "e", "́", "ᄀ", "ᅡ"],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def test_joined_chunks_match_reference_for_any_split(tokenizer_file):
    reference = Tokenizer.from_file(tokenizer_file)
    encoder = Encoder(Path(tokenizer_file).read_text())

    @settings(deadline=None, database=None, max_examples=1500)
    @given(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        st.sets(st.integers(1, 60)),
    )
    def check(text, split_offsets):
        bounds = [
            0,
            *sorted(offset for offset in split_offsets if offset < len(text)),
            len(text),
        ]
        chunks = [text[start:end] for start, end in pairwise(bounds)]
        joined = encoder.join(chunks, [encoder.encode(chunk) for chunk in chunks])
        assert (
            unpack_token_ids(joined)
            == reference.encode(text, add_special_tokens=False).ids
        )

    check()


def test_encode_and_decode_match_reference_with_shared_passages(spark, tokenizer_file):
    base = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "".join(TEXT_FRAGMENTS) * 9,
        generate_text(2, 30_000),
        "".join(base.split()) * 20,
    ]
    texts += [replace_random_words(base, seed % 3, seed) for seed in range(30)]
    encoded = encode(documents(spark, texts), tokenizer_file, chunk_bytes=64)
    rows = decode(encoded, tokenizer_file).orderBy("doc_id").collect()

    reference = Tokenizer.from_file(tokenizer_file)
    for text, row in zip(texts, rows, strict=True):
        expected_ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (row.n_tokens, unpack_token_ids(row.token_ids)) == (
            len(expected_ids),
            expected_ids,
        )
        assert row.decoded == reference.decode(expected_ids, skip_special_tokens=False)


def test_chunk_boundaries_are_stable_across_contexts():
    passage = generate_text(3, 2000).encode()
    standalone_chunks, embedded_chunks = split_into_chunks(
        [passage, b"Before. " + passage + b" After."], 256
    )
    assert b"".join(standalone_chunks) == passage
    assert (
        len(set(standalone_chunks) - set(embedded_chunks))
        <= 3
        < 30
        < len(standalone_chunks)
    )


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark, tokenizer_file
):
    docs = create_df(
        spark, DOCS_SCHEMA, [(None, "a b"), (1, "a b"), (1, "a b"), (1, None)]
    )
    encoded = encode(docs.withColumn("key", lit(0)), tokenizer_file)
    assert values(encoded, "doc_id", "n_tokens") == [(None, 2), (1, 0), (1, 2), (1, 2)]
    assert decode(encode(docs.limit(0), tokenizer_file), tokenizer_file).isEmpty()


def test_rejects_tokenizer_that_cannot_encode_words_independently(tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "x"}
    with pytest.raises(ValueError, match="one by one"):
        validate_tokenizer(json.dumps(config))
