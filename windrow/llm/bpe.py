"""Distributed BPE encoding with chunk-level deduplication, and BPE decoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from windrow.llm.bpe_codec import (
    ID_BYTES,
    validate_tokenizer,
    decode_ids,
    shared_encoder,
)
from windrow.llm.chunking import split_into_chunks
from windrow.llm.workers import Columns, add_columns, map_batches, slice_batches
from windrow.runtime import materialize, force_shuffle_join, shuffle_partitions


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_bytes: int = 768,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document, exactly matching the tokenizers library's ids for the full text.

    A rolling hash splits the texts into chunks of about `chunk_bytes`. A chunk shared by several
    documents is assigned to one owner document, encoded once, and its ids are joined back to the
    others. Unshared chunks are encoded with their document, then all chunk boundaries are repaired.

    Returns `doc_id`, `n_tokens` and `token_ids`, packed as little-endian unsigned 32-bit integers.
    No special tokens, truncation or padding are applied. Null text is treated as empty. Each input
    row produces one output row, even if its id is null or duplicated. Other columns are ignored.
    `with_decoded` also adds the `decoded` column (see `decode`), in the same worker process.
    """
    spark = docs.sparkSession
    tokenizer = _broadcast_tokenizer(spark, tokenizer_file)
    text = make_valid_utf8(coalesce("text", lit("")))
    texts_df = docs.select(
        xxhash64("doc_id", text).alias("key"),
        col("doc_id").cast("long"),
        text.alias("text"),
    )
    # Both joins below reuse this single shuffle of the compressed texts.
    chunked_df = (
        map_batches(
            texts_df,
            partial(_chunk_documents, chunk_bytes),
            "key long, doc_id long, compressed binary, sizes array<int>",
        )
        .filter("key IS NOT NULL")
        .repartition(shuffle_partitions(spark), "key")
    )
    chunk_refs_df = materialize(
        map_batches(
            texts_df,
            partial(_hash_chunks, chunk_bytes),
            "key long, digests array<binary>",
        )
    )
    chunk_refs_df = chunk_refs_df.select("key", explode("digests").alias("digest"))
    chunk_owners_df = (
        chunk_refs_df.groupBy("digest")
        .agg(F.min("key").alias("key"), count("*").alias("documents"))
        .filter("documents > 1")
        .groupBy("key")
        .agg(collect_list("digest").alias("owned"))
    )
    encoded_chunks_df = map_batches(
        chunked_df.join(force_shuffle_join(chunk_owners_df), "key"),
        partial(_encode_owned_chunks, tokenizer),
        "digest binary, ids binary",
    )
    shared_encodings_df = (
        chunk_refs_df.join(force_shuffle_join(encoded_chunks_df), "digest")
        .groupBy("key")
        .agg(collect_list(struct("digest", "ids")).alias("ready"))
    )
    return map_batches(
        chunked_df.join(force_shuffle_join(shared_encodings_df), "key", "left"),
        partial(_assemble_encodings, tokenizer, with_decoded),
        "doc_id long, n_tokens long, token_ids binary"
        + ", decoded string" * with_decoded,
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode packed `token_ids` into `decoded`, keeping special tokens. Null decodes as empty."""
    tokenizer = _broadcast_tokenizer(df.sparkSession, tokenizer_file)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return [
            decode_ids(tokenizer.value, batch["token_ids"].fill_null(b"").to_pylist())
        ]

    return add_columns(df, decode_batch, "decoded string", sized_by="token_ids")


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    validate_tokenizer(tokenizer_json)
    return spark.sparkContext.broadcast(tokenizer_json)


def _hash_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        doc_chunks = split_into_chunks(
            batch["text"].cast(pa.binary()).to_pylist(), chunk_bytes
        )
        yield batch["key"], [
            sorted(set(map(xxhash.xxh3_128_digest, chunks))) for chunks in doc_chunks
        ]


def _chunk_documents(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        sizes = [
            list(map(len, chunks)) for chunks in split_into_chunks(texts, chunk_bytes)
        ]
        yield batch["key"], batch["doc_id"], list(map(compress, texts)), sizes


def _iter_document_chunks(batch: pa.RecordBatch) -> Iterator[list[tuple[bytes, str]]]:
    """Yield each document's chunks as a list of (digest, text) pairs."""
    decompress = zstandard.ZstdDecompressor().decompress
    for compressed, sizes in zip(
        batch["compressed"].to_pylist(), batch["sizes"].to_pylist()
    ):
        text = decompress(compressed)
        chunks = (
            text[start:stop] for start, stop in pairwise(accumulate(sizes, initial=0))
        )
        yield [(xxhash.xxh3_128_digest(chunk), chunk.decode()) for chunk in chunks]


def _encode_owned_chunks(
    tokenizer: Broadcast[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    encoder = shared_encoder(tokenizer.value)
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches, "compressed"):
        owned_digests = set(batch["owned"].flatten().to_pylist())
        texts = {
            digest: text
            for chunks in _iter_document_chunks(batch)
            for digest, text in chunks
            if digest in owned_digests
        }
        yield list(texts), [compress(encoder.encode(text)) for text in texts.values()]


def _assemble_encodings(
    tokenizer: Broadcast[str], with_decoded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    encoder = shared_encoder(tokenizer.value)
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in slice_batches(batches, "compressed"):
        encoded_docs = []
        for chunks, shared_encodings in zip(
            _iter_document_chunks(batch), batch["ready"].to_pylist()
        ):
            ids_by_digest = {
                entry["digest"]: decompress(entry["ids"])
                for entry in shared_encodings or ()
            }
            encodings = [
                ids_by_digest.get(digest) or encoder.encode(text)
                for digest, text in chunks
            ]
            encoded_docs.append(encoder.join([text for _, text in chunks], encodings))
        columns = [
            batch["doc_id"],
            [len(ids) // ID_BYTES for ids in encoded_docs],
            encoded_docs,
        ]
        yield (
            [*columns, decode_ids(tokenizer.value, encoded_docs)]
            if with_decoded
            else columns
        )
