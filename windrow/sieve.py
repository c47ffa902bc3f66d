"""Bloom filter for separating rows that cannot match a set of keys, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from windrow.functions.expressions import named_columns

# Maximum filter size in 64-bit words, so it can be broadcast regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_words: int = _BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys_df` and rows that definitely do not.

    The Bloom filter is built on the columns of `keys_df`, so rows with the same key stay together.
    The false positive rate in the first DataFrame increases with the number of keys.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 18), {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    # Cast the keys to the column types of `df`, as equal numbers of different types hash differently.
    cast_keys_df = keys_df.withColumns(
        {c: col(c).try_cast(df.schema[c].dataType) for c in keys_df.columns}
    )
    bloom_filter = cast_keys_df.groupBy(*named_columns(sieve_word=word_index)).agg(
        *named_columns(sieve_bits=f"bit_or({bitmask})")
    )
    probed_df = df.select("*", *named_columns(sieve_word=word_index)).join(
        broadcast(bloom_filter), "sieve_word", "left"
    )
    may_match = f"(({bitmask}) & ~coalesce(sieve_bits, 0L)) = 0"
    return (
        probed_df.filter(may_match).select(*df.columns),
        probed_df.filter(f"NOT ({may_match})").select(*df.columns),
    )
