"""A distributed Bloom filter, stored as a table of 64-bit words so it can scale beyond one machine.

All bits for a key are in the same word, so building takes one aggregation and probing one equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, xxhash64

from gridtally.operators.joins import join_lookup

# Three keys per word with six bits each: under three bytes per key, about 0.2% false positives.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the `keys` of `df` as (words, word, bits), omitting empty words."""
    num_words = max(df.count() // KEYS_PER_WORD, 16)
    word_idx, mask = _hash_to_word_and_mask(keys, num_words)
    words_df = df.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
    return words_df.select(lit(num_words).cast("bigint").alias("words"), "word", "bits")


def probe_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, false only if the row's key is definitely not in the filter."""
    first_row = bloom_df.select("words").first()
    if first_row is None:
        return df.withColumn(flag_col, lit(False))
    word_idx, mask = _hash_to_word_and_mask(keys, first_row.words)
    joined_df = join_lookup(
        df.withColumn("word", word_idx), bloom_df.drop("words"), ["word"], "left"
    )
    return joined_df.select(
        *df.columns, col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(flag_col)
    )


def _hash_to_word_and_mask(
    keys: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    # Spark's hash functions skip nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    key_hash = xxhash64(*keys, *(col(key).isNull() for key in keys))
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), F.hash(key_hash, lit(seed)))
        for seed in range(BITS_PER_KEY)
    )
    return pmod(key_hash, lit(num_words)), reduce(
        lambda a, b: a.bitwiseOR(b), bit_masks
    )
