"""A blocked Bloom filter, stored as a small table, that prunes a large table's non-matching rows before a shuffle join.

Each key sets a few bits in one 64-bit word. The words are built by aggregation, so hot keys cause no skew, and rows are
probed with a broadcast join on the word index. The table has at most ``num_words`` rows regardless of the key count;
more keys only raise the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from bronzegate.functions.columns import quoted

# At this size the broadcast is about 100 MB, and ten million keys give a false positive rate of 1%.
MAX_WORDS = 1 << 21

_BITS_PER_KEY = 5


def _bloom_word_and_mask(key: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index, from the upper half of its hash, and its bit mask, from the lower half."""
    digest = xxhash64(*map(quoted, key))
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    return shiftrightunsigned(digest, 32) % num_words, mask


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, num_words: int = MAX_WORDS
) -> DataFrame:
    """Return the rows matching ``keys_df`` (null-safe), plus some false positives, without shuffling ``df``.

    Equal values of different types hash differently, so only columns with the same type on both sides are compared.
    """
    if not 0 < num_words <= MAX_WORDS:
        raise ValueError(f"a sieve has 1 to {MAX_WORDS} words, not {num_words}")
    key = [
        field.name
        for field in keys_df.schema
        if field.dataType == df.schema[field.name].dataType
    ]
    if not key:
        return df
    word_index, mask = _bloom_word_and_mask(key, num_words)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word_no")).agg(
        bit_or(mask).alias("_word")
    )
    might_contain = (word_index == col("_word_no")) & (
        col("_word").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter_df), might_contain, "semi")
