"""A Bloom filter that excludes rows with no matching join key from a shuffle.

Spark injects its own runtime filter only for inner and semi joins with a selective predicate. This one is a table of
64-bit words, each key setting a few bits of one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). It has at most ``2 ** WORD_BITS`` rows regardless of the key count, so it is safe to broadcast.
Beyond tens of millions of keys the false positive rate approaches 1, but the exact join that follows keeps the
result correct.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from termlens.functions.numeric import single_bit

WORD_BITS = 20
_BITS_PER_KEY = 3


def filter_possible_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``other``, plus false positives. Key types must match on both sides."""
    return _apply_bloom_filter(df, other, keys, "left_semi")


def filter_definite_misses(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that `filter_possible_matches` excludes."""
    return _apply_bloom_filter(df, other, keys, "left_anti")


def bloom_anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join two materialized tables, shuffling only the rows of ``df`` that pass `filter_possible_matches`."""
    if other.isEmpty():
        return df
    false_positives = filter_possible_matches(df, other, keys).join(
        other, list(keys), "left_anti"
    )
    return filter_definite_misses(df, other, keys).unionByName(false_positives)


def _apply_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys)
    index = shiftrightunsigned(key_hash, 64 - WORD_BITS)
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda left, right: left.bitwiseOR(right), map(single_bit, bit_positions)
    )
    words = other.groupBy(index.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    return df.join(
        broadcast(words),
        (index == col("_filter_word")) & _has_all_bits(col("_filter_bits"), mask),
        how,
    )


def _has_all_bits(word: Column, mask: Column) -> Column:
    return bitwise_not(word).bitwiseAND(mask) == 0
