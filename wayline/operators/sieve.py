"""A DataFrame-backed Bloom filter for pruning non-matching rows before a shuffle."""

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
    shiftrightunsigned,
    xxhash64,
)

from wayline.storage.scratch import materialize

# Four keys per 64-bit word and four bits per key give a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
# Caps the row count of the broadcast table. Additional keys only raise the false positive rate.
MAX_WORDS = 2**21


class BloomFilter:
    """Bloom filter over the ``on`` columns of ``keys_df``, sized for about ``count`` keys.

    The key columns must have the same types on both sides. Matching is null-safe.
    """

    def __init__(self, keys_df: DataFrame, on: Sequence[str], count: int):
        key_hash = xxhash64(*on)
        num_words = min(count // KEYS_PER_WORD + 1, MAX_WORDS)
        self._word = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
        positions = (
            shiftrightunsigned(key_hash, 6 * n).bitwiseAND(63).cast("int")
            for n in range(BITS_PER_KEY)
        )
        bit_masks = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in positions
        )
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
        bitset_df = keys_df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        self._table = materialize(bitset_df).frame

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter: all true matches plus any false positives."""
        return df.join(broadcast(self._table), self._is_suspect(), "left_semi")

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(broadcast(self._table), self._is_suspect(), "left_anti")

    def _is_suspect(self) -> Column:
        return (col("_word") == self._word) & (
            col("_bits").bitwiseAND(self._bits) == self._bits
        )
