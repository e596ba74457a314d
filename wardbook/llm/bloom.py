"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame, using only built-in functions."""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ENTRY = 12
MAX_BLOCKS = 2**19

# Each block is one cache line. A key sets one bit in each of the block's 64-bit words.
_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]


def with_possible_hit(
    df: DataFrame,
    entries_df: DataFrame,
    key_col: str,
    bits_per_entry: float = BITS_PER_ENTRY,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add a ``possible_hit`` column that is true if the row's key is in ``entries_df``, with some false positives.

    ``df`` is not shuffled. The filter is broadcast and capped at ``max_blocks`` 64-byte blocks, regardless of the
    number of entries. Null keys never match. ``key_col`` must have the same data type in both DataFrames.
    """
    num_blocks = min(
        max(ceil(entries_df.count() * bits_per_entry / (64 * len(_WORD_COLUMNS))), 1),
        max_blocks,
    )
    hash_cols = {
        "_block": F.when(
            F.col(key_col).isNotNull(), F.pmod(F.xxhash64(key_col), F.lit(num_blocks))
        ),
        "_pattern": F.xxhash64(F.lit("bits"), key_col),
    }
    one = F.lit(1).cast("long")
    words = (
        F.bit_or(F.call_function("shiftleft", one, _bit_position(word))).alias(word)
        for word in _WORD_COLUMNS
    )
    bloom_df = entries_df.withColumns(hash_cols).groupBy("_block").agg(*words)

    all_bits_set = reduce(
        and_,
        (F.bit_get(word, _bit_position(word)).eqNullSafe(1) for word in _WORD_COLUMNS),
    )
    joined_df = df.withColumns(hash_cols).join(F.broadcast(bloom_df), "_block", "left")
    return joined_df.withColumn("possible_hit", all_bits_set).drop(
        *hash_cols, *_WORD_COLUMNS
    )


def _bit_position(word_col: str) -> Column:
    return (
        F.shiftright("_pattern", 6 * _WORD_COLUMNS.index(word_col))
        .bitwiseAND(63)
        .cast("int")
    )
