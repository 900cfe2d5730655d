"""A split-block Bloom filter, stored as a DataFrame so it can scale beyond a single machine.

Each id hashes to one block of eight 64-bit words and sets one bit in each word. Building the filter
is an aggregation by block, and probing it is a join on the block.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# About 2 bytes per id, giving a false positive rate of roughly 0.1%.
BITS_PER_ID = 16

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_WORD_BITS = 64
_BITS_PER_POSITION = 6


def _block_index(key_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), key_col), lit(num_blocks))


def _bit_masks(key_col: str) -> list[Column]:
    """Return a single-bit mask per word, derived from successive six-bit slices of the key hash."""
    key_hash = xxhash64(lit("bits"), key_col)
    offsets = (_BITS_PER_POSITION * index for index in range(len(_WORD_COLUMNS)))
    shifted_hashes = (shiftrightunsigned(key_hash, offset) for offset in offsets)
    positions = (
        shifted.bitwiseAND(_WORD_BITS - 1).cast("int") for shifted in shifted_hashes
    )
    return [call_function("shiftleft", lit(1).cast("bigint"), bit) for bit in positions]


def build_filter(
    df: DataFrame, key_col: str, bits_per_id: int = BITS_PER_ID
) -> DataFrame:
    """Build a Bloom filter sized by row count, so duplicate keys only reduce false positives."""
    num_blocks = max(
        1, math.ceil(df.count() * bits_per_id / (len(_WORD_COLUMNS) * _WORD_BITS))
    )
    words = (
        bit_or(mask).alias(word)
        for word, mask in zip(_WORD_COLUMNS, _bit_masks(key_col))
    )
    blocks = df.groupBy(_block_index(key_col, num_blocks).alias("block")).agg(*words)
    return blocks.withColumn("blocks", lit(num_blocks).cast("bigint"))


def probe_filter(
    df: DataFrame, key_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: true if the filter might contain the key, false if definitely absent."""
    first_block = bloom_filter.select("blocks").first()
    with_block = df.withColumn(
        "block", _block_index(key_col, first_block.blocks if first_block else 1)
    )
    bit_checks = (
        col(word).bitwiseAND(mask) != 0
        for word, mask in zip(_WORD_COLUMNS, _bit_masks(key_col))
    )
    return (
        with_block.join(bloom_filter.drop("blocks"), "block", "left")
        .withColumn(output_col, reduce(operator.and_, bit_checks).eqNullSafe(True))
        .drop("block", *_WORD_COLUMNS)
    )
