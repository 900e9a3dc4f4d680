"""A blocked Bloom filter, built and probed with built-in functions as a table of blocks."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from shelfmark.sources.scratch import materialize

# A block is one cache line, and a key sets one bit in each of its words.
BLOCK_WORDS = 8
BITS_PER_KEY = 16
# Bounds the broadcast filter to 64 MB of bits, enough for 33 million keys. A longer list only gives
# more false positives.
MAX_BLOCKS = 1 << 20
# With this few, a third of all other keys pass the filter.
MIN_BITS_PER_KEY = 4

_BLOCK_BITS = 64 * BLOCK_WORDS


def is_selective(size: int) -> bool:
    """Whether a filter of this many keys still turns most others away."""
    return size * MIN_BITS_PER_KEY <= MAX_BLOCKS * _BLOCK_BITS


def probe_bloom_filter(
    rows: DataFrame, listed: DataFrame, key: str, size: int
) -> DataFrame:
    """Add ``possible_hit``, which is true for every ``key`` among the ``size`` listed ones.

    It is false for a null key and for nearly all unlisted ones. The rows are not shuffled.
    """
    blocks = min(MAX_BLOCKS, math.ceil(max(size, 1) * BITS_PER_KEY / _BLOCK_BITS))
    block = pmod(xxhash64(key), lit(blocks)).alias("block")
    choice = xxhash64(lit("bits"), key)
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), _bit_index(choice, word))
        for word in range(BLOCK_WORDS)
    ]
    bloom = materialize(
        listed.groupBy(block).agg(array(*map(bit_or, bits)).alias("words"))
    )
    present = reduce(
        and_, (col("words")[n].bitwiseAND(bit) != 0 for n, bit in enumerate(bits))
    )
    possible = col(key).isNotNull() & coalesce(present, lit(False))
    return (
        rows.select("*", block)
        .join(broadcast(bloom), "block", "left")
        .withColumn("possible_hit", possible)
        .drop("block", "words")
    )


def _bit_index(value: Column, place: int) -> Column:
    return shiftrightunsigned(value, 6 * place).bitwiseAND(63).cast("int")
