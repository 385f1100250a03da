"""Bloom filter for identifying rows that cannot match in a join, without shuffling them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

KEYS_PER_WORD = 4
BITS_PER_KEY = 3
# Maximum filter size in 64-bit words. Extra keys raise the false positive rate but never cause false negatives.
MAX_WORDS = 1 << 20


def mark_possible_matches(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[Column],
    estimated_count: int,
    name: str,
) -> DataFrame:
    """Add boolean column ``name``, true for all rows whose ``keys`` occur in ``build_df`` and a few false positives.

    Key types must match on both sides. ``estimated_count`` is the approximate row count of ``build_df``
    and sizes the Bloom filter.
    """
    key_hash = xxhash64(*keys)
    num_words = min(estimated_count // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(num_words)).alias(
        "_word"
    )
    bit_positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom_filter = build_df.groupBy(word_index).agg(bit_or(mask).alias("_set"))
    joined_df = probe_df.select("*", word_index, mask.alias("_bits")).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined_df.withColumn(name, expr("(_set & _bits) <=> _bits")).drop(
        "_word", "_bits", "_set"
    )
