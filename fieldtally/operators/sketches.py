"""Data sketches represented as DataFrames, so they can be built, stored and joined in parallel."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    desc,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from fieldtally.functions.columns import all_of, is_true
from fieldtally.operators.joins import lookup_join

# A Bloom filter block has four 64-bit words, and a key sets two bits in each. At 16 keys
# per block, the false positive rate is about 0.15%.
KEYS_PER_BLOCK = 16
_WORD_COLUMNS = [f"word_{index}" for index in range(4)]
_BITS_PER_WORD = 2


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), key), lit(num_blocks))


def _bloom_bit_masks(key: str) -> dict[str, Column]:
    """Return the bit mask that ``key`` sets in each word, derived from consecutive 6-bit chunks of one hash."""
    digest = xxhash64(lit("bits"), key)
    bits = [
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(digest, 6 * n).bitwiseAND(63).cast("int"),
        )
        for n in range(len(_WORD_COLUMNS) * _BITS_PER_WORD)
    ]
    return {
        word: reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits[index :: len(_WORD_COLUMNS)]
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }


def build_bloom_filter(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter over the non-null values of ``key``, with one row per non-empty block."""
    return (
        df.filter(col(key).isNotNull())
        .groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(
            *[bit_or(mask).alias(word) for word, mask in _bloom_bit_masks(key).items()]
        )
    )


def with_bloom_membership(
    df: DataFrame, key: str, bloom_df: DataFrame, num_blocks: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false if ``key`` is definitely not in the filter and true otherwise."""
    might_contain = all_of(
        col(word).bitwiseAND(mask) == mask
        for word, mask in _bloom_bit_masks(key).items()
    )
    probe_df = df.withColumn("block", _block_index(key, num_blocks))
    return lookup_join(probe_df, bloom_df, ["block"]).select(
        *df.columns, is_true(might_contain).alias(output_col)
    )


def trim_counters(counters_df: DataFrame, capacity: int) -> DataFrame:
    """Trim ``counters_df`` to a mergeable Misra-Gries summary with at most ``capacity`` counters.

    Every ``count`` is decremented by the largest evicted count. However often summaries are merged
    and trimmed, no count is underestimated by more than the grand total / (capacity + 1).
    """
    top_counters_df = counters_df.orderBy(desc("count")).limit(capacity + 1)
    threshold = top_counters_df.agg(
        when(count("*") > capacity, F.min("count")).otherwise(0)
    ).first()[0]
    return counters_df.filter(col("count") > threshold).withColumn(
        "count", col("count") - threshold
    )
