"""Use a Bloom filter to separate out rows that cannot match a set of keys before a shuffle.

The filter has a bounded size and is broadcast as a table of 64-bit words. It has no false negatives but some false
positives, so an exact step must follow. With ten million keys the false positive rate is about 50%, which increases
shuffle volume but does not affect results.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

NUM_WORDS = 1 << 18
# Offsets of the three 6-bit hash fields that select a key's bits within its word.
HASH_BIT_OFFSETS = (40, 46, 52)

WORD, BITS = "_screen_word", "_screen_bits"


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` exceeds the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) > threshold
    )


def split_by_bloom_filter(
    df: DataFrame, row_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose 64-bit hash may be in ``hashes`` and rows whose hash definitely is not.

    ``hashes`` must have a single column. Each output scans ``df`` separately.
    """
    key_hash = col("hash")
    words = (
        hashes.toDF("hash")
        .groupBy(_word_index(key_hash).alias(WORD))
        .agg(bit_or(_bit_mask(key_hash)).alias(BITS))
    )
    might_contain = (col(WORD) == _word_index(row_hash)) & (
        col(BITS).bitwiseOR(_bit_mask(row_hash)) == col(BITS)
    )
    bloom_filter = broadcast(words)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _word_index(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(NUM_WORDS - 1)


def _bit_mask(key_hash: Column) -> Column:
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in HASH_BIT_OFFSETS
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast("long"), n) for n in bit_positions),
    )
