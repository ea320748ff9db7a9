"""Skew-tolerant many-to-one joins."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from retail_lake.operators.frames import column
from retail_lake.operators.screen import (
    exceeds_broadcast_threshold,
    split_by_bloom_filter,
)

KEY_HASH = "_key_hash"


def lookup_join(
    facts: DataFrame, dimension: DataFrame, *key_cols: str, how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key, allowing hot keys to be split across tasks.

    Spark broadcasts the dimension if it is below the broadcast threshold. Otherwise, AQE splits skewed fact
    partitions, but only if both sides come directly from a shuffle and nothing relies on the join's output
    partitioning. A dimension that was just grouped by the join key breaks the first condition, and a downstream
    grouping by that key breaks the second. Adding the key hash to the join key forces dedicated shuffles.

    Null keys never match. Fact columns come first, in their original order.
    """
    key_hash = F.hash(*key_cols)
    joined = facts.withColumn(KEY_HASH, key_hash).join(
        dimension.withColumn(KEY_HASH, key_hash), [KEY_HASH, *key_cols], how
    )
    dimension_cols = [
        name
        for name in joined.columns
        if name != KEY_HASH and name not in facts.columns
    ]
    return joined.select(*map(column, facts.columns + dimension_cols))


def semi_join(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``."""
    if _should_use_bloom_filter(df, keys_df, *key_cols):
        df, _ = split_by_keys(df, keys_df, *key_cols)
    return lookup_join(
        df, keys_df.select(*key_cols).distinct(), *key_cols, how="left_semi"
    )


def approx_semi_join(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Like ``semi_join``, but may return false positives. This saves a shuffle when an exact join follows."""
    if _should_use_bloom_filter(df, keys_df, *key_cols):
        return split_by_keys(df.dropna(subset=key_cols), keys_df, *key_cols)[0]
    return lookup_join(
        df, keys_df.select(*key_cols).distinct(), *key_cols, how="left_semi"
    )


def anti_join(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows whose key is null or does not occur in ``keys_df``."""
    distinct_keys = keys_df.select(*key_cols).distinct()
    return transform_matching_rows(
        df,
        keys_df,
        lambda candidates: lookup_join(
            candidates, distinct_keys, *key_cols, how="left_anti"
        ),
        *key_cols
    )


def transform_matching_rows(
    df: DataFrame,
    keys_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *key_cols: str
) -> DataFrame:
    """Apply ``transform``, which must only change or drop rows whose key occurs in ``keys_df``.

    For large inputs, a Bloom filter lets most other rows bypass the transform.
    """
    if not _should_use_bloom_filter(df, keys_df, *key_cols):
        return transform(df)
    candidates, unmatched = split_by_keys(df, keys_df, *key_cols)
    return unmatched.union(transform(candidates))


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not."""
    return split_by_bloom_filter(
        df, xxhash64(*key_cols), keys_df.select(xxhash64(*key_cols))
    )


def _should_use_bloom_filter(df: DataFrame, keys_df: DataFrame, *key_cols: str) -> bool:
    """Check whether both sides are too large to broadcast.

    The size estimate for the keys includes a hash column, as it does in ``lookup_join``.
    """
    return exceeds_broadcast_threshold(
        keys_df.select(*key_cols, xxhash64(*key_cols))
    ) and exceeds_broadcast_threshold(df)
