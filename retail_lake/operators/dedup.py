"""Deduplication by full row or by key.

These operators use aggregations rather than windows: each task partially aggregates before the shuffle, and the
optimizer learns that the key is unique, so it can eliminate a left join whose columns are unused.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, xxhash64

from retail_lake.operators.frames import column
from retail_lake.operators.lineage import materialize
from retail_lake.operators.screen import split_by_bloom_filter


def deduplicate_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its lowest value."""
    value_cols = [column(name) for name in df.columns if name != order_col]
    return (
        df.groupBy(*value_cols)
        .agg(F.min(order_col).alias(order_col))
        .select(order_col, *value_cols)
    )


def keep_first(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key. ``order_col`` must be unique within a key."""
    return _keep_one(df, key_cols, order_col, min_by)


def keep_last(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. ``order_col`` must be unique within a key."""
    return _keep_one(df, key_cols, order_col, max_by)


def split_duplicate_candidates(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key may be duplicated and rows whose key is unique. Only key hashes are shuffled."""
    key_hash = xxhash64(*map(column, key_cols))
    duplicate_hashes = (
        df.groupBy(key_hash.alias("hash")).count().filter("count > 1").select("hash")
    )
    return split_by_bloom_filter(df, key_hash, materialize(duplicate_hashes))


def _keep_one(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    agg_fn: Callable[[Column, str], Column],
) -> DataFrame:
    agg_exprs = (
        agg_fn(column(name), order_col).alias(name)
        for name in df.columns
        if name not in key_cols
    )
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*map(column, df.columns))
