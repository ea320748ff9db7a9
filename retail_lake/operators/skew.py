"""Detect hot keys so that the cheaper plan can be used when the data is not skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_list, lit, when, xxhash64

from retail_lake.operators.frames import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this is never considered hot, regardless of its share.
MIN_SAMPLED_ROWS = 10
# A key is hot if it alone would fill this fraction of an average shuffle partition.
HOT_KEY_PARTITION_FRACTION = 0.5


def has_hot_key(df: DataFrame, *key_cols: str) -> bool:
    """Check whether any key, including null, is hot. Scans only the key columns and shuffles only a sample."""
    max_count, sample_size = (
        _sample_key_counts(df, *key_cols)
        .agg(F.max("count"), F.sum("count"))
        .fillna(0)
        .first()
    )
    return max_count >= _hot_key_threshold(df, sample_size)


def salt_bucket_count(df: DataFrame, *key_cols: str) -> Column:
    """Return the number of salt buckets each row's key needs so that no bucket is hot.

    At most two keys per shuffle partition are salted.
    """
    key_counts = _sample_key_counts(df, *key_cols)
    threshold = _hot_key_threshold(df, key_counts.agg(F.sum("count")).first()[0] or 0)
    hot_keys = key_counts.filter(col("count") > threshold).select(
        "key", ceil(col("count") / threshold).alias("parts")
    )
    keys_by_bucket_count = hot_keys.groupBy("parts").agg(collect_list("key")).collect()
    return coalesce(
        *(
            when(xxhash64(*key_cols).isin(keys), num_buckets)
            for num_buckets, keys in keys_by_bucket_count
        ),
        lit(1)
    )


def _sample_key_counts(df: DataFrame, *key_cols: str) -> DataFrame:
    return (
        df.select(xxhash64(*key_cols).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )


def _hot_key_threshold(df: DataFrame, sample_size: int) -> float:
    return max(
        MIN_SAMPLED_ROWS,
        HOT_KEY_PARTITION_FRACTION
        * sample_size
        / get_shuffle_partitions(df.sparkSession),
    )
