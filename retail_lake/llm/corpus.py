"""Shared helpers for reading and preparing the operators' input tables.

All operators handle ids the same way: rows with a null id are dropped, and the rest are deduplicated by id.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from retail_lake.operators.frames import column
from retail_lake.operators.lineage import materialize
from retail_lake.session import default_settings
from retail_lake.sources.storage import escape_glob

# Below this input size per core, Spark creates too few partitions for CPU-heavy text processing.
SMALL_SPLIT_BYTES = 4 << 20
MIN_TASK_BYTES = 256 << 10

# Clean up shuffle files as soon as a result is materialized, and send text to Python in small Arrow batches.
LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_col`` value.

    Only the ids are shuffled unless there are duplicates.
    """
    df = df.withColumn(key, col(key).cast("long")).filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter("count > 1").count():
        return df
    record = struct(*map(column, df.columns))
    return (
        df.groupBy(key)
        .agg(max_by(record, struct(content_col, to_json(record))).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and ``extra_cols``, repartitioning small inputs for parallelism."""
    return repartition_if_small(
        docs.select("doc_id", text_or_empty().alias("text"), *extra_cols)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def bucket_count(df: DataFrame, total_bytes: float, bucket_bytes: int) -> int:
    """Return the number of buckets needed to hold ``total_bytes``, at least the default parallelism."""
    return max(
        math.ceil(total_bytes / bucket_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across cores. Large tables are unchanged because their files already split well."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * SMALL_SPLIT_BYTES
        else df
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by hashing a unique key."""
    # The lowest hashes of all partitions are merged in one task, so first downsample to a few times the limit.
    df = one_in(df, max(df.count() // (2 * max_rows), 1), key)
    hashes = df.select(xxhash64(key).alias("hash"))
    max_hash = hashes.orderBy("hash").limit(max_rows).agg(F.max("hash")).first()[0]
    return df.filter(xxhash64(key) <= lit(max_hash))


def one_in(df: DataFrame, n: int, key: str = "doc_id") -> DataFrame:
    """Deterministically sample about one in ``n`` rows by hashing ``key``."""
    return df.filter(pmod(xxhash64(key), lit(n)) == 0)


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join annotations (at most one row per ``doc_id``) to the documents, replacing columns of the same name.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the much larger
    documents.
    """
    base_docs = docs.drop(*(name for name in annotations.columns if name != "doc_id"))
    return base_docs.join(annotations.hint("shuffle_hash"), "doc_id", "left")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory and let Spark clean up upstream shuffle files."""
    with default_settings(df.sparkSession, LOW_RESOURCE_SETTINGS):
        return materialize(df)
