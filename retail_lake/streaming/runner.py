"""Shared streaming utilities: file sources, query startup and idempotent running totals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retail_lake.schemas import STATE
from retail_lake.session import default_settings
from retail_lake.sources.lake import Lake
from retail_lake.sources.storage import scratch_scope

CHECKPOINTS = "checkpoints"
BATCH_MARK = "batch_mark"

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def start(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes new or updated rows to ``process_batch``, resuming from the checkpoint for ``name``.

    With an ``interval`` such as ``"1 minute"`` the query runs indefinitely; otherwise it stops once all available
    data is processed. ``process_batch`` must be idempotent, because a failed batch is retried. It should materialize
    a batch to the lake before joining it, since Spark does not optimize skewed joins in the stream's own session.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
    )
    with default_settings(lake.spark, STATE_STORE_SETTINGS):
        return writer.start(checkpointLocation=lake.path(CHECKPOINTS, name))


def with_batch_mark(df: DataFrame) -> DataFrame:
    """Add a column that identifies the micro-batch. It is stable across retries, but does not imply batch order."""
    return df.withColumn(BATCH_MARK, unix_millis(current_timestamp()))


def is_new() -> Column:
    """Return an ``is_new`` aggregate that flags keys first seen in the current batch. Requires ``with_batch_mark``.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates map-side before the shuffle.
    """
    return (F.min(BATCH_MARK) == F.max(BATCH_MARK)).alias("is_new")


def materialize_batch(lake: Lake, name: str, batch_df: DataFrame) -> DataFrame:
    """Write the batch to the lake, overwriting the previous one, and read it back."""
    return lake.write(STATE, f"{name}_batch", batch_df, in_place=True)


def sum_by_key(df: DataFrame, key: str) -> DataFrame:
    """Group by ``key`` and sum all other columns."""
    return df.groupBy(key).agg(
        *(F.sum(col_name).alias(col_name) for col_name in df.columns if col_name != key)
    )


def add_to_totals(
    lake: Lake, name: str, deltas_df: DataFrame, key: str, batch_id: int
) -> DataFrame:
    """Add a batch's deltas to the stored totals per key, and return the new totals.

    Batches alternate between two tables, so a retried batch still reads the previous batch's totals.
    """
    if batch_id > 0:
        deltas_df = deltas_df.unionByName(
            lake.read(STATE, f"{name}_totals_{(batch_id - 1) % 2}")
        )
    return lake.write(
        STATE,
        f"{name}_totals_{batch_id % 2}",
        sum_by_key(deltas_df, key),
        in_place=True,
    )
