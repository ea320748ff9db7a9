"""Assign a load order to rows from multiple files without sorting or shuffling the rows.

The load order encodes the file or input split index in the high bits and the row position within it in the low bits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

ROW_BITS = 33


def row_number_in_task() -> Column:
    """Return the zero-based row index within the task at this point in the query plan."""
    return monotonically_increasing_id() % 2**ROW_BITS


def with_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Add the file ``uri``, split ``offset``, ``task`` (partition ID) and per-task ``row`` index to a file scan."""
    uri = col("_metadata.file_path").alias("uri")
    offset = col("_metadata.file_block_start").alias("offset")
    return scan_df.select(
        "*",
        uri,
        offset,
        spark_partition_id().alias("task"),
        row_number_in_task().alias("row"),
    )


def with_part_number(parts_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based ``part_no`` to each file or split. Sorts in a single partition, so pass metadata only."""
    return (
        parts_df.repartition(1)
        .sortWithinPartitions(*order_by)
        .withColumn("part_no", row_number_in_task())
    )


def load_order(part_no: Column, row_position: Column) -> Column:
    """Compute a row's load order from its file or split index and its position within that file or split."""
    return part_no * 2**ROW_BITS + row_position
