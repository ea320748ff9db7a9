"""Block join of queries and index entries, tiled so that no inverted list is too large for a single task."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retail_lake.llm.corpus import checkpoint_rows


def apply_per_tile(
    queries: DataFrame,
    entries: DataFrame,
    block_rows: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to blocks of about ``block_rows`` queries and entries, covering each pair in a ``list`` once.

    Both inputs need a ``vec_id`` column. List ids come from a codebook, which bounds the broadcast block-count table.
    """

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("list").agg(ceil(count("*") / block_rows).alias(count_col))

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def process_tile(query_block: pa.Table, entry_block: pa.Table) -> pa.Table:
        return (
            func(query_block, entry_block)
            if len(query_block) and len(entry_block)
            else empty_result
        )

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    block_counts = broadcast(
        checkpoint_rows(
            count_blocks(queries, "rows").join(count_blocks(entries, "cols"), "list")
        )
    )
    tiled_queries = queries.join(block_counts, "list").select(
        *queries.columns,
        assign_block("rows").alias("row"),
        explode_blocks("cols").alias("col")
    )
    tiled_entries = entries.join(block_counts, "list").select(
        *entries.columns,
        explode_blocks("rows").alias("row"),
        assign_block("cols").alias("col")
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (
        side.toDF(*side.columns).groupBy("list", "row", "col")
        for side in (tiled_queries, tiled_entries)
    )
    return left.cogroup(right).applyInArrow(process_tile, schema)
