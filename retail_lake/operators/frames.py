"""Small helpers for building, combining and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COPIES_PER_BLOCK = 100_000


def column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since names from file headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def resolve_name_collisions(
    names: Iterable[str], reserved_names: Iterable[str], prefix: str
) -> dict[str, str]:
    """Map each name to a unique one, prefixing it while it matches a reserved or earlier name (case-insensitive)."""
    used = {name.lower() for name in reserved_names}
    resolved = {}
    for name in names:
        resolved[name] = name
        while resolved[name].lower() in used:
            resolved[name] = f"{prefix}_{resolved[name]}"
        used.add(resolved[name].lower())
    return resolved


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer does not inline and re-evaluate it at each use."""
    return explode(array(expr))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Arrow gives the optimizer its size and avoids Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_without_coalescing(
    df: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Repartition across all shuffle partitions. AQE would otherwise coalesce small but compute-heavy ones."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *partition_cols)


def replicate(
    df: DataFrame, count_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``.

    Copies are distributed in blocks, so a row with a billion copies is not expanded by a single task.
    """
    offsets = sequence(lit(0), col(count_col) - 1, lit(block))
    blocks = df.where(col(count_col) > 0).withColumn("_start", explode(offsets))
    repartitioned = repartition_without_coalescing(blocks, *map(column, blocks.columns))
    size = least(col(count_col) - col("_start"), lit(block)).cast("int")
    return repartitioned.withColumn("_copy", explode(array_repeat(lit(0), size))).drop(
        count_col, "_start", "_copy"
    )
