"""Exact row numbers, running totals and quantiles without sending a whole group to one task.

A plain window sorts each group in a single task. Here the rows are range-partitioned into slices of similar size,
each slice is summed independently, and the totals of preceding slices are added as offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from retail_lake.functions.numbers import ceil_fraction, or_zero
from retail_lake.operators.lineage import materialize

SLICE_COLUMN = "_slice"
GLOBAL_GROUP_COLUMN = "_everything"
# The group columns packed into a struct, which makes comparisons null-safe.
GROUP_COLUMN = "_group"

MEDIAN = (1, 2)


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    weights: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add two columns per weight: the inclusive running total ``<name>`` and the group total ``<name>_total``.

    ``order_cols`` must uniquely order the rows within a group. Null group keys form their own group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    # Range boundaries can change on recomputation, so materialize to give both passes below the same slices.
    sliced = materialize(
        partitioned.withColumns(
            {SLICE_COLUMN: spark_partition_id(), GLOBAL_GROUP_COLUMN: lit(0)}
        )
    )
    group_cols = group_cols or [GLOBAL_GROUP_COLUMN]

    slice_window = Window.partitionBy(SLICE_COLUMN, *group_cols).orderBy(*order_cols)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_cols = {GROUP_COLUMN: struct(*group_cols)}
    final_cols = {}
    for name, weight in weights.items():
        local_cols |= {
            name: F.sum(weight).over(running_window),
            f"{name}_total": F.sum(weight).over(full_window),
        }
        final_cols[name] = col(name) + or_zero(f"_{name}_carried")
        final_cols[f"{name}_total"] = coalesce(f"_{name}_total", f"{name}_total")

    # Only a slice's first and last groups can span other slices, so there are at most two offset rows per slice.
    offsets = broadcast(_compute_slice_offsets(sliced, weights, group_cols))
    joined = sliced.withColumns(local_cols).join(
        offsets, [SLICE_COLUMN, GROUP_COLUMN], "left"
    )
    return joined.withColumns(final_cols).select(*df.columns, *final_cols)


def with_position(
    df: DataFrame, order_cols: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``position_total``, the group size."""
    return with_running_totals(df, order_cols, {"position": lit(1)}, group_cols)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, tuple[int, int]],
    frequency: Column | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` n and, per fraction (a, b), the value at ascending rank ceil(n * a / b).

    Values must not be null. If ``frequency`` is given, each row counts as that many occurrences of its value.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        (count("*") if frequency is None else F.sum(frequency)).alias("_copies")
    )
    cumulative_counts = with_running_totals(
        counts, [value_col], {"_place": col("_copies")}, group_cols
    )
    quantiles = (
        F.min(
            when(
                col("_place") >= ceil_fraction(col("_place_total"), *fraction),
                col(value_col),
            )
        ).alias(name)
        for name, fraction in fractions.items()
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("_copies").alias("value_count"), *quantiles
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark pushes a small rank limit down to each task before the shuffle, so large groups are safe.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= n)


def _compute_slice_offsets(
    sliced: DataFrame, weights: Mapping[str, Column], group_cols: Sequence[str]
) -> DataFrame:
    """For each slice of a group that spans several, compute the totals of the preceding slices and the whole group.

    Each window partition holds only one row per slice.
    """
    slice_totals = sliced.groupBy(SLICE_COLUMN, *group_cols).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    group_window = Window.partitionBy(GROUP_COLUMN).orderBy(SLICE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_totals.withColumn(GROUP_COLUMN, struct(*group_cols)).select(
        SLICE_COLUMN,
        GROUP_COLUMN,
        count("*").over(full_window).alias("_pieces"),
        *(
            F.sum(name).over(preceding_window).alias(f"_{name}_carried")
            for name in weights
        ),
        *(F.sum(name).over(full_window).alias(f"_{name}_total") for name in weights),
    )
    return offsets.filter(col("_pieces") > 1)
