"""Column profiling for raw tables. Counts cover all raw rows, including duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, length, struct, when

from retail_lake.functions.numbers import or_zero, sum_or_zero
from retail_lake.functions.text import trimmed
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.operators.profile import count_values
from retail_lake.schemas import LOAD_SEQ

# Minimum share of a column's non-null values for a value to count as a heavy hitter.
HEAVY_HITTER_MIN_SHARE = 0.005


def profile_columns(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, blank and exact distinct counts, max length and most frequent value per source column."""
    value, frequency = col("value"), col("copies")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return (
        count_values(spark, {source: df.drop(LOAD_SEQ) for source, df in raw.items()})
        .groupBy("table_name", "column_name")
        .agg(
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(when(value.isNull(), frequency)).alias("null_count"),
            sum_or_zero(
                when(value.isNotNull() & trimmed(value).isNull(), frequency)
            ).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).cast("long").alias("max_length"),
            most_frequent["value"].alias("top_value"),
            or_zero(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null values, using bounded memory.

    A frequent-items sketch (Karp, Shenker and Papadimitriou, 2003) yields a few hundred candidates with no false
    negatives. A second scan counts only those candidates, so the counts are exact and no other value is shuffled.
    """
    sketch = df.stat.freqItems(list(columns), support=min_share / 2).first()
    candidate_rows = [
        (name, value, value)
        for name, values in zip(columns, sketch)
        for value in values
    ]
    candidates = create_small_dataframe(
        df.sparkSession,
        candidate_rows,
        "column_name string, value string, item_value string",
    )
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").dropna()
    values = unpivoted_df.join(broadcast(candidates), ["column_name", "value"], "left")
    counts = values.groupBy("column_name", "item_value").agg(
        count("*").alias("approx_count")
    )
    with_totals_df = counts.withColumn(
        "total_count", F.sum("approx_count").over(Window.partitionBy("column_name"))
    )
    return with_totals_df.filter(
        isnotnull("item_value")
        & (col("approx_count") / col("total_count") >= min_share)
    )
