"""Value counts for profiling string columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, posexplode

from retail_lake.operators.frames import column, create_small_dataframe, union_all


def count_values(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return value counts for every column as ``(table_name, column_name, value, copies)``, in one scan per table.

    Each column gets a row for null even if its count is zero, so empty tables still appear in the result.
    """
    # Shuffle integer column IDs, which are much smaller than the column names.
    qualified_names = [
        (table, name) for table, df in tables.items() for name in df.columns
    ]
    indexed_names = [
        (column_id, *name) for column_id, name in enumerate(qualified_names)
    ]
    column_lookup = create_small_dataframe(
        spark, indexed_names, "column_no int, table_name string, column_name string"
    )

    def unpivot_table(table: str, df: DataFrame) -> DataFrame:
        values = df.select(
            posexplode(array(*map(column, df.columns))).alias("place", "value")
        )
        column_id = col("place") + qualified_names.index((table, df.columns[0]))
        return values.select(
            column_id.alias("column_no"), "value", lit(1).alias("copies")
        )

    placeholders = column_lookup.select(
        "column_no", lit(None).cast("string").alias("value"), lit(0).alias("copies")
    )
    unpivoted = union_all(
        [placeholders, *(unpivot_table(table, df) for table, df in tables.items())]
    )
    counts = unpivoted.groupBy("column_no", "value").agg(
        F.sum("copies").alias("copies")
    )
    return counts.join(broadcast(column_lookup), "column_no").select(
        "table_name", "column_name", "value", "copies"
    )
