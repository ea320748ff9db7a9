"""Cluster near-duplicate pairs into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from retail_lake.llm.corpus import checkpoint_rows
from retail_lake.operators.graph import to_bidirectional_links, connected_components


def find_connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each node, in a column named by ``src``, with ``component_id``, the smallest id in its component."""
    graph = checkpoint_rows(
        to_bidirectional_links(
            edges.select(src, dst, lit(1).alias("weight")), src, dst, "weight"
        )
    )
    return connected_components(graph).select(
        col("node").alias(src), col("component").alias("component_id")
    )
