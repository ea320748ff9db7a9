"""Exploration stage: read-only profiling of the raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, count_if, isnull, lit, row_number

from retail_lake.operators.frames import create_small_dataframe, union_all
from retail_lake.operators.ranking import with_position
from retail_lake.schemas import (
    APPROVED,
    DELIVERED,
    LOAD_SEQ,
    PURCHASED,
    SOURCES,
    raw_schema,
)

ORDER_PREVIEW_LIMIT = 10
PRODUCT_PREVIEW_LIMIT = 5
CITY_PREVIEW_LIMIT = 10

# Columns that can legitimately be null, e.g. when an order has not been delivered yet.
NULL_CHECK_COLUMNS = {
    "orders": (APPROVED, DELIVERED),
    "products": ("product_category_name",),
}


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def get_first_rows(raw: DataFrame, limit: int, columns: Sequence[str]) -> DataFrame:
    """Return the load sequence and the given columns for the first ``limit`` rows in load order."""
    return raw.select(LOAD_SEQ, *columns).orderBy(LOAD_SEQ).limit(limit)


def preview(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first raw orders and products, one ``section`` each, with the ID as ``label`` and a ``detail``."""
    first_orders = get_first_rows(
        orders, ORDER_PREVIEW_LIMIT, ["order_id", "order_status", PURCHASED]
    )
    first_products = get_first_rows(
        products, PRODUCT_PREVIEW_LIMIT, ["product_id", "product_category_name"]
    )
    padded_products = first_products.select(lit("first_products"), "*", lit(None))
    preview_df = first_orders.select(lit("first_orders"), "*").union(padded_products)
    return preview_df.toDF("section", LOAD_SEQ, "label", "detail", "purchased")


def get_distinct_values(
    df: DataFrame, column: str, limit: int | None = None
) -> DataFrame:
    """Return a column's distinct values, including null. If ``limit`` is set, return only that many, smallest first."""
    distinct_df = df.select(column).distinct()
    return distinct_df if limit is None else distinct_df.orderBy(column).limit(limit)


def count_nulls(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]] = NULL_CHECK_COLUMNS,
) -> DataFrame:
    """Count the nulls in the given columns of each table, scanning each table once."""
    return union_all(
        tables[table]
        .agg(
            lit(table).alias("table_name"),
            *(count_if(isnull(name)).alias(name) for name in column_names)
        )
        .unpivot("table_name", None, "column_name", "null_count")
        for table, column_names in columns.items()
    )


def build_overview(
    spark: SparkSession, loaded_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the standard profile of the raw tables, with rows numbered within each section.

    The sections cover row counts, the first orders and products, all order statuses, the first customer cities in
    alphabetical order, and null counts for selected columns. Sources that are not loaded are omitted from the row
    counts and treated as empty elsewhere.
    """
    empty_tables = {
        source: create_small_dataframe(spark, [], raw_schema(source).toDDL())
        for source in SOURCES
        if source not in loaded_tables
    }
    raw = {**loaded_tables, **empty_tables}
    sections = {
        "table_rows": table_counts(loaded_tables).toDF("label", "row_count"),
        "cities": get_distinct_values(
            raw["customers"], "customer_city", CITY_PREVIEW_LIMIT
        ).toDF("label"),
        "nulls": count_nulls(raw).drop("table_name").toDF("label", "row_count"),
    }
    section_dfs = (
        df.withColumn("section", lit(section)) for section, df in sections.items()
    )
    bounded_df = union_all([preview(raw["orders"], raw["products"]), *section_dfs])
    position = row_number().over(
        Window.partitionBy("section").orderBy(LOAD_SEQ, "label")
    )
    # Statuses are the only unbounded section, so they are numbered separately.
    statuses = with_position(
        get_distinct_values(raw["orders"], "order_status").toDF("label"), ["label"]
    )
    overview_df = union_all(
        [
            bounded_df.withColumn("position", position),
            statuses.withColumn("section", lit("statuses")),
        ]
    )
    return overview_df.select(
        "section", "position", "label", "detail", "purchased", "row_count"
    )
