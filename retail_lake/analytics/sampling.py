"""Sampling of the clean layer that preserves referential integrity, for development and sharing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from retail_lake.functions.numbers import ceil_fraction, sum_or_zero
from retail_lake.operators.frames import union_all
from retail_lake.operators.lineage import materialize
from retail_lake.operators.ranking import with_position
from retail_lake.plans.model import with_month
from retail_lake.plans.tables import Tables
from retail_lake.schemas import CLEAN
from retail_lake.session import run_concurrently
from retail_lake.sources.lake import Lake

ORDER_SAMPLE_DENOMINATOR = 10
COUNTED_TABLES = {
    "item_count": "order_items",
    "payment_count": "payments",
    "review_count": "reviews",
}


def sample_order_ids(
    orders: DataFrame, denominator: int = ORDER_SAMPLE_DENOMINATOR, seed: int = 0
) -> DataFrame:
    """Sample ``1 / denominator`` of each month's order IDs, rounded up. The result depends only on the IDs and seed."""
    hashed = with_month(orders).select(
        "order_id", "anio_mes", xxhash64(lit(seed), "order_id").alias("lot")
    )
    ranked = with_position(hashed, ["lot", "order_id"], ["anio_mes"])
    return ranked.filter(
        col("position") <= ceil_fraction(col("position_total"), 1, denominator)
    ).select("order_id")


def export_sample(
    lake: Lake,
    tables: Tables,
    denominator: int = ORDER_SAMPLE_DENOMINATOR,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Write sampled orders and all related rows to the clean layer of ``lake`` and return the written tables."""

    def export_tables(**key_filters: tuple[DataFrame, str]) -> dict[str, DataFrame]:
        return run_concurrently(
            lake.spark,
            lambda source: lake.write(
                CLEAN, source, tables.clean_for(source, *key_filters[source])
            ),
            key_filters,
        )

    order_filter = (
        materialize(sample_order_ids(tables.clean("orders"), denominator, seed)),
        "order_id",
    )
    fact_tables = export_tables(
        orders=order_filter,
        order_items=order_filter,
        payments=order_filter,
        reviews=order_filter,
    )
    return fact_tables | export_tables(
        customers=(fact_tables["orders"], "customer_id"),
        products=(fact_tables["order_items"], "product_id"),
        sellers=(fact_tables["order_items"], "seller_id"),
    )


def summarize_sample(sample: Mapping[str, DataFrame]) -> DataFrame:
    """Return the month and the item, payment and review counts for each order in an exported sample."""
    count_rows = union_all(
        sample[table].select("order_id", lit(1).alias(name))
        for name, table in COUNTED_TABLES.items()
    )
    return (
        union_all(
            [with_month(sample["orders"]).select("order_id", "anio_mes"), count_rows]
        )
        .groupBy("order_id")
        .agg(
            F.max("anio_mes").alias("anio_mes"),
            *(sum_or_zero(name).alias(name) for name in COUNTED_TABLES)
        )
    )
