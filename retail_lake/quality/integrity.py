"""Consistency checks within and across the clean tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from retail_lake.functions.numbers import or_zero
from retail_lake.functions.times import HOUR, elapsed
from retail_lake.schemas import APPROVED, DELIVERED, LOAD_SEQ, PURCHASED, SHIPPED

# A rule is violated when its second timestamp precedes its first.
TIMELINE_RULES = {
    "approved_before_purchase": (PURCHASED, APPROVED),
    "shipped_before_approval": (APPROVED, SHIPPED),
    "delivered_before_shipped": (SHIPPED, DELIVERED),
    "delivered_before_purchase": (PURCHASED, DELIVERED),
}


def translation_coverage(
    products: DataFrame, translation: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return the translation status and revenue of every category in the products or translation table."""
    category = col("product_category_name").alias("category")
    revenue = order_lines.groupBy("product_id").agg(
        F.sum("total_precio").alias("revenue")
    )
    product_categories = (
        products.join(revenue, "product_id", "left")
        .groupBy(category)
        .agg(count("*").alias("product_count"), F.sum("revenue").alias("revenue"))
    )
    latest_translations = translation.groupBy(category).agg(
        max_by("product_category_name_english", LOAD_SEQ).alias("english_name"),
        count("*").alias("entry_count"),
    )
    status = (
        when(isnull("product_count"), "unused")
        .when(isnull("entry_count"), "no_entry")
        .when(isnull("english_name"), "null_entry")
        .otherwise("translated")
    )
    metrics = (
        or_zero(name).alias(name)
        for name in ("entry_count", "product_count", "revenue")
    )
    categories = latest_translations.dropna(subset="category").join(
        product_categories, "category", "full"
    )
    return categories.select(
        "category", "english_name", *metrics, status.alias("status")
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated timeline rule, with the gap between the timestamps in hours."""
    checks = [
        (rule, col(end) < col(start), elapsed(end, start, HOUR))
        for rule, (start, end) in TIMELINE_RULES.items()
    ]
    is_missing_delivery_time = (col("order_status") == "delivered") & isnull(DELIVERED)
    checks.append(
        ("delivered_without_time", is_missing_delivery_time, lit(None).cast("double"))
    )
    results = (
        struct(
            lit(rule).alias("rule"), is_violated.alias("broken"), gap.alias("gap_hours")
        )
        for rule, is_violated, gap in checks
    )
    return (
        orders.select("order_id", inline(array(*results)))
        .filter("broken")
        .drop("broken")
    )
