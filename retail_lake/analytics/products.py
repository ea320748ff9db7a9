"""Product sales rankings, ABC classification and price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from retail_lake.functions.numbers import round_for_comparison
from retail_lake.functions.times import day_of
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize
from retail_lake.operators.ranking import with_running_totals, top_per_group
from retail_lake.plans.reports import product_totals
from retail_lake.schemas import PURCHASED

NUM_BEST_SELLERS = 20
# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
CLASS_A_SHARE = 0.8
CLASS_B_SHARE = 0.95


def find_best_sellers(
    order_products: DataFrame, top_n: int = NUM_BEST_SELLERS
) -> DataFrame:
    """Return the top products by units sold in each category, with their share of the category's units."""
    products = materialize(
        product_totals(order_products).toDF(
            "product_id", "category", "units", "revenue"
        )
    )
    category_totals = products.groupBy(col("category").alias("of")).agg(
        F.sum("units").alias("category_units")
    )
    top_products = top_per_group(
        products, ["category"], [desc("units"), "product_id"], top_n
    )
    share = try_divide("units", "category_units").alias("unit_share")
    with_totals = top_products.join(
        category_totals, col("category").eqNullSafe(col("of"))
    )
    return with_totals.select(
        "category", "position", "product_id", "units", "revenue", share
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank all products by revenue and add their cumulative revenue share and ABC class."""
    products = lines.groupBy("product_id").agg(F.sum("total_precio").alias("revenue"))
    ranked = with_running_totals(
        products.withColumn("rank", round_for_comparison("revenue")),
        [desc("rank"), "product_id"],
        {"position": lit(1), "running": col("revenue")},
    )
    preceding_revenue = round_for_comparison(col("running") - col("revenue"))
    total_revenue = col("running_total")
    abc_class = (
        when(
            preceding_revenue < round_for_comparison(CLASS_A_SHARE * total_revenue), "A"
        )
        .when(
            preceding_revenue < round_for_comparison(CLASS_B_SHARE * total_revenue), "B"
        )
        .otherwise("C")
    )
    share = try_divide("running", total_revenue).alias("cumulative_share")
    return ranked.select(
        "product_id", "revenue", "position", share, abc_class.alias("abc_class")
    )


def build_price_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product and seller, using the lowest price paid each day."""
    key_cols = ("product_id", "seller_id")
    purchase_days = orders.select(
        "order_id", day_of(PURCHASED).alias("valid_from")
    ).dropna()
    dated_items = lookup_join(items, purchase_days, "order_id", how="inner")
    daily_prices = dated_items.groupBy(*key_cols, "valid_from").agg(
        F.min("price").alias("price")
    )

    # Each key has one row per day, so partition size is bounded by the date range. All windows share one shuffle.
    price_window = Window.partitionBy(*key_cols).orderBy("valid_from")
    total_days = count("*").over(
        price_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    price_changes = daily_prices.withColumns(
        {
            "is_change": ~col("price").eqNullSafe(lag("price").over(price_window)),
            "days_left": total_days - row_number().over(price_window) + 1,
        }
    ).filter("is_change")
    sale_days = col("days_left") - lead("days_left", default=0).over(price_window)
    valid_to = lead("valid_from").over(price_window)
    return price_changes.select(
        *key_cols,
        "valid_from",
        valid_to.alias("valid_to"),
        "price",
        sale_days.alias("sale_days")
    )
