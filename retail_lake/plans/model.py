"""Build the model from clean tables: orders with customers, order lines with products, and the wide sales table.

All joins are left joins against a table with one row per join key, so they preserve the left side's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, lit, pmod, sequence

from retail_lake.functions.numbers import sum_or_zero
from retail_lake.functions.times import day_of, month_key
from retail_lake.operators.frames import column, resolve_name_collisions
from retail_lake.operators.joins import KEY_HASH, lookup_join
from retail_lake.operators.screen import exceeds_broadcast_threshold
from retail_lake.operators.skew import has_hot_key, salt_bucket_count
from retail_lake.schemas import DELIVERED, ESTIMATED, LINE_KEY, PERSON, PURCHASED

# Order, customer and seller columns that are denormalized into the sales table.
ORDER_DETAIL_COLUMNS = (
    "customer_id",
    PERSON,
    "customer_city",
    "customer_state",
    "customer_location_code",
    "order_status",
    PURCHASED,
)
SELLER_DETAIL_COLUMNS = ("seller_city", "seller_state", "seller_location_code")

LINE_METRIC_COLUMNS = ("cantidad", "precio_unitario", "freight_total", "total_precio")


def order_lines(
    items: DataFrame, *extra_aggs: Column, key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Aggregate order items into one line per order, product and seller, including any ``extra_aggs``.

    The quantity counts only items with a non-null ``order_item_id``, while the unit price is averaged over all items,
    so a line's total may differ from the sum of its item prices.
    """
    quantity = count("order_item_id")
    unit_price = avg("price")
    return items.groupBy(*key).agg(
        quantity.alias("cantidad"),
        unit_price.alias("precio_unitario"),
        sum_or_zero("freight_value").alias("freight_total"),
        (unit_price * quantity).alias("total_precio"),
        *extra_aggs,
    )


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add all customer columns to each order."""
    return _join_dimension(orders, customers, "customer")


def with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add all product columns to each order line."""
    return _join_dimension(lines, products, "product")


def build_lines_with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate stored items with ``order_lines`` and add all product columns.

    If the products table is too large to broadcast, the aggregation and the join share one shuffle by product, salted
    by order to mitigate skew. This salt cannot split a hot (order, product) key, so in that case each step shuffles
    separately.
    """
    if not exceeds_broadcast_threshold(products) or has_hot_key(
        items, "order_id", "product_id"
    ):
        return with_products(order_lines(items), products)
    num_buckets = salt_bucket_count(items, "product_id")
    salted_key = ["product_id", KEY_HASH]
    salted_items = items.withColumn(
        KEY_HASH, pmod(F.hash("order_id"), num_buckets)
    ).repartition(*salted_key)
    lines = order_lines(salted_items, key=(*LINE_KEY, KEY_HASH))
    column_mapping = resolve_dimension_names(lines, products, "product")
    renamed_products = products.toDF(
        *(column_mapping.get(name, name) for name in products.columns)
    )
    joined_df = lines.join(
        renamed_products.withColumn(
            KEY_HASH, explode(sequence(lit(0), num_buckets - 1))
        ),
        salted_key,
        "left",
    )
    return joined_df.select(
        *LINE_KEY, *LINE_METRIC_COLUMNS, *map(column, column_mapping.values())
    )


def with_orders(
    lines: DataFrame, order_customers: DataFrame, partitioned_by_order: bool = False
) -> DataFrame:
    """Add the order's customer, status and purchase time. Lines already ``partitioned_by_order`` are not reshuffled."""
    order_details = order_customers.select("order_id", *ORDER_DETAIL_COLUMNS)
    return (
        lines.join(order_details, "order_id", "left")
        if partitioned_by_order
        else lookup_join(lines, order_details, "order_id")
    )


def with_sellers(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller's location columns to each order line."""
    return lookup_join(
        lines, sellers.select("seller_id", *SELLER_DETAIL_COLUMNS), "seller_id"
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add the purchase month as ``anio_mes``."""
    return df.withColumn("anio_mes", month_key(PURCHASED))


def sales(
    order_products: DataFrame, order_customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build the fact table used by all reports: each order line with its product, order, customer, seller and month."""
    # Sellers add fewer bytes than orders, so joining them first makes the second shuffle smaller.
    joined_df = with_orders(with_sellers(order_products, sellers), order_customers)
    return with_month(
        joined_df.select(
            *map(column, order_products.columns),
            *ORDER_DETAIL_COLUMNS,
            *SELLER_DETAIL_COLUMNS,
        )
    )


def build_sales_from_lines(
    lines_with_orders: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the sales table from lines already joined to their orders, joining the wide products table last."""
    joined_df = with_products(with_sellers(lines_with_orders, sellers), products)
    detail_columns = (*ORDER_DETAIL_COLUMNS, *SELLER_DETAIL_COLUMNS)
    return with_month(
        joined_df.select(
            *map(column, joined_df.drop(*detail_columns).columns), *detail_columns
        )
    )


def order_totals(lines: DataFrame, *detail_columns: str) -> DataFrame:
    """Sum ``total_precio`` per order, keeping any ``detail_columns``, which must be constant within an order."""
    return lines.groupBy("order_id", *detail_columns).agg(
        F.sum("total_precio").alias("total_precio")
    )


def order_sales(sales: DataFrame) -> DataFrame:
    """Aggregate the sales table to one row per order, with its customer, status, purchase time and month."""
    return with_month(
        order_totals(
            sales, PERSON, "customer_city", "customer_state", "order_status", PURCHASED
        )
    )


def is_late() -> Column:
    """Return whether an order was delivered after its estimated delivery date, or null if either timestamp is null."""
    return day_of(DELIVERED) > day_of(ESTIMATED)


def resolve_dimension_names(
    fact_df: DataFrame, dimension_df: DataFrame, role: str
) -> dict[str, str]:
    """Map non-key dimension columns to output names, prefixing those that collide with fact columns with ``role``."""
    return resolve_name_collisions(
        (name for name in dimension_df.columns if name != f"{role}_id"),
        fact_df.columns,
        role,
    )


def _join_dimension(
    fact_df: DataFrame, dimension_df: DataFrame, role: str
) -> DataFrame:
    column_mapping = resolve_dimension_names(fact_df, dimension_df, role)
    return lookup_join(
        fact_df,
        dimension_df.toDF(
            *(column_mapping.get(name, name) for name in dimension_df.columns)
        ),
        f"{role}_id",
    )
