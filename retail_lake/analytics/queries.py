"""Analytics query entry points. Each takes a Spark session and a directory with a lake or a snapshot of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retail_lake.analytics import (
    baskets,
    customers,
    delivery,
    geography,
    products,
    reviews,
    sales,
    sampling,
)
from retail_lake.plans.tables import open_tables
from retail_lake.schemas import MODEL
from retail_lake.sources.lake import Lake

REPORT_DATE = date(2024, 6, 30)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and orders by every combination of month, customer state and category, with subtotals."""
    return sales.build_sales_cube(open_tables(spark, data_dir).sales)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per customer state, with a rolling 7-day window, a running total and a 7-day lag."""
    return sales.compute_daily_trend(open_tables(spark, data_dir).order_sales)


def net_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue excluding canceled and returned orders, which the standard reports include."""
    return sales.compute_net_revenue(open_tables(spark, data_dir).order_sales)


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month revenue changes into volume, price and product entry and exit effects."""
    return sales.decompose_revenue_changes(open_tables(spark, data_dir).sales)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per customer state."""
    return sales.estimate_order_value_quantiles(
        open_tables(spark, data_dir).order_sales
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amounts, shares and installments by month and payment type."""
    tables = open_tables(spark, data_dir)
    return sales.summarize_payment_types(
        tables.clean("payments"), tables.clean("orders")
    )


def order_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one denormalized row per order from its items, payments, reviews and delivery."""
    tables = open_tables(spark, data_dir)
    return sales.summarize_orders(
        tables.order_customers,
        tables.order_lines,
        tables.clean("payments"),
        tables.clean("reviews"),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-selling products in each category, with their share of the category's units."""
    return products.find_best_sellers(open_tables(spark, data_dir).order_products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and classify all products by revenue: class A covers the first 80%, B the next 15% and C the rest."""
    return products.assign_abc_classes(open_tables(spark, data_dir).order_lines)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history per product and seller as validity intervals."""
    tables = open_tables(spark, data_dir)
    return products.build_price_history(
        tables.clean("order_items"), tables.clean("orders")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in two or more orders, with their lift."""
    return baskets.product_pairs(open_tables(spark, data_dir).clean("order_items"))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by connected component in the co-purchase graph."""
    return baskets.find_product_components(
        open_tables(spark, data_dir).clean("order_items")
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each product in the co-purchase graph."""
    return baskets.compute_product_pagerank(
        open_tables(spark, data_dir).clean("order_items")
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent category itemsets of any size, treating each order as a basket."""
    return baskets.mine_category_itemsets(open_tables(spark, data_dir).order_products)


def all_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with two or more orders, their spend and the mean time between purchases."""
    return customers.find_repeat_buyers(open_tables(spark, data_dir).order_sales)


def purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders with a 30-minute gap to distinguish split checkouts from repeat purchases."""
    tables = open_tables(spark, data_dir)
    return customers.sessionize_orders(tables.order_customers, tables.order_lines)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    return customers.build_cohorts(open_tables(spark, data_dir).order_sales)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_metrics(open_tables(spark, data_dir).order_sales)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return customers.segment_customers(
        customers.compute_rfm_metrics(open_tables(spark, data_dir).order_sales)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category, by month and overall, from stored, mergeable HyperLogLog sketches."""
    sketches = customers.build_buyer_sketches(open_tables(spark, data_dir).sales)
    return customers.estimate_buyers(
        Lake.scratch(spark).write(MODEL, "buyer_sketches", sketches)
    )


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times and late deliveries per customer state and purchase month."""
    return delivery.summarize_delivery_times(
        open_tables(spark, data_dir).order_customers
    )


def open_order_backlog(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count purchased but undelivered orders per day and customer state."""
    return delivery.compute_backlog(
        open_tables(spark, data_dir).order_customers, report_date
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, on-time performance and review metrics for every seller."""
    read_clean = open_tables(spark, data_dir).clean
    return delivery.compute_seller_metrics(
        read_clean("sellers"),
        read_clean("order_items"),
        read_clean("orders"),
        read_clean("reviews"),
    )


def seller_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order and seller, summarize the seller's prior orders, recent delays and reviews as of purchase time."""
    read_clean = open_tables(spark, data_dir).clean
    return delivery.compute_seller_history(
        read_clean("order_items"), read_clean("orders"), read_clean("reviews")
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, freight and distance by seller state and customer state."""
    tables = open_tables(spark, data_dir)
    lookup_tables = tables.order_customers, tables.clean("sellers")
    return geography.summarize_shipping_lanes(
        geography.with_routes(tables.order_lines, *lookup_tables, tables.zip_points)
    )


def sellers_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each zip code with customers, count the sellers within 50 km and find the nearest of them."""
    tables = open_tables(spark, data_dir)
    return geography.find_nearby_sellers(
        tables.clean("customers"), tables.clean("sellers"), tables.zip_points
    )


def delivery_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place eight delivery hubs by clustering customer locations, and assign each zip code to a hub."""
    tables = open_tables(spark, data_dir)
    return geography.place_hubs(
        geography.count_customers_by_zip(tables.clean("customers"), tables.zip_points)
    )


def review_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by product category and on-time delivery status."""
    tables = open_tables(spark, data_dir)
    return reviews.scores_by_category(
        tables.clean("reviews"), tables.order_products, tables.clean("orders")
    )


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by the terms used in review comments."""
    return reviews.term_scores(open_tables(spark, data_dir).clean("reviews"))


def joinable_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic 10% sample of each month's orders with all related rows, and summarize it per order."""
    return sampling.summarize_sample(
        sampling.export_sample(Lake.scratch(spark), open_tables(spark, data_dir))
    )
