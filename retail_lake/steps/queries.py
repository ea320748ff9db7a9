"""Standalone queries for each build step, used to trace a metric or test a rule before applying it to the lake.

Each query takes a session and the path to a lake or raw table snapshot, and calls the same functions as the pipeline
stages. Column rule queries return the rule's output for every distinct raw value it applies to.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.functions import numbers, text, times
from retail_lake.operators.dedup import deduplicate_rows
from retail_lake.plans import (
    cleaning,
    explore,
    model,
    reports,
    rules,
    stages,
    summaries,
)
from retail_lake.plans.tables import open_tables
from retail_lake.quality.deliveries import find_nulled_fields
from retail_lake.quality.parsing import RulePredicate, uses_parser, profile_rule_effects
from retail_lake.schemas import (
    CATEGORY,
    LINE_KEY,
    LOAD_SEQ,
    PERSON,
    PURCHASED,
    RAW,
    SOURCES,
)
from retail_lake.settings import Settings
from retail_lake.sources.lake import Lake
from retail_lake.sources.snapshot import Snapshot

LARGEST_ORDERS_LIMIT = 20

# Maps the main sales table columns to their English names.
ENGLISH_NAMES = {
    "order_id": "order_id",
    "product_id": "product_id",
    "seller_id": "seller_id",
    PERSON: "buyer_id",
    CATEGORY: "category",
    "anio_mes": "purchase_month",
    "cantidad": "quantity",
    "precio_unitario": "unit_price",
    "total_precio": "line_total",
}

SALES_BY_STATE = reports.Report(
    "ventas_por_estado",
    lambda orders_df: reports.aggregate_revenue_and_orders(orders_df, "customer_state"),
    reports.Grain.ORDER,
    label="customer_state",
    amount="total_ventas",
    ranked_by=("total_ventas",),
)


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landing field that loads as null, along with its original null token."""
    return find_nulled_fields(Snapshot(spark, data_dir).landing_files())


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw orders to a scratch lake and read back only their source columns."""
    lake = Lake.scratch(spark)
    lake.write(RAW, "orders", open_tables(spark, data_dir).raw("orders"))
    return lake.read(RAW, "orders").drop(LOAD_SEQ)


def materialize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a custom report of revenue and order count by customer state, and read it back in sorted order."""
    return stages.publish_report(
        Lake.scratch(spark), SALES_BY_STATE, open_tables(spark, data_dir)
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the main sales table columns and rename them to English."""
    return (
        open_tables(spark, data_dir)
        .sales.select(*ENGLISH_NAMES)
        .withColumnsRenamed(ENGLISH_NAMES)
    )


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order items that have order, product and seller IDs."""
    return cleaning.filter_required_ids(
        open_tables(spark, data_dir).raw("order_items"), "order_items"
    )


def reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payments that have an order ID and a valid amount."""
    return cleaning.filter_valid_rows(
        open_tables(spark, data_dir).raw("payments"), "payments"
    )


def having_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers who qualify for the repeat customer report, before its top-10 limit."""
    return reports.repeat_buyer_totals(open_tables(spark, data_dir).order_sales)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and trimmed values for zip codes, review comments and category translations."""
    return _query_rule_effects(spark, data_dir, uses_parser(text.trimmed))


def normalize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized value of each city name."""
    return _query_rule_effects(spark, data_dir, uses_parser(text.city_form))


def normalize_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, uppercase value of each state."""
    return _query_rule_effects(spark, data_dir, uses_parser(text.upper_case))


def normalize_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, lowercase value of each order status and payment type."""
    return _query_rule_effects(spark, data_dir, uses_parser(text.lower_case))


def location_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location code for each state."""
    to_location_code = partial(text.location_code, country=Settings.of(spark).country)
    return _query_rule_effects(
        spark, data_dir, uses_parser(text.upper_case), instead=to_location_code
    )


def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value of each amount and coordinate, before range validation."""
    return _query_rule_effects(
        spark, data_dir, uses_parser(numbers.parse_double), instead=numbers.parse_double
    )


def parse_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value of each sequence number, quantity and score, before range validation."""
    return _query_rule_effects(
        spark,
        data_dir,
        uses_parser(numbers.parse_integer),
        instead=numbers.parse_integer,
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value of each timestamp."""
    return _query_rule_effects(spark, data_dir, uses_parser(*times.TIMESTAMP_PARSERS))


def null_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount and quantity, with negative values set to null."""
    return _query_rule_effects(
        spark, data_dir, lambda rule: rule in (rules.AMOUNT, rules.QUANTITY)
    )


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review score, with values outside 1 to 5 set to null."""
    return _query_rule_effects(spark, data_dir, lambda rule: rule == rules.SCORE)


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned value of each raw category, filling blanks with the default category."""
    return _query_rule_effects(spark, data_dir, uses_parser(rules.category_name))


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's total and the sum of its item prices. They differ when an item number is missing."""
    lines_df = model.order_lines(
        open_tables(spark, data_dir).clean("order_items"),
        F.sum("price").alias("price_sum"),
    )
    return lines_df.select(*LINE_KEY, "total_precio", "price_sum")


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month to which each order's sales are attributed."""
    return model.with_month(
        open_tables(spark, data_dir).clean("orders").select("order_id", PURCHASED)
    )


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer."""
    tables = open_tables(spark, data_dir)
    return model.with_customers(
        tables.clean("orders").select("order_id", "customer_id"),
        tables.clean("customers"),
    )


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its product."""
    tables = open_tables(spark, data_dir)
    return model.with_products(
        tables.order_lines.select(*LINE_KEY), tables.clean("products")
    )


def join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its order and customer."""
    tables = open_tables(spark, data_dir)
    return model.with_orders(
        tables.order_lines.select(*LINE_KEY), tables.order_customers
    )


def join_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its seller's location."""
    tables = open_tables(spark, data_dir)
    return model.with_sellers(
        tables.order_lines.select(*LINE_KEY), tables.clean("sellers")
    )


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English category name for each product."""
    return (
        open_tables(spark, data_dir)
        .clean("products")
        .select("product_id", "product_category_name", CATEGORY)
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw orders, keeping the first occurrence in load order."""
    return deduplicate_rows(open_tables(spark, data_dir).raw("orders"), LOAD_SEQ)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid raw orders by key, returning the source row of each clean order."""
    return cleaning.deduplicate_by_key(
        cleaning.filter_valid_rows(
            open_tables(spark, data_dir).raw("orders"), "orders"
        ),
        "orders",
    )


def order_line_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity, unit price and freight by order, product and seller."""
    return open_tables(spark, data_dir).order_lines.drop("total_precio")


def group_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each zip code."""
    return (
        open_tables(spark, data_dir)
        .clean("geolocation")
        .select(cleaning.ZIP, cleaning.LAT, cleaning.LNG)
    )


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent city and state for each zip code."""
    return (
        open_tables(spark, data_dir)
        .clean("geolocation")
        .select(cleaning.ZIP, cleaning.CITY, cleaning.STATE)
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue by product, before the report's top-20 limit."""
    return reports.product_totals(open_tables(spark, data_dir).order_products)


def distinct_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and distinct order count by seller, before the report's top-10 limit."""
    return reports.seller_totals(open_tables(spark, data_dir).order_lines)


def average_of_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value directly from order lines to cross-check the stored report."""
    return reports.mean_order_value(
        model.order_totals(open_tables(spark, data_dir).order_lines)
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders sorted by total value in descending order."""
    totals_df = model.order_totals(open_tables(spark, data_dir).order_lines)
    return totals_df.orderBy(
        numbers.round_for_comparison("total_precio").desc(), "order_id"
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 orders by total value."""
    return sort_rows(spark, data_dir).limit(LARGEST_ORDERS_LIMIT)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table."""
    tables = open_tables(spark, data_dir)
    return explore.table_counts({source: tables.raw(source) for source in SOURCES})


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten raw orders (status and purchase time) and the first five products (category)."""
    read_raw = open_tables(spark, data_dir).raw
    return explore.preview(read_raw("orders"), read_raw("products"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw order statuses."""
    return explore.get_distinct_values(
        open_tables(spark, data_dir).raw("orders"), "order_status"
    )


def distinct_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct raw customer cities in alphabetical order."""
    return explore.get_distinct_values(
        open_tables(spark, data_dir).raw("customers"),
        "customer_city",
        explore.CITY_PREVIEW_LIMIT,
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null approval and delivery timestamps in raw orders and null categories in raw products."""
    tables = open_tables(spark, data_dir)
    return explore.count_nulls(
        {source: tables.raw(source) for source in explore.NULL_CHECK_COLUMNS}
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning keeps and drops for each source, by reason, without writing any tables."""
    tables = open_tables(spark, data_dir)
    return summaries.cleaning_summary(
        tables.raw, {source: tables.clean(source) for source in SOURCES}
    )


def _query_rule_effects(
    spark: SparkSession,
    data_dir: str,
    choice: RulePredicate,
    instead: rules.ColumnParser | None = None,
) -> DataFrame:
    return profile_rule_effects(
        spark, open_tables(spark, data_dir).raw, choice, instead
    )
