"""Query entry points for the pipeline stages and each table they write.

Each query takes a Spark session and a folder containing a lake or a snapshot of raw tables. The folder is treated as
read-only: queries write to a scratch lake and read their results back from it. To populate a persistent lake, use
``retail_lake.plans.stages``.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retail_lake.operators.frames import create_small_dataframe
from retail_lake.operators.joins import lookup_join
from retail_lake.plans import (
    erasure,
    explore,
    incremental,
    ingest,
    reports,
    stages,
    summaries,
)
from retail_lake.plans.tables import Tables, open_tables
from retail_lake.schemas import (
    CLEAN,
    LINE_KEY,
    MODEL,
    ORDER_CUSTOMERS,
    ORDER_PRODUCTS,
    SALES,
    SOURCES,
    raw_schema,
)
from retail_lake.sources import json_export, landing
from retail_lake.sources.lake import Lake
from retail_lake.sources.snapshot import Snapshot
from retail_lake.sources.storage import scratch_folder

log = logging.getLogger(__name__)

# Row cap for a quick load of the largest source, which no report depends on.
GEOLOCATION_CAP = 20_000

SALES_SOURCES = (
    "customers",
    "sellers",
    "orders",
    "order_items",
    "category_translation",
    "products",
)
SALES_CHANGES = "sales_changes"
RETENTION_CUTOFF = date(2023, 1, 1)


def ingest_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into the raw layer and summarize each stored column."""
    lake = Lake.scratch(spark)
    return summaries.ingest_summary(
        lake, ingest.ingest_deliveries(lake, Snapshot(spark, data_dir).landing_files())
    )


def csv_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered review records as strings, preserving quotes, commas and line breaks in comments."""
    return landing.read_records(Snapshot(spark, data_dir).landing_files(), "reviews")


def capped_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20,000 geolocation records in load order, matching a capped load."""
    return ingest.apply_row_cap(
        open_tables(spark, data_dir).raw("geolocation"), GEOLOCATION_CAP
    )


def explore_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw layer: row counts, first rows, distinct values and null counts."""
    tables = open_tables(spark, data_dir)
    return explore.build_overview(
        spark, {source: tables.raw(source) for source in SOURCES}
    )


def clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write all nine sources, and return a summary that accounts for every dropped row."""
    read_raw = open_tables(spark, data_dir).raw
    return summaries.cleaning_summary(
        read_raw, stages.clean(Lake.scratch(spark), raw=read_raw)
    )


def transform_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the three model tables from the stored clean tables, and return their totals."""
    lake = Lake.scratch(spark)
    stages.clean(lake, SALES_SOURCES, open_tables(spark, data_dir).raw)
    return summaries.model_summary(stages.transform(lake))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write all eight reports from the stored sales table, and return the union of their rows."""
    lake = Lake.scratch(spark)
    lake.write(MODEL, SALES, open_tables(spark, data_dir).sales)
    return reports.union_reports(stages.report(lake))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer account, with a normalized city, state and location code."""
    return _build_clean_table(spark, data_dir, "customers")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller, with a normalized city, state and location code."""
    return _build_clean_table(spark, data_dir, "sellers")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with a normalized status and five validated timestamps."""
    return _build_clean_table(spark, data_dir, "orders")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order items, dropping rows that lack an ID or a valid price."""
    return _build_clean_table(spark, data_dir, "order_items")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payments, dropping rows that lack an order ID or a valid amount."""
    return _build_clean_table(spark, data_dir, "payments")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review, with a validated score, trimmed comments and valid timestamps."""
    return _build_clean_table(spark, data_dir, "reviews")


def clean_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated category translations, preserving their order of precedence."""
    return _build_clean_table(spark, data_dir, "category_translation")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, with its category, English category name and validated measurements."""
    return _build_clean_table(spark, data_dir, "products", "category_translation")


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per zip prefix, with its mean coordinates and most frequent city and state."""
    return _build_clean_table(spark, data_dir, "geolocation")


def order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order joined to its customer, including orders with an unknown customer or no items."""
    return Lake.scratch(spark).write(
        MODEL, ORDER_CUSTOMERS, open_tables(spark, data_dir).order_customers
    )


def order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its quantity, unit price, freight, total and product columns."""
    return Lake.scratch(spark).write(
        MODEL, ORDER_PRODUCTS, open_tables(spark, data_dir).order_products
    )


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide fact table used by all reports: order lines with product, order, customer, seller and month."""
    return Lake.scratch(spark).write(MODEL, SALES, open_tables(spark, data_dir).sales)


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per customer city, highest revenue first."""
    return _publish_report(spark, data_dir, reports.SALES_BY_CITY)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by units sold."""
    return _publish_report(spark, data_dir, reports.TOP_PRODUCTS)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 unique customers by order count, breaking ties by spend."""
    return _publish_report(spark, data_dir, reports.TOP_CUSTOMERS)


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per purchase month, in chronological order."""
    return _publish_report(spark, data_dir, reports.SALES_BY_MONTH)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per English product category, highest revenue first."""
    return _publish_report(spark, data_dir, reports.SALES_BY_CATEGORY)


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value and the order count."""
    return _publish_report(spark, data_dir, reports.AVERAGE_ORDER_VALUE)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sellers by revenue."""
    return _publish_report(spark, data_dir, reports.TOP_SELLERS)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unique customers among those with at least two orders."""
    return _publish_report(spark, data_dir, reports.REPEAT_CUSTOMERS)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders, upsert the incoming order files, and return every order with its ``change_type``."""
    lake = Lake.scratch(spark)
    stages.clean(lake, ["orders"], open_tables(spark, data_dir).raw)
    changes = incremental.merge_orders(lake, Snapshot(spark, data_dir).landing_files())
    return lookup_join(lake.read(CLEAN, "orders"), changes, "order_id").fillna(
        {"change_type": "unchanged"}
    )


def sales_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales table, then update it incrementally from the delivered item, order and customer files."""
    lake = _build_sales_lake(spark, data_dir, incremental.SALES_UPDATE_SOURCES)
    incremental.update_sales(lake, Snapshot(spark, data_dir).landing_files())
    return lake.read(MODEL, SALES)


def sales_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries, write a change feed of inserted and updated sales lines, and list the changed columns."""
    lake = _build_sales_lake(spark, data_dir, SALES_SOURCES)
    before_df = lake.read(MODEL, SALES)
    incremental.update_lake(
        lake,
        Snapshot(spark, data_dir)
        .deliveries()
        .filter(col("dataset").isin(*SALES_SOURCES)),
    )
    changes = lake.write(
        MODEL,
        SALES_CHANGES,
        incremental.diff_sales(before_df, lake.read_newest(MODEL, SALES)),
    )
    return changes.selectExpr(
        *LINE_KEY,
        "if(before IS NULL, 'inserted', 'updated') AS change_type",
        "changed_columns",
        "before.total_precio AS old_total",
        "after.total_precio AS new_total",
        "before.anio_mes AS old_month",
        "after.anio_mes AS new_month",
    )


def lake_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake from the partner files and summarize how their extra columns are populated in each layer."""
    lake = Lake.scratch(spark)
    files = ingest.quarantine_invalid_files(
        lake, Snapshot(spark, data_dir).partner_files()
    )
    missing_sources = set(SOURCES).difference(ingest.ingest_deliveries(lake, files))
    stages.copy_raw(
        lake,
        lambda source: create_small_dataframe(spark, [], raw_schema(source).toDDL()),
        sorted(missing_sources),
    )
    stages.clean(lake)
    stages.transform(lake)
    return summaries.extra_column_summary(lake, ingest.get_header_names(files))


def lake_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw, clean and report layers as JSON documents, restore them, and profile each restored column."""
    export_dir = scratch_folder(spark)
    restored_lake = Lake.scratch(spark)
    json_export.export_lake(
        _build_full_lake(spark, data_dir),
        export_dir,
        stages.EXPORTED_TABLES,
        compression="gzip",
    )
    return summaries.profile_columns(
        restored_lake, json_export.restore_lake(export_dir, restored_lake)
    )


def lake_erase_buyers(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Build a lake, erase buyers with no purchases since ``cutoff``, and profile every table."""
    lake = _build_full_lake(spark, data_dir)
    erasure.erase_buyers(lake, cutoff)
    return summaries.profile_tables(lake)


def _build_full_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    stages.copy_raw(lake, open_tables(spark, data_dir).raw)
    stages.build(lake)
    return lake


def _build_sales_lake(
    spark: SparkSession, data_dir: str, updated: Sequence[str]
) -> Lake:
    """Build a lake with the sales table, its upstream clean tables, and the raw tables of the ``updated`` sources."""
    lake = Lake.scratch(spark)
    read_raw = open_tables(spark, data_dir).raw
    stages.copy_raw(lake, read_raw, updated)
    stages.clean(lake, SALES_SOURCES, read_raw)
    lake.write(MODEL, SALES, Tables(read_raw, lake).sales)
    return lake


def _build_clean_table(
    spark: SparkSession, data_dir: str, source: str, *needed: str
) -> DataFrame:
    """Write and return a clean table. Row counts are always logged, at WARNING level if any value was invalid."""
    read_raw = open_tables(spark, data_dir).raw
    clean_df = stages.clean(Lake.scratch(spark), [*needed, source], read_raw)[source]
    read_count, written_count, invalid_count = summaries.cleaning_counts(
        read_raw(source), clean_df, source
    )
    message = "%s: %d rows read, %d written, %d rejected for an invalid value"
    log.log(
        logging.WARNING if invalid_count else logging.INFO,
        message,
        source,
        read_count,
        written_count,
        invalid_count,
    )
    return clean_df


def _publish_report(
    spark: SparkSession, data_dir: str, report: reports.Report
) -> DataFrame:
    return stages.publish_report(
        Lake.scratch(spark), report, open_tables(spark, data_dir)
    )
