"""Data quality audit queries. Each takes a Spark session and a directory containing a lake or a raw table snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from retail_lake.operators.frames import union_all
from retail_lake.operators.joins import anti_join
from retail_lake.operators.lineage import materialize
from retail_lake.plans.tables import open_tables
from retail_lake.quality import (
    addresses,
    deliveries,
    integrity,
    keys,
    outliers,
    parsing,
    profiles,
    quarantine,
    reconciliation,
)
from retail_lake.schemas import KEYED_SOURCES, SOURCES
from retail_lake.sources.lake import Lake
from retail_lake.sources.landing import find_unloadable_files
from retail_lake.sources.snapshot import Snapshot

# Raw columns used as keys in large joins and aggregations.
SKEW_PRONE_COLUMNS = {
    "order_items": ("product_id", "seller_id"),
    "geolocation": ("geolocation_zip_code_prefix",),
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null, blank and distinct counts, maximum length and most frequent value."""
    tables = open_tables(spark, data_dir)
    return profiles.profile_columns(
        spark, {source: tables.raw(source) for source in SOURCES}
    )


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values in each raw numeric column."""
    return parsing.audit_numbers(spark, open_tables(spark, data_dir).raw)


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in each raw timestamp column that are missing, unparseable, outside the accepted years or valid."""
    return parsing.audit_times(spark, open_tables(spark, data_dir).raw)


def null_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each null token in the landing files, by dataset and column."""
    nulled_fields = deliveries.find_nulled_fields(
        Snapshot(spark, data_dir).landing_files()
    )
    return nulled_fields.groupBy("dataset", "column_name", "token").agg(
        count("*").alias("field_count")
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landing files for unknown datasets, empty or duplicate content, missing columns and ragged rows."""
    return deliveries.audit_files(Snapshot(spark, data_dir).landing_files())


def landing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each column's post-cleaning null rate between landing files and previously loaded rows."""
    return deliveries.detect_null_drift(
        Snapshot(spark, data_dir).landing_files(), open_tables(spark, data_dir).raw
    )


def time_form_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partner timestamps nulled by cleaning, with the values that enabling fallback formats would recover."""
    files = Snapshot(spark, data_dir).partner_files()
    return deliveries.recover_timestamps(
        anti_join(
            files,
            materialize(find_unloadable_files(files).select("file_id")),
            "file_id",
        )
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find best sellers and skewed keys: products, sellers and zip codes in at least 0.5% of their raw table's rows."""
    read_raw = open_tables(spark, data_dir).raw
    return union_all(
        profiles.find_heavy_hitters(read_raw(source), columns)
        for source, columns in SKEW_PRONE_COLUMNS.items()
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all raw rows dropped by cleaning and list them with their rejection reasons."""
    quarantine_tables = quarantine.write_quarantine_tables(
        Lake.scratch(spark), open_tables(spark, data_dir).raw
    )
    return quarantine.list_rejections(quarantine_tables)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting records. Cleaning keeps only the first record per key."""
    read_raw = open_tables(spark, data_dir).raw
    return union_all(
        quarantine.find_key_conflicts(read_raw(source), source)
        for source in KEYED_SOURCES
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys (IDs and zip codes) in the clean tables that have no matching parent row."""
    return keys.find_orphan_keys(open_tables(spark, data_dir).clean)


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for orphaned IDs and zip codes that match a parent key after normalization."""
    return keys.suggest_key_repairs(open_tables(spark, data_dir).clean)


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per category, flagging categories that are unused or lack a usable translation."""
    tables = open_tables(spark, data_dir)
    translation = tables.clean("category_translation")
    return integrity.translation_coverage(
        tables.clean("products"), translation, tables.order_lines
    )


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of sequence or inconsistent with the order status."""
    return integrity.find_timeline_violations(
        open_tables(spark, data_dir).clean("orders")
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw item prices with reported revenue, stage by stage."""
    tables = open_tables(spark, data_dir)
    return reconciliation.reconcile_revenue_stages(
        tables.raw("order_items"), tables.order_lines, tables.clean("orders")
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's billed amount, including freight, with the amount paid."""
    tables = open_tables(spark, data_dir)
    return reconciliation.reconcile_payments(
        tables.clean("order_items"), tables.clean("payments")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices over five times or under a fifth of their product's median, such as misplaced decimal points."""
    return outliers.find_price_outliers(
        open_tables(spark, data_dir).clean("order_items")
    )


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that are out of range or far from their zip code, and so distort its centroid."""
    return outliers.find_coordinate_outliers(
        open_tables(spark, data_dir).raw("geolocation")
    )


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that differ only in accents and suggest a canonical spelling for each."""
    tables = open_tables(spark, data_dir)
    return addresses.find_spelling_variants(
        addresses.count_addresses_by_city(
            tables.clean("customers"), tables.clean("sellers")
        )
    )


def city_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare city names that match a common name with one letter deleted. These typos split a city's sales."""
    tables = open_tables(spark, data_dir)
    return addresses.find_deletion_typos(
        addresses.count_addresses_by_city(
            tables.clean("customers"), tables.clean("sellers")
        )
    )


def geocode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each customer and validate their city and state against their zip code."""
    tables = open_tables(spark, data_dir)
    return addresses.geocode(tables.clean("customers"), tables.clean("geolocation"))
