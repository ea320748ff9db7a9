"""Incremental updates of stored tables from delivered files, at a cost that scales with the delivery size.

Records are appended to the raw layer first and everything else is derived from it, so an incremental update matches a
full rebuild. Stored tables are only scanned and filtered by the delivered keys; they are not rewritten. Every step
upserts by key, and the keys come from the delivery rather than from change detection. Updates are therefore
idempotent: a job that fails at any point can be rerun with the same files.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from retail_lake.operators.dedup import keep_last
from retail_lake.operators.frames import create_small_dataframe, union_all
from retail_lake.operators.joins import semi_join, approx_semi_join, split_by_keys
from retail_lake.operators.lineage import materialize
from retail_lake.plans import cleaning, ingest, model, stages
from retail_lake.plans.reports import REPORTS
from retail_lake.plans.rules import get_source_rules
from retail_lake.plans.tables import clean_table
from retail_lake.schemas import (
    CLEAN,
    KEYED_SOURCES,
    LINE_KEY,
    LOAD_SEQ,
    MODEL,
    ORDER_CUSTOMERS,
    ORDER_PRODUCTS,
    RAW,
    REPORT,
    SALES,
    SOURCE_COLUMNS,
    STATE,
)
from retail_lake.session import run_concurrently
from retail_lake.sources import landing
from retail_lake.sources.lake import Lake

SALES_UPDATE_SOURCES = ("customers", "orders", "order_items")
TRANSLATION_SOURCE = "category_translation"

# State table that tracks the source file of each merged order.
MERGED_FILES_TABLE = "merged_order_files"

# Amounts within this absolute tolerance are treated as unchanged.
AMOUNT_TOLERANCE = 1e-6


def get_latest_orders(files: DataFrame) -> DataFrame:
    """Return the latest cleaned version of each order in the delivered files, with its ``source_file_id``.

    Keeps the first valid record from the last file that contains a valid record for the order.
    """
    records = cleaning.apply_column_rules(
        cleaning.filter_valid_rows(landing.read_records(files, "orders"), "orders"),
        "orders",
    )
    ranked_df = records.withColumn("precedence", struct("file_id", -col("record_no")))
    latest_df = keep_last(ranked_df, ["order_id"], "precedence")
    return latest_df.select(
        *SOURCE_COLUMNS["orders"], col("file_id").alias("source_file_id")
    )


def merge_orders(lake: Lake, files: DataFrame) -> DataFrame:
    """Upsert incoming orders into the clean orders table, replacing matched rows in full.

    An order is skipped if it has been merged from a later file since the table was built. The records are also
    appended to the raw orders table, if it exists. Returns ``order_id``, ``source_file_id`` and ``change_type``
    (inserted, updated or unchanged) for each merged order.
    """
    target_df = lake.read(CLEAN, "orders")
    latest_df = get_latest_orders(files)
    if lake.has(RAW, "orders"):
        ingest.append_deliveries(lake, files, "orders")
    if lake.written_by(STATE, MERGED_FILES_TABLE) < lake.written_by(CLEAN, "orders"):
        lake.write(
            STATE,
            MERGED_FILES_TABLE,
            create_small_dataframe(
                lake.spark, [], "order_id string, source_file_id long"
            ),
        )
    latest_df = latest_df.join(
        lake.read(STATE, MERGED_FILES_TABLE).toDF("order_id", "merged_file_id"),
        "order_id",
        "left",
    )
    updates_df = materialize(
        latest_df.filter("merged_file_id IS NULL OR source_file_id >= merged_file_id")
    )
    lake.upsert(
        STATE,
        MERGED_FILES_TABLE,
        updates_df.select("order_id", "source_file_id"),
        "order_id",
    )
    lake.upsert(
        CLEAN, "orders", updates_df.select(*SOURCE_COLUMNS["orders"]), "order_id"
    )

    order_struct = struct(*SOURCE_COLUMNS["orders"])
    before_df = semi_join(target_df, updates_df, "order_id").select(
        "order_id", order_struct.alias("before")
    )
    change_type = (
        when(isnull("before"), "inserted")
        .when(col("before") == order_struct, "unchanged")
        .otherwise("updated")
    )
    return updates_df.join(before_df, "order_id", "left").select(
        "order_id", "source_file_id", change_type.alias("change_type")
    )


def update_lake(lake: Lake, files: DataFrame) -> DataFrame:
    """Apply delivered files from any source to the raw and clean layers and to existing model tables and reports.

    Files that cannot be loaded are quarantined. Deduplication keeps the first version of each key in delivery order,
    regardless of how the files are batched. Late-arriving customers, sellers, products and translations are backfilled
    into existing sales. For each source with records, returns ``delivered_rows``, the ``rejected_rows`` among them, and
    the ``written_rows`` in the clean layer.
    """
    valid_files = ingest.quarantine_invalid_files(lake, files)
    sources = landing.delivered_sources(valid_files)
    for source in sources:
        lake.require(RAW, source)
        lake.require(CLEAN, source)

    def append_source(source: str) -> DataFrame:
        return materialize(ingest.append_deliveries(lake, valid_files, source))

    delivered_dfs = run_concurrently(lake.spark, append_source, sources)
    written_dfs, changed_dfs = _update_clean(lake, delivered_dfs)
    if affected_dfs := _find_affected_orders(lake, changed_dfs):
        _recompute_orders(
            lake,
            materialize(
                union_all(df.select("order_id") for df in affected_dfs).distinct()
            ),
        )
        if reports := [table for table in REPORTS if lake.has(REPORT, table)]:
            stages.report(lake, reports)
    return _summarize_update(lake, delivered_dfs, written_dfs)


def update_sales(lake: Lake, files: DataFrame) -> DataFrame:
    """Run ``update_lake`` on the customer, order and order item files only."""
    lake.require(MODEL, SALES)
    return update_lake(lake, files.filter(col("dataset").isin(*SALES_UPDATE_SOURCES)))


def diff_sales(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return inserted and updated sales lines with ``before`` and ``after`` row structs and ``changed_columns``."""

    def get_name_if_changed(name: str, data_type: str) -> Column:
        old_value = col("before")[name]
        new_value = col("after")[name]
        is_close = (
            F.abs(new_value - old_value) <= AMOUNT_TOLERANCE
            if data_type == "double"
            else lit(False)
        )
        return when(old_value.eqNullSafe(new_value) | is_close, None).otherwise(name)

    # The join below is exact, so an approximate prefilter is enough and the old lines are shuffled only once.
    candidates_df, _ = split_by_keys(before_df, after_df, "order_id")
    old_df = candidates_df.select(*LINE_KEY, struct("*").alias("before"))
    new_df = after_df.select(*LINE_KEY, struct("*").alias("after"))
    changed_columns = concat_ws(
        ",", *(get_name_if_changed(*field) for field in sorted(after_df.dtypes))
    )
    diff_df = new_df.join(old_df, list(LINE_KEY), "left").withColumn(
        "changed_columns", when(isnotnull("before"), changed_columns)
    )
    return diff_df.filter(~col("changed_columns").eqNullSafe(""))


def _update_clean(
    lake: Lake, delivered_dfs: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Update the clean tables and return the rows written and the rows that affect the model, both keyed by source.

    The two differ only for the translation table, which affects the model through the products it retranslates.
    """
    translations, retranslated_products = {}, {}
    if TRANSLATION_SOURCE in delivered_dfs:
        translations = stages.clean(lake, [TRANSLATION_SOURCE])
        new_translations = semi_join(
            translations[TRANSLATION_SOURCE],
            delivered_dfs[TRANSLATION_SOURCE],
            LOAD_SEQ,
        )
        products = semi_join(
            lake.read(CLEAN, "products"), new_translations, "product_category_name"
        )
        retranslated_products[TRANSLATION_SOURCE] = materialize(
            cleaning.with_english_category(products, translations[TRANSLATION_SOURCE])
        )
        lake.upsert(
            CLEAN, "products", retranslated_products[TRANSLATION_SOURCE], "product_id"
        )

    def upsert_source(source: str) -> DataFrame:
        key = SOURCE_COLUMNS[source][0]
        raw = _get_affected_raw_rows(
            lake.raw(source), delivered_dfs[source], source, key
        )
        clean_df = materialize(clean_table(source, raw, partial(lake.read, CLEAN)))
        lake.upsert(CLEAN, source, clean_df, key)
        return clean_df

    upserted_dfs = run_concurrently(
        lake.spark,
        upsert_source,
        [source for source in delivered_dfs if source != TRANSLATION_SOURCE],
    )
    return upserted_dfs | translations, upserted_dfs | retranslated_products


def _get_affected_raw_rows(
    raw: DataFrame, delivered_df: DataFrame, source: str, key: str
) -> DataFrame:
    """Return the raw rows to reprocess after a delivery. A later duplicate of a key affects no clean rows."""
    if source == "geolocation":
        raw, delivered_df = (
            df.withColumn(key, get_source_rules(raw, source).read(key))
            for df in (raw, delivered_df)
        )
    if source in KEYED_SOURCES:
        candidates_df = approx_semi_join(raw, delivered_df, key)
        return semi_join(
            cleaning.deduplicate_by_key(
                cleaning.filter_valid_rows(candidates_df, source), source
            ),
            delivered_df,
            LOAD_SEQ,
        )
    return semi_join(raw, delivered_df, key)


def _find_affected_orders(
    lake: Lake, changed_dfs: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return DataFrames whose ``order_id`` column identifies the orders that depend on changed clean rows."""
    foreign_keys = {
        "customers": ("orders", "customer_id"),
        "sellers": ("order_items", "seller_id"),
        "products": ("order_items", "product_id"),
        TRANSLATION_SOURCE: ("order_items", "product_id"),
    }
    fact_changes = [
        changed_dfs[source]
        for source in ("orders", "order_items")
        if source in changed_dfs
    ]
    dimension_changes = (
        (changed_dfs[source], *foreign_key)
        for source, foreign_key in foreign_keys.items()
        if source in changed_dfs
    )
    return fact_changes + [
        semi_join(lake.read(CLEAN, table), df, key)
        for df, table, key in dimension_changes
    ]


def _recompute_orders(lake: Lake, order_ids: DataFrame) -> None:
    """Recompute all model rows for the given orders from the clean layer and upsert them."""

    def read_dimension(source: str, fact_df: DataFrame) -> DataFrame:
        return approx_semi_join(
            lake.read(CLEAN, source), fact_df, SOURCE_COLUMNS[source][0]
        )

    def enrich_facts(source: str) -> DataFrame:
        fact_df = materialize(
            semi_join(lake.read(CLEAN, source), order_ids, "order_id")
        )
        if source == "orders":
            return materialize(
                model.with_customers(fact_df, read_dimension("customers", fact_df))
            )
        return materialize(
            model.build_lines_with_products(
                fact_df, read_dimension("products", fact_df)
            )
        )

    order_customers, order_products = run_concurrently(
        lake.spark, enrich_facts, ["orders", "order_items"]
    ).values()
    updates = {
        ORDER_CUSTOMERS: order_customers,
        ORDER_PRODUCTS: order_products,
        SALES: model.sales(
            order_products, order_customers, read_dimension("sellers", order_products)
        ),
    }
    existing_tables = [table for table in updates if lake.has(MODEL, table)]
    run_concurrently(
        lake.spark,
        lambda table: lake.upsert(MODEL, table, updates[table], "order_id"),
        existing_tables,
    )


def _summarize_update(
    lake: Lake,
    delivered_dfs: Mapping[str, DataFrame],
    written_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    metrics = ("delivered_rows", "rejected_rows", "written_rows")
    flag_dfs = [
        create_small_dataframe(
            lake.spark,
            [],
            ", ".join(["table_name string", *(f"{name} boolean" for name in metrics)]),
        )
    ]
    for source, df in delivered_dfs.items():
        table_name = lit(source).alias("table_name")
        is_rejected = get_source_rules(df, source).defect().isNotNull()
        flag_dfs.append(
            df.select(
                table_name,
                lit(True).alias("delivered_rows"),
                is_rejected.alias("rejected_rows"),
            )
        )
        flag_dfs.append(
            written_dfs[source].select(table_name, lit(True).alias("written_rows"))
        )
    return (
        union_all(flag_dfs)
        .groupBy("table_name")
        .agg(*(count_if(name).alias(name) for name in metrics))
    )
