"""Tests comparing catalog queries with their reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from retail_lake.analytics import queries as analytics
from retail_lake.analytics import sql as analytics_sql
from retail_lake.catalog import all_queries
from retail_lake.plans import queries as plans
from retail_lake.plans import sql as plans_sql
from retail_lake.quality import queries as quality
from retail_lake.quality import sql as quality_sql
from retail_lake.sources import sql as sources_sql
from retail_lake.steps import queries as steps
from retail_lake.steps import sql as steps_sql
from tests.comparison import assert_matches_sql, get_physical_plan

SQL = {
    plans.ingest_datasets: plans_sql.INGEST_SUMMARY,
    plans.explore_raw_layer: plans_sql.RAW_OVERVIEW,
    plans.clean_layer: plans_sql.CLEANING_SUMMARY,
    plans.transform_layer: plans_sql.MODEL_SUMMARY,
    plans.publish_reports: plans_sql.REPORT_LISTING,
    plans.csv_raw_scan: sources_sql.DELIVERED_REVIEWS,
    plans.capped_scan: plans_sql.CAPPED_GEOLOCATION,
    plans.clean_customers: plans_sql.CLEAN_CUSTOMERS,
    plans.clean_sellers: plans_sql.CLEAN_SELLERS,
    plans.clean_orders: plans_sql.CLEAN_ORDERS,
    plans.clean_order_items: plans_sql.CLEAN_ORDER_ITEMS,
    plans.clean_payments: plans_sql.CLEAN_PAYMENTS,
    plans.clean_reviews: plans_sql.CLEAN_REVIEWS,
    plans.clean_translation: plans_sql.CLEAN_TRANSLATION,
    plans.clean_products: plans_sql.CLEAN_PRODUCTS,
    plans.clean_geolocation: plans_sql.CLEAN_GEOLOCATION,
    plans.order_customers: plans_sql.ORDER_CUSTOMERS,
    plans.order_products: plans_sql.ORDER_PRODUCTS,
    plans.sales_fact: plans_sql.SALES_FACT,
    plans.sales_by_city: plans_sql.SALES_BY_CITY,
    plans.top_products: plans_sql.TOP_PRODUCTS,
    plans.top_customers: plans_sql.TOP_CUSTOMERS,
    plans.sales_by_month: plans_sql.SALES_BY_MONTH,
    plans.sales_by_category: plans_sql.SALES_BY_CATEGORY,
    plans.average_order_value: plans_sql.AVERAGE_ORDER_VALUE,
    plans.top_sellers: plans_sql.TOP_SELLERS,
    plans.repeat_customers: plans_sql.REPEAT_CUSTOMERS,
    plans.upsert_orders: plans_sql.MERGED_ORDERS,
    plans.sales_fact_incremental: plans_sql.UPDATED_SALES_FACT,
    plans.sales_change_feed: plans_sql.SALES_CHANGES,
    plans.lake_extra_columns: plans_sql.EXTRA_COLUMNS,
    plans.lake_json_export: plans_sql.EXPORTED_COLUMNS,
    plans.lake_erase_buyers: plans_sql.ERASED_LAKE,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.null_token_counts: quality_sql.NULL_TOKEN_COUNTS,
    quality.landing_file_audit: quality_sql.FILE_AUDIT,
    quality.landing_drift: quality_sql.DELIVERY_DRIFT,
    quality.number_parse_audit: quality_sql.NUMBER_AUDIT,
    quality.timestamp_parse_audit: quality_sql.TIME_AUDIT,
    quality.time_form_recovery: quality_sql.RECOVERED_TIMESTAMPS,
    quality.approx_heavy_hitters: quality_sql.HEAVY_HITTERS,
    quality.rejected_rows: quality_sql.REJECTED_ROWS,
    quality.duplicate_key_conflicts: quality_sql.KEY_CONFLICTS,
    quality.orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.orphan_key_repairs: quality_sql.KEY_REPAIRS,
    quality.category_coverage: quality_sql.CATEGORY_COVERAGE,
    quality.order_timeline_violations: quality_sql.TIMELINE_VIOLATIONS,
    quality.revenue_reconciliation: quality_sql.REVENUE_STAGES,
    quality.payment_reconciliation: quality_sql.PAYMENT_RECONCILIATION,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS,
    quality.geolocation_outliers: quality_sql.COORDINATE_OUTLIERS,
    quality.city_spellings: quality_sql.CITY_SPELLINGS,
    quality.city_typos: quality_sql.CITY_TYPOS,
    quality.geocode_customers: quality_sql.GEOCODED_CUSTOMERS,
    analytics.sales_cube: analytics_sql.SALES_CUBE,
    analytics.daily_sales_trend: analytics_sql.DAILY_SALES_TREND,
    analytics.net_sales_by_month: analytics_sql.NET_SALES_BY_MONTH,
    analytics.monthly_revenue_bridge: analytics_sql.REVENUE_BRIDGE,
    analytics.payment_mix: analytics_sql.PAYMENT_MIX,
    analytics.order_overview: analytics_sql.ORDER_OVERVIEW,
    analytics.top_products_per_category: analytics_sql.TOP_PRODUCTS_PER_CATEGORY,
    analytics.product_abc_classes: analytics_sql.ABC_CLASSES,
    analytics.product_price_history: analytics_sql.PRICE_HISTORY,
    analytics.products_bought_together: analytics_sql.PRODUCT_PAIRS,
    analytics.all_repeat_buyers: analytics_sql.REPEAT_BUYERS,
    analytics.purchase_sessions: analytics_sql.PURCHASE_SESSIONS,
    analytics.customer_cohorts: analytics_sql.CUSTOMER_COHORTS,
    analytics.customer_rfm: analytics_sql.RFM_SCORES,
    analytics.delivery_performance: analytics_sql.DELIVERY_PERFORMANCE,
    analytics.open_order_backlog: analytics_sql.ORDER_BACKLOG,
    analytics.seller_scorecard: analytics_sql.SELLER_SCORECARD,
    analytics.seller_track_record: analytics_sql.SELLER_TRACK_RECORD,
    analytics.shipping_lanes: analytics_sql.SHIPPING_LANES,
    analytics.sellers_nearby: analytics_sql.SELLERS_NEARBY,
    analytics.review_scores_by_category: analytics_sql.REVIEW_SCORES_BY_CATEGORY,
    analytics.review_terms: analytics_sql.REVIEW_TERMS,
    steps.null_tokens: quality_sql.NULLED_FIELDS,
    steps.layer_scan: steps_sql.SOURCE_ORDERS,
    steps.materialize_report: steps_sql.SALES_BY_STATE,
    steps.project_rename: steps_sql.SALES_IN_ENGLISH,
    steps.require_keys: steps_sql.ITEMS_WITH_IDS,
    steps.reject_invalid: steps_sql.ACCEPTED_PAYMENTS,
    steps.having_min_count: plans_sql.REPEAT_BUYER_TOTALS,
    steps.clean_text: steps_sql.TRIMMED_VALUES,
    steps.normalize_city: steps_sql.CITY_FORMS,
    steps.normalize_upper: steps_sql.UPPER_CASE_VALUES,
    steps.normalize_lower: steps_sql.LOWER_CASE_VALUES,
    steps.location_code: steps_sql.LOCATION_CODES,
    steps.parse_double: steps_sql.PARSED_NUMBERS,
    steps.parse_integer: steps_sql.PARSED_INTEGERS,
    steps.parse_timestamp: steps_sql.PARSED_TIMES,
    steps.null_negative: steps_sql.NON_NEGATIVE_VALUES,
    steps.null_out_of_range: steps_sql.VALID_SCORES,
    steps.fill_default: steps_sql.FILLED_CATEGORIES,
    steps.line_total: steps_sql.LINE_TOTALS,
    steps.month_key: steps_sql.ORDER_MONTHS,
    steps.join_customers: steps_sql.ORDERS_WITH_CUSTOMERS,
    steps.join_products: steps_sql.LINES_WITH_PRODUCTS,
    steps.join_orders: steps_sql.LINES_WITH_ORDERS,
    steps.join_sellers: steps_sql.LINES_WITH_SELLERS,
    steps.category_lookup: steps_sql.PRODUCT_CATEGORIES,
    steps.dedup_rows: steps_sql.DISTINCT_RAW_ORDERS,
    steps.dedup_keep_first: plans_sql.DEDUPLICATED_ORDERS,
    steps.order_line_rollup: steps_sql.LINE_ROLLUP,
    steps.group_centroid: steps_sql.ZIP_CENTROIDS,
    steps.group_mode: steps_sql.ZIP_MODES,
    steps.group_sum: plans_sql.PRODUCT_TOTALS,
    steps.distinct_order_rollup: plans_sql.SELLER_TOTALS,
    steps.average_of_totals: plans_sql.AVERAGE_ORDER_VALUE,
    steps.sort_rows: steps_sql.ORDERS_BY_VALUE,
    steps.top_k: steps_sql.LARGEST_ORDERS,
    steps.table_counts: plans_sql.TABLE_COUNTS,
    steps.preview_rows: plans_sql.FIRST_ROWS,
    steps.distinct_values: plans_sql.ORDER_STATUSES,
    steps.distinct_sample: plans_sql.FIRST_CITIES,
    steps.null_counts: plans_sql.NULL_COUNTS,
    steps.cleaning_audit: plans_sql.CLEANING_SUMMARY,
}

ORDERED_QUERIES = {
    plans.sales_by_city,
    plans.top_products,
    plans.top_customers,
    plans.sales_by_month,
    plans.sales_by_category,
    plans.top_sellers,
    plans.repeat_customers,
    plans.capped_scan,
    steps.materialize_report,
    steps.sort_rows,
    steps.top_k,
    steps.preview_rows,
    steps.distinct_sample,
}

CASES = [
    (name, data)
    for name, query in all_queries().items()
    for data in (("sample", "odd", "empty") if query in SQL else ("empty",))
]


@pytest.fixture(scope="module")
def outcomes(request, spark, spread, sample_dir, odd_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because the small datasets leave most cores idle."""
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (spread, odd_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(name: str, data: str) -> None:
        query, (session, data_dir) = all_queries()[name], inputs[data]
        result = query(session, data_dir)
        assert "CartesianProduct" not in get_physical_plan(
            result
        ) and "NestedLoopJoin" not in get_physical_plan(result)
        if query in SQL:
            assert_matches_sql(
                result, data_dir, SQL[query], ordered=query in ORDERED_QUERIES
            )
        else:
            assert result.collect() == []

    selected_cases = [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query(outcomes, name, data):
    outcomes[name, data].result()
