"""Tests that the core tables' physical plans prune their scans and avoid expensive operators."""

import re

import pytest

from retail_lake.functions.times import STANDARD_TIMESTAMP_PATTERN
from retail_lake.plans import model, reports
from retail_lake.plans.tables import Tables, open_tables
from retail_lake.quality import parsing
from retail_lake.schemas import SOURCE_COLUMNS, SOURCES
from retail_lake.sources import landing
from retail_lake.sources.snapshot import Snapshot
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def tables(spread, odd_dir) -> Tables:
    spread.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return open_tables(spread, odd_dir)


def get_scanned_columns(plan: str) -> dict[str, set[str]]:
    scans = re.findall(r"raw_(\w+)\.parquet.*ReadSchema: struct<(.*)>", plan)
    return {source: set(re.findall(r"(\w+):", columns)) for source, columns in scans}


def test_build_avoids_python_udfs_single_partitions_and_windows(tables):
    for table in (*map(tables.clean, SOURCES), tables.sales):
        assert not re.search(
            "Python|Pandas|SinglePartition|Window", get_physical_plan(table)
        )


def test_reports_prune_unused_tables_and_columns(tables):
    scanned_columns = get_scanned_columns(
        get_physical_plan(reports.SALES_BY_MONTH.compute(tables.order_sales))
    )
    assert scanned_columns.keys() == {"order_items", "orders"}
    assert scanned_columns["orders"] == {
        "load_seq",
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
    }
    assert get_scanned_columns(
        get_physical_plan(reports.TOP_SELLERS.compute(tables.sales))
    ).keys() == {"order_items"}


def test_cleaning_pushes_down_null_filters_and_partially_aggregates_before_single_shuffle(
    tables,
):
    plan = get_physical_plan(tables.clean("orders"))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in plan
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min_by"
    )


def test_deduplication_and_order_aggregations_share_one_shuffle_unless_skewed(spread):
    def build_order_totals(order_id_expr: str):
        other_columns = (
            f"string(id) AS {name}" for name in SOURCE_COLUMNS["order_items"][1:]
        )
        items = spread.range(9000).selectExpr(
            f"string({order_id_expr}) AS order_id", *other_columns
        )
        return model.order_totals(Tables(lambda source: items).order_lines)

    uniform = build_order_totals("id DIV 3")
    skewed = build_order_totals("if(id % 3 = 0, 0, id)")
    assert [
        get_physical_plan(totals).count("Exchange") for totals in (uniform, skewed)
    ] == [1, 3]
    assert dict(uniform.collect())["1"] == 3 + 4 + 5 and dict(skewed.collect())[
        "0"
    ] == sum(range(0, 9000, 3))


def test_sales_shuffles_lines_three_times_and_joins_products_last(spread, sample_dir):
    def get_item_shuffle_keys(plan) -> list[str]:
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        child_keys = [
            get_item_shuffle_keys(child)
            for child in children
            if "freight_value" in child.toString()
        ]
        return re.findall(r"^Exchange .*?(\w+_id)#", plan.simpleString(25)) + sum(
            child_keys, []
        )

    plan = (
        open_tables(spread, sample_dir)
        .sales._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    assert get_item_shuffle_keys(plan) == ["product_id", "seller_id", "order_id"]


def test_parse_audits_scan_each_table_once(spread, tables):
    audits = parsing.audit_numbers, parsing.audit_times
    assert [
        get_physical_plan(audit(spread, tables.raw)).count("FileScan")
        for audit in audits
    ] == [5, 3]


def test_range_check_does_not_reparse_timestamps(tables):
    plan = tables.clean("order_items")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(STANDARD_TIMESTAMP_PATTERN) == 1


def test_top_n_report_avoids_global_sort(tables):
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.TOP_PRODUCTS.compute(tables.order_products)
    )


def test_landing_records_are_split_once_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        landing.read_records(
            Snapshot(spark, odd_dir).landing_files(), "orders"
        ).dropna()
    )
    assert "Exchange" not in plan and plan.count("split(record") == 1
