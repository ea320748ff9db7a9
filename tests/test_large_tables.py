"""Tests that plans for tables too large to broadcast return the same rows with low shuffle volume."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from retail_lake.plans import cleaning, erasure, incremental, model, stages
from retail_lake.plans import sql as plans_sql
from retail_lake.plans.queries import SALES_SOURCES
from retail_lake.plans.tables import Tables
from retail_lake.schemas import LOAD_SEQ, SOURCE_COLUMNS
from retail_lake.sources.lake import Lake
from retail_lake.sources.snapshot import Snapshot
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.traffic import traffic_of


@pytest.mark.parametrize("source", cleaning.PLAIN_SOURCES)
def test_clean_rows_for_write_matches_clean_rows(spark, odd_dir, source):
    raw_df = Snapshot(spark, odd_dir).raw(source)
    actual = cleaning.clean_rows_for_write(raw_df, source)
    expected = cleaning.clean_rows(raw_df, source)
    assert actual.dtypes == expected.dtypes
    assert_rows(actual, expected)


def test_clean_stage_shuffles_full_rows_only_for_duplicate_keys(spread, tmp_path):
    other_columns = (
        f"sha2(concat('{name}', id), 256) AS {name}"
        for name in SOURCE_COLUMNS["customers"][1:]
    )
    raw_df = spread.range(5000).selectExpr(
        f"id AS {LOAD_SEQ}", "string(id % 4950) AS customer_id", *other_columns
    )
    with traffic_of(spread) as metrics:
        clean_df = stages.clean(
            Lake(spread, str(tmp_path)), ["customers"], lambda source: raw_df
        )["customers"]
    id_columns = SOURCE_COLUMNS["customers"][:2]
    assert_rows(
        clean_df.select(*id_columns),
        raw_df.filter(f"{LOAD_SEQ} < 4950").select(*id_columns),
    )
    assert 0 < metrics.shuffled_bytes < 5000 * 40


def test_change_feed_shuffles_only_compared_lines_once(spread):
    id_columns = (
        "string(id DIV 10) AS order_id",
        "string(id) AS product_id",
        "'s' AS seller_id",
    )
    before = spread.range(5000).selectExpr(*id_columns, "1d AS total_precio")
    after = spread.range(4800, 5001).selectExpr(
        *id_columns, "if(id = 4900, 2d, 1d) AS total_precio"
    )
    with traffic_of(spread) as metrics:
        changes = incremental.diff_sales(before, after).select(
            "product_id", "changed_columns"
        )
        assert_rows(changes, [("4900", "total_precio"), ("5000", None)])
    assert 0 < metrics.shuffled_rows < 500


def test_erasure_shuffles_only_nullified_rows(spread):
    reviews = spread.range(5000).selectExpr(
        "nullif(id, 4999) AS order_id", "'text' AS comment"
    )
    with traffic_of(spread) as metrics:
        redacted_df = erasure._nullify_columns(
            reviews, spread.range(50).toDF("order_id"), "comment"
        )
        assert_rows(
            redacted_df,
            [*((i, None if i < 50 else "text") for i in range(4999)), (None, "text")],
        )
    assert 0 < metrics.shuffled_rows < 500


def test_product_join_shuffles_lines_once_and_splits_hot_key(spread):
    id_columns = (
        "string(id DIV 4) AS order_id",
        "string(if(id % 4 < 2, 0, id % 301)) AS product_id",
        "'s' AS seller_id",
    )
    items = spread.range(8000).selectExpr(
        *id_columns, "id AS order_item_id", "id / 8 AS price", "1d AS freight_value"
    )
    products = spread.range(300).selectExpr(
        "string(id) AS product_id", "id AS cantidad", "-id AS `net.weight`"
    )
    lines = model.build_lines_with_products(items, products)
    expected = model.with_products(model.order_lines(items), products)
    with traffic_of(spread) as metrics:
        rows = collect_rows(lines)
    assert lines.dtypes == expected.dtypes and 8000 < metrics.shuffled_rows < 8400
    assert_rows(rows, expected)
    assert (
        len(
            set(
                collect_rows(
                    lines.filter("product_id = '0'").select(spark_partition_id())
                )
            )
        )
        > 1
    )


def test_sales_from_stored_items_uses_three_shuffles_and_joins_customers_last(
    spark, spread, lake, odd_dir
):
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

    stages.clean(lake, SALES_SOURCES, Snapshot(spark, odd_dir).raw)
    sales = Tables(Snapshot(spread, odd_dir).raw, Lake(spread, lake.root)).sales
    plan = sales._jdf.queryExecution().executedPlan().initialPlan()
    assert get_item_shuffle_keys(plan) == ["order_id", "seller_id", "product_id"]
    assert_matches_sql(sales, odd_dir, plans_sql.SALES_FACT)
