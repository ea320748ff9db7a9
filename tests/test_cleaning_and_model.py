"""Test the cleaning, model and report rules on small synthetic inputs with explicit expected results."""

from dataclasses import replace

from pyspark.sql.functions import lit

from retail_lake.plans import reports
from retail_lake.plans.tables import Tables
from retail_lake.schemas import CATEGORY
from tests.comparison import assert_rows
from tests.made_up import make_tables


def make_order_item(
    order_id: str, price: str, product_id="p", seller_id="s", number="1", freight=None
) -> tuple:
    return order_id, number, product_id, seller_id, None, price, freight


def test_customer_deduplication_keeps_entire_first_row(spark):
    customers = [
        ("c", None, " 01037", "rio", None),
        ("c", "u", "2", "x", "sp"),
        (" c",),
        (None,),
    ]
    tables = make_tables(spark, customers=customers)
    assert_rows(
        tables.clean("customers"),
        [("c", None, "01037", "Rio", None, None), (" c", *[None] * 5)],
    )


def test_order_deduplication_keeps_first_row_with_customer_id(spark):
    tables = make_tables(
        spark,
        orders=[
            ("o", None, "created"),
            ("o", "c1", " SHIPPED"),
            ("o", "c2", "delivered"),
        ],
    )
    assert_rows(tables.clean("orders"), [("o", "c1", "shipped", *[None] * 5)])


def test_deduplication_compares_raw_text(spark):
    items = [
        make_order_item("o", "58.9"),
        make_order_item("o", "58.9"),
        make_order_item("o", "58.90"),
        make_order_item("o", "-1"),
        make_order_item("o", "0", freight="-2"),
    ]
    clean_df = make_tables(spark, order_items=items).clean("order_items")
    assert_rows(
        clean_df.select("price", "freight_value"),
        [(58.9, None), (58.9, None), (0.0, None)],
    )


def test_category_translation_uses_last_distinct_entry(spark):
    tables = make_tables(
        spark,
        category_translation=[
            ("a", "x"),
            ("a", "y"),
            ("a", "x"),
            ("b", "z"),
            ("b", None),
            (None, "w"),
        ],
        products=[("1", " a"), ("2", "b"), ("3", "A"), ("4", " ")],
    )
    expected = [
        ("a", "y"),
        ("b", "unknown"),
        ("A", "unknown"),
        ("sem_categoria", "unknown"),
    ]
    assert_rows(
        tables.clean("products").select("product_category_name", CATEGORY), expected
    )


def test_geolocation_uses_mean_coordinates_and_most_frequent_names_per_zip(spark):
    points = [
        *[("1", "1", "0", "b", None)] * 2,
        (" 1", "4", "0", "A", "sp"),
        ("1", "2", "400", " a", None),
        *[("1", "9", "bad", "z", "rj")] * 3,
        ("01", "5", "5"),
        ("2", None, "5", "gone"),
    ]
    expected = [
        ("1", 2.0, 100.0, "A", "SP", "BR-SP"),
        ("01", 5.0, 5.0, None, None, None),
    ]
    assert_rows(make_tables(spark, geolocation=points).clean("geolocation"), expected)


def test_line_total_is_mean_price_times_count_of_valid_item_numbers(spark):
    tables = make_tables(
        spark,
        order_items=[
            make_order_item("o", "10"),
            make_order_item("o", "20", number="x"),
            make_order_item("z", "7", number=None),
        ],
    )
    assert_rows(
        tables.order_lines,
        [("o", "p", "s", 1, 15.0, 0.0, 15.0), ("z", "p", "s", 0, 7.0, 0.0, 0.0)],
    )


def test_sales_include_orphan_lines_and_exclude_orders_without_lines(spark):
    tables = make_tables(
        spark,
        order_items=[make_order_item("known", "1"), make_order_item("unknown", "2")],
        orders=[("known", "c", "canceled", "2023-05-31 23:59"), ("idle", "c")],
    )
    assert len(tables.sales.columns) == 27
    assert_rows(
        tables.sales.select("order_id", "anio_mes"),
        [("known", "2023-05"), ("unknown", None)],
    )


def test_columns_without_rules_pass_through(spark):
    base_tables = make_tables(spark, orders=[("o", "c")], customers=[("c",)])
    tables = Tables(
        lambda source: base_tables.raw(source).withColumn("exported.by", lit(source))
    )
    row = tables.order_customers.first()
    assert (row["exported.by"], row["customer_exported.by"]) == ("orders", "customers")


def test_customer_rankings_aggregate_by_unique_customer_id(spark):
    tables = make_tables(
        spark,
        customers=[("c1", "ana"), ("c2", "ana"), ("c3", "bo")],
        orders=[("o1", "c1"), ("o2", "c2"), ("o3", "c3")],
        order_items=[
            *(make_order_item("o1", "1"), make_order_item("o2", "2")),
            *(make_order_item("o3", "9"), make_order_item("o3", "9", "q")),
            *(make_order_item("unknown", "1"), make_order_item("also unknown", "2")),
        ],
    )
    ranking = [(None, 2, 3.0), ("ana", 2, 3.0), ("bo", 1, 18.0)]
    assert_rows(
        reports.TOP_CUSTOMERS.compute(tables.order_sales), ranking, ordered=True
    )
    assert_rows(
        reports.REPEAT_CUSTOMERS.compute(tables.order_sales), ranking[:2], ordered=True
    )
    assert_rows(reports.AVERAGE_ORDER_VALUE.compute(tables.order_sales), [(4.8, 5)])


def test_amounts_that_differ_only_by_floating_point_error_tie(spark):
    items = [
        make_order_item("o", "0.1", "p", "b"),
        make_order_item("o", "0.2", "q", "b"),
        make_order_item("o", "0.3", "p", "a"),
    ]
    top_seller = replace(reports.TOP_SELLERS, limit=1).compute(
        make_tables(spark, order_items=items).order_lines
    )
    assert_rows(top_seller, [("a", 0.3, 1, 1)])
