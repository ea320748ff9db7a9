"""Tests for audits and analytics on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

from retail_lake.analytics import customers, delivery, products, sales
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.quality import (
    addresses,
    deliveries,
    keys,
    outliers,
    quarantine,
    reconciliation,
)
from tests import made_up
from tests.comparison import assert_rows
from tests.made_up import landing_files, make_tables


def make_order_item(
    order_id: str, price: str, product_id="p", number="1", freight=None
) -> tuple:
    return order_id, number, product_id, "s", None, price, freight


def test_rejected_rows_get_first_applicable_reason(spark):
    raw_df = make_tables(
        spark, orders=[("o", None), ("o", None), ("o", "a"), ("o", "b"), ("o", "b")]
    ).raw("orders")
    reasons_df = (
        quarantine.find_rejected_rows(raw_df, "orders")
        .orderBy("load_seq")
        .select("reason")
    )
    assert_rows(
        reasons_df,
        zip(["missing_id", "repeat", "repeated_key", "repeat"]),
        ordered=True,
    )


def test_only_unambiguous_key_repairs_are_suggested(spark):
    tables = make_tables(
        spark,
        orders=[("ab", "c1"), ("Cd", "c1"), ("cD", "c1")],
        payments=[(order_id, "1", None, None, "1") for order_id in ("AB ", "cd", " ")],
        customers=[
            ("c1", None, "1037"),
            ("c2", None, "01037-000"),
            ("c3", None, "010370"),
        ],
        geolocation=[("01037", "0", "0"), ("01037-999", "0", "0")],
    )
    expected = [("AB ", "ab"), ("1037", "01037"), ("01037-000", "01037")]
    assert_rows(
        keys.suggest_key_repairs(tables.clean).select(
            "missing_value", "suggested_value"
        ),
        expected,
    )


def test_deletion_typo_must_be_rare_and_in_same_state(spark):
    counts = [
        ("SP", "Santos", 9),
        ("SP", "Sntos", 1),
        ("SP", "Santo", 4),
        ("RJ", "Satos", 1),
        (None, "Rio", 3),
    ]
    counts_df = create_small_dataframe(
        spark,
        [*counts, (None, "Ri", 1)],
        "state string, city string, address_count long",
    )
    assert_rows(
        addresses.find_deletion_typos(counts_df),
        [("SP", "Sntos", 1, "Santos", 9), (None, "Ri", 1, "Rio", 3)],
    )


def test_missing_first_letter_of_any_word_is_detected_as_typo(spark):
    counts = [
        ("SP", "Santos", 9),
        ("SP", "Antos", 1),
        ("SP", "Sao Paulo", 9),
        ("SP", "Sao Aulo", 1),
    ]
    typos_df = addresses.find_deletion_typos(
        create_small_dataframe(
            spark, counts, "state string, city string, address_count long"
        )
    )
    assert_rows(
        typos_df.select("city", "suggested_city"),
        [("Antos", "Santos"), ("Sao Aulo", "Sao Paulo")],
    )


def test_switch_to_decimal_commas_is_detected_as_null_drift(spark):
    baseline_rows, incoming_rows = (
        [(f"o{i}", "1", "card", "1", amount) for i in range(40)]
        for amount in ("9.90", "9,90")
    )
    files_df = landing_files(
        spark, made_up.make_landing_file(1, "payments", *incoming_rows)
    )
    drift_df = deliveries.detect_null_drift(
        files_df, make_tables(spark, payments=baseline_rows).raw, ["payments"]
    )
    assert_rows(
        drift_df.filter("has_drifted").select("column_name", "delivered_null_share"),
        [("payment_value", 1.0)],
    )


def test_file_audit_reports_most_severe_status(spark):
    complete_row = ("s1", "01037", "rio", "rj")
    files_by_status = {
        "ok": made_up.make_landing_file(1, "sellers", complete_row),
        "duplicate": made_up.make_landing_file(2, "sellers", complete_row),
        "ragged": made_up.make_landing_file(3, "sellers", complete_row, ("s2",)),
        "empty": made_up.make_landing_file(4, "sellers"),
        "missing_columns": (5, "sellers", "seller_id\ns1"),
        "unknown_dataset": (6, "coupons", "code\nX"),
    }
    audit_df = deliveries.audit_files(landing_files(spark, *files_by_status.values()))
    assert_rows(
        audit_df.select("status", "file_id"),
        [(status, file[0]) for status, file in files_by_status.items()],
    )


def test_half_cent_payment_difference_is_a_mismatch(spark):
    paid_amounts = {"close": "10.304", "over": "10.305", "under": "10.295"}
    tables = make_tables(
        spark,
        order_items=[
            make_order_item(order_id, "10.1", number=None, freight="0.2")
            for order_id in paid_amounts
        ],
        payments=[
            (order_id, "1", None, None, amount)
            for order_id, amount in paid_amounts.items()
        ],
    )
    result_df = reconciliation.reconcile_payments(
        tables.clean("order_items"), tables.clean("payments")
    )
    expected = [("close", "matched"), ("over", "overpaid"), ("under", "underpaid")]
    assert_rows(result_df.select("order_id", "status"), expected)


def test_price_at_exactly_five_times_lower_median_is_not_an_outlier(spark):
    items = [
        make_order_item(f"o{i}", price)
        for i, price in enumerate(["0", "0.14", "0.7", "0.9", "3.5", "3.51"])
    ]
    outliers_df = outliers.find_price_outliers(
        make_tables(spark, order_items=items).clean("order_items")
    )
    assert_rows(
        outliers_df.select("price", "median_price", "direction"),
        [(0.0, 0.7, "low"), (3.51, 0.7, "high")],
    )


def test_reverting_to_previous_price_starts_new_period(spark):
    daily_prices = [
        ("01", "10"),
        ("05", "10.0"),
        ("06", "12"),
        ("06", "8"),
        ("09", "10"),
    ]
    tables = make_tables(
        spark,
        order_items=[make_order_item(day, price) for day, price in daily_prices],
        orders=[(day, "c", None, f"2024-01-{day}") for day, _ in daily_prices],
    )
    jan_1, jan_6, jan_9 = (date(2024, 1, day) for day in (1, 6, 9))
    history_df = products.build_price_history(
        tables.clean("order_items"), tables.clean("orders")
    )
    expected = [(jan_1, jan_6, 10.0, 2), (jan_6, jan_9, 8.0, 1), (jan_9, None, 10.0, 1)]
    assert_rows(history_df.drop("product_id", "seller_id"), expected)


def test_revenue_bridge_effects_sum_to_revenue_change(spark):
    items = [
        make_order_item("jan", "10"),
        make_order_item("jan", "5", "gone"),
        make_order_item("feb", "12"),
        make_order_item("feb", "12", number="2"),
    ]
    orders = [("jan", "c", None, "2024-01-31"), ("feb", "c", None, "2024-02-01")]
    bridge_df = sales.decompose_revenue_changes(
        make_tables(
            spark,
            order_items=[*items, make_order_item("feb", "7", "new")],
            orders=orders,
        ).sales
    )
    assert_rows(
        bridge_df,
        [
            ("2024-01", 2, 15.0, 0, 0, 0, 15.0, 0),
            ("2024-02", 3, 31.0, 15.0, 10.0, 4.0, 7.0, -5.0),
        ],
    )


def test_month_without_sales_reports_exit_effect(spark):
    orders = [("jan", "c", None, "2024-01-05"), ("apr", "c", None, "2024-04-05")]
    tables = make_tables(
        spark,
        order_items=[
            make_order_item("jan", "100"),
            make_order_item("apr", "40"),
            make_order_item("undated", "1"),
        ],
        orders=orders,
    )
    bridge_df = sales.decompose_revenue_changes(tables.sales).select(
        "anio_mes", "entry_effect", "exit_effect"
    )
    assert_rows(
        bridge_df, [("2024-01", 100.0, 0), ("2024-02", 0, -100.0), ("2024-04", 40.0, 0)]
    )


def test_sessionization_splits_on_gaps_over_thirty_minutes(spark):
    times = ["01 23:15", "01 23:45", "02 00:15", "02 00:15", "02 00:45:01"]
    tables = make_tables(
        spark,
        customers=[("c0", "ana"), ("c1", "ana")],
        orders=[
            (f"o{i}", f"c{i % 2}", None, f"2024-01-{time}")
            for i, time in enumerate(times)
        ],
        order_items=[make_order_item("o0", "10"), make_order_item("o3", "5")],
    )
    last_ts = datetime(2024, 1, 2, 0, 45, 1)
    expected = [
        (1, datetime(2024, 1, 1, 23, 15), datetime(2024, 1, 2, 0, 15), 4, 15.0),
        (2, last_ts, last_ts, 1, 0.0),
    ]
    assert_rows(
        customers.sessionize_orders(tables.order_customers, tables.order_lines),
        [("ana", *row) for row in expected],
    )


def test_seller_history_uses_only_events_from_other_orders_before_purchase(spark):
    tables = make_tables(
        spark,
        orders=[
            ("late", "c", None, "2024-01-01", None, None, "2024-01-10", "2024-01-09"),
            ("same moment", "c", None, "2024-01-10"),
            ("day 90", "c", None, "2024-04-09"),
            ("disordered", "c", None, "2024-04-09 00:01", None, None, "2024-04-01"),
        ],
        order_items=[
            make_order_item(order_id, "1", p)
            for order_id in ("late", "same moment", "day 90", "disordered")
            for p in "pq"
        ],
        reviews=[
            ("r", "late", "1", *[None] * 3, "2024-01-10"),
            ("s", "disordered", "4", *[None] * 3, "2024-04-02"),
        ],
    )
    history_df = delivery.compute_seller_history(
        *map(tables.clean, ("order_items", "orders", "reviews"))
    )
    expected = [
        (0, 0, 0, 0, None),
        (1, 0, 0, 0, None),
        (2, 2, 1, 2, 2.5),
        (3, 0, 0, 1, 1.0),
    ]
    assert_rows(
        history_df.orderBy("purchased").drop(*delivery.SELLER_HISTORY_KEY),
        expected,
        ordered=True,
    )


def test_order_stays_in_backlog_through_day_before_delivery(spark):
    orders = [
        ("late", "c", None, "2024-01-01 23:00", None, None, "2024-01-04", "2024-01-02"),
        ("same day", "c", None, "2024-01-02 08:00", None, None, "2024-01-02 17:00"),
        ("canceled", "c", "Canceled", "2024-01-01"),
        ("pending", "c", None, "2024-01-05"),
    ]
    backlog_df = delivery.compute_backlog(
        make_tables(spark, orders=orders).order_customers, date(2024, 1, 6)
    )
    assert_rows(
        backlog_df,
        [(None, date(2024, 1, day), 1, int(day == 3)) for day in (1, 2, 3, 5, 6)],
    )


def test_tied_values_get_equal_rfm_scores(spark):
    customer_metrics = [
        (50, 1, 0.3),
        (40, 1, 0.1 + 0.2),
        (30, 1, 5.0),
        (20, 1, 6.0),
        (0, 9, 7.0),
    ]
    scores_df = customers.compute_rfm_scores(
        create_small_dataframe(
            spark, customer_metrics, "recency_days int, order_count long, spend double"
        )
    )
    assert_rows(
        scores_df.select("r_score", "f_score", "m_score"),
        [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 4), (5, 5, 5)],
    )
