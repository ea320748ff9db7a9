"""Streaming tests on out-of-order synthetic data, with a restart before every batch and one batch replayed."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis
from pyspark.sql.pandas.types import from_arrow_schema

from retail_lake.plans import stages
from retail_lake.plans.reports import SALES_BY_MONTH, TOP_SELLERS
from retail_lake.schemas import CLEAN, MODEL, QUARANTINE, RAW, REPORT, STATE
from retail_lake.sources.lake import Lake
from retail_lake.streaming import loading, orders, sales
from retail_lake.streaming.journal import Journal
from retail_lake.streaming.runner import CHECKPOINTS, STATE_STORE_SETTINGS, read_stream
from tests.comparison import assert_rows, get_physical_plan
from tests.conftest import create_session
from tests.made_up import (
    make_raw_arrow_table,
    make_landing_file,
    make_landing_arrow_table,
    make_tables,
)


@pytest.fixture
def spark(spark):
    """Return a session with few shuffle partitions, since every restart opens each partition's state store."""
    return create_session(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def feed(spark, lake, tmp_path, monkeypatch):
    """Return a helper that writes one file per input stream and runs a job on all available data.

    Negates `F.unix_millis` so that the job's clock runs backwards.
    """
    original_unix_millis = unix_millis
    monkeypatch.setattr(
        F, "unix_millis", lambda timestamp: -original_unix_millis(timestamp)
    )

    def run_batch(job, *inputs: pa.Table, replay_batch: bool = False) -> None:
        streams = []
        for i, table in enumerate(inputs):
            input_dir = tmp_path / f"inbox{i}"
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
            streams.append(
                read_stream(spark, str(input_dir), from_arrow_schema(table.schema))
            )
        job(*streams, Lake(spark, lake.root)).awaitTermination()
        if replay_batch:
            # Simulate a crash after the tables are written but before the batch is committed to the checkpoint.
            commit_file = max(Path(lake.root, CHECKPOINTS).glob("*/commits/[0-9]"))
            commit_file.unlink()
            commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
            job(*streams, Lake(spark, lake.root)).awaitTermination()

    return run_batch


def units(*rows: tuple) -> pa.Table:
    return make_raw_arrow_table(
        "order_items",
        [
            (order_id, item_id, "p", seller_id, None, price)
            for order_id, item_id, seller_id, price in rows
        ],
    )


def test_files_are_loaded_exactly_once_and_can_be_cleaned(lake, feed):
    sellers = ("s1", "NA", "rio"), ("s2",)
    feed(
        loading.load_files,
        make_landing_arrow_table(
            [
                make_landing_file(8, "sellers", ("s1", "1", "later")),
                (3, "coupons", "a\nb"),
            ]
        ),
    )
    feed(
        loading.load_files,
        make_landing_arrow_table(
            [make_landing_file(1, "sellers", *sellers), make_landing_file(2, "orders")]
        ),
        replay_batch=True,
    )
    feed(
        loading.load_files,
        make_landing_arrow_table([make_landing_file(4, "sellers", *sellers)]),
    )
    expected_log = [
        (8, "sellers", "loaded", 1, 1),
        (3, "coupons", "ignored", 0, 0),
        (2, "orders", "loaded", 0, 0),
    ]
    assert_rows(
        lake.read(STATE, loading.LOAD_LOG),
        expected_log + [(file_id, "sellers", "loaded", 2, 5) for file_id in (1, 4)],
    )
    positions_df = (
        lake.read(RAW, "sellers").orderBy("load_seq").select("file_id", "record_no")
    )
    assert_rows(positions_df, [(1, 1), (1, 2), (4, 1), (4, 2), (8, 1)], ordered=True)
    clean_df = stages.clean(lake, ["sellers"])["sellers"]
    assert_rows(
        clean_df.select("seller_id", "seller_city"), [("s1", "Rio"), ("s2", None)]
    )


def test_duplicates_are_removed_across_batches(spark, lake, feed):
    feed(loading.clean_items, units(("o", "1", "s", "58.9"), ("o", "1", None, "1")))
    feed(
        loading.clean_items,
        units(("o", "1", "s", "58.90"), ("o", "2", "s", "-1")),
        replay_batch=True,
    )
    feed(loading.clean_items, units(("o", "1", "s", "58.9")))
    assert_rows(
        lake.read(CLEAN, "order_items"), [("o", 1, "p", "s", None, 58.9, None)] * 2
    )
    quarantined_df = lake.read(QUARANTINE, "order_items")
    assert_rows(
        quarantined_df.select("price", "reason"),
        [("1", "missing_id"), ("-1", "invalid_amount")],
    )
    assert list(Path(lake.root, CHECKPOINTS).rglob("*.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_late_arriving_item_updates_past_monthly_sales(spark, lake, feed):
    stages.clean(
        lake,
        ["orders"],
        make_tables(spark, orders=[("jan", "c", None, "2024-01-05")]).raw,
    )
    feed(
        sales.track_monthly_sales,
        units(("jan", "1", "s", "30"), ("unknown", "1", "s", "5")),
    )
    assert_rows(
        lake.read(REPORT, SALES_BY_MONTH.table), [("2024-01", 30.0, 1), (None, 5.0, 1)]
    )
    feed(
        sales.track_monthly_sales,
        units(("jan", None, "s", "10"), ("jan", "1", "s", "30")),
        replay_batch=True,
    )
    assert_rows(
        lake.read(REPORT, SALES_BY_MONTH.table), [("2024-01", 20.0, 1), (None, 5.0, 1)]
    )
    feed(
        sales.track_monthly_sales,
        units(("jan", "2", "s", "50"), ("jan", "3", "other", "1")),
    )
    assert_rows(
        lake.read(REPORT, SALES_BY_MONTH.table), [("2024-01", 61.0, 1), (None, 5.0, 1)]
    )


def test_top_seller_totals_include_sales_made_while_unranked(lake, feed):
    feed(
        sales.track_top_sellers,
        units(*(("o", "1", f"s{n}", "10") for n in range(10)), ("o", "1", "slow", "6")),
    )
    feed(
        sales.track_top_sellers,
        units(("o", "2", "slow", "6"), ("o2", "1", "slow", "1")),
        replay_batch=True,
    )
    feed(sales.track_top_sellers, units(("o", None, "s0", "0")))
    expected = [("slow", 13.0, 3, 2), *((f"s{n}", 10.0, 1, 1) for n in range(1, 10))]
    assert_rows(lake.read(REPORT, TOP_SELLERS.table), expected)


def test_earlier_order_version_retracts_counts_from_later_version(lake, feed):
    def make_versions(**rows: tuple) -> pa.Table:
        load_seqs = [row[0] for row in rows.values()]
        return make_raw_arrow_table(
            "orders",
            [(order_id, "c", *row[1:]) for order_id, row in rows.items()],
            load_seqs,
        )

    feed(
        orders.count_hourly_orders,
        make_versions(
            a=(30, "canceled", "2024-01-01 10:59"), far=(31, None, "2025-12-31")
        ),
    )
    feed(
        orders.count_hourly_orders,
        make_versions(
            a=(20, "created", "2024-01-01 11:00"), b=(21, None, "2024-01-01 11:30")
        ),
    )
    earliest_versions = make_versions(
        a=(10, "Canceled", "2024-01-01 12:00"), far=(11, None, "?")
    )
    feed(orders.count_hourly_orders, earliest_versions, replay_batch=True)
    feed(
        orders.count_hourly_orders,
        make_versions(
            a=(10, "Canceled", "2024-01-01 12:00"), b=(40, "canceled", "2024-02-02")
        ),
    )
    expected = [(datetime(2024, 1, 1, 11), 1, 0), (datetime(2024, 1, 1, 12), 1, 1)]
    assert_rows(lake.read(REPORT, orders.HOURLY_ORDERS), expected)


def test_payments_and_orders_join_across_batches(lake, feed):
    def make_payments(*rows: tuple) -> pa.Table:
        return make_raw_arrow_table(
            "payments",
            [
                (order_id, "1", payment_type, None, "5")
                for order_id, payment_type in rows
            ],
        )

    def read_matches():
        return lake.read(MODEL, orders.ORDER_PAYMENTS).select(
            "order_id", "customer_id", "payment_type"
        )

    feed(
        orders.match_payments,
        make_raw_arrow_table("orders", [("a", "late")], [9]),
        make_payments(("b", "card"), ("never", "card")),
    )
    assert_rows(read_matches(), [])
    feed(
        orders.match_payments,
        make_raw_arrow_table("orders", [("b", None), ("b", "bo")], [1, 5]),
        make_payments(("a", "card")),
    )
    assert_rows(read_matches(), [("a", "late", "card"), ("b", "bo", "card")])
    inputs = make_raw_arrow_table(
        "orders", [("a", "early"), ("b", "later")], [2, 20]
    ), make_payments(("a", "CARD"), ("b", "card"))
    feed(orders.match_payments, *inputs, replay_batch=True)
    assert_rows(
        read_matches(),
        [("a", "early", "card"), ("a", "early", "card"), ("b", "bo", "card")],
    )


def test_journal_reads_bounded_file_count_and_filters_by_key_bucket(spark, lake):
    for batch_id in range(32):
        journal = Journal(lake, "things", ["key"], batch_id)
        journal.add(
            spark.range(0, 3, 1, 1).selectExpr("id AS key", f"{batch_id} AS batch")
        )
        assert len(journal.earlier().inputFiles()) <= 5
    history_df = journal.earlier(spark.range(2, 3).toDF("key"))
    assert "EqualTo(key_bucket," in get_physical_plan(history_df)
    assert_rows(history_df, [(2, batch_id) for batch_id in range(31)])
    assert "FileScan" not in get_physical_plan(
        journal.earlier(spark.range(0).toDF("key"))
    )
