"""Tests that session settings apply to every cleaning and audit job, using synthetic data."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from retail_lake.plans.rules import get_session_rules
from retail_lake.quality.parsing import audit_times
from retail_lake.schemas import KEYED_SOURCES, REPORT, raw_schema
from retail_lake.settings import (
    COUNTRY_SETTING,
    FIRST_YEAR_SETTING,
    FALLBACK_TIMESTAMP_FORMATS_SETTING,
    LAST_YEAR_SETTING,
    Settings,
)
from retail_lake.sources.lake import Lake
from retail_lake.streaming.orders import HOURLY_ORDERS, count_hourly_orders
from retail_lake.streaming.runner import read_stream
from tests.comparison import assert_rows
from tests.conftest import create_session
from tests.made_up import make_raw_arrow_table, make_tables

TIMES = [
    "2023-12-31 23:59:59.999999",
    "2024-01-01",
    "2030-12-31 23:59:59.999999",
    "2031-01-01",
]
ORDERS = [(f"o{i}", "c", "created", timestamp) for i, timestamp in enumerate(TIMES)]


@pytest.fixture(scope="module")
def later(spark):
    return create_session(
        spark,
        {FIRST_YEAR_SETTING: "2024", LAST_YEAR_SETTING: "2030", COUNTRY_SETTING: "PT"},
    )


def test_cleaning_uses_session_year_range(spark, later):
    for session, expected_ids in ((later, ["o1", "o2"]), (spark, ["o0", "o1"])):
        orders = make_tables(session, orders=ORDERS).clean("orders")
        assert_rows(
            orders.dropna(subset="order_purchase_timestamp").select("order_id"),
            zip(expected_ids),
        )


def test_timestamp_audit_uses_session_year_range(later):
    audit_df = audit_times(later, make_tables(later, orders=ORDERS).raw).filter(
        "valid_count > 0"
    )
    assert_rows(
        audit_df.select("out_of_range_count", "earliest"), [(2, datetime(2024, 1, 1))]
    )


def test_streaming_uses_session_year_range(later, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_raw_arrow_table("orders", ORDERS), tmp_path / "inbox" / "orders.parquet"
    )
    lake = Lake(later, str(tmp_path / "lake"))
    count_hourly_orders(
        read_stream(later, str(tmp_path / "inbox"), raw_schema("orders")), lake
    ).awaitTermination()
    assert_rows(
        lake.read(REPORT, HOURLY_ORDERS),
        [(datetime(2024, 1, 1), 1, 0), (datetime(2030, 12, 31, 23), 1, 0)],
    )


def test_all_location_codes_use_session_country(later):
    tables = make_tables(
        later,
        customers=[("c", "u", "1", "x", "lx")],
        sellers=[("s", "1", "x", "lx")],
        geolocation=[("1", "0", "0", "x", "lx")],
    )
    assert [
        tables.clean(source).first()[-1]
        for source in ("customers", "sellers", "geolocation")
    ] == ["PT-LX"] * 3


def test_fallback_timestamp_formats_are_parsed_only_when_enabled(spark):
    lenient_session = create_session(
        spark, {FALLBACK_TIMESTAMP_FORMATS_SETTING: "true"}
    )
    for session, expected in (
        (spark, None),
        (lenient_session, datetime(2024, 5, 3, 10, 30)),
    ):
        tables = make_tables(session, orders=[("o", "c", None, "05/03/2024 10:30")])
        assert tables.clean("orders").first().order_purchase_timestamp == expected
        assert audit_times(session, tables.raw).first().latest == expected


def test_inverted_year_range_is_rejected(spark):
    with pytest.raises(ValueError, match="2000 to 1999"):
        Settings.of(create_session(spark, {LAST_YEAR_SETTING: "1999"}))


def test_keyed_sources_match_rules_that_define_a_key(spark):
    assert (
        tuple(source for source, rules in get_session_rules(spark).items() if rules.key)
        == KEYED_SOURCES
    )
