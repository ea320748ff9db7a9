"""Test that incremental updates match a full rebuild, regardless of file batching or where a run is interrupted."""

import shutil

import pytest

from retail_lake.plans import incremental, ingest, stages
from retail_lake.plans import sql as plans_sql
from retail_lake.quality import queries as quality
from retail_lake.schemas import (
    CLEAN,
    LOAD_SEQ,
    MODEL,
    MODEL_TABLES,
    QUARANTINE,
    RAW,
    SALES,
)
from retail_lake.sources.lake import Lake
from retail_lake.sources.snapshot import Snapshot
from retail_lake.steps.queries import cleaning_audit
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.made_up import MALFORMED_FILES, make_landing_file, landing_files, make_tables


@pytest.fixture(scope="module")
def built_dir(spark, odd_dir, tmp_path_factory) -> str:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    read_raw = Snapshot(spark, odd_dir).raw
    stages.copy_raw(lake, read_raw)
    stages.clean(lake)
    stages.transform(lake)
    return lake.root


@pytest.fixture
def built(spark, built_dir, tmp_path) -> Lake:
    return Lake(spark, shutil.copytree(built_dir, tmp_path / "copy"))


def test_merge_orders_upserts_whole_rows_and_is_idempotent(spark, lake):
    existing_orders = [
        ("same", "c", "created"),
        ("moved", "c", "created", "2024-01-01"),
        ("idle", "c", "created"),
    ]
    stages.clean(lake, ["orders"], make_tables(spark, orders=existing_orders).raw)
    files = landing_files(
        spark,
        make_landing_file(
            2,
            "orders",
            ("moved", None, "lost"),
            ("moved", "c", "delivered"),
            ("moved", "c", "returned"),
        ),
        make_landing_file(
            1,
            "orders",
            ("moved", "c", "shipped"),
            ("same", "c", " CREATED"),
            ("new", "c", "NULL"),
        ),
    )
    changes = incremental.merge_orders(lake, files)
    assert_rows(
        changes,
        [("same", 1, "unchanged"), ("moved", 2, "updated"), ("new", 1, "inserted")],
    )
    assert {
        row.change_type for row in incremental.merge_orders(lake, files).collect()
    } == {"unchanged"}
    expected = [
        ("same", "created"),
        ("moved", "delivered"),
        ("idle", "created"),
        ("new", None),
    ]
    assert_rows(
        lake.read(CLEAN, "orders"),
        [(order_id, "c", status, *[None] * 5) for order_id, status in expected],
    )


def test_older_file_does_not_overwrite_newer_until_table_is_rebuilt(spark, lake):
    read_raw = make_tables(spark, orders=[("o", "c", "created")]).raw

    def merge(file_id: int, status: str) -> str:
        reopened_lake = Lake(spark, lake.root)
        incremental.merge_orders(
            reopened_lake,
            landing_files(
                spark, make_landing_file(file_id, "orders", ("o", "c", status))
            ),
        )
        return Lake(spark, lake.root).compact(CLEAN, "orders").first().order_status

    stages.clean(lake, ["orders"], read_raw)
    assert [merge(5, "delivered"), merge(4, "shipped"), merge(6, "returned")] == [
        "delivered",
        "delivered",
        "returned",
    ]
    stages.clean(Lake(spark, lake.root), ["orders"], read_raw)
    assert merge(4, "shipped") == "shipped"


def test_out_of_order_updates_match_full_rebuild_and_pass_audits(spark, built, odd_dir):
    files = Snapshot(spark, odd_dir).landing_files()
    for batch_filter in (
        "dataset != 'customers' AND shiftright(file_id, 40) % 2 != 0",
        "true",
    ):
        incremental.update_sales(built, files.filter(batch_filter))
    assert_matches_sql(built.read(MODEL, SALES), odd_dir, plans_sql.UPDATED_SALES_FACT)

    assert (
        min(
            count
            for row in cleaning_audit(spark, built.root).collect()
            for count in row[1:]
        )
        >= 0
    )
    order_counts = {
        row.stage: row.order_count
        for row in quality.revenue_reconciliation(spark, built.root).collect()
    }
    assert order_counts["clean"] == order_counts["fact"]
    for audit, seq_column in (
        (quality.rejected_rows, LOAD_SEQ),
        (quality.duplicate_key_conflicts, "last_seq"),
    ):
        findings = audit(spark, built.root)
        assert dict(findings.dtypes)[seq_column] == "bigint" and not findings.isEmpty()

    updated = {table: collect_rows(built.read(MODEL, table)) for table in MODEL_TABLES}
    for table, rebuilt in stages.transform(built).items():
        assert_rows(updated[table], rebuilt)


@pytest.mark.parametrize("stop_at", [(CLEAN, "orders"), (MODEL, SALES)])
def test_rerun_completes_interrupted_update(spark, built, odd_dir, stop_at):
    class FailingLake(Lake):
        def upsert(self, layer, table, df, *key):
            if (layer, table) == stop_at:
                raise InterruptedError
            super().upsert(layer, table, df, *key)

    files = Snapshot(spark, odd_dir).landing_files()
    with pytest.raises(InterruptedError):
        incremental.update_sales(FailingLake(spark, built.root), files)
    incremental.update_sales(built, files)
    assert_matches_sql(built.read(MODEL, SALES), odd_dir, plans_sql.UPDATED_SALES_FACT)


def test_late_arriving_earlier_file_takes_precedence_and_loads_once(spark, lake):
    stages.copy_raw(lake, make_tables(spark, reviews=[("old", "o")]).raw, ["reviews"])
    stages.clean(lake, ["reviews"])
    first = make_landing_file(
        1, "reviews", ("r", "o", "1"), ("old", "o", "2"), ("bad", None)
    )
    second = make_landing_file(2, "reviews", ("r", "o", "5"))
    for files in ([second], [first], [first, second]):
        summary = incremental.update_lake(
            Lake(spark, lake.root), landing_files(spark, *files)
        )
    assert_rows(summary, [("reviews", 4, 1, 1)])
    assert_rows(
        lake.read(CLEAN, "reviews").select("review_id", "review_score"),
        [("old", None), ("r", 1)],
    )
    record_positions = (
        lake.read(RAW, "reviews").orderBy(LOAD_SEQ).select("file_id", "record_no")
    )
    assert_rows(
        record_positions, [(None, None), (1, 1), (1, 2), (1, 3), (2, 1)], ordered=True
    )


def test_late_arriving_dimensions_backfill_existing_sales(spark, lake):
    items = [
        (order, "1", product, seller, None, "10")
        for order, product, seller in ("aps", "bqt", "cru")
    ]
    read_raw = make_tables(
        spark, order_items=items, products=[("p", "casa")], sellers=[("u", "1", "rio")]
    ).raw
    stages.copy_raw(lake, read_raw)
    stages.clean(lake)
    sales_before = stages.transform(lake)[SALES]
    late_files = [
        make_landing_file(11, "sellers", ("t", "1", "santos"), ("u", "1", "other")),
        make_landing_file(12, "products", ("q", "jogos")),
        make_landing_file(13, "category_translation", ("casa", "home")),
    ]
    incremental.update_lake(lake, landing_files(spark, *late_files, *MALFORMED_FILES))

    changes = incremental.diff_sales(sales_before, lake.read(MODEL, SALES))
    assert_rows(
        changes.select("order_id", "changed_columns", "after.product_category_name_en"),
        [
            ("a", "product_category_name_en", "home"),
            (
                "b",
                "product_category_name,product_category_name_en,seller_city",
                "unknown",
            ),
        ],
    )
    reasons = enumerate(
        ["unknown_dataset", "no_header", "no_header", "cut_off", "ragged"], 1
    )
    assert_rows(
        lake.read(QUARANTINE, ingest.QUARANTINED_FILES_TABLE).select(
            "file_id", "reason"
        ),
        reasons,
    )
