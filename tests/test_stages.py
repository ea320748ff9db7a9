"""Tests for building a lake from CSV files, refreshing it, and resuming an interrupted build."""

import logging
import shutil
from pathlib import Path

import pytest

from retail_lake.analytics import queries as analytics
from retail_lake.plans import ingest, stages, summaries
from retail_lake.plans import queries as plans
from retail_lake.plans import sql as plans_sql
from retail_lake.schemas import (
    CLEAN,
    LOAD_SEQ,
    MODEL,
    ORDER_CUSTOMERS,
    RAW,
    REPORT,
    SALES,
)
from retail_lake.sources.lake import Lake, MissingTable
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.made_up import (
    landing_files,
    generate_edge_case_rows,
    write_csv_sources,
    write_snapshot,
)


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    return write_csv_sources(
        tmp_path_factory.mktemp("sources"), generate_edge_case_rows()
    )


@pytest.fixture(scope="module")
def built(spark, source_dir, tmp_path_factory) -> Lake:
    return stages.refresh(spark, source_dir, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture
def copy(spark, built, tmp_path) -> Lake:
    return Lake(spark, shutil.copytree(built.root, tmp_path / "copy"))


def get_run_ids_by_layer(lake: Lake) -> dict[str, set[int]]:
    return {
        layer: {lake.written_by(layer, table) for table in tables}
        for layer, tables in stages.LAYER_TABLES.items()
    }


def collect_inventory(lake: Lake) -> list[tuple]:
    return collect_rows(summaries.build_inventory(lake).drop("written_by"))


def test_lake_built_from_csv_matches_reference_sql(built, loaded_dir):
    for source, sql in plans_sql.CLEAN_TABLES.items():
        sql_without_load_seq = (
            f"SELECT COLUMNS(lambda name: name <> 'load_seq') FROM ({sql})"
        )
        assert_matches_sql(
            built.read(CLEAN, source).drop(LOAD_SEQ), loaded_dir, sql_without_load_seq
        )
    for table, sql in plans_sql.MODEL_TABLES.items():
        assert_matches_sql(built.read(MODEL, table), loaded_dir, sql)
    for table, (sql, *_) in plans_sql.REPORT_TABLES.items():
        assert_matches_sql(built.read(REPORT, table), loaded_dir, sql)


def test_revenue_reconciles_across_tables_covering_all_sales(built):
    amounts = {table: amount for _, table, _, amount in collect_inventory(built)}
    for table in (
        "pedidos_productos",
        "ventas_por_ciudad",
        "ventas_por_mes",
        "ventas_por_categoria",
    ):
        assert amounts[table] == pytest.approx(amounts[SALES])


def test_order_and_unit_totals_reconcile_across_reports(built):
    def collect_column(table: str, name: str) -> list:
        return [row[name] for row in built.read(REPORT, table).collect()]

    (avg_order_value,), (order_count,) = collect_column(
        "promedio_de_compra", "promedio_compra"
    ), collect_column("promedio_de_compra", "num_pedidos")
    assert (
        sum(collect_column("ventas_por_mes", "num_pedidos"))
        == sum(collect_column("ventas_por_ciudad", "num_pedidos"))
        == order_count
    )
    assert sum(collect_column("ventas_por_mes", "total_ventas")) == pytest.approx(
        avg_order_value * order_count
    )
    unit_count = built.read(CLEAN, "order_items").dropna(subset="order_item_id").count()
    assert sum(collect_column("ventas_por_categoria", "unidades")) == unit_count


@pytest.mark.parametrize(
    "query",
    [analytics.daily_sales_trend, analytics.order_overview, analytics.shipping_lanes],
)
def test_query_results_match_between_lake_and_raw_tables(
    spark, built, loaded_dir, query
):
    assert_rows(query(spark, built.root), query(spark, loaded_dir))


def test_refresh_overwrites_all_tables_idempotently(spark, source_dir, built, copy):
    refreshed_lake = stages.refresh(spark, source_dir, copy.root)
    assert get_run_ids_by_layer(refreshed_lake) == dict.fromkeys(
        stages.LAYER_TABLES, {2}
    )
    assert_rows(collect_inventory(refreshed_lake), collect_inventory(built))


def test_resume_rebuilds_partially_written_table_and_downstream_tables(
    spark, built, copy
):
    partial_df = built.read(MODEL, ORDER_CUSTOMERS).limit(3)
    partial_df.write.mode("overwrite").parquet(copy.path(MODEL, ORDER_CUSTOMERS))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(copy.root, CLEAN).rglob("*")
    }

    stages.build(copy, resume=True)
    assert get_run_ids_by_layer(copy) == {
        RAW: {1},
        CLEAN: {1},
        MODEL: {1, 2},
        REPORT: {2},
    }
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in Path(copy.root, CLEAN).rglob("*")
    }
    assert_rows(collect_inventory(copy), collect_inventory(built))


def test_resume_rebuilds_stale_tables_from_previous_build(spark, copy):
    copy.start_build()
    stages.clean(copy, ["sellers"])
    resumed_lake = Lake(spark, copy.root)
    stages.build(resumed_lake, resume=True)
    assert resumed_lake.written_by(CLEAN, "sellers") == 2
    assert get_run_ids_by_layer(resumed_lake) == {
        RAW: {1},
        CLEAN: {2, 3},
        MODEL: {3},
        REPORT: {3},
    }


def test_missing_source_is_skipped_on_ingest_and_raises_on_clean(
    lake, tmp_path, caplog
):
    csv_dir = write_csv_sources(
        tmp_path / "sources", {"sellers": [("s1", "01037", "rio", "rj")]}
    )
    with caplog.at_level(logging.INFO, "retail_lake"):
        assert ingest.ingest_folder(lake, csv_dir) == {"sellers": 1}
    assert (
        "No files for source 'orders'" in caplog.text
        and "raw/sellers: 1 rows written" in caplog.text
    )
    with pytest.raises(MissingTable, match="raw table 'customers'"):
        stages.clean(lake)


@pytest.mark.parametrize("top_k_rows", [ingest.TOP_K_ROWS, 1])
def test_row_limit_keeps_first_records_and_applies_per_source(
    spread, tmp_path, source_dir, monkeypatch, top_k_rows
):
    monkeypatch.setattr(ingest, "TOP_K_ROWS", top_k_rows)
    lake = Lake(spread, str(tmp_path))
    rows = generate_edge_case_rows()
    ingest.ingest_folder(
        lake,
        source_dir,
        {"sellers": "*sellers*", "orders": "*_orders_*"},
        caps={"orders": 25},
    )
    loaded_rows = collect_rows(lake.raw("orders").orderBy(LOAD_SEQ).select("order_id"))
    assert loaded_rows == [(row[0] or None,) for row in rows["orders"][:25]]
    assert lake.raw("sellers").count() == len(rows["sellers"])


def test_landing_files_load_in_file_order_with_extra_columns(spark, lake):
    later_file = (9, "sellers", "note,seller_id\nnew,b\nold,a")
    earlier_file = (2, "sellers", "seller_id\nc")
    files_df = landing_files(spark, later_file, earlier_file, (3, "coupons", "code"))
    assert ingest.ingest_deliveries(lake, files_df) == {"sellers": 2}
    loaded_df = (
        lake.raw("sellers").orderBy(LOAD_SEQ).select("seller_id", "seller_city", "note")
    )
    assert_rows(
        loaded_df,
        [("c", None, None), ("b", None, "new"), ("a", None, "old")],
        ordered=True,
    )


def test_headerless_files_add_no_columns_and_conflicting_names_are_prefixed(
    spark, lake
):
    headerless_file = (1, "sellers", ",".join(f"value {i}" for i in range(3000)))
    conflicting_file = (2, "sellers", "Seller_ID,seller_id,load_seq\na,b,c")
    ingest.ingest_deliveries(
        lake, landing_files(spark, headerless_file, conflicting_file)
    )
    assert lake.raw("sellers").columns[5:] == ["sellers_Seller_ID", "sellers_load_seq"]
    assert_rows(lake.raw("sellers").drop(LOAD_SEQ), [("b", None, None, None, "a", "c")])


def test_file_matching_two_sources_is_rejected(lake, tmp_path):
    (tmp_path / "products_translation.csv").write_text(
        "product_category_name,product_category_name_english\na,b\n"
    )
    with pytest.raises(ValueError, match="both 'products' and 'category_translation'"):
        ingest.ingest_folder(lake, str(tmp_path))
    file_counts = ingest.ingest_folder(
        lake, str(tmp_path), ingest.MANIFEST | {"products": "products.csv"}
    )
    assert file_counts == {"category_translation": 1}


def test_standalone_cleaning_job_logs_row_counts_at_default_level(
    spark, tmp_path, caplog
):
    payments = [
        (order_id, "1", None, None, amount)
        for order_id, amount in [("a", "5"), ("b", "-5"), (None, "-5")] * 2
    ]
    plans.clean_payments(spark, write_snapshot(tmp_path, {"payments": payments}))
    assert (
        "payments: 6 rows read, 1 written, 1 rejected for an invalid value"
        in caplog.text
    )
