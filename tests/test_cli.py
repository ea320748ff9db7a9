"""End-to-end CLI tests, from CSV ingestion to reports."""

import csv
import json

import pyarrow.parquet as pq
import pytest

from retail_lake.cli import main
from retail_lake.plans import sql as plans_sql
from retail_lake.settings import COUNTRY_SETTING, LAST_YEAR_SETTING
from tests.comparison import assert_matches_sql, run_sql
from tests.made_up import (
    make_raw_arrow_table,
    make_landing_file,
    make_landing_arrow_table,
    generate_edge_case_rows,
    write_csv_sources,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        assert main(list(map(str, args)), spark) == 0
        return capsys.readouterr().out

    return run_command


def read_exported_lines(export_dir) -> list[list[str]]:
    return [path.read_text().splitlines() for path in sorted(export_dir.glob("part-*"))]


def test_stages_updates_and_queries_end_to_end(spark, run, loaded_dir, tmp_path):
    lake = tmp_path / "lake"
    deliveries = f"{loaded_dir}/landing_files.parquet"
    sources = write_csv_sources(tmp_path / "sources", generate_edge_case_rows())
    ingest_output = run(
        "ingest", "--lake", lake, "--source", sources, "--cap", "geolocation=7"
    )
    assert "|geolocation|7|" in ingest_output.replace(" ", "")
    assert "first_orders" in run("explore", "--lake", lake)
    assert "repeated_rows" in run("clean", "--lake", lake)
    assert "pedidos_clientes" in run("transform", "--lake", lake)
    assert "top_vendedores" in run("report", "--lake", lake)
    assert "missing_id" in run("quarantine", "--lake", lake)
    assert "sellers" in run("sample", "--lake", lake, "--output", tmp_path / "sample")

    run("query", "top_sellers", "--data", lake, "--output", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), loaded_dir, plans_sql.TOP_SELLERS
    )

    run(
        "export",
        "--lake",
        lake,
        "report",
        "top_vendedores",
        "--output",
        tmp_path / "csv",
    )
    run(
        "export",
        "--lake",
        lake,
        "report",
        "top_vendedores",
        "--output",
        tmp_path / "json",
        "--format",
        "json",
    )
    sellers = [row[0] for row in run_sql(loaded_dir, plans_sql.TOP_SELLERS).fetchall()]
    assert [
        row["seller_id"]
        for lines in read_exported_lines(tmp_path / "csv")
        for row in csv.DictReader(lines)
    ] == sellers
    assert [
        json.loads(line)["seller_id"]
        for lines in read_exported_lines(tmp_path / "json")
        for line in lines
    ] == sellers

    run("update-sales", "--lake", lake, "--deliveries", deliveries)
    run("compact", "--lake", lake, "model", "ventas")
    assert_matches_sql(
        spark.read.parquet(f"{lake}/model/ventas"),
        loaded_dir,
        plans_sql.UPDATED_SALES_FACT,
    )
    assert "updated" in run("merge-orders", "--lake", lake, "--deliveries", deliveries)

    pq.write_table(
        make_landing_arrow_table(
            [make_landing_file(1, "geolocation", ("777", "1", "2"))]
        ),
        tmp_path / "points.parquet",
    )
    update_output = run(
        "update",
        "--lake",
        lake,
        "--deliveries",
        tmp_path / "points.parquet",
        "--feed",
        1,
    )
    assert "|geolocation|1|0|1|" in update_output.replace(" ", "")
    run("dump", "--lake", lake, "--output", tmp_path / "dump")
    assert "top_vendedores" in run(
        "restore", "--lake", tmp_path / "restored", "--dump", tmp_path / "dump"
    )


def test_stream_stops_after_processing_available_data(spark, run, odd_dir, tmp_path):
    (tmp_path / "order_items").mkdir()
    pq.write_table(
        make_raw_arrow_table("order_items", generate_edge_case_rows()["order_items"]),
        tmp_path / "order_items" / "first.parquet",
    )
    run("stream", "top-sellers", "--lake", tmp_path / "lake", "--inbox", tmp_path)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/lake/report/top_vendedores"),
        odd_dir,
        plans_sql.TOP_SELLERS,
    )


def test_explore_omits_skipped_sources(spark, run, tmp_path):
    assert main(["explore", "--lake", str(tmp_path / "lake")], spark) == 1
    sources = write_csv_sources(
        tmp_path / "sources", {"orders": [("o1", "c1", "shipped")]}
    )
    run("ingest", "--lake", tmp_path / "lake", "--source", sources)
    explore_output = run("explore", "--lake", tmp_path / "lake").replace(" ", "")
    assert (
        explore_output.count("|table_rows|") == 1
        and "|first_orders|1|o1|shipped|" in explore_output
    )


def test_ingest_warns_on_missing_column_and_rejects_unrecognized_header(
    spark, tmp_path, caplog
):
    ingest_args = [
        "ingest",
        "--lake",
        str(tmp_path / "lake"),
        "--source",
        str(tmp_path),
    ]
    (tmp_path / "sellers.csv").write_text(
        "seller_id,seller_city,seller_state\ns1,rio,RJ\n"
    )
    assert (
        main(ingest_args, spark) == 0
        and "'seller_zip_code_prefix' loads as null from 1 file" in caplog.text
    )

    (tmp_path / "sellers.csv").write_text("seller_id;seller_city\ns2;rio\n")
    assert (
        main(ingest_args, spark) == 1
        and "sellers.csv names no column of 'sellers'" in caplog.text
    )
    assert spark.read.parquet(f"{tmp_path}/lake/raw/sellers").first().seller_id == "s1"


def test_conf_override_is_scoped_to_one_command(run, odd_dir):
    assert "PT-SP" in run(
        "query", "clean_sellers", "--data", odd_dir, "--conf", f"{COUNTRY_SETTING}=PT"
    )
    assert "BR-SP" in run("query", "clean_sellers", "--data", odd_dir)


def test_day_option_is_passed_only_to_queries_that_support_it(run, odd_dir, capsys):
    backlog = run(
        "query",
        "open_order_backlog",
        "--data",
        odd_dir,
        "--day",
        "2024-01-31",
        "--rows",
        10_000,
    )
    assert "2024-01-31" in backlog and "2024-02" not in backlog
    with pytest.raises(SystemExit):
        main(["query", "top_sellers", "--data", odd_dir, "--day", "2024-01-31"])
    assert "top_sellers takes no --day" in capsys.readouterr().err


def test_invalid_setting_or_existing_output_fails_fast(
    spark, odd_dir, tmp_path, caplog
):
    query_args = ["query", "table_counts", "--data", odd_dir]
    assert main([*query_args, "--conf", f"{LAST_YEAR_SETTING}=soon"], spark) == 1
    assert main([*query_args, "--output", str(tmp_path)], spark) == 1
    assert (
        "must be a year of four digits, not 'soon'" in caplog.text
        and "already exists" in caplog.text
    )


def test_missing_table_error_includes_table_name(spark, tmp_path, caplog):
    assert main(["report", "--lake", str(tmp_path)], spark) == 1
    assert "model table 'ventas'" in caplog.text


def test_unknown_source_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "--lake", "x", "--source", "y", "--cap", "geo=5"])
    assert "'geo' is not one of" in capsys.readouterr().err
