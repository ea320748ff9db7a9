"""Test personal data erasure and JSON export and restore of a lake. All customers and reviews are synthetic."""

import gzip
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from retail_lake.cli import main
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.plans import erasure, incremental, stages
from retail_lake.quality.quarantine import write_quarantine_tables
from retail_lake.schemas import CLEAN, MODEL, ORDER_CUSTOMERS, PERSON, SALES
from retail_lake.sources.json_export import DamagedExport, export_lake, restore_lake
from retail_lake.sources.lake import Lake
from tests.comparison import assert_rows, collect_rows
from tests.made_up import make_landing_file, landing_files, make_tables


def all_stored_text(lake: Lake) -> str:
    return str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in Path(lake.root).rglob("*.parquet")
        ]
    ).lower()


def test_rerun_of_interrupted_erasure_removes_personal_data_from_all_files(spark, lake):
    class FailingLake(Lake):
        def _replace(self, folder, df):
            if folder == self.path(MODEL, ORDER_CUSTOMERS):
                raise InterruptedError
            return super()._replace(folder, df)

    read_raw = make_tables(
        spark,
        customers=[
            ("a", "secret one", "1", "secret city"),
            ("a", "secret version"),
            ("b", "bo"),
            ("b", "secret one"),
        ],
        orders=[
            ("old", "a", None, "2022-12-31 23:59"),
            ("new", "b", None, "2023-01-01"),
        ],
        order_items=[
            (order_id, "1", "p", "s", None, "10") for order_id in ("old", "new")
        ],
        reviews=[
            *[("r", "old", "1", "secret title", "secret text")] * 2,
            ("s", "new", "5", None, "stays"),
        ],
    ).raw
    stages.copy_raw(lake, read_raw)
    stages.build(lake)
    write_quarantine_tables(lake, read_raw, ["customers", "reviews"])
    malformed_files = (2, "customers", "a,secret one,1\n"), (
        3,
        "customers",
        "c,harmless\n",
    )
    incremental.update_lake(
        lake,
        landing_files(
            spark,
            make_landing_file(1, "reviews", ("t", "old", "2", "secret")),
            *malformed_files,
        ),
    )

    with pytest.raises(InterruptedError):
        erasure.erase_buyers(FailingLake(spark, lake.root), date(2023, 1, 1))
    assert "secret" in all_stored_text(lake)
    assert (
        main(["erase-buyers", "--lake", lake.root, "--cutoff", "2023-01-01"], spark)
        == 0
    )
    assert "secret" not in all_stored_text(lake) and "harmless" in all_stored_text(lake)
    assert_rows(
        lake.read(MODEL, SALES).select(PERSON, "total_precio"),
        [(None, 10.0), ("bo", 10.0)],
    )
    reviews = lake.read(CLEAN, "reviews").select(
        "review_score", "review_comment_message"
    )
    assert_rows(reviews, [(1, None), (2, None), (5, "stays")])


def test_restore_preserves_all_values_and_rejects_corrupt_export(
    spark, spread, tmp_path
):
    row = (
        ' 0103\u2028a\u0301\r\n\\"📦',
        -(2**63),
        0.1 + 0.2,
        datetime(2022, 9, 11, 0, 30, 0, 120),
    )
    rows = [row, row, ("", 0, 1e308, None), (None,) * 4]
    schema = "`a.b` string, n long, x double, at timestamp_ntz"
    lake = Lake(spread, f"{tmp_path}/lake")
    restored = Lake(spark, f"{tmp_path}/restored")
    export_dir = tmp_path / "dump"
    lake.write(
        CLEAN, "things", create_small_dataframe(spread, rows, schema).coalesce(1)
    )
    lake.write(CLEAN, "nothing", create_small_dataframe(spread, [], schema))
    export_lake(lake, str(export_dir), {CLEAN: ["things", "nothing"]})

    (part_file,) = export_dir.glob("clean/things/part-*")
    documents = list(map(json.loads, part_file.read_bytes().splitlines()))
    assert (
        documents[0]["at"] == {"$date": "2022-09-11T00:30:00.00012Z"}
        and list(documents[3].values()) == [None] * 4
    )
    assert restore_lake(str(export_dir), restored) == {CLEAN: ["things", "nothing"]}
    assert collect_rows(restored.read(CLEAN, "things")) == rows
    assert restored.read(CLEAN, "nothing").dtypes == lake.read(CLEAN, "things").dtypes

    part_file.with_name("part-surplus.json").write_text("{}\n")
    with pytest.raises(DamagedExport, match="5 documents instead of 4"):
        restore_lake(str(export_dir), restored)
    with pytest.raises(DamagedExport, match="no manifest"):
        restore_lake(f"{export_dir}/clean", restored)


def test_compressed_export_preserves_documents_and_reduces_size(spark, lake, tmp_path):
    stored_df = lake.write(
        CLEAN,
        "things",
        spark.range(0, 2000, 1, 1).selectExpr("id", "string(NULL) AS description"),
    )
    export_lake(lake, f"{tmp_path}/dump", {CLEAN: ["things"]}, compression="gzip")
    (part_file,) = tmp_path.glob("dump/clean/things/part-*")
    decompressed = gzip.decompress(part_file.read_bytes())
    assert list(map(json.loads, decompressed.splitlines())) == [
        {"id": i, "description": None} for i in range(2000)
    ]
    assert part_file.stat().st_size < len(decompressed) / 5

    restored = Lake(spark, f"{tmp_path}/restored")
    restore_lake(f"{tmp_path}/dump", restored)
    assert_rows(restored.read(CLEAN, "things"), stored_df)
