"""Tests for overwriting, appending to and upserting into lake tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from retail_lake.operators.frames import create_small_dataframe
from retail_lake.operators.joins import semi_join
from retail_lake.operators.lineage import materialize
from retail_lake.session import run_concurrently
from retail_lake.sources.lake import Lake, MissingTable
from retail_lake.sources.storage import (
    exists,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from tests.comparison import assert_rows
from tests.traffic import traffic_of

TABLE = ("clean", "things")


@pytest.fixture
def things(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key string, value int")


def test_write_overwrites_rows_and_schema(spark, lake, things):
    lake.write(
        *TABLE,
        create_small_dataframe(spark, [("a", "one")], "key string, value string"),
    )
    lake.write(*TABLE, things(("b", 2)))
    assert_rows(lake.read(*TABLE), [("b", 2)])

    lake.write(*TABLE, things())
    empty_df = Lake(spark, lake.root).read(*TABLE)
    assert (
        empty_df.dtypes == [("key", "string"), ("value", "int")] and empty_df.isEmpty()
    )


def test_failed_write_preserves_existing_rows(spark, lake, things):
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id = 8, raise_error('broken'), id) AS value"
    )
    with pytest.raises(Exception, match="broken"):
        lake.write(*TABLE, failing_df)
    with pytest.raises(MissingTable, match="clean table 'things'"):
        lake.read(*TABLE)

    lake.write(*TABLE, things(("a", 1)))
    with pytest.raises(Exception, match="broken"):
        lake.write(*TABLE, failing_df)
    assert_rows(Lake(spark, lake.root).read(*TABLE), [("a", 1)])
    assert_rows(
        lake.write(*TABLE, lake.read(*TABLE).selectExpr("key", "value + 1 AS value")),
        [("a", 2)],
    )


def test_run_numbers_increment(spark, lake, things):
    lake.write(*TABLE, things())
    Lake(spark, lake.root).write("model", "others", things())
    assert [
        lake.written_by(*table)
        for table in (TABLE, ("model", "others"), ("model", "absent"))
    ] == [1, 2, 0]


def test_write_refuses_to_overwrite_unrelated_files(lake, things):
    notes_path = Path(lake.path(*TABLE), "notes.csv")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        lake.write(*TABLE, things())
    with pytest.raises(ValueError):
        lake.write("clean", "..", things())
    assert notes_path.read_text() == "keep me"


def test_append_is_idempotent_per_batch(lake, things):
    for batch_id, row in ((0, ("a", 1)), (1, ("b", 2)), (1, ("b", 2))):
        lake.append(*TABLE, things(row), batch_id)
    assert_rows(lake.read(*TABLE), [("a", 1), ("b", 2)])

    lake.write(*TABLE, things())
    with pytest.raises(ValueError, match="written whole"):
        lake.append(*TABLE, things(), 2)


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, things):
    lake = Lake(spark, str(tmp_path / "a [strange] name"))
    lake.write(*TABLE, things(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    lake.upsert(*TABLE, things(("a", 5), ("c", 6), ("d", 7)), "key")
    lake.upsert(*TABLE, things(("c", None), ("c", 8)), "key")
    assert_rows(
        lake.read(*TABLE),
        [("a", 5), ("b", 3), (None, 4), ("c", None), ("c", 8), ("d", 7)],
    )
    with pytest.raises(ValueError, match="updated by key"):
        lake.upsert(*TABLE, things(), "value")

    lake.write(*TABLE, things(("z", 0)))
    assert_rows(lake.read(*TABLE), [("z", 0)])


def test_upsert_too_large_to_broadcast_shuffles_only_replaced_rows(spread, tmp_path):
    lake = Lake(spread, str(tmp_path))
    schema = "key string, value int"
    existing = [(f"k{i}", i) for i in range(5000)]
    updates = [(f"k{i}", -1) for i in range(50)]
    lake.write(*TABLE, create_small_dataframe(spread, [*existing, (None, 0)], schema))
    lake.upsert(*TABLE, create_small_dataframe(spread, updates, schema), "key")
    with traffic_of(spread) as metrics:
        assert_rows(lake.read(*TABLE), [*updates, *existing[50:], (None, 0)])
        keys_df = create_small_dataframe(
            spread, [("k7",), ("k70",), ("k70",), ("absent",), (None,)], "key string"
        )
        assert_rows(
            semi_join(lake.read(*TABLE), keys_df, "key"), [("k7", -1), ("k70", 70)]
        )
    assert 0 < metrics.shuffled_rows < 1000
    assert all(
        path.endswith(".zstd.parquet") for path in lake.read(*TABLE).inputFiles()
    )


def test_repeated_upserts_keep_input_file_count_bounded(spark, lake, things):
    lake.write(*TABLE, things(("first", -1)))
    for i in range(31):
        lake.upsert(*TABLE, things((f"k{i % 20}", i)), "key")
        assert len(lake.read(*TABLE).inputFiles()) <= 6
    expected = [("first", -1), *((f"k{i % 20}", i) for i in range(11, 31))]
    assert_rows(Lake(spark, lake.root).read(*TABLE), expected)


def test_uncommitted_upsert_is_ignored(lake, things):
    lake.write(*TABLE, things(("a", 1)))
    things(("a", 99)).write.parquet(f"{lake.path(*TABLE)}/_updates/lake_update=1")
    assert_rows(lake.read(*TABLE), [("a", 1)])
    lake.upsert(*TABLE, things(("b", 2)), "key")
    assert_rows(lake.read(*TABLE), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("update_between", [[], [("c", 4)]])
def test_interrupted_compaction_loses_no_data(spark, lake, things, update_between):
    class InterruptedLake(Lake):
        def _replace(self, folder, df):
            if folder == self.path(*TABLE):
                super()._replace(folder, df.limit(0))
                raise InterruptedError
            return super()._replace(folder, df)

    lake.write(*TABLE, things(("a", 1), ("b", 2)))
    lake.upsert(*TABLE, things(("a", 3)), "key")
    with pytest.raises(InterruptedError):
        InterruptedLake(spark, lake.root).compact(*TABLE)

    reopened_lake = Lake(spark, lake.root)
    assert_rows(reopened_lake.read(*TABLE), [("a", 3), ("b", 2)])
    if update_between:
        reopened_lake.upsert(*TABLE, things(*update_between), "key")
    reopened_lake.compact(*TABLE)
    assert_rows(
        spark.read.parquet(lake.path(*TABLE)), [("a", 3), ("b", 2), *update_between]
    )
    assert reopened_lake.written_by(*TABLE) == 1


def test_materialize_writes_to_shared_folder(spark, things):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(things(("a", 1))).inputFiles())


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_folder = scratch_folder(spark)
    with scratch_scope(spark):
        scoped_folders = [
            scratch_folder(spark),
            *run_concurrently(spark, scratch_folder, [spark]).values(),
        ]
    assert [
        exists(spark, folder)
        for folder in (outer_folder, *scoped_folders, scratch_folder(spark))
    ] == [True, False, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
