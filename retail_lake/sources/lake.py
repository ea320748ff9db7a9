"""Read and write Parquet tables under ``<root>/<layer>/<table>``. Each table supports one writer at a time.

A table is *committed* once its folder contains an empty ``_RUN_<n>`` marker file. The marker is created after the write
succeeds, so a partial write is never read or treated as complete. To overwrite a committed table, the new rows are
first staged in a *standby* folder, which serves reads while the table's main folder is being overwritten.
"""

import logging
import re
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retail_lake.operators.frames import union_all
from retail_lake.operators.joins import anti_join
from retail_lake.operators.lineage import materialize
from retail_lake.schemas import LINEAGE_COLUMNS, RAW
from retail_lake.sources.storage import (
    count_paths,
    create_marker,
    escape_glob,
    find_paths,
    parquet_codec,
    scratch_folder,
)

log = logging.getLogger(__name__)

RUN_MARKER = "_RUN_"
BUILD_MARKER = "_BUILD_"
UPDATE_MARKER = "_BY_"
UPDATE_FOLDER = "_updates/lake_update="
STANDBY = "standby"
BATCH_NO = "lake_batch"

# Matches every file and subfolder expected in a table folder.
TABLE_CONTENTS_GLOB = f"{{part-,{BATCH_NO}=,_,.}}*"


class MissingTable(LookupError):
    """Raised when a required table is missing or only partially written."""


def get_tier_sizes(batch_count: int) -> list[int]:
    """Decompose ``batch_count`` into powers of two, in ascending order.

    Compacting batches into tiers of these sizes, with the newest in the smallest tier, keeps both the number of
    tiers and the write amplification logarithmic.
    """
    return [
        1 << bit for bit in range(batch_count.bit_length()) if batch_count >> bit & 1
    ]


class Lake:
    """Reads and writes lake tables for a single run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._run: int | None = None
        self._lock = threading.Lock()
        # Cache schemas by (folder, run number) to avoid a schema inference job on every read.
        self._written_schemas: dict[tuple[str, int], StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake in the shared folder for the lifetime of the application."""
        return cls(spark, scratch_folder(spark))

    @property
    def run(self) -> int:
        """The current run number, one higher than any recorded in a run or build marker."""
        with self._lock:
            if self._run is None:
                self._run = 1 + max(
                    self.last_build(), self._highest(self.root, f"*/*/{RUN_MARKER}*")
                )
            return self._run

    def start_build(self) -> None:
        """Mark this run as the start of a full build, making all tables from earlier runs stale."""
        create_marker(self.spark, f"{self.root}/{BUILD_MARKER}{self.run}")

    def last_build(self) -> int:
        """Return the number of the run that started the latest full build, or 0 if there is none."""
        return self._highest(self.root, f"{BUILD_MARKER}*")

    def path(self, layer: str, table: str) -> str:
        """Return the path of a table's folder."""
        if not re.fullmatch(r"\w+/\w+", f"{layer}/{table}"):
            raise ValueError(
                f"'{layer}/{table}' is not the name of a layer and a table."
            )
        return f"{self.root}/{layer}/{table}"

    def written_by(self, layer: str, table: str) -> int:
        """Return the number of the run that wrote the table, or 0 if it is missing or uncommitted."""
        return self._current(layer, table)[1]

    def has(self, layer: str, table: str) -> bool:
        """Return whether the table exists and is committed."""
        return self.written_by(layer, table) > 0

    def require(self, layer: str, table: str) -> None:
        """Raise ``MissingTable`` unless the table exists and is committed."""
        if not self.has(layer, table):
            raise MissingTable(
                f"The {layer} table '{table}' is missing or unfinished in {self.root}."
            )

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a committed table without its storage columns. The result stays valid through the next ``upsert``."""
        return _merge_by_precedence(*self._versions(layer, table))

    def read_newest(self, layer: str, table: str) -> DataFrame:
        """Read a subset of the current rows that includes every row from the latest write."""
        return self._versions(layer, table)[0][0]

    def raw(self, source: str) -> DataFrame:
        """Read a source's raw table without its lineage columns."""
        return self.read(RAW, source).drop(*LINEAGE_COLUMNS)

    def write(
        self, layer: str, table: str, df: DataFrame, in_place: bool = False
    ) -> DataFrame:
        """Overwrite a table's data and schema and return the stored table. Empty input produces an empty table.

        ``df`` may be derived from the target table, and a failed write leaves either the old or the new data intact.
        Setting ``in_place`` skips the standby copy and gives up both guarantees.
        """
        stored_df = self._write(layer, table, df, self.run, in_place)
        if log.isEnabledFor(logging.INFO):
            log.info("%s/%s: %d rows written", layer, table, stored_df.count())
        return stored_df

    def append(self, layer: str, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch to an append-only table and return the stored batch.

        Reusing a ``batch_id`` overwrites that batch, so retries are idempotent.
        """
        folder, run = self._current(layer, table)
        if count_paths(self.spark, folder, "part-*"):
            raise ValueError(
                f"The {layer} table '{table}' was written whole, so batches cannot be added to it."
            )
        stored_df = self._replace(f"{folder}/{BATCH_NO}={batch_id}", df)
        if not run:
            create_marker(self.spark, f"{folder}/{RUN_MARKER}{self.run}")
        return stored_df

    def upsert(self, layer: str, table: str, df: DataFrame, *key_cols: str) -> None:
        """Upsert ``df``, replacing all stored rows that match on non-null ``key_cols`` and inserting the rest.

        Updates are stored separately, merged on ``read`` and compacted in tiers (see ``get_tier_sizes``), so the write
        cost is independent of table size. Each upsert is atomic and idempotent. Columns missing from either the table
        or the update are filled with nulls.
        """
        folder, run = self._current(layer, table)
        if not run:
            self.write(layer, table, df)
            return
        existing_key_cols, update_count = self._updates(folder)
        if update_count and existing_key_cols != key_cols:
            raise ValueError(
                f"The {layer} table '{table}' is updated by {' and '.join(existing_key_cols)}."
            )
        tier_size = get_tier_sizes(update_count + 1)[0]
        if lower_tier_dfs := [
            self._load(f"{folder}/{UPDATE_FOLDER}{size}", run)
            for size in get_tier_sizes(tier_size - 1)
        ]:
            df = _merge_by_precedence(
                [materialize(df), *lower_tier_dfs], key_cols
            ).hint("rebalance")
        self._store(
            f"{folder}/{UPDATE_FOLDER}{tier_size}",
            df,
            run,
            f"{UPDATE_MARKER}{'-'.join(key_cols)}_{update_count + 1}",
        )

    def compact(self, layer: str, table: str) -> DataFrame:
        """Merge updates into the base files so that any Parquet reader sees them, and return the stored table."""
        folder, run = self._current(layer, table)
        if folder != self.path(layer, table) or self._updates(folder)[1]:
            self._write(layer, table, self.read(layer, table), run)
        return self.read(layer, table)

    def _current(self, layer: str, table: str) -> tuple[str, int]:
        """Return the folder currently serving reads and the run that committed it (0 if uncommitted)."""
        for folder in (self._standby(layer, table), self.path(layer, table)):
            if run := self._highest(folder, f"{RUN_MARKER}*"):
                break
        return folder, run

    def _standby(self, layer: str, table: str) -> str:
        return self.path(STANDBY, f"{layer}_{table}")

    def _versions(
        self, layer: str, table: str
    ) -> tuple[list[DataFrame], tuple[str, ...]]:
        """Return a table's versions (updates from newest to oldest, then the base data) and its upsert key."""
        self.require(layer, table)
        folder, run = self._current(layer, table)
        key_cols, update_count = self._updates(folder)
        update_dfs = [
            self._load(f"{folder}/{UPDATE_FOLDER}{size}", run)
            for size in get_tier_sizes(update_count)
        ]
        return [*update_dfs, self._load(folder, run).drop(BATCH_NO)], key_cols

    def _write(
        self, layer: str, table: str, df: DataFrame, run: int, in_place: bool = False
    ) -> DataFrame:
        table_path = self.path(layer, table)
        standby_path = self._standby(layer, table)
        marker = f"{RUN_MARKER}{run}"
        folder, previous_run = self._current(layer, table)
        if previous_run and folder == table_path and not in_place:
            self._check_replaceable(table_path)
            folder = standby_path
            df = self._store(standby_path, df, run, marker)
        stored_df = self._store(table_path, df, run, marker)
        if folder == standby_path:
            self._replace(standby_path, self.spark.range(0))
        return stored_df

    def _store(self, folder: str, df: DataFrame, run: int, marker: str) -> DataFrame:
        stored_df = self._replace(folder, df)
        self._written_schemas[folder, run] = stored_df.schema
        create_marker(self.spark, f"{folder}/{marker}")
        return stored_df

    def _load(self, folder: str, run: int) -> DataFrame:
        schema = self._written_schemas.get((folder, run))
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            escape_glob(folder)
        )

    def _replace(self, folder: str, df: DataFrame) -> DataFrame:
        self._check_replaceable(folder)
        df.write.mode("overwrite").parquet(
            folder, compression=parquet_codec(self.spark)
        )
        return self.spark.read.schema(df.schema).parquet(escape_glob(folder))

    def _check_replaceable(self, folder: str) -> None:
        """Raise ``FileExistsError`` if the folder contains unrelated files, which Spark's overwrite would delete."""
        if count_paths(self.spark, folder, "*") > count_paths(
            self.spark, folder, TABLE_CONTENTS_GLOB
        ):
            raise FileExistsError(
                f"{folder} is not replaced, because it holds files that are no part of a table."
            )

    def _updates(self, folder: str) -> tuple[tuple[str, ...], int]:
        """Return a table's upsert key and its number of committed updates."""
        marker_paths = find_paths(
            self.spark, folder, f"{UPDATE_FOLDER}*/{UPDATE_MARKER}*"
        )
        parsed_markers = (
            path.rsplit(f"/{UPDATE_MARKER}", 1)[1].rsplit("_", 1)
            for path in marker_paths
        )
        return max(
            (
                (tuple(encoded_key.split("-")), int(update_no))
                for encoded_key, update_no in parsed_markers
            ),
            default=((), 0),
        )

    def _highest(self, folder: str, marker_glob: str) -> int:
        return max(
            (
                int(path.rsplit("_", 1)[1])
                for path in find_paths(self.spark, folder, marker_glob)
            ),
            default=0,
        )


def _merge_by_precedence(
    versions: Sequence[DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Merge DataFrames, keeping each key's rows from the first DataFrame that contains that key."""

    def drop_superseded_rows(index: int) -> DataFrame:
        if not index or not set(key_cols) <= set(versions[index].columns):
            return versions[index]
        return anti_join(versions[index], union_all(versions[:index]), *key_cols)

    return union_all(map(drop_superseded_rows, reversed(range(len(versions)))))
