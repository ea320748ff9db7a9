"""Ingest stage: load CSV files into raw tables as untrimmed strings, preserving load order."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from retail_lake.operators.frames import (
    resolve_name_collisions,
    create_small_dataframe,
    union_all,
)
from retail_lake.operators.joins import KEY_HASH, semi_join, anti_join
from retail_lake.operators.lineage import materialize
from retail_lake.operators.ranking import with_position
from retail_lake.plans.model import (
    LINE_METRIC_COLUMNS,
    ORDER_DETAIL_COLUMNS,
    SELLER_DETAIL_COLUMNS,
)
from retail_lake.schemas import (
    CATEGORY,
    FEED,
    FILE_KEY,
    LINE_KEY,
    LOAD_SEQ,
    LINEAGE_COLUMNS,
    QUARANTINE,
    RAW,
    SOURCE_COLUMNS,
    SOURCES,
)
from retail_lake.session import run_concurrently
from retail_lake.sources import csv_files, landing
from retail_lake.sources.csv_files import CsvFiles, MalformedCsv
from retail_lake.sources.lake import BATCH_NO, Lake
from retail_lake.sources.storage import find_paths

log = logging.getLogger(__name__)

# Glob pattern for each source, relative to the source folder. A pattern may match files or folders of files.
MANIFEST = {source: f"*{source}*.{{csv,csv.gz}}" for source in SOURCES}
MANIFEST["category_translation"] = "*translation*.{csv,csv.gz}"

# Quarantine table for delivered files that cannot be loaded.
QUARANTINED_FILES_TABLE = "files"

# Columns that storage, quarantine and downstream stages add alongside the source columns.
RESERVED_COLUMNS = (
    *(LOAD_SEQ, *LINEAGE_COLUMNS, BATCH_NO, KEY_HASH, "reason"),
    *(
        *LINE_KEY,
        *LINE_METRIC_COLUMNS,
        CATEGORY,
        *ORDER_DETAIL_COLUMNS,
        *SELLER_DETAIL_COLUMNS,
        "anio_mes",
    ),
)

# Largest row cap applied with a top-k query, whose final step runs in a single task.
TOP_K_ROWS = 100_000


def apply_row_cap(raw: DataFrame, cap: int | None) -> DataFrame:
    """Return the first ``cap`` rows of a raw table in load order, or all rows if ``cap`` is None."""
    if cap is None:
        return raw
    if cap <= TOP_K_ROWS:
        return raw.orderBy(LOAD_SEQ).limit(cap)
    ranked_df = with_position(
        raw.select(struct("*").alias("row"), LOAD_SEQ), [LOAD_SEQ]
    )
    return ranked_df.filter(col("position") <= cap).select("row.*")


def ingest_folder(
    lake: Lake,
    source_dir: str,
    manifest: Mapping[str, str] = MANIFEST,
    caps: Mapping[str, int] | None = None,
) -> dict[str, int]:
    """Overwrite each manifest source's raw table from its CSV files and return the file count per loaded source.

    Files are loaded in natural sort order by name. Sources without files are skipped with a warning, and a file that
    matches two sources raises ``MalformedCsv``. ``caps`` limits the given sources to their first N records.
    """
    paths = {
        source: find_paths(lake.spark, source_dir, pattern)
        for source, pattern in manifest.items()
    }
    _check_one_source_per_file(paths)

    def load_source(source: str) -> int:
        files = csv_files.inspect_files(lake.spark, paths[source])
        _check_headers(source, files)
        raw = csv_files.read_files(files, _map_table_columns(source, files.names()))
        lake.write(RAW, source, apply_row_cap(raw, (caps or {}).get(source)))
        return files.count

    with csv_files.pin_input_splits(lake.spark):
        return run_concurrently(
            lake.spark, load_source, _sources_with_files(manifest, paths)
        )


def ingest_deliveries(
    lake: Lake,
    files: DataFrame,
    manifest: Iterable[str] = SOURCES,
    caps: Mapping[str, int] | None = None,
) -> dict[str, int]:
    """Like ``ingest_folder``, but read from a table of delivered files. Datasets not in the manifest are ignored."""
    manifest = list(manifest)
    manifest_files = landing.with_feed(files).filter(col("dataset").isin(manifest))
    metadata_jobs = {
        "counts": lambda: dict(manifest_files.groupBy("dataset").count().collect()),
        "names": lambda: get_header_names(manifest_files),
        "numbers": lambda: landing.number_files(manifest_files),
    }
    file_counts, header_names, file_numbers = run_concurrently(
        lake.spark, lambda job: metadata_jobs[job](), metadata_jobs
    ).values()

    def load_source(source: str) -> int:
        records = landing.read_records(
            manifest_files,
            source,
            _map_table_columns(source, header_names.get(source, ())),
        )
        lake.write(
            RAW,
            source,
            apply_row_cap(
                landing.assign_load_order(records, file_numbers),
                (caps or {}).get(source),
            ),
        )
        return file_counts[source]

    return run_concurrently(
        lake.spark, load_source, _sources_with_files(manifest, file_counts)
    )


def quarantine_invalid_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Quarantine unloadable files in full with their rejection reason, and return the remaining files."""
    files = landing.with_feed(files)
    invalid_files = materialize(landing.find_unloadable_files(files))
    for reason, count, example in (
        invalid_files.groupBy("reason").agg(F.count("*"), F.min("file_name")).collect()
    ):
        log.warning(
            "%d file(s) are quarantined as %s, such as %s.", count, reason, example
        )
    lake.upsert(QUARANTINE, QUARANTINED_FILES_TABLE, invalid_files, *FILE_KEY)
    return anti_join(files, invalid_files, *FILE_KEY)


def append_deliveries(lake: Lake, files: DataFrame, source: str) -> DataFrame:
    """Append a source's files to its raw table, loading each file only once, and return their records as stored.

    Records are aligned to the table's schema. Delivered rows are sequenced after all other rows, in delivery order. If
    a file arrives out of order, the stored rows of later files are resequenced after it. No other rows are rewritten.
    """
    files = landing.with_feed(files).filter(col("dataset") == source)
    metadata_ddl = f"{FEED} int, file_id long, {LOAD_SEQ} long, record_no long"
    empty_df = create_small_dataframe(
        lake.spark,
        [],
        ", ".join(
            [metadata_ddl, *(f"{name} string" for name in SOURCE_COLUMNS[source])]
        ),
    )
    if not lake.has(RAW, source):
        lake.write(RAW, source, empty_df)
    # Materialize the file keys separately so Spark knows they are small and avoids shuffling file contents and records.
    file_keys = materialize(files.select(*FILE_KEY))
    min_file_id, max_file_id = file_keys.agg(F.min("file_id"), F.max("file_id")).first()

    def read_raw_table() -> DataFrame:
        return union_all([lake.read(RAW, source), empty_df])

    def read_loaded_records() -> DataFrame:
        # The range filter lets the scan skip other deliveries using their min/max statistics.
        return semi_join(
            read_raw_table().filter(col("file_id").between(min_file_id, max_file_id)),
            file_keys,
            *FILE_KEY,
        )

    column_mapping = {
        name: name for name in read_raw_table().drop(LOAD_SEQ, *LINEAGE_COLUMNS).columns
    }
    new_files = anti_join(
        files,
        materialize(read_loaded_records().select(*FILE_KEY).distinct()),
        *FILE_KEY,
    )
    records = materialize(landing.read_records(new_files, source, column_mapping))
    if first_file := records.agg(F.min(struct(*FILE_KEY))).first()[0]:
        (feed, file_id), (first_feed, first_id) = map(col, FILE_KEY), first_file
        later_records = read_raw_table().filter(
            (feed > first_feed) | (feed == first_feed) & (file_id > first_id)
        )
        unsequenced_df = records.unionByName(later_records.drop(LOAD_SEQ))
        max_load_seq = (
            union_all([lake.read_newest(RAW, source), empty_df])
            .agg(F.max(LOAD_SEQ))
            .first()[0]
            or 0
        )
        lake.upsert(
            RAW,
            source,
            landing.assign_load_order(
                unsequenced_df, landing.number_files(unsequenced_df), max_load_seq
            ),
            *FILE_KEY,
        )
    return read_loaded_records()


def get_header_names(files: DataFrame) -> dict[str, list[str]]:
    """Return the distinct header column names for each dataset, ignoring files without a header row."""
    files_with_headers = landing.with_header(files).filter(~landing.lacks_header())
    names_df = files_with_headers.select("dataset", explode("header").alias("name"))
    return dict(
        names_df.groupBy("dataset").agg(sort_array(collect_set("name"))).collect()
    )


def map_extra_columns(source: str, names: Iterable[str]) -> dict[str, str]:
    """Map header names that are not in the source's schema to their stored column names.

    A name that collides with another column (case-insensitively) is prefixed with the source name.
    """
    source_columns = SOURCE_COLUMNS.get(source, ())
    return resolve_name_collisions(
        (name for name in names if name and name not in source_columns),
        [*source_columns, *RESERVED_COLUMNS],
        source,
    )


def _map_table_columns(source: str, names: Iterable[str]) -> dict[str, str]:
    return {name: name for name in SOURCE_COLUMNS.get(source, ())} | map_extra_columns(
        source, names
    )


def _sources_with_files(
    manifest: Iterable[str], files_by_source: Mapping[str, object]
) -> list[str]:
    for source in manifest:
        if not files_by_source.get(source):
            log.warning("No files for source '%s'; skipping it.", source)
    return [source for source in manifest if files_by_source.get(source)]


def _check_one_source_per_file(paths: Mapping[str, Sequence[str]]) -> None:
    source_by_path = {}
    for source, matches in paths.items():
        for path in matches:
            if source_by_path.setdefault(path, source) != source:
                raise MalformedCsv(
                    f"{path} fits both '{source_by_path[path]}' and '{source}'; give one a narrower pattern."
                )


def _check_headers(source: str, files: CsvFiles) -> None:
    """Raise if a file's header has none of the expected columns, and warn about each column missing from some files."""
    expected_columns = SOURCE_COLUMNS.get(source, ())
    if set(expected_columns) <= set(files.common_header or ()):
        return
    missing_columns = array_except(lit(list(expected_columns)), "header")
    invalid_path_col = when(
        size(missing_columns) == len(expected_columns), col("path")
    ).alias("foreign")
    by_missing_column = files.headers.select(
        "path", invalid_path_col, explode(missing_columns).alias("name")
    ).groupBy("name")
    for name, count, example, invalid_path in sorted(
        by_missing_column.agg(F.count("*"), F.min("path"), F.min("foreign")).collect()
    ):
        if invalid_path:
            raise MalformedCsv(
                f"{invalid_path} names no column of '{source}'; it needs a header separated by commas."
            )
        log.warning(
            "'%s' loads as null from %d file(s) that lack it, such as %s.",
            name,
            count,
            example,
        )
