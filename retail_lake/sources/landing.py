"""Parse landing CSV files stored as table rows with ``file_id``, ``dataset``, ``file_name`` and ``content``.

Spark's CSV reader cannot read from a column or resolve columns against each file's header, so the content is parsed
with column expressions. This needs no shuffle or Python UDF and works for both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    exists,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from retail_lake.functions.csv_text import (
    column_names,
    first_record,
    is_truncated,
    find_column_indices,
    split_fields,
    split_records,
    unquoted,
    without_null_tokens,
)
from retail_lake.operators.frames import column, evaluate_once, union_all
from retail_lake.operators.lineage import materialize
from retail_lake.schemas import (
    FEED,
    FILE_KEY,
    LOAD_SEQ,
    LINEAGE_COLUMNS,
    SOURCE_COLUMNS,
    SOURCES,
)
from retail_lake.sources.file_order import load_order, with_part_number

# Identify a record by its file and its one-based position within that file.
RECORD_POSITION_COLUMNS = ("file_id", "record_no")


def union_feeds(*feed_dfs: DataFrame) -> DataFrame:
    """Union tables of landing files, numbering the feeds so that they load in argument order."""
    return union_all(
        files_df.withColumn(FEED, lit(feed_no))
        for feed_no, files_df in enumerate(feed_dfs)
    )


def with_feed(files_df: DataFrame) -> DataFrame:
    """Add the feed column with a default of 0 if it is missing."""
    return files_df if FEED in files_df.columns else union_feeds(files_df)


def delivered_sources(
    files_df: DataFrame, sources: Sequence[str] = SOURCES
) -> list[str]:
    """Return the sorted subset of ``sources`` that have at least one file."""
    datasets_df = (
        files_df.filter(col("dataset").isin(*sources)).select("dataset").distinct()
    )
    return sorted(row.dataset for row in datasets_df.collect())


def with_header(files_df: DataFrame) -> DataFrame:
    """Add a ``header`` column containing each file's column names."""
    return files_df.withColumn(
        "header", evaluate_once(column_names(first_record(col("content"))))
    )


def lacks_header() -> Column:
    """Check whether a known source's ``header`` has none of the expected columns, meaning it is a data row."""
    return coalesce(
        ~arrays_overlap("header", source_columns(col("dataset"))), lit(False)
    )


def find_unloadable_files(files_df: DataFrame) -> DataFrame:
    """Return files that cannot be loaded safely, with the first failed check as the ``reason``."""
    content = col("content")
    is_ragged = exists(
        split_records(content),
        lambda record: size(split_fields(record)) > size("header"),
    )
    reason = (
        when(source_columns(col("dataset")).isNull(), "unknown_dataset")
        .when(is_truncated(content), "cut_off")
        .when(lacks_header(), "no_header")
        .when(is_ragged, "ragged")
    )
    return (
        with_header(files_df)
        .withColumn("reason", evaluate_once(reason))
        .filter(isnotnull("reason"))
        .drop("header")
    )


def read_records(
    files_df: DataFrame, source: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse a source's files into one row per record, with its feed (if present), position and untrimmed fields.

    ``column_mapping`` maps header names to output names and defaults to the source's columns. A field is null if it
    is missing from the record or header, is empty, or matches a null token.
    """
    column_mapping = column_mapping or {name: name for name in SOURCE_COLUMNS[source]}
    records_df = _split_records(
        files_df.filter(col("dataset") == source), lit(list(column_mapping))
    )
    fields = (
        _get_field(index).alias(name)
        for index, name in enumerate(column_mapping.values())
    )
    # Use a generator, as in ``evaluate_once``, because the cleaning rules reference each field many times.
    parsed_df = records_df.select(
        *(LINEAGE_COLUMNS if FEED in files_df.columns else RECORD_POSITION_COLUMNS),
        inline(array(struct(*fields)))
    )
    return parsed_df.withColumns(
        {name: without_null_tokens(column(name)) for name in column_mapping.values()}
    )


def number_files(df: DataFrame) -> DataFrame:
    """Return the distinct file keys in ``df``, each with a ``part_no`` assigned in delivery order."""
    return materialize(with_part_number(df.select(*FILE_KEY).distinct(), *FILE_KEY))


def assign_load_order(
    records_df: DataFrame, numbered_files_df: DataFrame, offset: int = 0
) -> DataFrame:
    """Assign each record a load order greater than ``offset``, using the output of ``number_files``."""
    joined_df = numbered_files_df.withColumnRenamed("part_no", LOAD_SEQ).join(
        records_df, list(FILE_KEY)
    )
    return joined_df.withColumn(
        LOAD_SEQ, offset + load_order(col(LOAD_SEQ), col("record_no"))
    )


def read_cells(files_df: DataFrame) -> DataFrame:
    """Parse all known sources into long format: one row per record and source column, with the raw ``value``."""
    expected_cols = source_columns(col("dataset"))
    records_df = _split_records(
        files_df.filter(col("dataset").isin(*SOURCES)), expected_cols
    )
    exploded_df = records_df.select(
        "*", posexplode(expected_cols).alias("column_no", "column_name")
    )
    return exploded_df.select(
        "dataset",
        *RECORD_POSITION_COLUMNS,
        "column_name",
        _get_field(col("column_no")).alias("value")
    )


def source_columns(dataset: Column) -> Column:
    """Return a dataset's expected column names, or null if it is not a known source."""
    return coalesce(
        *(
            when(dataset == source, lit(list(names)))
            for source, names in SOURCE_COLUMNS.items()
        )
    )


def _split_records(files_df: DataFrame, expected_cols: Column) -> DataFrame:
    """Explode files into records with their ``fields`` and the header indices (``places``) of ``expected_cols``."""
    return (
        with_header(with_feed(files_df).select(*FILE_KEY, "dataset", "content"))
        .withColumn(
            "places", evaluate_once(find_column_indices(col("header"), expected_cols))
        )
        .select("*", posexplode(split_records(col("content"))).alias("no", "record"))
        .filter("no > 0")
        .withColumns(
            {
                "record_no": col("no").cast("long"),
                "fields": evaluate_once(split_fields(col("record"))),
            }
        )
    )


def _get_field(column_index: Column | int) -> Column:
    return unquoted(get("fields", get("places", column_index)))
