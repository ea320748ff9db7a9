"""Read CSV files with headers, of any size and number, as strings in file order, and write them in the same dialect.

Spark's reader matches columns by position, and reads a whole file in one task if quoted fields may contain line
breaks. To work around this, a first pass collects metadata for each input split. If all files have the same header and
one record per line, they are read with Spark's reader, and otherwise with ``csv_lines``. Either way, every uncompressed
file can be split across many tasks.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from retail_lake.functions.csv_text import (
    find_column_indices,
    split_fields,
    unquoted,
    without_null_tokens,
)
from retail_lake.operators.lineage import materialize
from retail_lake.schemas import LOAD_SEQ
from retail_lake.session import default_settings
from retail_lake.sources import csv_lines
from retail_lake.sources.file_order import load_order, with_file_metadata
from retail_lake.sources.storage import escape_glob

# Output timestamp format. Spark's default would truncate to milliseconds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class MalformedCsv(ValueError):
    """Raised when files cannot be parsed as valid CSV for their source."""


@dataclass(frozen=True)
class CsvFiles:
    """Metadata from the first pass. ``headers`` has one row for each of the ``count`` non-empty files."""

    paths: Sequence[str]
    lines: DataFrame
    splits: DataFrame
    headers: DataFrame
    count: int
    are_plain: bool
    common_header: list[str] | None

    def names(self) -> list[str]:
        """Return the distinct column names across all headers, in order of first appearance."""
        if self.common_header:
            return list(dict.fromkeys(self.common_header))
        positions = self.headers.select("part_no", posexplode("header"))
        first_positions = positions.groupBy("col").agg(
            F.min(struct("part_no", "pos")).alias("first")
        )
        return [
            name for _, name in sorted(first_positions.select("first", "col").collect())
        ]


def pin_input_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps input splits identical across scans, even if the executor count changes."""
    return default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )


def inspect_files(spark: SparkSession, paths: Sequence[str]) -> CsvFiles:
    """Run the first pass over the files at or under ``paths``. Run both passes in one ``pin_input_splits`` block."""
    lines = csv_lines.read_lines(spark, paths)
    splits = materialize(csv_lines.describe_splits(lines))
    headers = splits.filter(isnotnull("header_row")).coalesce(1)
    file_count, are_plain, common_header, unbalanced_path = headers.agg(
        F.count("*"),
        count_if(~col("is_plain")) == 0,
        when(
            (F.min("header") == F.max("header")) & (F.max("offset") == 0),
            F.min("header"),
        ),
        F.min(when(col("is_unbalanced"), col("path"))),
    ).first()
    if unbalanced_path:
        raise MalformedCsv(
            f"{unbalanced_path} has a quote that is not closed, or a line break in its header."
        )
    return CsvFiles(paths, lines, splits, headers, file_count, are_plain, common_header)


def read_files(files: CsvFiles, column_mapping: Mapping[str, str]) -> DataFrame:
    """Read the records into a raw table. Empty fields, missing fields and null tokens become null.

    ``column_mapping`` maps the header names to read to their output column names.
    """
    read_fn = _read_plain if files.are_plain and files.common_header else _read_by_lines
    records, fields = read_fn(files, list(column_mapping))
    values = (
        without_null_tokens(field).alias(name)
        for name, field in zip(column_mapping.values(), fields)
    )
    return records.select(LOAD_SEQ, *values)


def write_files(df: DataFrame, output_dir: str, compression: str | None = None) -> None:
    """Write a DataFrame to a new directory as CSV files with headers, sorted by load sequence if it has one."""
    ordered = df.orderBy(LOAD_SEQ).drop(LOAD_SEQ) if LOAD_SEQ in df.columns else df
    writer = ordered.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.option("timestampNTZFormat", TIME_FORMAT).csv(
        output_dir, header=True, escape='"', compression=compression
    )


def _read_plain(files: CsvFiles, wanted: list[str]) -> tuple[DataFrame, list[Column]]:
    """Read files with a common header and one record per line using Spark's built-in CSV reader."""
    header = files.common_header
    reader = files.lines.sparkSession.read
    positional_names = [f"_c{index}" for index in range(len(header))]
    # Spark warns about each file whose header does not match the schema, but rejects duplicate column names.
    names = (
        header
        if len({name.lower() for name in header if name} - {"_metadata"}) == len(header)
        else positional_names
    )
    schema = StructType([StructField(name, StringType()) for name in names])
    scan = reader.csv(
        list(map(escape_glob, files.paths)), schema, header=True, escape='"'
    ).toDF(*positional_names)
    records_with_splits = with_file_metadata(scan).join(
        files.splits.select("uri", "offset", "part_no"), ["uri", "offset"], "left"
    )
    part_no = coalesce("part_no", raise_error(csv_lines.FILES_CHANGED_MESSAGE))
    fields = [
        col(positional_names[header.index(name)]) if name in header else lit("")
        for name in wanted
    ]
    return (
        records_with_splits.withColumn(LOAD_SEQ, load_order(part_no, col("row"))),
        fields,
    )


def _read_by_lines(
    files: CsvFiles, wanted: list[str]
) -> tuple[DataFrame, list[Column]]:
    """Read files of any layout together, resolving column positions from each file's header."""
    splits = files.splits.withColumn(
        "places", find_column_indices(col("header"), lit(wanted))
    )
    records = csv_lines.read_records(
        files.lines, splits, "places", all_plain=files.are_plain
    )
    fields = [
        unquoted(get("fields", get("places", index))) for index in range(len(wanted))
    ]
    return records.withColumn("fields", split_fields(col("record"))), fields
