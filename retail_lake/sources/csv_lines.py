"""Reassemble CSV records from lines, so that files with multiline fields remain splittable.

A line with an odd number of quotes (an *odd* line) opens or closes a multiline record. The running count of odd lines
therefore identifies which multiline record, if any, a line belongs to. The first pass counts odd lines per input split,
and the second shuffles only the lines of multiline records. A file with one record per line is called *plain*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    left,
    length,
    lit,
    min_by,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
)

from retail_lake.functions.csv_text import FIELD, column_names
from retail_lake.functions.numbers import ceil_fraction
from retail_lake.schemas import LOAD_SEQ
from retail_lake.sources.file_order import (
    load_order,
    with_part_number,
    row_number_in_task,
    with_file_metadata,
)
from retail_lake.sources.storage import escape_glob

# Lines that Spark's line-based reader handles as is: not whitespace-only, no embedded CR, all quoted fields closed.
CLOSED_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'
PLAIN_LINE_PATTERN = (
    rf"\A(?![\x00- ]*+\z){CLOSED_FIELD_PATTERN}(?:,{CLOSED_FIELD_PATTERN})*+\r?\z"
)

OPENING_LINE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"'
COMPLETE_RECORD_PATTERN = rf"\A{FIELD}(?:,{FIELD})*+\r?\z"

FILES_CHANGED_MESSAGE = "The CSV files changed, or were split in another way, between the two passes over them."


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines into ``value``, with file metadata. Only LF ends a line, so a CR inside quotes is preserved."""
    return with_file_metadata(
        spark.read.text(list(map(escape_glob, paths)), lineSep="\n")
    )


def describe_splits(lines: DataFrame) -> DataFrame:
    """Return one metadata row per input split, numbered in natural sort order of the file names.

    Each row has the file's ``header``, ``is_plain`` and ``is_unbalanced``; ``header_row`` if the split contains the
    header; and ``carried``, the number of preceding odd lines in its file minus the number preceding it in its task.
    """
    line, row = col("value"), col("row")
    non_empty_row = when(~_is_empty(line), row)
    splits = lines.groupBy("uri", "offset", "task").agg(
        F.min(row).alias("first_row"),
        F.max(row).alias("last_row"),
        F.min(non_empty_row).alias("text_row"),
        min_by(line, non_empty_row).alias("text"),
        # Unlike bool_and, collect_set lets Spark use hash aggregation here instead of sorting all lines.
        array_min(collect_set(_is_plain(line))).alias("plain"),
        F.sum(_quote_parity(line)).alias("odd"),
    )
    path = url_decode(replace("uri", lit("+"), lit("%2B")))
    natural_sort_key = regexp_replace(
        regexp_replace(path, r"\d+", "0" * 20 + "$0"), r"0*(\d{20})", "$1"
    )

    file_window = Window.partitionBy("uri")
    running_file_window = file_window.orderBy("offset")
    running_task_window = Window.partitionBy("task").orderBy("first_row")
    header = first("text", ignorenulls=True).over(running_file_window)
    is_plain = F.min("plain").over(file_window)
    split_metadata = with_part_number(
        splits, natural_sort_key, "uri", "offset"
    ).withColumns(
        {
            "path": path,
            "header": _strip_line_ending(header),
            "header_row": when(
                count("text").over(running_file_window) == 1, col("text_row")
            ),
            "is_plain": is_plain,
            "is_unbalanced": ~is_plain
            & (F.sum("odd").over(file_window) % 2 + _quote_parity(header) > 0),
            "carried": F.sum("odd").over(running_file_window)
            - F.sum("odd").over(running_task_window),
        }
    )
    return split_metadata.withColumn("header", column_names(col("header"))).drop(
        "text_row", "text", "plain", "odd"
    )


def read_records(
    lines: DataFrame, splits: DataFrame, *split_columns: str, all_plain: bool = False
) -> DataFrame:
    """Return the text of each non-header ``record``, with its load sequence and ``split_columns`` from its split."""
    line, row = col("value"), col("row")
    lines_with_splits = (lines if all_plain else _add_running_quote_parity(lines)).join(
        splits, ["uri", "offset", "task"], "left"
    )
    is_data_line = when(
        row.between(col("first_row"), col("last_row")),
        ~row.eqNullSafe(col("header_row")),
    )
    data_lines = lines_with_splits.filter(
        is_data_line.otherwise(raise_error(FILES_CHANGED_MESSAGE))
    )
    records = data_lines.withColumn(LOAD_SEQ, load_order(col("part_no"), row))
    if not all_plain:
        records = _merge_multiline_records(records, split_columns)
    return records.filter(~_is_empty(line)).select(
        LOAD_SEQ, *split_columns, _strip_line_ending(line).alias("record")
    )


def _merge_multiline_records(
    data_lines: DataFrame, split_columns: Sequence[str]
) -> DataFrame:
    """Merge the lines of each multiline record into one row, passing other lines through."""
    line = col("value")
    odd_line_count = col("odd_in_task") + col("carried")
    is_odd = col("odd") == 1
    ends_in_quotes = odd_line_count % 2 == 1
    is_fragment = coalesce(~col("is_plain") & (is_odd | ends_in_quotes), lit(False))
    # Fail fast on a line with a stray quote, before collecting every line up to the next one.
    fragment = (
        when(is_odd & ends_in_quotes, _validate_quoting(line, OPENING_LINE_PATTERN))
        .otherwise(line)
        .alias("value")
    )
    record_text = array_join(
        sort_array(collect_list(struct(LOAD_SEQ, fragment)))["value"], "\n"
    )
    grouped = data_lines.filter(is_fragment).groupBy(
        "uri", ceil_fraction(odd_line_count, 1, 2), *split_columns
    )
    merged = grouped.agg(
        F.min(LOAD_SEQ).alias(LOAD_SEQ),
        _validate_quoting(record_text, COMPLETE_RECORD_PATTERN).alias("value"),
    )
    return (
        data_lines.filter(~is_fragment)
        .select(LOAD_SEQ, *split_columns, line)
        .union(merged.select(LOAD_SEQ, *split_columns, line))
    )


def _add_running_quote_parity(lines: DataFrame) -> DataFrame:
    """Add each line's quote parity, ``odd``, and its running sum within the task, ``odd_in_task``.

    A window function would shuffle and sort all lines. Instead, temporarily duplicate each odd line and renumber the
    rows, so the difference between the new and original row numbers grows by one at every odd line.
    """
    with_parity = lines.withColumn("odd", _quote_parity(col("value")))
    exploded = with_parity.withColumn("copy", explode(sequence(lit(0), "odd")))
    return (
        exploded.withColumn("odd_in_task", row_number_in_task() - col("row"))
        .filter("copy = odd")
        .drop("copy")
    )


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _is_plain(line: Column) -> Column:
    needs_regex_check = line.contains('"') | line.contains("\r") | (line < "!")
    return when(
        needs_regex_check & ~_is_empty(line), line.rlike(PLAIN_LINE_PATTERN)
    ).otherwise(True)


def _quote_parity(line: Column) -> Column:
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2


def _strip_line_ending(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _validate_quoting(text: Column, pattern: str) -> Column:
    """Return ``text`` if it matches ``pattern``; otherwise raise an error, as stray quotes would merge records."""
    error_prefix = lit(
        "A quote within an unquoted field hides where this record ends: "
    )
    message = concat(error_prefix, substring_index(text, "\n", 1))
    return when(text.rlike(pattern), text).otherwise(raise_error(message))
