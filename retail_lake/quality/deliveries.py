"""Data quality checks for incoming CSV files, to run before ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    nullif,
    sha2,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from retail_lake.functions.csv_text import (
    column_names,
    first_record,
    is_null_token,
    split_fields,
    split_records,
)
from retail_lake.functions.numbers import sum_or_zero
from retail_lake.functions.text import trimmed
from retail_lake.functions.times import (
    TIMESTAMP_PARSERS,
    read_time,
    read_time_leniently,
    year_bounds,
)
from retail_lake.operators.frames import (
    evaluate_once,
    create_small_dataframe,
    union_all,
)
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize
from retail_lake.plans.cleaning import apply_column_rules
from retail_lake.plans.rules import ColumnRule, get_session_rules
from retail_lake.plans.tables import RawTables
from retail_lake.schemas import SOURCE_COLUMNS, SOURCES
from retail_lake.settings import Settings
from retail_lake.sources import landing

# A null rate has drifted if it is at least this many standard errors from the rate in the loaded data.
DRIFT_Z_SCORE = 4


def find_nulled_fields(files: DataFrame) -> DataFrame:
    """Return the file, record, column and original ``token`` of every incoming field that loads as null."""
    value = coalesce("value", lit(""))
    token = when(value == "", "(empty)").otherwise(value).alias("token")
    null_fields = landing.read_cells(files).filter(is_null_token(value))
    return null_fields.select(
        "dataset", *landing.RECORD_POSITION_COLUMNS, "column_name", token
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's record count, header mismatches, ragged records and the first file it duplicates, if any."""
    content = col("content")
    expected_columns = landing.source_columns(col("dataset"))
    is_ragged = transform(
        "records", lambda record: size(split_fields(record)) != size("header")
    )
    file_stats = materialize(
        files.withColumn("header", evaluate_once(column_names(first_record(content))))
        .withColumn("records", evaluate_once(split_records(content)))
        .select(
            "file_id",
            "dataset",
            "file_name",
            greatest(size("records") - 1, lit(0)).alias("record_count"),
            size(array_remove(is_ragged, False)).alias("ragged_count"),
            array_join(sort_array(array_except(expected_columns, "header")), ",").alias(
                "missing_columns"
            ),
            array_join(sort_array(array_except("header", expected_columns)), ",").alias(
                "extra_columns"
            ),
            sha2(content, 256).alias("digest"),
        )
    )
    first_file_ids = file_stats.groupBy("dataset", "digest").agg(
        F.min("file_id").alias("original")
    )
    duplicate_of = nullif("original", "file_id")
    status = (
        when(isnull("missing_columns"), "unknown_dataset")
        .when(col("record_count") == 0, "empty")
        .when(duplicate_of.isNotNull(), "duplicate")
        .when(col("missing_columns") != "", "missing_columns")
        .when(col("ragged_count") > 0, "ragged")
        .otherwise("ok")
    )
    joined_df = lookup_join(file_stats, first_file_ids, "dataset", "digest")
    return joined_df.withColumns({"duplicate_of": duplicate_of, "status": status}).drop(
        "digest", "original"
    )


def detect_null_drift(
    files: DataFrame, raw: RawTables, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Compare each column's post-cleaning null rate between the incoming files and the raw table.

    This catches upstream changes to timestamp or amount formats before cleaning drops the affected rows.
    """

    def count_nulls(df: DataFrame, source: str, prefix: str) -> DataFrame:
        columns = SOURCE_COLUMNS[source]
        counts = apply_column_rules(df, source).agg(
            lit(source).alias("dataset"),
            count("*").alias(f"{prefix}_rows"),
            *((count("*") - count(name)).alias(name) for name in columns),
        )
        return counts.unpivot(
            ["dataset", f"{prefix}_rows"], columns, "column_name", f"{prefix}_nulls"
        )

    metrics = ("loaded_rows", "loaded_nulls", "delivered_rows", "delivered_nulls")
    schema = "dataset string, column_name string, " + ", ".join(
        f"{name} long" for name in metrics
    )
    count_dfs = [create_small_dataframe(files.sparkSession, [], schema)]
    for source in landing.delivered_sources(files, sources):
        count_dfs += [
            count_nulls(raw(source), source, "loaded"),
            count_nulls(landing.read_records(files, source), source, "delivered"),
        ]
    column_stats = (
        union_all(count_dfs)
        .groupBy("dataset", "column_name")
        .agg(*(sum_or_zero(name).alias(name) for name in metrics))
    )

    old_rows, old_nulls, new_rows, new_nulls = map(col, metrics)
    old_rate = try_divide(old_nulls, old_rows)
    new_rate = try_divide(new_nulls, new_rows)
    pooled_rate = try_divide(old_nulls + new_nulls, old_rows + new_rows)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), old_rows) + try_divide(lit(1), new_rows))
    )
    z_score = try_divide(new_rate - old_rate, sqrt(variance))
    return column_stats.filter(new_rows > 0).select(
        "dataset",
        "column_name",
        new_rows,
        new_rate.alias("delivered_null_share"),
        old_rate.alias("loaded_null_share"),
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) >= DRIFT_Z_SCORE, lit(False)).alias("has_drifted"),
    )


def recover_timestamps(files: DataFrame) -> DataFrame:
    """Return non-blank incoming timestamps that the standard rule rejects, with the result of lenient parsing."""
    spark = files.sparkSession
    text = col("raw_text")
    settings = Settings.of(spark)
    bounds = year_bounds(settings.first_year, settings.last_year)
    fields = union_all(
        landing.read_records(files, source).unpivot(
            list(landing.RECORD_POSITION_COLUMNS),
            timestamp_columns,
            "column_name",
            "raw_text",
        )
        for source, rules in get_session_rules(spark).items()
        if (
            timestamp_columns := [
                name
                for name, rule in rules.columns.items()
                if rule.read in TIMESTAMP_PARSERS
            ]
        )
    )
    rejected_df = fields.filter(
        trimmed(text).isNotNull() & ~ColumnRule(read_time, *bounds).accepts(text)
    )
    return rejected_df.withColumn(
        "recovered", ColumnRule(read_time_leniently, *bounds)(text)
    )
