"""Streaming ingestion and cleaning. Writes are idempotent, so a retried batch adds no duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from retail_lake.functions.numbers import sum_or_zero
from retail_lake.operators.frames import column, union_all
from retail_lake.plans import cleaning, ingest
from retail_lake.plans.rules import get_source_rules
from retail_lake.schemas import (
    CLEAN,
    LOAD_SEQ,
    QUARANTINE,
    SOURCE_COLUMNS,
    SOURCES,
    STATE,
)
from retail_lake.session import run_concurrently
from retail_lake.sources import landing
from retail_lake.sources.lake import Lake
from retail_lake.streaming.runner import (
    is_new,
    with_batch_mark,
    start,
    materialize_batch,
)

LOAD_LOG = "load_log"


def load_files(
    files: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append the records of delivered files to their raw tables and upsert each file's status into the load log.

    Each row records its source file and its position in that file. Files of unknown datasets are logged as ignored.
    """
    is_known_dataset = col("dataset").isin(*SOURCES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def load_source(source: str) -> DataFrame:
            loaded_df = ingest.append_deliveries(lake, staged_df, source)
            null_count = sum(
                isnull(name).cast("int") for name in SOURCE_COLUMNS[source]
            )
            return loaded_df.select(
                "file_id", lit(source).alias("dataset"), null_count.alias("nulls")
            )

        staged_df = materialize_batch(lake, "load_files", batch_df)
        records_by_source = run_concurrently(
            lake.spark, load_source, landing.delivered_sources(staged_df)
        )
        file_entries_df = staged_df.select(
            "file_id", "dataset", lit(None).cast("int").alias("nulls")
        )
        entries_df = union_all([file_entries_df, *records_by_source.values()])
        load_log_df = entries_df.groupBy("file_id", "dataset").agg(
            when(is_known_dataset, "loaded").otherwise("ignored").alias("status"),
            count("nulls").alias("row_count"),
            sum_or_zero("nulls").alias("null_fields"),
        )
        lake.upsert(STATE, LOAD_LOG, load_log_df, "file_id")

    return start(files, lake, "load_files", process_batch, interval)


def clean_items(
    raw_items: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate order items across all batches, append valid rows to the clean table and quarantine the rest."""
    source = "order_items"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialize_batch(lake, "clean_items", batch_df)
        valid_df = staged_df.filter(isnull("reason")).drop("reason")
        lake.append(
            CLEAN, source, cleaning.apply_column_rules(valid_df, source), batch_id
        )
        lake.append(QUARANTINE, source, staged_df.filter(isnotnull("reason")), batch_id)

    raw_columns = list(map(column, raw_items.drop(LOAD_SEQ).columns))
    deduped_df = (
        with_batch_mark(raw_items).groupBy(*raw_columns).agg(is_new()).filter("is_new")
    )
    validated_df = deduped_df.select(
        *raw_columns, get_source_rules(raw_items, source).defect().alias("reason")
    )
    return start(validated_df, lake, "clean_items", process_batch, interval)
