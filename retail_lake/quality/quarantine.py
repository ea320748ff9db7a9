"""Quarantine of raw rows rejected by cleaning, and detection of key conflicts where deduplication loses data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from retail_lake.operators.dedup import deduplicate_rows
from retail_lake.operators.frames import column, replicate, union_all
from retail_lake.operators.joins import semi_join
from retail_lake.plans.cleaning import filter_required_ids
from retail_lake.plans.rules import get_source_rules
from retail_lake.plans.tables import RawTables
from retail_lake.schemas import (
    LOAD_SEQ,
    QUARANTINE,
    SOURCE_COLUMNS,
    SOURCES,
    UNORDERED_SOURCES,
)
from retail_lake.session import run_concurrently
from retail_lake.sources.lake import Lake


def find_rejected_rows(raw: DataFrame, source: str) -> DataFrame:
    """Return every raw row that cleaning drops, in full, with the first rejection ``reason`` that applies.

    The reasons are ``repeat``, ``missing_id``, ``repeated_key`` and ``invalid_amount``. Geolocation is not
    deduplicated, and its only reason is ``invalid_point``.
    """
    if source == "geolocation":
        return raw.filter(~get_source_rules(raw, source).has_values()).withColumn(
            "reason", lit("invalid_point")
        )
    if source in UNORDERED_SOURCES:
        return _find_rejected_by_count(raw.drop(LOAD_SEQ), source)
    return _find_rejected_by_load_order(raw, source)


def write_quarantine_tables(
    lake: Lake, raw: RawTables, sources: Sequence[str] = SOURCES
) -> dict[str, DataFrame]:
    """Overwrite each source's quarantine table and return the stored tables."""
    return run_concurrently(
        lake.spark,
        lambda source: lake.write(
            QUARANTINE, source, find_rejected_rows(raw(source), source)
        ),
        sources,
    )


def list_rejections(quarantine_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union quarantine tables into rows of table name, load sequence (if any), record ID and rejection reason."""
    return union_all(
        df.select(
            lit(source).alias("table_name"),
            (col(LOAD_SEQ) if LOAD_SEQ in df.columns else lit(None)).alias(LOAD_SEQ),
            col(SOURCE_COLUMNS[source][0]).alias("record_id"),
            "reason",
        )
        for source, df in quarantine_tables.items()
    )


def find_key_conflicts(raw: DataFrame, source: str) -> DataFrame:
    """Return the keys that have conflicting record versions in a source, with the columns that differ."""
    key, *value_columns = SOURCE_COLUMNS[source]
    duplicate_keys = raw.groupBy(key).count().filter("count > 1")
    versions = (
        semi_join(raw, duplicate_keys, key)
        .groupBy(key, *value_columns)
        .agg(
            count("*").alias("copies"),
            F.min(LOAD_SEQ).alias("first"),
            F.max(LOAD_SEQ).alias("last"),
        )
    )
    # Wrap values in a struct to make the comparison null-safe.
    differing_columns = (
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in sorted(value_columns)
    )
    conflicts = versions.groupBy(col(key).alias("record_id")).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.min("first").alias("first_seq"),
        F.max("last").alias("last_seq"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )
    return conflicts.filter("version_count > 1").select(
        lit(source).alias("table_name"), "*"
    )


def _find_rejected_by_load_order(raw: DataFrame, source: str) -> DataFrame:
    """Find rejected rows by joining on the unique load sequence, so a hot key is never shuffled to a single task."""
    rules = get_source_rules(raw, source)
    deduplicated_seqs = deduplicate_rows(raw, LOAD_SEQ).select(LOAD_SEQ)
    retained_seqs = (
        filter_required_ids(raw, source)
        .groupBy(rules.key)
        .agg(F.min(LOAD_SEQ).alias(LOAD_SEQ))
        if rules.key
        else deduplicated_seqs
    )
    rejected_df = raw.join(retained_seqs, LOAD_SEQ, "left_anti").join(
        deduplicated_seqs.withColumn("_original", lit(1)), LOAD_SEQ, "left"
    )
    reason = when(isnull("_original"), "repeat").otherwise(
        coalesce(rules.defect(), lit("repeated_key"))
    )
    return rejected_df.withColumn("reason", reason).drop("_original")


def _find_rejected_by_count(raw: DataFrame, source: str) -> DataFrame:
    """Validate one copy of each row and reject the rest as duplicates, since identical rows are indistinguishable."""
    row_counts = raw.groupBy(*map(column, raw.columns)).agg(count("*").alias("_copies"))
    rejection_reason = get_source_rules(raw, source).defect()
    reason_counts = stack(
        lit(2), lit("repeat"), col("_copies") - 1, rejection_reason, lit(1).cast("long")
    )
    labeled_df = row_counts.select(
        *map(column, raw.columns), reason_counts.alias("reason", "_rows")
    )
    return replicate(labeled_df.filter(isnotnull("reason")), "_rows")
