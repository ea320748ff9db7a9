"""Lossless export and restore of lake tables as JSON Lines.

An export contains ``<layer>/<table>`` folders and a ``manifest`` with each table's schema and document count. The
manifest is written last, so an interrupted export cannot be restored. Timestamps use the Extended JSON format
``{"$date": "<ISO 8601>Z"}`` so that document stores can import them.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import concat, lit, struct, translate, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from retail_lake.operators.frames import column, create_small_dataframe
from retail_lake.session import run_concurrently
from retail_lake.sources.lake import Lake
from retail_lake.sources.storage import escape_glob, find_paths

MANIFEST = "manifest"
MANIFEST_SCHEMA = "layer string, table_name string, document_count long, columns string"
DATE = "$date"


class DamagedExport(ValueError):
    """Raised when an export is incomplete or its document counts do not match the manifest."""


def export_lake(
    lake: Lake,
    export_dir: str,
    tables_by_layer: Mapping[str, Iterable[str]],
    compression: str | None = None,
) -> None:
    """Export the given tables to a new folder, including null fields.

    Field names repeat in every document, so a ``compression`` codec such as gzip greatly reduces the output size.
    """

    def export_table(table_id: tuple[str, str]) -> tuple:
        df = lake.read(*table_id)
        documents_df = df.withColumns(
            {
                col_name: _to_extended_json_date(column(col_name))
                for col_name in _time_columns(df.schema)
            }
        )
        documents_df.write.json(
            "/".join([export_dir, *table_id]),
            compression=compression,
            ignoreNullFields=False,
        )
        return *table_id, df.count(), df.schema.json()

    entries = run_concurrently(
        lake.spark,
        export_table,
        [
            (layer, table)
            for layer in tables_by_layer
            for table in tables_by_layer[layer]
        ],
    )
    create_small_dataframe(lake.spark, entries.values(), MANIFEST_SCHEMA).coalesce(
        1
    ).write.json(f"{export_dir}/{MANIFEST}")


def restore_lake(export_dir: str, lake: Lake) -> dict[str, list[str]]:
    """Validate document counts, then restore all exported tables to the lake and return their names by layer."""

    def read_json(relative_path: str, schema: StructType | str) -> DataFrame:
        return lake.spark.read.json(
            escape_glob(f"{export_dir}/{relative_path}"), schema, mode="FAILFAST"
        )

    def validate_count(entry: Row) -> None:
        relative_path = f"{entry.layer}/{entry.table_name}"
        if (
            actual_count := lake.spark.read.text(
                escape_glob(f"{export_dir}/{relative_path}")
            ).count()
        ) != entry.document_count:
            raise DamagedExport(
                f"{export_dir}/{relative_path} holds {actual_count} documents instead of {entry.document_count}."
            )

    def restore_table(entry: Row) -> None:
        schema = StructType.fromJson(json.loads(entry.columns))
        date_struct = StructType().add(DATE, StringType())
        timestamp_cols = _time_columns(schema)
        export_schema = StructType(
            [
                (
                    StructField(field.name, date_struct)
                    if field.name in timestamp_cols
                    else field
                )
                for field in schema
            ]
        )
        timestamp_casts = {
            col_name: column(col_name)[DATE].cast("timestamp_ntz")
            for col_name in timestamp_cols
        }
        lake.write(
            entry.layer,
            entry.table_name,
            read_json("/".join(entry[:2]), export_schema).withColumns(timestamp_casts),
        )

    if not find_paths(lake.spark, export_dir, f"{MANIFEST}/part-*"):
        raise DamagedExport(
            f"{export_dir} has no manifest, so it is not a finished export."
        )
    entries = read_json(MANIFEST, MANIFEST_SCHEMA).collect()
    for step in (validate_count, restore_table):
        run_concurrently(lake.spark, step, entries)
    return {
        layer: [entry.table_name for entry in entries if entry.layer == layer]
        for layer, *_ in entries
    }


def _time_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TimestampNTZType()]


def _to_extended_json_date(timestamp: Column) -> Column:
    """Encode a timestamp as Extended JSON. Uses a cast because ``date_format`` applies the session time zone."""
    iso_string = concat(translate(timestamp.cast("string"), " ", "T"), lit("Z"))
    return when(timestamp.isNotNull(), struct(iso_string.alias(DATE)))
