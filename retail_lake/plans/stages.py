"""The pipeline stages that populate a lake, and the builds that run them in sequence.

Stages share data only through stored tables, so each can be run independently and rerun. A stage overwrites all of
its tables unless given a subset, and returns the written tables.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from retail_lake.operators.lineage import materialize
from retail_lake.operators.screen import exceeds_broadcast_threshold
from retail_lake.plans import cleaning, model
from retail_lake.plans.ingest import MANIFEST, ingest_folder
from retail_lake.plans.reports import (
    REPORTS,
    TOP_SELLERS,
    Grain,
    Report,
    filter_top_seller_lines,
)
from retail_lake.plans.tables import RawTables, Tables, clean_table
from retail_lake.schemas import (
    CLEAN,
    MODEL,
    MODEL_TABLES,
    ORDER_CUSTOMERS,
    ORDER_PRODUCTS,
    RAW,
    REPORT,
    SALES,
    SOURCES,
)
from retail_lake.session import run_concurrently
from retail_lake.sources.lake import Lake

log = logging.getLogger(__name__)

LAYER_TABLES = {
    RAW: SOURCES,
    CLEAN: SOURCES,
    MODEL: MODEL_TABLES,
    REPORT: tuple(REPORTS),
}

# Exports exclude the model layer because it only joins tables from the clean layer.
EXPORTED_TABLES = {layer: LAYER_TABLES[layer] for layer in (RAW, CLEAN, REPORT)}


def copy_raw(
    lake: Lake, raw: RawTables, sources: Sequence[str] = SOURCES
) -> dict[str, DataFrame]:
    """Populate the raw layer from tables loaded elsewhere, instead of running the ingest stage."""
    return _store(lake, RAW, sources, raw)


def clean(
    lake: Lake, sources: Sequence[str] = SOURCES, raw: RawTables | None = None
) -> dict[str, DataFrame]:
    """Run the cleaning stage on the lake's raw layer or on the given raw tables."""
    raw = raw or lake.raw

    def build_table(source: str) -> DataFrame:
        raw_df = raw(source)
        if source in cleaning.PLAIN_SOURCES and exceeds_broadcast_threshold(raw_df):
            return cleaning.clean_rows_for_write(raw_df, source)
        return clean_table(source, raw_df, partial(lake.read, CLEAN))

    return _store(lake, CLEAN, sources, build_table, last="products")


def transform(lake: Lake, tables: Sequence[str] = MODEL_TABLES) -> dict[str, DataFrame]:
    """Run the transformation stage, building the model layer from the clean layer."""
    read_clean = partial(lake.read, CLEAN)
    read_model = partial(lake.read, MODEL)

    def build_table(table: str) -> DataFrame:
        if table == ORDER_CUSTOMERS:
            return model.with_customers(read_clean("orders"), read_clean("customers"))
        if table == ORDER_PRODUCTS:
            return model.build_lines_with_products(
                read_clean("order_items"), read_clean("products")
            )
        return model.sales(
            read_model(ORDER_PRODUCTS),
            read_model(ORDER_CUSTOMERS),
            read_clean("sellers"),
        )

    return _store(lake, MODEL, tables, build_table, last=SALES)


def report(
    lake: Lake, tables: Sequence[str] = LAYER_TABLES[REPORT]
) -> dict[str, DataFrame]:
    """Run the aggregation stage, building the report layer from the stored sales table."""
    sales = lake.read(MODEL, SALES)
    inputs = {Grain.LINE: sales, Grain.ORDER: model.order_sales(sales).drop("order_id")}
    if sum(REPORTS[table].grain is Grain.ORDER for table in tables) > 1:
        inputs[Grain.ORDER] = materialize(inputs[Grain.ORDER])

    def build_table(table: str) -> DataFrame:
        definition = REPORTS[table]
        return definition.compute(
            filter_top_seller_lines(sales)
            if definition is TOP_SELLERS
            else inputs[definition.grain]
        )

    return _store(lake, REPORT, tables, build_table)


def publish_report(lake: Lake, definition: Report, tables: Tables) -> DataFrame:
    """Compute a standard or custom report, overwrite its table, and return the written rows in report order."""
    report_df = definition.compute(
        tables.order_sales if definition.grain is Grain.ORDER else tables.order_products
    )
    return definition.sort(lake.write(REPORT, definition.table, report_df))


def refresh(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str,
    manifest: Mapping[str, str] = MANIFEST,
    row_limits: Mapping[str, int] | None = None,
    resume: bool = False,
) -> Lake:
    """Rebuild all four layers from a directory of CSV files. With ``resume``, finish an interrupted build."""
    lake = Lake(spark, lake_dir)

    def ingest(sources: Sequence[str]) -> None:
        ingest_folder(
            lake,
            source_dir,
            {source: manifest[source] for source in sources},
            row_limits,
        )

    _run_stages(
        lake,
        [Stage(RAW, tuple(manifest), ingest), *_get_post_ingest_stages(lake, lake.raw)],
        resume,
    )
    return lake


def build(lake: Lake, raw: RawTables | None = None, resume: bool = False) -> None:
    """Rebuild the lake like ``refresh``, starting from raw tables that are already loaded."""
    _run_stages(lake, _get_post_ingest_stages(lake, raw or lake.raw), resume)


class Stage(NamedTuple):
    """A layer, its tables, and the job that writes a given subset of them."""

    layer: str
    tables: Sequence[str]
    run: Callable[[Sequence[str]], object]


def _get_post_ingest_stages(lake: Lake, raw: RawTables) -> list[Stage]:
    jobs = {
        CLEAN: partial(clean, lake, raw=raw),
        MODEL: partial(transform, lake),
        REPORT: partial(report, lake),
    }
    return [Stage(layer, LAYER_TABLES[layer], job) for layer, job in jobs.items()]


def _run_stages(lake: Lake, stages: Sequence[Stage], resume: bool) -> None:
    """Run the stages in order. On resume, skip completed tables no older than the build or any upstream layer."""
    if not resume:
        lake.start_build()
    min_build_id = max(lake.last_build(), 1)
    for layer, tables, run in stages:
        pending = [
            table
            for table in tables
            if not resume or lake.written_by(layer, table) < min_build_id
        ]
        log.info("%s layer: %d of %d tables to store", layer, len(pending), len(tables))
        if pending:
            run(pending)
        min_build_id = max(
            [min_build_id, *(lake.written_by(layer, table) for table in tables)]
        )


def _store(
    lake: Lake,
    layer: str,
    tables: Sequence[str],
    build_table: Callable[[str], DataFrame],
    last: str | None = None,
) -> dict[str, DataFrame]:
    """Write the tables concurrently, except ``last``, which is written afterwards as it depends on some of them."""

    def write(table: str) -> DataFrame:
        return lake.write(layer, table, build_table(table))

    written_dfs = run_concurrently(
        lake.spark, write, [table for table in tables if table != last]
    )
    return written_dfs | ({last: write(last)} if last in tables else {})
