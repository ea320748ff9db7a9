"""Summary metrics for each pipeline stage, computed from the stored tables.

Metrics use aggregations rather than accumulators, which double-count when a lost task is retried.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from retail_lake.functions.numbers import or_zero, sum_or_zero
from retail_lake.operators.frames import column, create_small_dataframe, union_all
from retail_lake.operators.profile import count_values
from retail_lake.plans.cleaning import deduplicate_raw_rows
from retail_lake.plans.ingest import map_extra_columns
from retail_lake.plans.model import resolve_dimension_names
from retail_lake.plans.reports import REPORTS
from retail_lake.plans.rules import get_source_rules
from retail_lake.plans.stages import LAYER_TABLES
from retail_lake.plans.tables import RawTables
from retail_lake.schemas import (
    CLEAN,
    LOAD_SEQ,
    MODEL,
    ORDER_CUSTOMERS,
    ORDER_PRODUCTS,
    PERSON,
    RAW,
    REPORT,
    SALES,
    SOURCE_COLUMNS,
    SOURCES,
)
from retail_lake.session import run_concurrently
from retail_lake.sources.lake import Lake

# The monetary column summed to reconcile each table with its upstream and downstream tables.
MONEY_COLUMNS = {
    (CLEAN, "order_items"): "price",
    (CLEAN, "payments"): "payment_value",
    (MODEL, ORDER_PRODUCTS): "total_precio",
    (MODEL, SALES): "total_precio",
} | {(REPORT, table): report.amount for table, report in REPORTS.items()}


def ingest_summary(lake: Lake, file_counts: Mapping[str, int]) -> DataFrame:
    """Return file, row, null, distinct value and character counts for each column of each loaded source."""
    raw_tables = {
        source: lake.raw(source).select(*SOURCE_COLUMNS[source])
        for source in SOURCES
        if source in file_counts
    }
    frequency = col("copies")
    column_stats = (
        count_values(lake.spark, raw_tables)
        .groupBy(col("table_name").alias("dataset"), "column_name")
        .agg(
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(when(isnull("value"), frequency)).alias("null_count"),
            count("value").alias("distinct_count"),
            sum_or_zero(length("value") * frequency).alias("char_count"),
        )
    )
    file_counts_df = broadcast(
        create_small_dataframe(
            lake.spark, file_counts.items(), "dataset string, file_count long"
        )
    )
    return column_stats.join(file_counts_df, "dataset").select(
        "dataset", "column_name", "file_count", *column_stats.columns[2:]
    )


def cleaning_summary(
    raw: RawTables, clean_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return raw, clean and dropped row counts per source, attributing each dropped row to its first failed check."""
    spark = next(iter(clean_tables.values())).sparkSession
    # A placeholder row with a null step keeps empty sources in the result.
    table_names_df = create_small_dataframe(
        spark, zip(clean_tables), "table_name string"
    )
    steps = union_all(
        [
            table_names_df,
            *(
                _label_rows_by_step(source, raw(source), clean_df)
                for source, clean_df in clean_tables.items()
            ),
        ]
    )

    def step_row_count(*step_names: str) -> Column:
        return sum_or_zero(when(col("step").isin(*step_names), col("count")))

    counts = steps.groupBy("table_name", "step").count()
    return counts.groupBy("table_name").agg(
        step_row_count("raw").alias("raw_rows"),
        (
            step_row_count("raw")
            - step_row_count("missing_id", "invalid_amount", "accepted")
        ).alias("repeated_rows"),
        step_row_count("missing_id").alias("missing_id_rows"),
        (step_row_count("accepted") - step_row_count("clean")).alias(
            "repeated_key_rows"
        ),
        step_row_count("invalid_amount").alias("invalid_rows"),
        step_row_count("clean").alias("clean_rows"),
    )


def cleaning_counts(
    raw: DataFrame, clean_df: DataFrame, source: str
) -> tuple[int, int, int]:
    """The rows of one source that were read, written, and rejected for an invalid value. Only those are shuffled."""
    invalid_df = raw.filter(get_source_rules(raw, source).defect() == "invalid_amount")
    tables = (
        raw,
        clean_df,
        invalid_df if source == "geolocation" else deduplicate_raw_rows(invalid_df),
    )
    tagged_df = union_all(
        table.select(lit(index).alias("table_no")) for index, table in enumerate(tables)
    )
    return tuple(
        tagged_df.agg(
            *(count_if(col("table_no") == index) for index in range(len(tables)))
        ).first()
    )


def model_summary(model_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, order, unit, revenue, freight and buyer totals per model table; null where the column is absent."""

    def summarize_table(table: str, df: DataFrame) -> DataFrame:
        metrics = {
            "order_id": count_distinct("order_id").alias("order_count"),
            "cantidad": sum_or_zero("cantidad").alias("units"),
            "total_precio": sum_or_zero("total_precio").alias("revenue"),
            "freight_total": sum_or_zero("freight_total").alias("freight"),
            PERSON: count_distinct(PERSON).alias("buyer_count"),
        }
        available_metrics = (
            metric for name, metric in metrics.items() if name in df.columns
        )
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            *available_metrics,
        )

    summaries = union_all(
        summarize_table(table, df) for table, df in model_tables.items()
    )
    return summaries.select(
        "table_name",
        "row_count",
        "order_count",
        "units",
        "revenue",
        "freight",
        "buyer_count",
    )


def build_inventory(
    lake: Lake, layers: Mapping[str, Iterable[str]] = LAYER_TABLES
) -> DataFrame:
    """List each table in ``layers`` with its row count, monetary total (if any) and the run that wrote it."""

    def summarize_table(table_key: tuple[str, str]) -> DataFrame:
        layer, table = table_key
        amount = (
            sum_or_zero(MONEY_COLUMNS[table_key])
            if table_key in MONEY_COLUMNS
            else lit(None).cast("double")
        )
        return lake.read(layer, table).agg(
            lit(layer).alias("layer"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            amount.alias("amount"),
            lit(lake.written_by(layer, table)).alias("written_by"),
        )

    summaries = run_concurrently(
        lake.spark, summarize_table, _table_names(layers)
    ).values()
    schema = (
        "layer string, table_name string, row_count long, amount double, written_by int"
    )
    return union_all([create_small_dataframe(lake.spark, [], schema), *summaries])


def profile_columns(
    lake: Lake, layers: Mapping[str, Iterable[str]] = LAYER_TABLES
) -> DataFrame:
    """Profile each column in ``layers``: row and null counts plus, by type, character count, sum or latest timestamp.

    For raw tables, only the columns in the source schema are profiled.
    """

    def build_column_stats(name: str, data_type: str) -> Column:
        def value_if_type(*types: str) -> Column:
            return (column(name) if data_type in types else lit(None)).cast(types[0])

        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(column(name).isNull()).alias("null_count"),
            F.sum(length(value_if_type("string"))).alias("char_count"),
            F.sum(value_if_type("double", "bigint")).alias("total"),
            F.max(value_if_type("timestamp_ntz")).alias("latest"),
        )

    def profile_table(table_key: tuple[str, str]) -> DataFrame:
        layer, table = table_key
        df = (
            lake.raw(table).select(*SOURCE_COLUMNS[table])
            if layer == RAW
            else lake.read(layer, table)
        )
        stats_df = df.agg(
            array(*(build_column_stats(*field) for field in df.dtypes)).alias("columns")
        )
        return stats_df.select(
            lit(layer).alias("layer"), lit(table).alias("table_name"), inline("columns")
        )

    return union_all(
        run_concurrently(lake.spark, profile_table, _table_names(layers)).values()
    )


def profile_tables(lake: Lake) -> DataFrame:
    """Return the row count, monetary total, null count and character count of each table in all four layers."""
    is_money_column = concat_ws("/", "layer", "table_name", "column_name").isin(
        ["/".join([*table_key, name]) for table_key, name in MONEY_COLUMNS.items()]
    )
    by_table = profile_columns(lake).groupBy("layer", "table_name", "row_count")
    amount = F.sum(when(is_money_column, or_zero("total"))).alias("amount")
    return by_table.agg(
        amount,
        *(sum_or_zero(name).alias(name) for name in ("null_count", "char_count")),
    )


def extra_column_summary(
    lake: Lake, header_names: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return row, non-null and distinct counts for populated extra header columns in raw, clean and model tables."""
    model_renames = {
        "orders": {ORDER_CUSTOMERS: {}},
        "customers": {
            ORDER_CUSTOMERS: resolve_dimension_names(
                lake.raw("orders"), lake.raw("customers"), "customer"
            )
        },
        "products": {ORDER_PRODUCTS: {}, SALES: {}},
    }

    def unpivot_columns(
        layer: str, table: str, source: str, columns: Mapping[str, str]
    ) -> DataFrame:
        values = map_from_arrays(
            lit(list(columns)), array(*map(column, columns.values()))
        )
        return lake.read(layer, table).select(
            *map(lit, (layer, table, source)), explode(values)
        )

    group_keys = ("layer", "table_name", "dataset", "column_name")
    dfs = [
        create_small_dataframe(
            lake.spark,
            [],
            ", ".join(f"{name} string" for name in (*group_keys, "value")),
        )
    ]
    for source, names in header_names.items():
        if extra_columns := map_extra_columns(source, names):
            layers = [RAW] if source == "geolocation" else [RAW, CLEAN]
            dfs += [
                unpivot_columns(layer, source, source, extra_columns)
                for layer in layers
            ]
            for table, renames in model_renames.get(source, {}).items():
                dfs.append(
                    unpivot_columns(
                        MODEL,
                        table,
                        source,
                        {
                            name: renames.get(raw_name, raw_name)
                            for name, raw_name in extra_columns.items()
                        },
                    )
                )
    return (
        union_all(df.toDF(*group_keys, "value") for df in dfs)
        .groupBy(*group_keys)
        .agg(count("*"), count("value"), count_distinct("value"))
        .toDF(*group_keys, "row_count", "filled_count", "distinct_count")
        .filter("filled_count > 0")
    )


def _table_names(layers: Mapping[str, Iterable[str]]) -> list[tuple[str, str]]:
    return [(layer, table) for layer, tables in layers.items() for table in tables]


def _label_rows_by_step(source: str, raw: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Emit a ``step`` label for each raw row, each clean row and each distinct raw row's validation result."""
    rules = get_source_rules(raw, source)
    validation_result = coalesce(rules.defect(), lit("accepted"))
    steps = [(raw, lit("raw")), (clean_df, lit("clean"))]
    if source == "geolocation":
        steps.append((raw, validation_result))
    elif rules.key:
        hashed_df = raw.select(
            validation_result.alias("verdict"), *_row_hash(raw.drop(LOAD_SEQ))
        )
        steps.append((hashed_df.distinct(), col("verdict")))
    else:
        # Every accepted distinct row is a clean row, so only the few rejected rows need deduplicating again.
        steps += [
            (
                deduplicate_raw_rows(raw.filter(rules.defect().isNotNull())),
                validation_result,
            ),
            (clean_df, lit("accepted")),
        ]
    return union_all(
        df.select(lit(source).alias("table_name"), step.alias("step"))
        for df, step in steps
    )


def _row_hash(df: DataFrame) -> list[Column]:
    """Build a 128-bit hash to shuffle in place of the full row. Includes null flags because xxhash64 skips nulls."""
    values = list(map(column, df.columns))
    return [
        xxhash64(lit(seed), *map(isnull, values), *values).alias(f"digest_{seed}")
        for seed in range(2)
    ]
