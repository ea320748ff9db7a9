"""Sales reports maintained incrementally from a stream of order items, one row per unit sold.

The state store identifies new units, order lines and orders, so each batch applies only their deltas. A line's total
is its mean price times its count of numbered units (those with an ``order_item_id``). This is additive unless a unit
has no id, so previous sums are read from the journal only for existing lines that contain such a unit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from retail_lake.functions.numbers import or_zero
from retail_lake.functions.times import day_of, month_key
from retail_lake.operators.frames import column, union_all
from retail_lake.operators.joins import semi_join
from retail_lake.plans import cleaning
from retail_lake.plans.reports import SALES_BY_MONTH, TOP_SELLERS
from retail_lake.plans.rules import get_source_rules
from retail_lake.schemas import CLEAN, LINE_KEY, LOAD_SEQ, PURCHASED, REPORT, STATE
from retail_lake.sources.lake import Lake
from retail_lake.sources.storage import escape_glob
from retail_lake.streaming.journal import Journal
from retail_lake.streaming.runner import (
    add_to_totals,
    is_new,
    with_batch_mark,
    read_stream,
    start,
    materialize_batch,
    sum_by_key,
)

UNIT_KEY = (*LINE_KEY, "unit")
LINE_SUMS = ("prices", "units", "numbered")


def track_monthly_sales(
    raw_items: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Overwrite the monthly sales report after every batch.

    The clean orders table must be complete when the job first starts, as order dates are loaded into state only once.
    """
    name = "monthly_sales"
    dates_table = "monthly_sales_orders"
    if not lake.has(STATE, dates_table):
        lake.write(
            STATE,
            dates_table,
            lake.read(CLEAN, "orders").select(
                "order_id", day_of(PURCHASED).alias("day")
            ),
        )
    order_dates_df = read_stream(
        raw_items.sparkSession,
        escape_glob(lake.path(STATE, dates_table)),
        "order_id string, day date",
    )
    events_df = union_all(
        [
            _build_keyed_events(raw_items, ["order_id"]),
            order_dates_df.withColumn("level", lit("order")),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialize_batch(lake, name, batch_df)
        order_deltas_df = sum_by_key(
            _compute_deltas(lake, name, staged_df, batch_id).drop(
                "seller_id", "unidades"
            ),
            "order_id",
        )
        months_df = staged_df.filter("level = 'order'").select(
            "order_id", month_key("day").alias("anio_mes")
        )
        totals_df = add_to_totals(
            lake,
            name,
            order_deltas_df.join(months_df, "order_id").drop("order_id"),
            "anio_mes",
            batch_id,
        )
        lake.write(REPORT, SALES_BY_MONTH.table, totals_df)

    return start(
        _aggregate_state(events_df, F.max("day").alias("day")).filter(
            "is_new IS NOT NULL"
        ),
        lake,
        name,
        process_batch,
        interval,
    )


def track_top_sellers(
    raw_items: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Overwrite the top sellers report after every batch. Sales are tracked for all sellers, not just the top N."""
    name = "top_sellers"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        line_deltas_df = _compute_deltas(
            lake, name, materialize_batch(lake, name, batch_df), batch_id
        )
        deltas_df = materialize_batch(
            lake,
            f"{name}_sales",
            sum_by_key(line_deltas_df.drop("order_id"), "seller_id"),
        )
        journal = Journal(lake, f"{name}_sales", ["seller_id"], batch_id)
        journal.add(deltas_df)
        # A seller with no updates in this batch can enter the top N only if a current top seller's revenue decreases.
        top_df = (
            lake.read(REPORT, TOP_SELLERS.table) if batch_id else deltas_df.limit(0)
        )
        no_top_decrease = semi_join(
            deltas_df.filter("total_ventas < 0"), top_df, "seller_id"
        ).isEmpty()
        totals_df = sum_by_key(
            deltas_df.union(
                journal.earlier(deltas_df.union(top_df) if no_top_decrease else None)
            ),
            "seller_id",
        )
        lake.write(
            REPORT,
            TOP_SELLERS.table,
            TOP_SELLERS.sort(totals_df).limit(TOP_SELLERS.limit),
        )

    return start(
        _aggregate_state(_build_keyed_events(raw_items, ["order_id", "seller_id"])),
        lake,
        name,
        process_batch,
        interval,
    )


def _build_keyed_events(raw_items: DataFrame, order_key: Sequence[str]) -> DataFrame:
    """Explode each valid raw row into three events, keyed by unit (its exact raw values), order line and order."""
    rules = get_source_rules(raw_items, "order_items")
    keys_by_level = {"unit": UNIT_KEY, "line": LINE_KEY, "order": order_key}
    items_df = cleaning.filter_valid_rows(raw_items, "order_items").select(
        *LINE_KEY,
        struct(*map(column, raw_items.drop(LOAD_SEQ, *LINE_KEY).columns)).alias("unit"),
        rules.read("price").alias("price"),
        rules.read("order_item_id").isNotNull().alias("numbered"),
    )
    levels_by_column = {
        name: [level for level in keys_by_level if name in keys_by_level[level]]
        for name in UNIT_KEY
    }
    key_columns = {
        name: when(col("level").isin(levels_by_column[name]), col(name))
        for name in UNIT_KEY
    }
    return (
        with_batch_mark(items_df)
        .withColumn("level", explode(lit(list(keys_by_level))))
        .withColumns(key_columns)
    )


def _aggregate_state(events_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the state of each unit, line and order in a batch. Duplicate rows do not affect the result."""
    base_aggs = F.max("price").alias("price"), bool_and("numbered").alias("numbered")
    return events_df.groupBy("level", *UNIT_KEY).agg(is_new(), *base_aggs, *extra_aggs)


def _compute_deltas(
    lake: Lake, name: str, state_df: DataFrame, batch_id: int
) -> DataFrame:
    """Compute a batch's revenue and unit deltas per order line, and its order count delta per order."""
    new_units_by_line = state_df.filter("level = 'unit' AND is_new").groupBy(*LINE_KEY)
    added_df = new_units_by_line.agg(
        F.sum("price"), count("*"), count_if("numbered")
    ).toDF(*LINE_KEY, *LINE_SUMS)
    journal = Journal(lake, f"{name}_lines", LINE_KEY, batch_id)
    journal.add(added_df)
    previous_df = journal.earlier(
        state_df.filter("level = 'line' AND NOT is_new AND NOT numbered")
    )

    def compute_line_total(condition: Column) -> Column:
        price_sum, unit_count, numbered_count = (
            F.sum(when(condition, col(col_name))) for col_name in LINE_SUMS
        )
        return or_zero(price_sum / unit_count * numbered_count)

    is_added = col("is_added")
    partial_sums_df = added_df.withColumn("is_added", lit(True)).union(
        previous_df.withColumn("is_added", lit(False))
    )
    line_deltas_df = partial_sums_df.groupBy(*LINE_KEY).agg(
        (compute_line_total(lit(True)) - compute_line_total(~is_added)).alias(
            "total_ventas"
        ),
        F.sum(when(is_added, col("numbered")).otherwise(0)).alias("unidades"),
    )
    order_deltas_df = state_df.filter("level = 'order'").select(
        *LINE_KEY, col("is_new").cast("long").alias("num_pedidos")
    )
    return union_all([line_deltas_df, order_deltas_df]).drop("product_id")
