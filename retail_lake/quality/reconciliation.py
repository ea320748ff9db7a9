"""Reconcile raw item prices with reported revenue, and billed amounts with payments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from retail_lake.functions.numbers import (
    round_for_comparison,
    or_zero,
    parse_double,
    sum_or_zero,
)
from retail_lake.operators.frames import column, union_all
from retail_lake.plans.rules import get_source_rules
from retail_lake.schemas import LOAD_SEQ, PURCHASED

# Billed and paid amounts match if they differ by less than half a cent.
TOLERANCE = 0.005


def reconcile_revenue_stages(
    raw_items: DataFrame, order_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the row count, order count and total amount at each stage from raw items to dated sales."""
    rules = get_source_rules(raw_items, "order_items")
    one = lit(1)
    distinct_items = raw_items.groupBy(
        *map(column, raw_items.drop(LOAD_SEQ).columns)
    ).agg(count("*").alias("copies"))
    item_counts = distinct_items.select(
        "order_id",
        parse_double(col("price")).alias("amount"),
        col("copies").alias("raw"),
        one.alias("distinct"),
        when(rules.has_ids(), one).alias("with_ids"),
        when(rules.defect().isNull(), one).alias("clean"),
    )
    item_stages = item_counts.columns[2:]
    items_by_order = item_counts.groupBy("order_id").agg(
        *(
            _metrics_struct(F.sum(stage), F.sum(col(stage) * col("amount"))).alias(
                stage
            )
            for stage in item_stages
        )
    )

    lines_by_order = order_lines.groupBy("order_id").agg(
        _metrics_struct(count("*"), F.sum("total_precio")).alias("fact")
    )
    line_stages = {
        "fact": col("fact"),
        "dated": when(isnotnull(PURCHASED), col("fact")),
    }
    return _stage_totals(
        items_by_order, {stage: col(stage) for stage in item_stages}
    ).union(_stage_totals(lines_by_order.join(orders, "order_id", "left"), line_stages))


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the billed amount (price plus freight), paid amount and match status per order with items or payments."""
    charges = items.select(
        "order_id", (col("price") + or_zero("freight_value")).alias("billed")
    )
    ledger = union_all(
        [charges, payments.select("order_id", col("payment_value").alias("paid"))]
    )
    balances = ledger.groupBy("order_id").agg(
        F.sum("billed").alias("billed"),
        F.sum("paid").alias("paid"),
        count("paid").alias("payment_count"),
    )
    payment_diff = round_for_comparison(col("paid") - col("billed"))
    status = (
        when(isnull("billed"), "no_items")
        .when(isnull("paid"), "unpaid")
        .when(F.abs(payment_diff) < TOLERANCE, "matched")
        .when(payment_diff > 0, "overpaid")
        .otherwise("underpaid")
    )
    return balances.withColumn("status", status)


def _metrics_struct(row_count: Column, amount: Column) -> Column:
    return struct(row_count.alias("rows"), amount.alias("amount"))


def _stage_totals(order_metrics: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Aggregate per-order stage metrics and unpivot them to one row per stage."""
    totals = (
        struct(
            lit(stage).alias("stage"),
            sum_or_zero(metrics["rows"]).alias("row_count"),
            count(when(metrics["rows"] > 0, col("order_id"))).alias("order_count"),
            sum_or_zero(metrics["amount"]).alias("amount"),
        )
        for stage, metrics in stages.items()
    )
    return order_metrics.agg(array(*totals).alias("stages")).select(inline("stages"))
