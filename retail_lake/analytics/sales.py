"""Sales aggregations by period, state, category and payment type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from retail_lake.functions.numbers import or_zero, sum_or_zero
from retail_lake.functions.times import day_of, elapsed, month_key
from retail_lake.operators.joins import lookup_join
from retail_lake.plans.model import is_late, with_month
from retail_lake.schemas import CATEGORY, DELIVERED, PERSON, PURCHASED

DAYS_PER_WEEK = 7
REVERSED_STATUSES = ("canceled", "returned")
PERCENTS = (25, 50, 75, 90, 99)
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of revenue, units and exact distinct order counts by month, customer state and category.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for category. An order
    has one month and one state, so only the category needs a distinct count. This expands the input 2x instead of 8x.
    """
    month_state_keys = ("anio_mes", "customer_state")
    order_keys = ("order_id", *month_state_keys)
    sum_exprs = (F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    order_lines = sales.withColumnsRenamed(
        {CATEGORY: "category", "total_precio": "revenue", "cantidad": "units"}
    )
    base_totals = (
        order_lines.groupingSets(
            [[*order_keys, "category"], order_keys], *order_keys, "category"
        )
        .agg(grouping("category").alias("all_categories"), *sum_exprs)
        .groupBy(*month_state_keys, "category", "all_categories")
        .agg(*sum_exprs, count("*").alias("order_count"))
    )
    category_keys = ("category", "all_categories")
    grouping_sets = [
        (*keys, *category_keys)
        for keys in (month_state_keys, month_state_keys[:1], month_state_keys[1:], ())
    ]
    rollup_level = (
        4 * grouping("anio_mes")
        + 2 * grouping("customer_state")
        + col("all_categories")
    )
    totals = base_totals.groupingSets(
        grouping_sets, *month_state_keys, *category_keys
    ).agg(
        rollup_level.cast("int").alias("rollup_level"),
        *sum_exprs,
        F.sum("order_count").alias("order_count"),
    )
    return totals.select(
        "rollup_level", *month_state_keys, "category", "revenue", "units", "order_count"
    )


def compute_daily_trend(order_sales: DataFrame) -> DataFrame:
    """Compute daily revenue per customer state, with a 7-day rolling sum, a running total and a 7-day lag."""
    daily_sales = order_sales.groupBy(
        "customer_state", day_of(PURCHASED).alias("sale_day")
    ).agg(F.sum("total_precio").alias("revenue"), count("*").alias("order_count"))
    # Each state has one row per day, so the window partitions stay small.
    state_window = Window.partitionBy("customer_state").orderBy(unix_date("sale_day"))
    window_frames = {
        "revenue_7d": (1 - DAYS_PER_WEEK, 0),
        "revenue_to_date": (Window.unboundedPreceding, 0),
        "revenue_week_before": (-DAYS_PER_WEEK, -DAYS_PER_WEEK),
    }
    return daily_sales.dropna(subset="sale_day").withColumns(
        {
            name: F.sum("revenue").over(state_window.rangeBetween(*bounds))
            for name, bounds in window_frames.items()
        }
    )


def compute_net_revenue(order_sales: DataFrame) -> DataFrame:
    """Compute monthly gross, canceled, returned and net revenue. Gross revenue matches the reports."""
    status = col("order_status")
    order_value = col("total_precio")
    is_not_reversed = status.isNull() | ~status.isin(*REVERSED_STATUSES)
    return order_sales.groupBy("anio_mes").agg(
        sum_or_zero(order_value).alias("gross_revenue"),
        *(
            sum_or_zero(when(status == reversal, order_value)).alias(
                f"{reversal}_revenue"
            )
            for reversal in REVERSED_STATUSES
        ),
        sum_or_zero(when(is_not_reversed, order_value)).alias("net_revenue"),
        count_if(is_not_reversed).alias("net_orders"),
    )


def decompose_revenue_changes(sales: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change into additive volume, price, entry and exit effects.

    Products sold in both months contribute a volume effect (at the previous price) and a mean price effect. Other
    products contribute their full revenue as an entry or exit effect. A month without sales is included if it follows
    a month with sales and precedes the last such month, so the changes sum to the last month's revenue.
    """
    month = trunc(day_of(PURCHASED), "month").alias("month")
    product_sales = sales.groupBy("product_id", month).agg(
        F.sum("total_precio").alias("revenue"), F.sum("cantidad").alias("units")
    )
    # Emit each product-month twice: for its own month and as the next month's baseline.
    month_over_month = (
        product_sales.withColumn("lag", explode(lit([0, 1])))
        .groupBy("product_id", add_months("month", "lag").alias("month"))
        .agg(
            *(
                sum_or_zero(when(col("lag") == lag, col(name))).alias(prefix + name)
                for lag, prefix in enumerate(("", "previous_"))
                for name in ("revenue", "units")
            )
        )
    )
    units = col("units")
    previous_units = col("previous_units")
    revenue_at_previous_price = when(
        units > 0, try_divide("previous_revenue", previous_units) * units
    )
    monthly_effects = month_over_month.groupBy(
        month_key("month").alias("anio_mes")
    ).agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("units", "revenue", "previous_units", "previous_revenue")
        ),
        sum_or_zero(revenue_at_previous_price - col("previous_revenue")).alias(
            "volume_effect"
        ),
        sum_or_zero(col("revenue") - revenue_at_previous_price).alias("price_effect"),
        sum_or_zero(when(previous_units == 0, col("revenue"))).alias("entry_effect"),
        sum_or_zero(when(units == 0, -col("previous_revenue"))).alias("exit_effect"),
    )
    # There is only one row per month, so the window partition stays small.
    last_sales_month = F.max(when(units > 0, col("anio_mes"))).over(
        Window.partitionBy(isnull("anio_mes"))
    )
    is_listed = (col("anio_mes") <= last_sales_month) & (units + previous_units > 0)
    return (
        monthly_effects.withColumn("is_listed", is_listed)
        .filter("is_listed")
        .drop("is_listed", "previous_units")
    )


def estimate_order_value_quantiles(
    order_sales: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate order value percentiles per customer state using a mergeable quantile sketch."""
    quantiles = percentile_approx(
        "total_precio", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    state_quantiles = order_sales.groupBy("customer_state").agg(
        count("*").alias("order_count"),
        map_from_arrays(lit(list(percentiles)), quantiles).alias("values"),
    )
    exploded = state_quantiles.select(
        "*", explode("values").alias("percent", "approx_value")
    )
    return exploded.select("customer_state", "percent", "order_count", "approx_value")


def summarize_payment_types(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate counts, amount, monthly share and mean installments by purchase month and payment type."""
    payments_with_month = lookup_join(
        payments, with_month(orders).select("order_id", "anio_mes"), "order_id"
    )
    payment_mix = payments_with_month.groupBy("anio_mes", "payment_type").agg(
        count("*").alias("payment_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("payment_value").alias("amount"),
        avg("payment_installments").alias("mean_installments"),
    )
    # Each window partition has only one row per payment type.
    month_share = try_divide(
        "amount", F.sum("amount").over(Window.partitionBy("anio_mes"))
    )
    return payment_mix.select(
        *payment_mix.columns[:-1], month_share.alias("month_share"), "mean_installments"
    )


def summarize_orders(
    order_customers: DataFrame,
    order_lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one denormalized row per order, pre-aggregating items, payments and reviews to avoid join fan-out."""
    item_summary = order_lines.groupBy("order_id").agg(
        F.sum("cantidad").alias("units"),
        F.sum("total_precio").alias("revenue"),
        F.sum("freight_total").alias("freight"),
        count_distinct("seller_id").alias("seller_count"),
    )
    payment_summary = payments.groupBy("order_id").agg(
        count("*").alias("payment_count"), F.sum("payment_value").alias("paid")
    )

    answered_at = col("review_answer_timestamp")
    latest_first = struct(
        answered_at.isNull(),
        lit("2000-01-01").cast("timestamp_ntz") - answered_at,
        "review_id",
    )
    review_summary = reviews.groupBy("order_id").agg(
        count("*").alias("review_count"),
        min_by("review_score", when(isnotnull("review_score"), latest_first)).alias(
            "last_score"
        ),
    )

    enriched_orders = order_customers
    for summary in (item_summary, payment_summary, review_summary):
        enriched_orders = enriched_orders.join(summary, "order_id", "left")
    metric_columns = (
        "units",
        "revenue",
        "freight",
        "seller_count",
        "payment_count",
        "paid",
        "review_count",
    )
    return enriched_orders.select(
        "order_id",
        "order_status",
        PERSON,
        *(or_zero(name).alias(name) for name in metric_columns),
        "last_score",
        elapsed(PURCHASED, DELIVERED).alias("delivery_days"),
        is_late().alias("is_late"),
    )
