"""Delivery time, order backlog and seller performance metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from retail_lake.functions.numbers import or_zero, sum_or_zero
from retail_lake.functions.times import day_of, elapsed, month_key
from retail_lake.operators.frames import union_all
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize
from retail_lake.operators.ranking import MEDIAN, exact_quantiles, with_running_totals
from retail_lake.plans.model import is_late, order_lines
from retail_lake.schemas import DELIVERED, ESTIMATED, PURCHASED, SHIPPED

RECENT_DAYS = 90
SELLER_HISTORY_KEY = ("order_id", "seller_id", "purchased")
SELLER_HISTORY_METRICS = (
    "prior_orders",
    "recent_deliveries",
    "recent_late",
    "prior_reviews",
    "stars",
)


def summarize_delivery_times(order_customers: DataFrame) -> DataFrame:
    """Compute total and late deliveries and the mean, exact median and p90 delivery days per state and month."""
    group_cols = ["customer_state", "anio_mes"]
    durations = order_customers.select(
        "customer_state",
        month_key(PURCHASED).alias("anio_mes"),
        elapsed(PURCHASED, DELIVERED).alias("days"),
        is_late().alias("is_late"),
    )
    deliveries = materialize(durations).filter("days >= 0")
    totals = deliveries.groupBy(*group_cols).agg(
        count_if("is_late").alias("late_count"), avg("days").alias("mean_days")
    )
    quantiles = exact_quantiles(
        deliveries, group_cols, "days", {"median_days": MEDIAN, "p90_days": (9, 10)}
    )
    combined = union_all(
        [totals, quantiles.withColumnRenamed("value_count", "delivery_count")]
    )
    metric_cols = (
        "delivery_count",
        "late_count",
        "mean_days",
        "median_days",
        "p90_days",
    )
    return combined.groupBy(*group_cols).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def compute_backlog(order_customers: DataFrame, report_date: date) -> DataFrame:
    """Count open (purchased but undelivered) and overdue orders per customer state and day, up to the report date.

    Each order emits a few +1/-1 deltas rather than a row per day. Only the running totals are exploded into days.
    """
    exclusive_end = date_add(lit(report_date), 1)
    order_intervals = order_customers.filter(
        ~col("order_status").eqNullSafe("canceled")
    ).select(
        "customer_state",
        day_of(PURCHASED).alias("opened"),
        date_add(day_of(ESTIMATED), 1).alias("due"),
        least(day_of(DELIVERED), exclusive_end).alias("closed"),
    )
    opened, closed = col("opened"), col("closed")
    overdue_start = when(isnotnull("due") & opened.isNotNull(), greatest(opened, "due"))

    def build_deltas(start: Column, metric: str) -> list[Column]:
        return [
            struct(
                when(start < closed, day).alias("day"),
                lit(metric).alias("level"),
                lit(delta).alias("step"),
            )
            for day, delta in ((start, 1), (closed, -1))
        ]

    metrics = ("open_orders", "overdue_orders")
    daily_deltas = (
        order_intervals.select(
            "customer_state",
            inline(
                array(
                    *build_deltas(opened, metrics[0]),
                    *build_deltas(overdue_start, metrics[1]),
                )
            ),
        )
        .dropna(subset="day")
        .groupBy("customer_state", "day")
        .agg(
            *(
                F.sum(when(col("level") == metric, col("step")).otherwise(0)).alias(
                    metric
                )
                for metric in metrics
            )
        )
    )
    # A state has at most one row per day, so the date range bounds both the window partitions and the day sequences.
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = {metric: F.sum(metric).over(state_window) for metric in metrics}
    backlog_intervals = daily_deltas.withColumns(
        running_totals | {"last_day": date_sub(lead("day").over(state_window), 1)}
    )
    days = explode(sequence(unix_date("day"), unix_date("last_day")))
    daily_backlog = backlog_intervals.filter("open_orders > 0").withColumn("day", days)
    return daily_backlog.select(
        "customer_state", date_from_unix_date("day").alias("backlog_day"), *metrics
    )


def compute_seller_metrics(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute order count, revenue, missed shipping deadlines, late deliveries and review scores for every seller."""
    shipments = (
        order_lines(items, F.min("shipping_limit_date").alias("deadline"))
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("total_precio").alias("revenue"), F.min("deadline").alias("deadline")
        )
    )
    scores = reviews.groupBy("order_id").agg(
        count("review_score").alias("reviews"), F.sum("review_score").alias("stars")
    )
    outcomes = orders.select("order_id", SHIPPED, is_late().alias("is_late")).join(
        scores, "order_id", "full"
    )
    totals = (
        lookup_join(shipments, outcomes, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            count_if(col(SHIPPED) > col("deadline")).alias("missed_deadlines"),
            count_if("is_late").alias("late_orders"),
            F.sum("reviews").alias("review_count"),
            try_divide(F.sum("stars"), F.sum("reviews")).alias("mean_score"),
        )
    )
    metric_cols = (or_zero(name).alias(name) for name in totals.columns[1:-1])
    return sellers.join(totals, "seller_id", "left").select(
        "seller_id", "seller_state", *metric_cols, "mean_score"
    )


def compute_seller_history(
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """For each dated order and seller, compute metrics over the seller's other orders as of just before the purchase.

    Avoids a self-join: each order emits a few timestamped deltas, and running totals are looked up at each purchase.
    """
    purchased_at = col("purchased")
    delivered_at = col(DELIVERED)
    answered_at = col("review_answer_timestamp")
    expires_at = delivered_at + make_dt_interval(lit(recent_days))
    late_flag = or_zero(is_late().cast("int"))
    order_dates = orders.select(
        "order_id", col(PURCHASED).alias("purchased"), DELIVERED, ESTIMATED
    )
    order_seller_pairs = items.select("order_id", "seller_id").distinct()
    seller_orders = materialize(
        lookup_join(
            order_seller_pairs,
            order_dates.dropna(subset="purchased"),
            "order_id",
            how="inner",
        )
    )
    scores = reviews.dropna(subset="review_score").groupBy("order_id", answered_at)
    scores = scores.agg(
        count("*").alias("prior_reviews"), F.sum("review_score").alias("stars")
    )
    reviewed_orders = lookup_join(seller_orders, scores, "order_id", how="inner")

    def build_events(
        df: DataFrame, event_time: Column, *extra_cols: str, **deltas: Column
    ) -> DataFrame:
        return (
            df.withColumns(deltas)
            .select(*SELLER_HISTORY_KEY, event_time.alias("time"), *extra_cols, *deltas)
            .dropna(subset="time")
        )

    events = materialize(
        union_all(
            [
                build_events(seller_orders, purchased_at, prior_orders=lit(1)),
                build_events(
                    seller_orders,
                    delivered_at,
                    recent_deliveries=lit(1),
                    recent_late=late_flag,
                ),
                build_events(
                    seller_orders,
                    expires_at,
                    recent_deliveries=lit(-1),
                    recent_late=-late_flag,
                ),
                build_events(reviewed_orders, answered_at, "prior_reviews", "stars"),
            ]
        )
    )
    sums = [sum_or_zero(name).alias(name) for name in SELLER_HISTORY_METRICS]
    deltas_by_time = events.groupBy("seller_id", col("time").alias("purchased")).agg(
        *sums
    )
    weights = {f"all_{name}": col(name) for name in SELLER_HISTORY_METRICS}
    running_totals = with_running_totals(
        deltas_by_time, ["purchased"], weights, ["seller_id"]
    )
    prior_totals = (
        (col(f"all_{name}") - col(name)).alias(name) for name in SELLER_HISTORY_METRICS
    )
    snapshots = running_totals.filter("prior_orders > 0").select(
        "seller_id", "purchased", *prior_totals
    )

    # An order with inconsistent timestamps can have events before its purchase. Subtract them from its own history.
    corrections = events.filter(col("time") < purchased_at).withColumns(
        {name: -col(name) for name in SELLER_HISTORY_METRICS}
    )
    history = (
        union_all(
            [
                lookup_join(seller_orders, snapshots, "seller_id", "purchased"),
                corrections,
            ]
        )
        .groupBy(*SELLER_HISTORY_KEY)
        .agg(*sums)
    )
    return history.withColumn("mean_score", try_divide("stars", "prior_reviews")).drop(
        "stars"
    )
