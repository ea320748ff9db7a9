"""How people buy over time. A person is a ``customer_unique_id``, whatever accounts they used."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    log1p,
    make_dt_interval,
    month,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
    year,
)

from retail_lake.functions.numbers import round_for_comparison, sum_or_zero
from retail_lake.functions.times import day_of, elapsed, month_key
from retail_lake.operators.kmeans import fit_centres, nearest_centre
from retail_lake.operators.lineage import materialize
from retail_lake.operators.ranking import with_running_totals
from retail_lake.plans.model import order_totals
from retail_lake.plans.reports import MIN_REPEAT_ORDERS
from retail_lake.schemas import CATEGORY, PERSON, PURCHASED

SCORE_LEVELS = 5
NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "order_count", "spend")

SESSION_GAP_MINUTES = 30
SESSION_METRICS = ("started", "ended", "order_count", "revenue")

# A sketch has 2 ** SKETCH_BITS registers, which gives a standard error of 0.8%.
SKETCH_BITS = 14


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null customer and purchase timestamp."""
    return sales.filter(isnotnull(PERSON) & isnotnull(PURCHASED))


def find_repeat_buyers(
    order_sales: DataFrame, min_orders: int = MIN_REPEAT_ORDERS
) -> DataFrame:
    """Return customers with at least ``min_orders`` orders, their spend and the mean days between dated purchases."""
    customer_totals = (
        order_sales.filter(isnotnull(PERSON))
        .groupBy(PERSON)
        .agg(
            count("*").alias("num_pedidos"),
            F.sum("total_precio").alias("total_gastado"),
            F.min(PURCHASED).alias("first_purchase"),
            F.max(PURCHASED).alias("last_purchase"),
            (count(PURCHASED) - 1).alias("gaps"),
        )
    )
    mean_gap = try_divide(elapsed("first_purchase", "last_purchase"), "gaps")
    return (
        customer_totals.filter(col("num_pedidos") >= min_orders)
        .withColumn("mean_gap_days", mean_gap)
        .drop("gaps")
    )


def sessionize_orders(
    order_customers: DataFrame, lines: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each customer's orders into chronologically numbered sessions, split at gaps over ``gap_minutes``.

    Orders in the same time bucket of that length always share a session, so they are pre-aggregated per bucket.
    """
    orders = filter_dated_sales(order_customers).join(
        order_totals(lines), "order_id", "left"
    )
    gap = make_dt_interval(mins=lit(gap_minutes))
    time_bucket = call_function(
        "div", col(PURCHASED) - lit("0001-01-01").cast("timestamp_ntz"), gap
    )

    def aggregate_sessions(
        df: DataFrame,
        group_key: Column | str,
        start_col: str,
        end_col: str,
        count_col: Column | str,
        revenue_col: str,
    ) -> DataFrame:
        aggregates = (
            F.min(start_col),
            F.max(end_col),
            F.sum(count_col),
            sum_or_zero(revenue_col),
        )
        return (
            df.groupBy(PERSON, group_key)
            .agg(*aggregates)
            .toDF(PERSON, "session_no", *SESSION_METRICS)
        )

    # A customer has at most one row per bucket, so window partition size is bounded by the date range.
    customer_window = Window.partitionBy(PERSON).orderBy("started")
    is_same_session = col("started") - lag("ended").over(customer_window) <= gap
    buckets = aggregate_sessions(
        orders, time_bucket, PURCHASED, PURCHASED, lit(1), "total_precio"
    ).withColumn("continues", is_same_session)
    sessionized = buckets.withColumn(
        "session_no", 1 + count_if(~col("continues")).over(customer_window)
    )
    return aggregate_sessions(sessionized, "session_no", *SESSION_METRICS)


def build_cohorts(order_sales: DataFrame) -> DataFrame:
    """Compute monthly buyer counts, revenue and retention for cohorts defined by first purchase month."""
    monthly_activity = (
        filter_dated_sales(order_sales)
        .groupBy(PERSON, trunc(day_of(PURCHASED), "month").alias("month"))
        .agg(F.sum("total_precio").alias("revenue"))
    )
    # Both windows have one row per month in each partition, so partition size is bounded by the date range.
    cohort_months = (
        monthly_activity.withColumn(
            "start", F.min("month").over(Window.partitionBy(PERSON))
        )
        .groupBy(
            month_key("start").alias("cohort"),
            (_month_index("month") - _month_index("start")).alias("months_since"),
        )
        .agg(count("*").alias("buyer_count"), F.sum("revenue").alias("revenue"))
    )
    with_cohort_size = cohort_months.withColumn(
        "cohort_size", F.max("buyer_count").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.withColumn(
        "retention", col("buyer_count") / col("cohort_size")
    )


def compute_rfm_metrics(order_sales: DataFrame) -> DataFrame:
    """Compute recency, frequency and spend per customer. Recency is relative to the latest purchase by any customer."""
    customer_totals = materialize(
        filter_dated_sales(order_sales)
        .groupBy(PERSON)
        .agg(
            F.max(unix_date(day_of(PURCHASED))).alias("last_day"),
            count("*").alias("order_count"),
            F.sum("total_precio").alias("spend"),
        )
    )
    latest_day = customer_totals.agg(F.max("last_day")).first()[0] or 0
    return customer_totals.select(
        PERSON,
        (latest_day - col("last_day")).alias("recency_days"),
        "order_count",
        "spend",
    )


def compute_rfm_scores(rfm_metrics: DataFrame, levels: int = SCORE_LEVELS) -> DataFrame:
    """Score each RFM metric from 1 to ``levels`` by the fraction of customers with a strictly worse value.

    Scores are monotonic in each metric, so it is enough to compare customers against each level's threshold.
    """
    metric_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": round_for_comparison("spend"),
    }
    values = rfm_metrics.select(
        *(metric.cast("double").alias(name) for name, metric in metric_exprs.items())
    )
    counts = (
        values.unpivot([], None, "score", "merit")
        .groupBy("score", "merit")
        .agg(count("*").alias("people"))
    )
    cumulative_counts = with_running_totals(
        counts, ["merit"], {"seen": col("people")}, ["score"]
    )
    level = F.expr(f"1 + div({levels} * (seen - people), seen_total)").alias("level")
    thresholds = (
        cumulative_counts.groupBy("score", level)
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def score_metric(name: str, metric: Column) -> Column:
        qualifying_levels = (
            when(metric >= threshold.merit, threshold.level)
            for threshold in thresholds
            if threshold.score == name
        )
        return array_max(array(lit(1), *qualifying_levels))

    return rfm_metrics.withColumns(
        {name: score_metric(name, metric) for name, metric in metric_exprs.items()}
    )


def segment_customers(
    rfm_metrics: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers with k-means on standardized log RFM metrics. Segment 1 has the lowest spend."""
    log_features = {
        f"{name}_z": log1p(round_for_comparison(name)) for name in RFM_COLUMNS
    }
    stats = rfm_metrics.agg(
        *(
            struct(F.round(avg(expr), 9), F.round(stddev_pop(expr), 9)).alias(name)
            for name, expr in log_features.items()
        )
    ).first()
    standardized = {
        name: (expr - (stats[name][0] or 0)) / (stats[name][1] or 1)
        for name, expr in log_features.items()
    }
    points = materialize(rfm_metrics.withColumns(standardized | {"weight": lit(1)}))
    centres = sorted(
        fit_centres(points, list(log_features), "weight", num_segments),
        key=lambda centre: centre[::-1],
    )
    return points.select(
        *rfm_metrics.columns,
        nearest_centre(list(log_features), centres).alias("segment"),
    )


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month. Sketches can be merged over any range of months."""
    return (
        filter_dated_sales(sales)
        .groupBy(col(CATEGORY).alias("category"), col("anio_mes").alias("period"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(xxhash64(PERSON), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, plus a rollup across months under the period ``all``."""
    periods = sketches.withColumn("period", explode(array("period", lit("all"))))
    return periods.groupBy("category", "period").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_buyers"),
    )


def _month_index(date_col: str) -> Column:
    return 12 * year(date_col) + month(date_col)
