"""Predict delivery time and freight cost from features known at purchase time.

Both models are linear regressions on a log-transformed target. This keeps predictions positive, limits the influence
of outliers, and targets the median, which minimizes mean absolute error.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from retail_lake.functions.numbers import null_if_out_of_range
from retail_lake.functions.times import elapsed
from retail_lake.models.training import (
    TEST_FROM,
    EstimatorSpec,
    held_out,
    numeric_features,
)
from retail_lake.schemas import DELIVERED, ESTIMATED, LINE_KEY, PURCHASED

# Actual or estimated delivery times above this are treated as data errors.
MAX_DAYS = 90
# Keeps predictions finite for extreme inputs.
MAX_LOG_PREDICTION = 100

LOG_LINEAR_ESTIMATOR = EstimatorSpec(
    stages=lambda: [LinearRegression(solver="normal", regParam=1e-4)],
    prediction=lambda: expm1(
        least(greatest("prediction", lit(0)), lit(MAX_LOG_PREDICTION))
    ),
    from_label=expm1,
)


def predict_delivery_days(
    orders: DataFrame, routes: DataFrame, model_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return actual and predicted delivery days per delivered order. ``routes`` holds order lines with product data."""
    shipments = routes.groupBy("order_id").agg(
        F.max("km").alias("farthest_km"),
        avg("km").alias("mean_km"),
        avg(_is_interstate().cast("int")).alias("crossing_share"),
        F.max("product_weight_g").alias("heaviest_g"),
        count("*").alias("lines"),
    )
    features = numeric_features(
        log1p(null_if_out_of_range(elapsed(PURCHASED, ESTIMATED), 0, MAX_DAYS)),
        sqrt("farthest_km"),
        sqrt("mean_km"),
        col("crossing_share"),
        log1p("heaviest_g"),
        log("lines"),
    )
    delivery_days = elapsed(PURCHASED, DELIVERED)
    delivered = orders.filter(delivery_days.between(0, MAX_DAYS)).join(
        shipments, "order_id", "left"
    )
    examples = delivered.select(
        "order_id", *_target_columns(delivery_days, "actual_days", test_from), features
    )
    return LOG_LINEAR_ESTIMATOR.fit_and_score(
        examples, model_dir, "predicted_days"
    ).drop("label", "features")


def predict_freight(
    routes: DataFrame, model_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return actual and predicted freight per unit for each dated order line with a positive freight charge."""
    weight_kg = col("product_weight_g") / 1000
    volume_litres = (
        col("product_length_cm")
        / 1000
        * col("product_height_cm")
        * col("product_width_cm")
    )
    features = numeric_features(
        sqrt("km"),
        log1p("km"),
        log1p(weight_kg),
        sqrt("km") * log1p(weight_kg),
        log1p(volume_litres),
        log1p("precio_unitario"),
        _is_interstate(),
        when(isnull("km"), _is_interstate()),
    )
    unit_freight = try_divide("freight_total", "cantidad")
    charged_lines = routes.filter(isnotnull(PURCHASED) & (unit_freight > 0))
    examples = charged_lines.select(
        *LINE_KEY, *_target_columns(unit_freight, "actual_freight", test_from), features
    )
    return LOG_LINEAR_ESTIMATOR.fit_and_score(
        examples, model_dir, "predicted_freight"
    ).drop("label", "features")


def _target_columns(
    actual: Column, name: str, test_from: date
) -> tuple[Column, Column, Column]:
    return (
        held_out(PURCHASED, test_from),
        actual.alias(name),
        log1p(actual).alias("label"),
    )


def _is_interstate() -> Column:
    return col("seller_state") != col("customer_state")
