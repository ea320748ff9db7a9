"""Query entry points for the models. Each takes a SparkSession and a directory holding a lake or a raw table snapshot.

Fitted models are saved to a scratch directory. To keep one, call the underlying model function with your own directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retail_lake.analytics.customers import filter_dated_sales
from retail_lake.analytics.geography import with_routes
from retail_lake.models import (
    categories,
    forecast,
    recommendations,
    reviews,
    shipping,
    topics,
)
from retail_lake.models.training import TEST_FROM, held_out
from retail_lake.plans.tables import Tables, open_tables
from retail_lake.schemas import PURCHASED, REPORT
from retail_lake.sources.lake import Lake
from retail_lake.sources.storage import scratch_folder

FORECAST_FROM = date(2024, 6, 3)


def delivery_time_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return actual and predicted delivery days per order, using features known at purchase time."""
    tables = open_tables(spark, data_dir)
    return shipping.predict_delivery_days(
        tables.clean("orders"), _build_routes(tables), _model_dir(spark), test_from
    )


def freight_cost_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return actual and predicted freight per unit for each order line, using product and route features."""
    return shipping.predict_freight(
        _build_routes(open_tables(spark, data_dir)), _model_dir(spark), test_from
    )


def low_review_risk(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict the probability of a low review score from the order's items and delivery."""
    clean = open_tables(spark, data_dir).clean
    inputs = clean("reviews"), clean("orders"), clean("order_items")
    return reviews.predict_low_scores(*inputs, _model_dir(spark), test_from)


def review_sentiment(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Score each comment's negativity with a model trained on comments that have a low or high review score."""
    return reviews.predict_comment_sentiment(
        open_tables(spark, data_dir).clean("reviews"), _model_dir(spark), test_from
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on review comments and return each comment's dominant topic."""
    return topics.assign_topics(open_tables(spark, data_dir).clean("reviews"))


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product from its measures, including uncategorized products."""
    return categories.predict_categories(
        open_tables(spark, data_dir).clean("products"), Lake.scratch(spark)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Recommend ten new products per customer from purchases before ``test_from``, and return the stored table."""
    history = filter_dated_sales(open_tables(spark, data_dir).sales).filter(
        ~held_out(PURCHASED, test_from)
    )
    return Lake.scratch(spark).write(
        REPORT, "recommendations", recommendations.recommend(history)
    )


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast four weeks of daily orders per customer state, with actuals and a seasonal naive baseline."""
    return forecast.forecast_orders(
        open_tables(spark, data_dir).order_customers, first_day
    )


def _build_routes(tables: Tables) -> DataFrame:
    return with_routes(
        tables.order_products,
        tables.order_customers,
        tables.clean("sellers"),
        tables.zip_points,
    )


def _model_dir(spark: SparkSession) -> str:
    return f"{scratch_folder(spark)}/model"
