"""Review score breakdowns by product category, delivery status and comment term."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    when,
)

from retail_lake.functions.text import words
from retail_lake.operators.joins import lookup_join
from retail_lake.plans.model import is_late
from retail_lake.schemas import CATEGORY

MIN_TERM_REVIEWS = 5


def is_low() -> Column:
    """Return whether a review has one or two stars."""
    return col("review_score") <= 2


def is_high_score() -> Column:
    """Return whether a review has four or five stars."""
    return col("review_score") >= 4


def scores_by_category(
    reviews: DataFrame, order_products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate scores by product category and on-time status. A review counts once for each category in its order."""
    delivery_status = (
        when(is_late(), "late").when(~is_late(), "on_time").otherwise("undetermined")
    )
    order_scores = (
        reviews.groupBy("order_id")
        .agg(
            count("review_score").alias("reviews"),
            count_if(is_low()).alias("low"),
            F.sum("review_score").alias("stars"),
        )
        .filter("reviews > 0")
        .join(orders, "order_id", "left")
        .select(
            "order_id", "reviews", "low", "stars", delivery_status.alias("delivery")
        )
    )
    order_categories = order_products.select(
        "order_id", col(CATEGORY).alias("category")
    ).distinct()
    return (
        lookup_join(order_categories, order_scores, "order_id", how="inner")
        .groupBy("category", "delivery")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.sum("low").alias("low_count"),
            (F.sum("stars") / F.sum("reviews")).alias("mean_score"),
        )
    )


def term_scores(reviews: DataFrame, min_reviews: int = MIN_TERM_REVIEWS) -> DataFrame:
    """Aggregate review scores for each term that appears in at least ``min_reviews`` scored comments."""
    terms = explode(array_distinct(words(col("review_comment_message"))))
    return (
        reviews.select("review_score", terms.alias("term"))
        .groupBy("term")
        .agg(
            count("review_score").alias("review_count"),
            count_if(is_low()).alias("low_count"),
            count_if(is_high_score()).alias("high_count"),
            avg("review_score").alias("mean_score"),
        )
        .filter(col("review_count") >= min_reviews)
    )
