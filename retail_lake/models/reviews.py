"""Models for low review score risk and comment sentiment."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    explode_outer,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from retail_lake.analytics.reviews import is_high_score, is_low
from retail_lake.functions.numbers import sum_or_zero, null_if_out_of_range
from retail_lake.functions.text import words
from retail_lake.functions.times import elapsed
from retail_lake.models.training import (
    TEST_FROM,
    EstimatorSpec,
    held_out,
    numeric_features,
    positive_probability,
)
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize
from retail_lake.plans.model import is_late
from retail_lake.schemas import DELIVERED, ESTIMATED, PURCHASED
from retail_lake.sources.storage import escape_glob

RISK_ESTIMATOR = EstimatorSpec(
    stages=lambda: [LogisticRegression(regParam=1e-2, maxIter=20, tol=1e-4)],
    prediction=positive_probability,
)

# Sentinel term added to every comment. Its row in the sentiment model holds the number of comments per class.
ALL_COMMENTS_TERM = ""
# Cap log-odds to avoid overflow; larger values make no practical difference to the probability.
MAX_LOG_ODDS = 700


def predict_low_scores(
    reviews: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    model_dir: str,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Predict the ``risk`` of one or two stars for each scored review of a dated order, using only order features."""
    item_stats = items.groupBy("order_id").agg(
        F.count("*").alias("units"),
        avg("price").alias("mean_price"),
        avg("freight_value").alias("mean_freight"),
    )
    features = numeric_features(
        col("order_status") != "delivered",
        is_late(),
        log1p(null_if_out_of_range(elapsed(ESTIMATED, DELIVERED), low=1)),
        log1p(null_if_out_of_range(elapsed(PURCHASED, DELIVERED), low=0)),
        log("units"),
        log1p("mean_price"),
        log1p("mean_freight"),
    )
    dated_orders = orders.filter(isnotnull(PURCHASED)).join(
        item_stats, "order_id", "left"
    )
    labelled = reviews.filter(isnotnull("review_score")).select(
        "review_id", "order_id", is_low().alias("is_low")
    )
    examples = lookup_join(labelled, dated_orders, "order_id", how="inner").select(
        "review_id",
        "order_id",
        held_out(PURCHASED, test_from),
        "is_low",
        _label("is_low"),
        features,
    )
    return RISK_ESTIMATOR.fit_and_score(examples, model_dir, "risk").drop(
        "label", "features"
    )


def predict_comment_sentiment(
    reviews: DataFrame, model_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each comment's ``negativity`` with naive Bayes over its words, using low and high scores as labels."""
    comments = reviews.filter(isnotnull("review_comment_message")).select(
        "review_id",
        held_out("review_creation_date", test_from),
        when(is_low(), True).when(is_high_score(), False).alias("is_negative"),
        comment_terms(),
    )
    comments = materialize(comments)
    count_terms(
        comments.filter("NOT is_test AND is_negative IS NOT NULL")
    ).write.parquet(model_dir)
    return score_comments(
        comments, reviews.sparkSession.read.parquet(escape_glob(model_dir))
    )


def count_terms(labelled: DataFrame) -> DataFrame:
    """Build the sentiment model by counting the ``negative`` and ``positive`` comments that contain each ``term``."""
    is_negative = col("is_negative")
    counts = count_if(is_negative).alias("negative"), count_if(~is_negative).alias(
        "positive"
    )
    return (
        labelled.withColumn("term", explode(array_append("terms", ALL_COMMENTS_TERM)))
        .groupBy("term")
        .agg(*counts)
    )


def score_comments(comments: DataFrame, model: DataFrame) -> DataFrame:
    """Replace each comment's ``terms`` with its ``negativity`` score. Out-of-vocabulary terms are ignored."""
    is_word = col("term") != ALL_COMMENTS_TERM
    negative = col("negative")
    positive = col("positive")
    prior, negative_total, positive_total = model.agg(
        sum_or_zero(when(~is_word, negative / (negative + positive))),
        *(sum_or_zero(when(is_word, count + 1)) for count in (negative, positive)),
    ).first()
    # Decimal sums are order-independent, so identical texts get identical scores.
    weight = log(
        (negative + 1) / (positive + 1) * positive_total / max(negative_total, 1)
    ).cast("decimal(18,12)")
    exploded = comments.withColumn("term", explode_outer("terms")).drop("terms")
    weighted = lookup_join(
        exploded, model.filter(is_word).select("term", weight.alias("weight")), "term"
    )
    likelihood_ratio = exp(
        least(-sum_or_zero("weight").cast("double"), lit(MAX_LOG_ODDS))
    )
    negativity = prior / (prior + (1 - prior) * likelihood_ratio) if prior else lit(0.0)
    return weighted.groupBy(*exploded.drop("term").columns).agg(
        negativity.alias("negativity")
    )


def comment_terms() -> Column:
    """Return the distinct words in a comment's title and message as ``terms``."""
    return array_distinct(
        words(concat_ws(" ", "review_comment_title", "review_comment_message"))
    ).alias("terms")


def _label(flag_col: str) -> Column:
    return col(flag_col).cast("double").alias("label")
