"""Tests for model accuracy on held-out data, test set leakage and predictions for edge-case rows."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, col, lit, spark_partition_id

from retail_lake.analytics import sql as analytics_sql
from retail_lake.models import (
    categories,
    forecast,
    queries,
    recommendations,
    reviews,
    shipping,
)
from retail_lake.models.topics import assign_topics
from retail_lake.models.training import numeric_features
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.plans import sql as plans_sql
from retail_lake.plans.tables import open_tables
from retail_lake.schemas import PRODUCT_MEASURES
from tests import brute_force
from tests.comparison import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.made_up import make_tables

IS_TEST = "order_purchase_timestamp >= DATE '2024-03-01' AS is_test"

# Reference SQL for every column of each model query except the last, which is the prediction.
KNOWN_COLUMNS = {
    queries.delivery_time_model: f"""
        SELECT order_id, {IS_TEST}, {analytics_sql.DELIVERY_DAYS} AS actual_days
        FROM ({plans_sql.CLEAN_ORDERS}) WHERE actual_days BETWEEN 0 AND 90""",
    queries.freight_cost_model: f"""
        SELECT order_id, product_id, seller_id, {IS_TEST}, freight_total / cantidad AS actual_freight
        FROM ({plans_sql.SALES_FACT}) WHERE is_test IS NOT NULL AND cantidad > 0 AND freight_total > 0""",
    queries.low_review_risk: f"""
        SELECT review_id, order_id, {IS_TEST}, review_score <= 2 AS is_low
        FROM ({plans_sql.CLEAN_REVIEWS}) JOIN ({plans_sql.CLEAN_ORDERS}) USING (order_id)
        WHERE is_test IS NOT NULL AND is_low IS NOT NULL""",
    queries.review_sentiment: f"""
        SELECT review_id, coalesce(review_creation_date >= DATE '2024-03-01', false) AS is_test,
               nullif(review_score, 3) < 3 AS is_negative
        FROM ({plans_sql.CLEAN_REVIEWS}) WHERE review_comment_message IS NOT NULL""",
    queries.category_imputation: f"""
        SELECT product_id, nullif(product_category_name, 'sem_categoria') AS known_category,
               known_category IS NOT NULL AND product_id[-1] IN ('0', '1', '2') AS is_test
        FROM ({plans_sql.CLEAN_PRODUCTS})""",
    queries.daily_orders_forecast: f"""
        SELECT customer_state, DATE '2024-06-03' + n::INT AS forecast_day, count(*) FILTER (day = n) AS actual_orders,
               count(*) FILTER (day = n % 7 - 7) AS naive_orders
        FROM (SELECT *, order_purchase_timestamp::DATE - DATE '2024-06-03' AS day FROM ({plans_sql.ORDER_CUSTOMERS})),
             range(28) t(n)
        WHERE customer_state IS NOT NULL GROUP BY customer_state, n HAVING min(day) < 0""",
}


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize("query", KNOWN_COLUMNS)
def test_every_edge_case_row_gets_a_prediction(spark, odd_dir, query):
    result = query(spark, odd_dir)
    assert_matches_sql(result.drop(result.columns[-1]), odd_dir, KNOWN_COLUMNS[query])
    assert all(
        isinstance(row[-1], str) or 0 <= row[-1] < np.inf for row in result.collect()
    )


@pytest.mark.parametrize(
    ("query", "share"),
    [(queries.delivery_time_model, 0.85), (queries.freight_cost_model, 0.7)],
)
def test_regression_mae_beats_median_baseline(spark, sample_dir, query, share):
    pdf = query(spark, sample_dir).toPandas()
    actual = pdf.iloc[:, -2]
    predicted = pdf.iloc[:, -1]
    baseline_errors = (actual - actual[~pdf.is_test].median()).abs()
    assert (actual - predicted).abs()[pdf.is_test].mean() <= share * baseline_errors[
        pdf.is_test
    ].mean()


def test_low_review_risk_meets_auc_threshold_and_is_constant_per_order(
    spark, sample_dir
):
    pdf = queries.low_review_risk(spark, sample_dir).toPandas()
    assert area_under_curve(pdf.risk[pdf.is_test], pdf.is_low[pdf.is_test]) >= 0.72
    assert (
        pdf.risk.between(0, 1).all()
        and pdf.groupby("order_id").risk.nunique().max() == 1
    )


def test_sentiment_meets_auc_threshold(spark, sample_dir):
    pdf = (
        queries.review_sentiment(spark, sample_dir).toPandas().query("is_test").dropna()
    )
    assert area_under_curve(pdf.negativity, pdf.is_negative) >= 0.85


def test_category_imputation_meets_accuracy_threshold(spark, sample_dir):
    pdf = queries.category_imputation(spark, sample_dir).toPandas().query("is_test")
    assert (pdf.known_category == pdf.predicted_category).mean() >= 0.5


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    pdf = queries.daily_orders_forecast(spark, sample_dir).toPandas()
    squared_errors = np.square(
        pdf[["predicted_orders", "naive_orders"]].sub(pdf.actual_orders, axis=0)
    ).sum()
    assert squared_errors.predicted_orders < squared_errors.naive_orders


def test_held_out_labels_do_not_leak_and_saved_model_scores_unlabelled_rows(
    spark, tmp_path
):
    def make_examples(held_out_label: int):
        label_expr = f"if(id < 30, id / 20, {held_out_label}) AS label"
        df = spark.range(0, 40, 1, 1).selectExpr(
            "id", "id >= 30 AS is_test", label_expr
        )
        return df.select("*", numeric_features(col("id"), lit(None)))

    estimator = shipping.LOG_LINEAR_ESTIMATOR
    first, second = (
        estimator.fit_and_score(make_examples(n), f"{tmp_path}/{n}", "p").select(
            "id", "p"
        )
        for n in (0, 9)
    )
    assert_rows(first, second)
    assert_rows(
        estimator.score(
            make_examples(0).select("id", "features"), f"{tmp_path}/0", "p"
        ).drop("features"),
        first,
    )


def test_sentiment_ignores_case_and_out_of_vocabulary_words(spark, tmp_path):
    comments = [
        ("1", "ruim", "2023-01-01"),
        ("5", "bom", None),
        ("5", "bom demais", None),
        ("5", "123", None),
    ]
    comments += [
        ("5", "RUIM!", "2024-03-01"),
        ("1", "ruim novo", "2024-04-01"),
        ("1", "novo ruim", "2024-04-01"),
    ]
    rows = [
        (f"r{i}", "o", score, None, message, day)
        for i, (score, message, day) in enumerate(comments)
    ]
    scored_df = reviews.predict_comment_sentiment(
        make_tables(spark, reviews=rows).clean("reviews"), str(tmp_path / "model")
    )
    negativity = {row.review_id: row.negativity for row in scored_df.collect()}
    assert (
        negativity["r0"]
        == negativity["r4"]
        == negativity["r5"]
        > negativity["r3"]
        > negativity["r1"]
    )


def test_labelled_comments_without_tokens_count_toward_class_prior(spark, tmp_path):
    rows = [(f"r{i}", "o", score, None, "!!") for i, score in enumerate("1115")]
    scored_df = reviews.predict_comment_sentiment(
        make_tables(spark, reviews=rows).clean("reviews"), str(tmp_path / "model")
    )
    assert_rows(scored_df.select("negativity"), [(0.75,)] * 4)


def test_single_class_training_set_gives_constant_prediction(spark, tmp_path):
    clean_df = make_tables(
        spark, reviews=[("a", "o", "1", None, "ruim"), ("b", "o", None, None, "bom")]
    ).clean("reviews")
    assert_rows(
        reviews.predict_comment_sentiment(clean_df, str(tmp_path / "model")).select(
            "negativity"
        ),
        [(1.0,), (1.0,)],
    )


def test_category_only_in_held_out_set_is_never_predicted(spark, lake):
    products = [
        ("a", "light", "1"),
        ("b", "heavy", "900"),
        ("c0", "secret", "800"),
        ("d", None, "2"),
        ("e", None),
    ]
    result = categories.predict_categories(
        make_tables(spark, products=products).clean("products"), lake
    )
    predictions = {row.product_id: row.predicted_category for row in result.collect()}
    assert predictions == {
        "a": "light",
        "b": "heavy",
        "c0": "heavy",
        "d": "light",
        "e": "light",
    }


def test_classify_result_is_independent_of_batch_size(spark, odd_dir):
    products = open_tables(spark, odd_dir).clean("products")
    examples = products.select(
        "product_id",
        col("product_category_name").alias("known_category"),
        *PRODUCT_MEASURES,
    )
    profiles = categories.fit_profiles(examples)
    assert_rows(
        categories.classify(examples, profiles, per_pass=3),
        categories.classify(examples, profiles),
    )


def test_classify_handles_many_categories_without_collecting_profiles(
    spark, monkeypatch
):
    measures = (col("id").cast("double").alias(name) for name in PRODUCT_MEASURES)
    examples = spark.range(1500).select(
        col("id").cast("string").alias("known_category"), *measures
    )
    profiles = categories.fit_profiles(examples).withColumn(
        "centres", array_repeat(col("category").cast("double"), len(PRODUCT_MEASURES))
    )
    for action in ("toLocalIterator", "collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(profiles), action, lambda *_: pytest.fail("Rows were collected.")
        )
    assert (
        categories.classify(examples, profiles)
        .where("predicted_category = known_category")
        .count()
        == 1500
    )


def test_forecast_fits_trend_and_seasonality_and_ignores_outliers_and_future_orders(
    spark,
):
    monday = date(2024, 6, 3)
    counts = {monday - timedelta(weeks=lag): 30 - lag for lag in range(1, 11)}
    counts |= {monday - timedelta(weeks=4): 200, monday: 999}
    orders = [("SP", day) for day, count in counts.items() for _ in range(count)]
    df = create_small_dataframe(
        spark,
        [*orders, ("NEW", monday)],
        "customer_state string, order_purchase_timestamp date",
    )
    result = forecast.forecast_orders(df, monday, 8).orderBy("forecast_day")
    assert_rows(
        result.select("predicted_orders"), zip([30.0, *[0.0] * 6, 31.0]), ordered=True
    )


def test_forecast_includes_year_old_order_with_decayed_weight(spark):
    monday = date(2024, 6, 3)
    orders = [
        ("OLD" if lag == 52 else "SP", monday - timedelta(weeks=lag))
        for lag in range(1, 53)
    ]
    df = create_small_dataframe(
        spark, orders, "customer_state string, order_purchase_timestamp date"
    )
    share = 0.93**52 / sum(0.93**lag for lag in range(1, 53))
    result = forecast.forecast_orders(df, monday, 1).select(
        "customer_state", "predicted_orders"
    )
    assert_rows(result, [("OLD", share), ("SP", 1 - share)])


def test_recommendations_match_brute_force_association_rules(spark, odd_dir):
    history_sql = f"SELECT customer_unique_id, order_id, product_id {analytics_sql.DATED_SALES} AND anio_mes < '2024-03'"
    purchases = run_sql(odd_dir, history_sql).fetchall()
    purchases += [
        ("collector", f"big{i % 2}", row[2])
        for i, row in enumerate(sorted(purchases))
        if row[2] > "p15"
    ]
    customer_products = brute_force.group_by_key(
        (customer, product) for customer, _, product in purchases
    )
    baskets = brute_force.group_by_key(row[1:] for row in purchases).values()
    buyer_counts, order_counts = (
        Counter(product for group in groups for product in group)
        for groups in (customer_products.values(), baskets)
    )
    pair_counts = brute_force.count_frequent_pairs(baskets)

    def score(product: str, purchased: set) -> float:
        confidences = (
            pair_counts.get((min(p, product), max(p, product)), 0)
            / (order_counts[p] + recommendations.CONFIDENCE_SHRINKAGE)
            for p in purchased
        )
        return max(buyer_counts[product] / len(customer_products), *confidences)

    expected = [
        (customer, rank, product, score(product, purchased))
        for customer, purchased in customer_products.items()
        for rank, product in enumerate(
            sorted(
                buyer_counts.keys() - purchased, key=lambda p: (-score(p, purchased), p)
            )[:10],
            1,
        )
    ]
    df = create_small_dataframe(
        spark,
        purchases,
        "customer_unique_id string, order_id string, product_id string",
    )
    assert_rows(recommendations.recommend(df), expected)


def test_recommendation_partition_size_stays_bounded_with_many_buyers(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 1000)
    id_columns = (
        "string(id) AS customer_unique_id",
        "string(id) AS order_id",
        "string(id % 30) AS product_id",
    )
    result = recommendations.recommend(spark.range(1000).selectExpr(*id_columns))
    partition_sizes = [
        count for _, count in result.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) <= 1000


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, sample_dir):
    def get_customer_products(condition: str) -> dict:
        sql = f"SELECT customer_unique_id, product_id FROM ({analytics_sql.DATED_SALES}) WHERE {condition}"
        return brute_force.group_by_key(run_sql(sample_dir, sql).fetchall())

    train = get_customer_products("anio_mes < '2024-03'")
    held_out = get_customer_products("anio_mes >= '2024-03'")
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = brute_force.group_by_key(
        (row[0], row[2])
        for row in collect_rows(queries.product_recommendations(spark, sample_dir))
    )
    assert all(
        len(recommended[customer] - purchased) == 10
        for customer, purchased in train.items()
    )
    best_sellers = {
        customer: [p for p in popular if p not in purchased][:10]
        for customer, purchased in train.items()
    }
    baseline_hits = sum(
        not held_out[customer].isdisjoint(best_sellers[customer]) for customer in train
    )
    assert (
        sum(
            not held_out[customer].isdisjoint(recommended[customer])
            for customer in train
        )
        >= 1.2 * baseline_hits
    )


def test_assign_topics_recovers_synthetic_topics_regardless_of_partitioning(
    spark, spread
):
    # Each synthetic comment mixes terms from one topic with a term common to all topics.
    terms_by_topic = {
        "late": "atraso prazo demora correio",
        "broken": "quebrado defeito riscado trinca",
        "cheap": "preço barato oferta valor",
    }
    common_terms = ["muito", "produto"]
    rng = np.random.default_rng(0)
    rows = [
        (
            f"{topic} {i}",
            "o",
            None,
            None,
            " ".join([*rng.choice(terms.split(), 4), rng.choice(common_terms)]),
        )
        for topic, terms in terms_by_topic.items()
        for i in range(60)
    ]
    rows += [
        ("none 0", "o", None, None, "📦 12"),
        ("rare 0", "o", None, None, "inédito"),
        ("absent 0", "o"),
    ]
    result, spread_result = (
        assign_topics(make_tables(session, reviews=rows).clean("reviews"), 3).collect()
        for session in (spark, spread)
    )
    assert sorted(result) == sorted(spread_result)
    assignments = brute_force.group_by_key(
        (row.review_id.split()[0], (row.topic, row.topic_terms)) for row in result
    )
    assert (
        assignments.pop("none") == {(None, None)} != assignments.pop("rare")
        and assignments.keys() == terms_by_topic.keys()
    )
    for topic, ((_, terms),) in assignments.items():
        assert set(terms.split()[:4]) == set(terms_by_topic[topic].split())
