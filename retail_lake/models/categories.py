"""Predict a product's category from its seven numeric measures.

The model is naive Bayes over log-transformed measures. Unlike MLlib's, it skips missing values, shrinks the variance
of small categories toward the pooled variance, and uses a heavy-tailed Student's t likelihood to resist outliers.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    max_by,
    nullif,
    pmod,
    posexplode,
    right,
    sequence,
    sort_array,
    struct,
    try_divide,
    var_pop,
)

from retail_lake.functions.numbers import or_zero, sum_or_zero
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize
from retail_lake.plans.rules import DEFAULT_CATEGORY
from retail_lake.schemas import MODEL, PRODUCT_MEASURES
from retail_lake.sources.lake import Lake

CATEGORY_PROFILES = "category_profiles"

# Products whose ID ends in one of these characters are held out for testing.
TEST_ID_SUFFIXES = ("0", "1", "2")

# Pseudo-counts, in products, that shrink each category's mean and variance toward the pooled estimates.
CENTRE_PRIOR = 0.1
VARIANCE_PRIOR = 5
MIN_VARIANCE = 1e-3
DEGREES_OF_FREEDOM = 4
CATEGORIES_PER_BLOCK = 1000
PRODUCTS_PER_BLOCK = 10_000


def predict_categories(products: DataFrame, lake: Lake) -> DataFrame:
    """Return each product's known and predicted category. The model is written to the lake and read back to score."""
    known_category = nullif("product_category_name", lit(DEFAULT_CATEGORY))
    is_test = known_category.isNotNull() & right("product_id", lit(1)).isin(
        *TEST_ID_SUFFIXES
    )
    log_measures = (log1p(name).alias(name) for name in PRODUCT_MEASURES)
    labels = known_category.alias("known_category"), is_test.alias("is_test")
    examples = materialize(products.select("product_id", *labels, *log_measures))
    profiles = fit_profiles(
        examples.filter("known_category IS NOT NULL AND NOT is_test")
    )
    return classify(examples, lake.write(MODEL, CATEGORY_PROFILES, profiles)).drop(
        *PRODUCT_MEASURES
    )


def fit_profiles(training: DataFrame) -> DataFrame:
    """Compute each category's product count and the smoothed means (``centres``) and ``variances`` of its measures."""
    values = training.select(
        "known_category", posexplode(array(*PRODUCT_MEASURES)).alias("measure", "value")
    )
    moments = materialize(
        values.groupBy(col("known_category").alias("category"), "measure").agg(
            count("*").alias("products"),
            count("value").alias("known"),
            sum_or_zero("value").alias("sum"),
            or_zero(var_pop("value") * count("value")).alias("squares"),
        )
    )
    pooled = moments.groupBy("measure").agg(
        *(
            or_zero(try_divide(F.sum(name), F.sum("known"))).alias(f"usual_{name}")
            for name in ("sum", "squares")
        )
    )

    def collect_smoothed_means(name: str, prior_weight: float) -> Column:
        mean = (col(name) + prior_weight * col(f"usual_{name}")) / (
            col("known") + prior_weight
        )
        return sort_array(collect_list(struct("measure", mean.alias("mean"))))["mean"]

    return (
        moments.join(broadcast(pooled), "measure")
        .groupBy("category", "products")
        .agg(
            collect_smoothed_means("sum", CENTRE_PRIOR).alias("centres"),
            collect_smoothed_means("squares", VARIANCE_PRIOR).alias("variances"),
        )
    )


def classify(
    examples: DataFrame, profiles: DataFrame, per_pass: int = CATEGORIES_PER_BLOCK
) -> DataFrame:
    """Add ``predicted_category`` by scoring each product block against each block of about ``per_pass`` profiles."""

    def hash_to_block(key: str, num_blocks: int) -> Column:
        return pmod(F.hash(key), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    with_measures = examples.withColumn(
        "measures", array(*PRODUCT_MEASURES).cast("array<double>")
    )
    distinct = materialize(with_measures.select("measures").distinct())
    grid_rows = max(math.ceil(distinct.count() / PRODUCTS_PER_BLOCK), 1)
    grid_cols = max(math.ceil(profiles.count() / per_pass), 1)
    product_blocks = distinct.select(
        "*",
        hash_to_block("measures", grid_rows).alias("row"),
        explode_blocks(grid_cols).alias("col"),
    )
    profile_blocks = profiles.select(
        "*",
        explode_blocks(grid_rows).alias("row"),
        hash_to_block("category", grid_cols).alias("col"),
    )
    block_pairs = product_blocks.groupBy("row", "col").cogroup(
        profile_blocks.groupBy("row", "col")
    )
    scores = block_pairs.applyInArrow(
        _find_best_categories, "measures array<double>, fit double, category string"
    )
    best = scores.groupBy("measures").agg(
        max_by("category", struct("fit", "category")).alias("predicted_category")
    )
    return lookup_join(with_measures, best, "measures").drop("measures")


def _find_best_categories(products: pa.Table, profiles: pa.Table) -> pa.Table:
    """Return each product's most probable category in the block and its log posterior. Ties go to the last by name."""
    if not len(products) or not len(profiles):
        return pa.schema(
            {
                "measures": pa.list_(pa.float64()),
                "fit": pa.float64(),
                "category": pa.utf8(),
            }
        ).empty_table()
    profiles = profiles.sort_by([("category", "descending")])
    list_columns = products["measures"], profiles["centres"], profiles["variances"]
    measures, means, variances = (
        np.array(values.to_pylist(), float).T for values in list_columns
    )
    log_posteriors = np.tile(
        np.log(profiles["products"].to_numpy()), (len(products), 1)
    )
    for value, mean, variance in zip(measures, means, variances + MIN_VARIANCE):
        penalty = np.log1p(
            (value[:, None] - mean) ** 2 / (DEGREES_OF_FREEDOM * variance)
        )
        log_posteriors -= (
            np.nan_to_num(np.log(variance) + (DEGREES_OF_FREEDOM + 1) * penalty) / 2
        )
    best_categories = profiles["category"].take(log_posteriors.argmax(axis=1))
    return pa.table(
        {
            "measures": products["measures"],
            "fit": log_posteriors.max(axis=1),
            "category": best_categories,
        }
    )
