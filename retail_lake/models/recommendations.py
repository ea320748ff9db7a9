"""Recommend new products using association rules (Sarwar, Karypis, Konstan and Riedl, 2000).

A rule's confidence estimates how likely one product is given another. A product's score for a customer is the highest
confidence among its rules whose antecedent they have bought. Popularity rules have no antecedent, so they apply to
every customer and backfill the recommendations.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)

from retail_lake.operators.cooccurrence import get_basket_items, find_frequent_pairs
from retail_lake.operators.frames import union_all
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize
from retail_lake.operators.ranking import top_per_group, with_position
from retail_lake.schemas import PERSON

NUM_RECOMMENDATIONS = 10
# Pseudo-count of orders added to the confidence denominator, so rarely sold products do not yield overconfident rules.
CONFIDENCE_SHRINKAGE = 5
# Each task holds all of its candidates in memory while aggregating and ranking them.
CANDIDATES_PER_TASK = 500_000


def recommend(history: DataFrame, length: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """For each customer in the sales ``history``, return its top ``length`` products that they have not bought."""
    purchases = materialize(history.select(PERSON, "order_id", "product_id"))
    owned = get_basket_items(purchases, PERSON, "product_id").toDF(
        PERSON, "product_id", "owned"
    )
    customers = owned.select(PERSON, "owned").distinct()
    num_customers = customers.count()
    rules = union_all(
        [
            _mine_association_rules(purchases),
            _build_popularity_rules(owned, num_customers),
        ]
    )
    matched_rules = _apply_rules(rules, owned, customers, length)
    # Each antecedent yields about ``length`` candidates. Repartition before aggregating, or a task would hold many
    # times its input in memory. The aggregation and ranking then reuse that shuffle.
    num_partitions = math.ceil(
        (owned.count() + num_customers) * (length + 1) / CANDIDATES_PER_TASK
    )
    candidates = (
        union_all([matched_rules.select(PERSON, "product_id", "score"), owned])
        .repartition(
            max(num_partitions, history.sparkSession.sparkContext.defaultParallelism),
            PERSON,
        )
        .groupBy(PERSON, "product_id")
        .agg(F.max("score").alias("score"), count("owned").alias("times_owned"))
        .filter("times_owned = 0")
    )
    recommendations = top_per_group(
        candidates, [PERSON], [desc("score"), "product_id"], length
    )
    return recommendations.select(PERSON, "position", "product_id", "score")


def _apply_rules(
    rules: DataFrame, owned: DataFrame, customers: DataFrame, length: int
) -> DataFrame:
    """Join each customer to the matching rules that could reach their top ``length`` recommendations.

    For a customer who owns n products, these are the top n + length rules per antecedent. Joining on rank tiers up to
    that depth keeps the result exact and avoids joining every buyer of a best seller to all of its rules.
    """
    antecedent_keys = ["for_everyone", "premise"]
    max_rank = col("owned") + length
    ranked = with_position(
        rules, [desc("score"), "product_id"], antecedent_keys
    ).withColumn("tier", _tier(col("position")))
    antecedents = union_all(
        [
            owned.select(PERSON, "owned", *_antecedent_columns("product_id")),
            customers.select("*", *_antecedent_columns(None)),
        ]
    )
    customer_tiers = antecedents.withColumn(
        "tier", explode(sequence(lit(0), _tier(max_rank)))
    )

    # Broadcast the first tier of popularity rules: every customer needs it, and it has only 15 rows.
    is_hot_key = col("for_everyone") & (col("tier") == 0)
    hot_matches = customer_tiers.filter(is_hot_key).join(
        broadcast(ranked.filter(is_hot_key)), [*antecedent_keys, "tier"]
    )
    other_matches = lookup_join(
        customer_tiers.filter(~is_hot_key),
        ranked,
        *antecedent_keys,
        "tier",
        how="inner",
    )
    return hot_matches.unionByName(other_matches).filter(col("position") <= max_rank)


def _mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Build a rule in each direction for product pairs that co-occur in at least two orders."""
    rules = (
        struct(
            *_antecedent_columns(f"item_{antecedent}"),
            col(f"item_{consequent}").alias("product_id"),
            (
                col("together") / (col(f"baskets_{antecedent}") + CONFIDENCE_SHRINKAGE)
            ).alias("score"),
        )
        for antecedent, consequent in ("ab", "ba")
    )
    return find_frequent_pairs(
        get_basket_items(purchases, "order_id", "product_id")
    ).select(inline(array(*rules)))


def _build_popularity_rules(owned: DataFrame, num_customers: int) -> DataFrame:
    return owned.groupBy("product_id").agg(
        *_antecedent_columns(None), (count("*") / num_customers).alias("score")
    )


def _antecedent_columns(product_col: str | None) -> tuple[Column, Column]:
    """Return the antecedent key columns for the product in ``product_col``, or an empty antecedent for ``None``."""
    return lit(product_col is None).alias("for_everyone"), (
        col(product_col) if product_col else lit("")
    ).alias("premise")


def _tier(rank: Column) -> Column:
    """Bucket a rank on a log2 scale: tier 0 up to rank 15, then one more tier each time the rank doubles."""
    return greatest(F.length(F.bin(rank)) - 4, lit(0))
