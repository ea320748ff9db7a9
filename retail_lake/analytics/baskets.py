"""Market basket analysis. Two products share an edge in the co-purchase graph if at least two orders contain both."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
    try_divide,
)

from retail_lake.functions.numbers import or_zero
from retail_lake.operators.cooccurrence import get_basket_items, find_frequent_pairs
from retail_lake.operators.graph import (
    to_bidirectional_links,
    connected_components,
    page_rank,
)
from retail_lake.operators.lineage import materialize
from retail_lake.plans.rules import DEFAULT_TRANSLATION
from retail_lake.schemas import CATEGORY

PAGERANK_ITERATIONS = 20
DAMPING = 0.85

# A frequent itemset needs at least MIN_BASKETS baskets and a support of at least 1 / MIN_SUPPORT_DENOMINATOR.
MIN_BASKETS = 5
MIN_SUPPORT_DENOMINATOR = 500


def product_pairs(items: DataFrame) -> DataFrame:
    """Return frequently co-purchased pairs with their ``lift``, the ratio of observed to expected co-occurrence."""
    basket_items = get_basket_items(items, "order_id", "product_id")
    basket_count = basket_items.select("basket").distinct().count()
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    return pairs.withColumn(
        "lift", col("pair_orders") / col("orders_a") * basket_count / col("orders_b")
    )


def find_product_components(items: DataFrame) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph. Isolated products are singletons."""
    basket_items = get_basket_items(items, "order_id", "product_id")
    edges = _build_copurchase_edges(basket_items)
    components = connected_components(edges).join(
        edges.groupBy("node").agg(count("*").alias("links")), "node"
    )
    products = basket_items.select(col("item").alias("node")).distinct()
    return products.join(components, "node", "left").select(
        col("node").alias("product_id"),
        coalesce("component", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
        or_zero("links").alias("link_count"),
    )


def compute_product_pagerank(
    items: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank for products with co-purchase edges, weighting each edge by its number of shared orders."""
    edges = _build_copurchase_edges(get_basket_items(items, "order_id", "product_id"))
    return page_rank(edges, iterations, DAMPING).toDF(
        "product_id", "link_weight", "score"
    )


def mine_category_itemsets(
    order_products: DataFrame,
    min_baskets: int = MIN_BASKETS,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Mine frequent itemsets of translated categories, of any size, with parallel FP-growth."""
    # Basket size is bounded by the category translation table, regardless of the number of order lines.
    translated = order_products.filter(col(CATEGORY) != DEFAULT_TRANSLATION)
    baskets = materialize(
        translated.groupBy("order_id")
        .agg(collect_set(CATEGORY).alias("items"))
        .drop("order_id")
    )
    basket_count = baskets.count()
    min_count = max(min_baskets, -(-basket_count // support_denominator))

    # FPGrowth converts minSupport back to a count, so subtract 0.5 to avoid rounding up past min_count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(col("freq") >= min_count)
        .select(
            array_join(sort_array("items"), "|").alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("order_count"),
            try_divide("freq", lit(basket_count)).alias("support"),
        )
    )


def _build_copurchase_edges(basket_items: DataFrame) -> DataFrame:
    return materialize(
        to_bidirectional_links(
            find_frequent_pairs(basket_items), "item_a", "item_b", "together"
        )
    )
