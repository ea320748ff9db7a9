"""Find item pairs that co-occur in two or more baskets without a full self-join on basket.

Such a pair is a four-cycle in the item-basket graph, which is cheapest to enumerate from the lower-degree side
(Chiba and Nishizeki, 1985). An item is paired with all others in a basket only if its basket count is at least that
basket's size. Otherwise it is *rare*: it is joined to its other baskets and paired only within the basket overlaps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from retail_lake.functions.numbers import ceil_fraction
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize

ITEMS_PER_BLOCK = 500


def get_basket_items(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialize the distinct ``(basket, item)`` pairs with their basket ``size``."""
    basket_items = df.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    ).distinct()
    return materialize(
        lookup_join(
            basket_items,
            basket_items.groupBy("basket").agg(count("item").alias("size")),
            "basket",
        )
    )


def find_frequent_pairs(
    basket_items: DataFrame, block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that occur ``together`` in two or more baskets, with per-item basket counts."""
    pair_counts = (
        generate_candidate_pairs(basket_items, block)
        .groupBy("common", "other")
        .agg(count("*").alias("together"))
    )
    item_structs = [
        struct(f"{side}.item", f"{side}.baskets") for side in ("common", "other")
    ]
    a = least(*item_structs)
    b = greatest(*item_structs)
    pairs = pair_counts.filter("together >= 2").select(
        a["item"], b["item"], "together", a["baskets"], b["baskets"]
    )
    return pairs.toDF("item_a", "item_b", "together", "baskets_a", "baskets_b")


def generate_candidate_pairs(
    basket_items: DataFrame, block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Generate candidate ``(common, other)`` item pairs, where ``common`` is the more frequent item.

    A pair that occurs in multiple baskets is emitted once per ``basket``.
    """
    item_counts = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter("baskets > 1")
    )
    entries = lookup_join(
        basket_items.filter("size > 1"), item_counts, "item", how="inner"
    )
    entries = materialize(entries).withColumn("entry", struct("baskets", "item"))
    is_rare = col("baskets") < col("size")
    groups = _find_shared_item_groups(entries.filter(is_rare), entries)
    rare_pairs = _generate_pairs(
        groups, groups, ["basket", "partner"], block
    ).distinct()
    return _generate_pairs(entries.filter(~is_rare), entries, ["basket"], block).union(
        rare_pairs
    )


def _find_shared_item_groups(rare_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Find groups of two or more rare items that a basket shares with a ``partner`` basket, with the group ``size``.

    If a basket's groups overlap so much that pairing them is no cheaper than pairing the whole basket, they are
    merged into a single group.
    """
    partners = entries.select("item", col("basket").alias("partner"))
    shared_items = materialize(
        lookup_join(rare_entries, partners, "item", how="inner").filter(
            "basket != partner"
        )
    )
    overlaps = (
        shared_items.groupBy("basket", "partner")
        .agg(count("*").alias("shared"))
        .filter("shared > 1")
    )
    costs = overlaps.groupBy("basket").agg(F.sum(F.pow("shared", 2)).alias("cost"))
    grouped = lookup_join(
        shared_items,
        lookup_join(overlaps, costs, "basket"),
        "basket",
        "partner",
        how="inner",
    )
    keep_separate = col("cost") < F.pow("size", 2)
    partner = (
        when(keep_separate, col("partner")).otherwise(col("basket")).alias("partner")
    )
    size = when(keep_separate, col("shared")).otherwise(col("size")).alias("size")
    return materialize(grouped.select("basket", partner, size, "entry").distinct())


def _generate_pairs(
    left_entries: DataFrame,
    right_entries: DataFrame,
    group_cols: Sequence[str],
    block: int,
) -> DataFrame:
    """Pair each left entry with the less frequent entries in its group, salting large groups for parallelism."""
    num_blocks = ceil_fraction(col("size"), 1, block)
    block_id = pmod(xxhash64("entry"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    left = left_entries.select(
        *group_cols, all_block_ids.alias("block"), col("entry").alias("common")
    )
    right = right_entries.select(
        *group_cols, block_id.alias("block"), col("entry").alias("other")
    )
    return (
        left.join(right, [*group_cols, "block"])
        .filter("common > other")
        .select("basket", "common", "other")
    )
