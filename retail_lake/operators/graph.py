"""Algorithms on undirected graphs, given as ``(node, neighbour, weight)`` rows with each link in both directions."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from retail_lake.operators.frames import repartition_without_coalescing
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize

STEPS_PER_CHECKPOINT = 4
LINKS_PER_PARTITION = 100_000


def to_bidirectional_links(
    pairs: DataFrame, src_col: str, dst_col: str, weight_col: str
) -> DataFrame:
    """Expand each undirected link into one row per direction."""
    endpoints = (
        struct(col(a).alias("node"), col(b).alias("neighbour"))
        for a, b in permutations([src_col, dst_col])
    )
    return pairs.select(inline(array(*endpoints)), col(weight_col).alias("weight"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (the smallest node ID in it) and the component ``size``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the node with the lowest
    hash among itself and its neighbours, and this repeats on the contracted graph until no links remain. That takes
    a logarithmic number of iterations even on a long chain. Every other iteration orders by node ID instead, so a
    star centred on its smallest node contracts in one step.
    """
    links = links.select("node", "neighbour")
    leader_maps = []
    while not leader_maps or not links.isEmpty():
        min_key = least(
            _node_sort_key("node", len(leader_maps)),
            F.min(_node_sort_key("neighbour", len(leader_maps))),
        )
        leaders = materialize(links.groupBy("node").agg(min_key["id"].alias("leader")))
        contracted = _replace_with_leader(
            _replace_with_leader(links, "node", leaders), "neighbour", leaders
        )
        links = materialize(contracted.filter("node != neighbour").distinct())
        leader_maps.append(leaders)

    final_leaders = reduce(
        lambda acc, leader_map: _replace_with_leader(leader_map, "leader", acc),
        reversed(leader_maps),
    )
    components = final_leaders.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(final_leaders, components, "leader").drop("leader")


def page_rank(
    links: DataFrame,
    steps: int,
    damping: float,
    links_per_part: int = LINKS_PER_PARTITION,
) -> DataFrame:
    """Return each ``node`` with its ``strength`` (sum of link weights) and weighted PageRank ``score``."""
    num_parts = ceil(count("*") / links_per_part).alias("parts")
    nodes = materialize(
        links.groupBy("node").agg(F.sum("weight").alias("strength"), num_parts)
    )
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("node", "parts", lit(uniform_score).alias("score"))
    damped_score = (1 - damping) * uniform_score + damping * col("score")
    with placed_transitions(links, nodes) as transitions:
        for step in range(1, steps + 1):
            scores = propagate_scores(scores, transitions).withColumn(
                "score", damped_score
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = materialize(scores)
    return nodes.join(scores, "node").select("node", "strength", "score")


@contextmanager
def placed_transitions(links: DataFrame, nodes: DataFrame) -> Iterator[DataFrame]:
    """Yield the links with their transition probability (``share``), cached and partitioned by node and ``part``.

    ``part`` is a salt that splits high-degree nodes. The links are also materialized, so a cached partition can be
    recomputed cheaply after executor loss.
    """
    neighbours = nodes.select(
        col("node").alias("neighbour"), col("parts").alias("neighbour_parts")
    )
    probability = col("weight") / col("strength")
    salt = pmod(xxhash64("neighbour"), "parts")
    enriched_links = lookup_join(
        lookup_join(links, nodes, "node"), neighbours, "neighbour"
    )
    materialized = materialize(
        enriched_links.select(
            "node", salt.alias("part"), *neighbours.columns, probability.alias("share")
        )
    )
    cached = (
        repartition_without_coalescing(materialized, "node", "part")
        .sortWithinPartitions("node", "part")
        .persist()
    )
    try:
        # The planner only uses a cache's partitioning once the cache is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Sum the weighted ``score`` contributions from each node's neighbours. Only scores are shuffled, never links."""
    salted_scores = scores.select(
        "node", explode(sequence(lit(0), col("parts") - 1)).alias("part"), "score"
    )
    contributions = transitions.join(salted_scores, ["node", "part"]).groupBy(
        "neighbour", "neighbour_parts"
    )
    return contributions.agg(F.sum(col("score") * col("share"))).toDF(
        "node", "parts", "score"
    )


def _node_sort_key(node_col: str, seed: int) -> Column:
    """Build a sort key that orders nodes by ID for an even seed and by a deterministic hash for an odd seed."""
    node_hash = xxhash64(lit(seed), node_col) if seed % 2 else lit(0)
    return struct(node_hash.alias("hash"), col(node_col).alias("id"))


def _replace_with_leader(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in ``node_col`` with its leader, if it has one."""
    joined = lookup_join(df, leaders.toDF(node_col, "_leader"), node_col)
    return joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")
