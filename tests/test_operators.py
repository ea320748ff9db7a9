"""Tests comparing the generic operators with brute-force results on skewed synthetic data."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, lit, spark_partition_id

from retail_lake.operators import cooccurrence, graph, kmeans, proximity, ranking, skew
from retail_lake.operators.dedup import keep_first
from retail_lake.operators.frames import replicate, create_small_dataframe
from retail_lake.operators.joins import lookup_join
from retail_lake.plans.tables import Tables
from retail_lake.quality.profiles import find_heavy_hitters
from retail_lake.schemas import SOURCE_COLUMNS
from retail_lake.sources.lake import Lake
from retail_lake.streaming.runner import read_stream, start
from tests import brute_force
from tests.comparison import assert_rows, get_physical_plan, collect_rows
from tests.conftest import SKEW_JOIN_SETTINGS, create_session


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = create_session(spark, SKEW_JOIN_SETTINGS)
    facts = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    dimension = keep_first(
        session.range(1000).selectExpr("id % 500 AS key", "id AS seq"), ["key"], "seq"
    )
    counts = (
        lookup_join(facts, dimension, "key")
        .groupBy("key")
        .agg(F.count("seq"), F.max("payload"))
    )
    assert {key: count for key, count, _ in counts.collect()}[0] == 20_000
    assert "skew=true" in get_physical_plan(counts)


def test_skew_join_applies_to_stored_micro_batch(spark, tmp_path):
    lake = Lake(create_session(spark, SKEW_JOIN_SETTINGS), f"{tmp_path}/lake")
    plans = []
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS payload"
    )
    facts.write.parquet(f"{tmp_path}/inbox")

    def process_batch(batch_df, batch_id):
        stored_df = lake.append("state", "log", batch_df, batch_id)
        joined_df = lookup_join(stored_df, stored_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
        plans.append(get_physical_plan(joined_df))

    stream = read_stream(lake.spark, f"{tmp_path}/inbox", facts.schema).dropDuplicates()
    start(stream, lake, "join", process_batch, None).awaitTermination()
    assert "skew=true" in plans[0]


@pytest.mark.parametrize(
    ("third", "is_hot"), [("id", False), ("7", True), ("NULL", True)]
)
def test_detects_hot_key_with_one_third_of_rows(spread, third, is_hot):
    df = spread.range(0, 30_000, 1, 5).selectExpr(
        "id", f"if(id % 3 = 0, {third}, id DIV 2) AS key"
    )
    assert skew.has_hot_key(df, "key") is is_hot
    other_columns = (
        f"string(id) AS {name}" for name in SOURCE_COLUMNS["order_items"][1:]
    )
    items = Tables(
        lambda source: df.selectExpr("string(key) AS order_id", *other_columns)
    ).clean("order_items")
    partition_sizes = [
        count for _, count in items.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == df.dropna().count() and max(partition_sizes) < 7000


def test_running_totals_accumulate_across_partitions(spread, rng):
    rows = [
        (rng.choice(["hot", "hot", None, f"g{number % 40}"]), number, rng.randrange(9))
        for number in range(600)
    ]
    df = create_small_dataframe(spread, rows, "name string, number int, weight int")

    def sum_weights(group: str, min_number: int) -> int:
        return sum(
            weight
            for name, number, weight in rows
            if name == group and number >= min_number
        )

    totals = ranking.with_running_totals(
        df, [desc("number")], {"so_far": col("weight")}, ["name"]
    )
    assert_rows(
        totals, [(*row, sum_weights(*row[:2]), sum_weights(row[0], 0)) for row in rows]
    )
    assert_rows(
        ranking.with_position(df, ["number"]), [(*row, row[1] + 1, 600) for row in rows]
    )


def test_quantiles_are_exact(spread, rng):
    group_sizes = {"hot": 700, None: 10, "one": 1, "two": 2, "thirty": 30, "level": 250}
    values = {
        name: sorted(rng.randrange(300) / 7 for _ in range(n))
        for name, n in group_sizes.items()
    }
    values["level"] = [0.5] * group_sizes["level"]
    rows = [(name, value) for name in values for value in values[name]]
    df = create_small_dataframe(spread, rows, "name string, value double")
    expected = [
        (name, n, values[name][(n + 1) // 2 - 1], values[name][(9 * n + 9) // 10 - 1])
        for name, n in group_sizes.items()
    ]
    assert_rows(
        ranking.exact_quantiles(
            df, ["name"], "value", {"median": (1, 2), "p90": (9, 10)}
        ),
        expected,
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spread):
    top_df = ranking.top_per_group(
        spread.range(100).selectExpr("id % 2 AS name", "id"), ["name"], [desc("id")], 2
    )
    assert_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_replicate_distributes_copies_across_partitions(spark):
    df = create_small_dataframe(
        spark, [("hot", 1003), (None, 1), ("none", 0)], "name string, copies long"
    )
    copies = collect_rows(
        replicate(df, "copies", block=50).withColumn("task", spark_partition_id())
    )
    assert Counter(name for name, _ in copies) == {"hot": 1003, None: 1}
    assert len({partition_id for name, partition_id in copies if name == "hot"}) > 1


@pytest.mark.parametrize(
    "large_baskets",
    [
        [range(150)],
        [range(80), range(50, 150), range(0, 150, 3)],
        [range(90), *[range(70), range(30, 90)] * 3],
    ],
)
def test_frequent_pairs_are_exact_with_large_baskets(spread, rng, large_baskets):
    baskets = [
        *map(set, large_baskets),
        *({rng.choice([0, rng.randrange(60)]) for _ in range(5)} for _ in range(200)),
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_small_dataframe(spread, rows * 2, "b int, i int")
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in brute_force.count_frequent_pairs(baskets).items()
    ]
    assert_rows(
        cooccurrence.find_frequent_pairs(
            cooccurrence.get_basket_items(df, "b", "i"), block=16
        ),
        expected,
    )


def test_basket_containing_all_items_avoids_pair_explosion(spark):
    full_basket = spark.range(300_000).selectExpr("-1 AS b", "id AS i")
    df = full_basket.union(
        create_small_dataframe(spark, [(1, 7), (1, 8), (2, 9)], "b int, i long")
    )
    assert_rows(
        cooccurrence.find_frequent_pairs(cooccurrence.get_basket_items(df, "b", "i")),
        [(7, 8, 2, 2, 2)],
    )


@pytest.mark.parametrize(("baskets", "shared"), [(400, 1), (100, 2)])
def test_candidate_count_scales_with_output_when_each_item_is_in_two_large_baskets(
    spark, baskets, shared
):
    rows = [
        (b, item)
        for item, basket_pair in enumerate([*combinations(range(baskets), 2)] * shared)
        for b in basket_pair
    ]
    basket_items = cooccurrence.get_basket_items(
        create_small_dataframe(spark, rows, "b int, i int"), "b", "i"
    )
    assert cooccurrence.generate_candidate_pairs(basket_items).count() == (
        shared - 1
    ) * baskets * (baskets - 1)


def test_page_rank_splits_hub_node_and_iterates_without_shuffling_links(spread):
    star = spread.range(1, 10).selectExpr("0L AS hub", "id AS leaf", "1 AS w")
    links = graph.to_bidirectional_links(star, "hub", "leaf", "w")
    ranks = graph.page_rank(links, steps=1, damping=0.5, links_per_part=2)
    assert_rows(ranks, [(0, 9, 0.5), *((leaf, 1, 0.5 / 9) for leaf in range(1, 10))])

    nodes = ranks.withColumn("parts", ceil(col("strength") / 2))
    with graph.placed_transitions(links, nodes) as transitions:
        assert transitions.filter("node = 0").select("part").distinct().count() > 1
        plan_above_scan = get_physical_plan(
            graph.propagate_scores(nodes, transitions)
        ).partition("InMemoryTableScan")[0]
        assert (
            "Join" in plan_above_scan
            and "Exchange" not in plan_above_scan.partition("Join")[2]
        )


def test_connected_components_of_long_chain_star_and_pair(spark, rng):
    links = [
        *pairwise(rng.sample(range(200), 200)),
        *((1000, leaf) for leaf in range(900, 1000)),
        (5000, 5001),
    ]
    df = graph.to_bidirectional_links(
        create_small_dataframe(spark, links, "a int, b int").withColumn("w", lit(1)),
        "a",
        "b",
        "w",
    )
    expected = [
        (node, min(component), len(component))
        for node, component in brute_force.find_connected_components(links).items()
    ]
    assert_rows(graph.connected_components(df), expected)


def test_radius_search_handles_dense_cluster_pole_and_antimeridian(spread, rng):
    def generate_points(count: int) -> list[tuple]:
        dense = [
            (-23 + rng.gauss(0, 0.01), -46 + rng.gauss(0, 0.01)) for _ in range(count)
        ]
        sparse = [
            (-23 + rng.uniform(-0.6, 0.6), -46 + rng.uniform(-0.6, 0.6))
            for _ in range(count)
        ]
        polar = [
            (90 - rng.uniform(0, 0.5), rng.uniform(-180, 180))
            for _ in range(count // 4)
        ]
        antimeridian = [
            (rng.uniform(0, 0.3), rng.choice([-1, 1]) * rng.uniform(179.6, 180))
            for _ in range(count // 4)
        ]
        return [*dense, *sparse, *polar, *antimeridian, (10.0, 10.0)]

    origins = [
        (i, *point)
        for i, point in enumerate([*generate_points(60), (40.0, 40.0), (0.0, 60.0)])
    ]
    tied_points = [(10.0, 10.0), (0.0, 60.2), (0.0, 59.8)]
    targets = [
        (-i, rng.randint(1, 3), *point)
        for i, point in enumerate(generate_points(200) + tied_points)
    ]
    expected = []
    for origin, *point in origins:
        distances = (
            (label, weight, brute_force.distance_km(point, target))
            for label, weight, *target in targets
        )
        neighbours = [
            (round(km, 6), label, km, weight)
            for label, weight, km in distances
            if km <= 50
        ]
        if neighbours:
            expected.append(
                (origin, sum(entry[3] for entry in neighbours), *min(neighbours)[1:3])
            )
    actual = proximity.aggregate_within_radius(
        create_small_dataframe(spread, origins, "origin int, lat double, lng double"),
        create_small_dataframe(
            spread, targets, "label int, weight int, lat double, lng double"
        ),
        radius_km=50,
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("different", [1, 3, 5, 6, 200])
def test_kmeans_has_no_empty_clusters_and_is_independent_of_partitioning(
    spark, rng, different
):
    rows = [(rng.gauss(0, 1), rng.expovariate(1), 1) for _ in range(different)]
    points = create_small_dataframe(
        spark, rows + rows[:1] * 100, "x double, y double, weight int"
    )
    centres = kmeans.fit_centres(points, "xy", "weight", 5)
    assert points.select(
        kmeans.nearest_centre("xy", centres)
    ).distinct().count() == min(different, 5)
    assert kmeans.fit_centres(points.coalesce(1), "xy", "weight", 5) == centres


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id < 100 THEN 'edge' WHEN id < 179 THEN 'light' WHEN id < 14000 THEN string(id)
                    WHEN id < 20000 THEN 'hot' END"""
    df = spark.range(0, 30_000, 1, 7).selectExpr(f"{value_expr} AS v")
    assert_rows(
        find_heavy_hitters(df, ["v"]),
        [("v", "hot", 6000, 20_000), ("v", "edge", 100, 20_000)],
    )
