"""Tests for nearest-neighbour search and near-duplicate grouping of embeddings."""

from itertools import product

import numpy as np
import pytest

from retail_lake.llm import arrays, queries
from retail_lake.llm.multi_index import cells_by_distance, find_nearest_neighbours
from retail_lake.llm.vector_dedup import Quantiser, group_embeddings
from tests.brute_force import find_connected_components, group_by_key
from tests.llm import brute_force
from tests.llm.made_up import (
    generate_clustered_vectors,
    make_embeddings_df,
    make_invalid_vectors,
)
from tests.llm.results import collect_by_id
from tests.traffic import traffic_of

GROUP_COLUMNS = ("n_links", "component_id", "kept")


def compute_recall(rows: list, cosines: dict, query_stride: int) -> float:
    """Return recall@5, asserting that ranks, tie-breaking and scores are correct."""
    neighbours_by_query = group_by_key((row.query_id, row[1:]) for row in rows)
    hits = 0
    assert neighbours_by_query.keys() == {
        key for key in cosines if key % query_stride == 0
    }
    for query_id, neighbours in neighbours_by_query.items():
        ranks, ids, scores = zip(*sorted(neighbours))
        assert ranks == (1, 2, 3, 4, 5) and scores == pytest.approx(
            [cosines[query_id][key] for key in ids], abs=1e-14
        )
        assert sorted(neighbours) == sorted(
            neighbours, key=lambda row: (-row[2], row[1])
        )
        hits += len(
            set(ids)
            & set(
                sorted(
                    cosines[query_id], key=lambda key: (-cosines[query_id][key], key)
                )[:5]
            )
        )
    return hits / (5 * len(neighbours_by_query))


def expected_groups(cosines: dict, ids: dict, threshold: float) -> dict:
    adjacency = {
        key: [
            other
            for other, cosine in cosines.get(key, {}).items()
            if cosine >= threshold
        ]
        for key in ids
    }
    components = find_connected_components(
        (key, other) for key in adjacency for other in adjacency[key] if key < other
    )
    component_ids = {key: min(components.get(key, [key])) for key in ids}
    return {
        key: (len(adjacency[key]), component_ids[key], component_ids[key] == key)
        for key in ids
    }


def test_visits_every_cell_once_in_ascending_distance_order():
    first = [3.0, 0.5, 0.5, 9.0]
    second = [2.0, 1.0, 7.0]
    cells = list(cells_by_distance(first, second))
    assert sorted(cells) == list(product(range(4), range(3)))
    assert [first[a] + second[b] for a, b in cells] == sorted(
        a + b for a, b in product(first, second)
    )


@pytest.mark.parametrize(
    "options", [{}, {"block_rows": 40, "sample_rows": 400}], ids=str
)
def test_recall_on_clustered_vectors(spread, options):
    vectors = generate_clustered_vectors(1200) | make_invalid_vectors()
    embeddings_df = make_embeddings_df(spread, vectors)
    rows = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), **options
    ).collect()
    assert (
        compute_recall(rows, brute_force.pairwise_cosine_similarities(vectors, 24), 10)
        >= 0.9
    )


def test_recall_on_sample_corpus(spark, sample_dir, sample_vectors):
    cosines = brute_force.pairwise_cosine_similarities(
        sample_vectors, len(sample_vectors[0])
    )
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, sample_dir).collect(), cosines, 50
        )
        >= 0.9
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, {0: [1, 0, 0], 9: [0, 2, 0], 4: [0, 0, 1], 7: [-3, 0, 0], 5: [0, 0, 0]}
    )
    rows = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (0, 5)")
    ).collect()
    assert sorted(rows) == [(0, 1, 4, 0.0), (0, 2, 9, 0.0), (0, 3, 7, -1.0)]


def test_approximate_distances_are_within_stored_quantisation_error():
    points = np.random.default_rng(6).normal(size=(300, 10))
    quantiser = Quantiser.fit(points, lists=1)
    encoded = quantiser.encode(points, margin=0)
    codes = arrays.flatten_bytes(encoded.field("codes"))[0].reshape(len(points), -1)
    approx_distances = np.sqrt(np.maximum(quantiser.distances(points, 0, codes), 0))
    exact_distances = np.linalg.norm(points[:, None] - points, axis=2)
    errors = encoded.field("error").to_numpy()
    assert (
        np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-2
    ).all() and errors.mean() < exact_distances.mean() / 3


@pytest.mark.parametrize(
    "options",
    [{"threshold": 0.9}, {"threshold": 0.8, "block_rows": 16, "sample_rows": 99}],
    ids=str,
)
def test_groups_match_brute_force(spread, options):
    vectors = generate_clustered_vectors(600) | make_invalid_vectors()
    actual = collect_by_id(
        group_embeddings(make_embeddings_df(spread, vectors), **options), *GROUP_COLUMNS
    )
    assert actual == expected_groups(
        brute_force.pairwise_cosine_similarities(vectors, 24),
        vectors,
        options["threshold"],
    )


def test_finds_all_edges_between_correlated_high_dimensional_vectors(spark):
    rng = np.random.default_rng(15)
    points = rng.normal(size=(400, 768)) / np.arange(1, 769)
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    actual = collect_by_id(
        group_embeddings(make_embeddings_df(spark, vectors)), *GROUP_COLUMNS
    )
    expected = expected_groups(
        brute_force.pairwise_cosine_similarities(vectors, 768), vectors, 0.9
    )
    actual_edge_count, expected_edge_count = (
        sum(row[0] for row in groups.values()) // 2 for groups in (actual, expected)
    )
    assert actual_edge_count == expected_edge_count > 0
    assert actual == expected


def test_vectors_are_not_shuffled_to_every_probed_list(spark):
    rng = np.random.default_rng(21)
    points = rng.normal(size=(500, 64))
    points[:100] = points[100:200] + rng.normal(size=(100, 64)) * 0.45
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    with traffic_of(spark) as metrics:
        actual = collect_by_id(
            group_embeddings(make_embeddings_df(spark, vectors), block_rows=20),
            *GROUP_COLUMNS
        )
    assert actual == expected_groups(
        brute_force.pairwise_cosine_similarities(vectors, 64), vectors, 0.9
    )
    assert 0 < metrics.shuffled_bytes < 10 * points.astype(np.float32).nbytes


def test_transitively_connected_vectors_form_one_group(spark):
    vectors = {3: [1, 0], 1: [10, 4], 2: [10, 9], 5: [2, 0], 4: [0, -1]}
    assert collect_by_id(
        group_embeddings(make_embeddings_df(spark, vectors)), *GROUP_COLUMNS
    ) == {
        1: (3, 1, True),
        2: (1, 1, False),
        3: (2, 1, False),
        4: (0, 4, True),
        5: (2, 1, False),
    }
