"""Tests for near-duplicate grouping and the underlying set sketch."""

import random

import numpy as np
import pytest

from retail_lake.llm import arrays, set_sketch
from retail_lake.llm.near_duplicates import group_near_duplicates
from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents_df,
    mutate_text,
    generate_text,
    generate_overlapping_texts,
)
from tests.llm.results import collect_by_id

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def build_sketch(elements: range, num_registers: int = 1024) -> np.ndarray:
    return set_sketch.sketch(
        arrays.hash64(np.array(elements)), np.array([len(elements)]), num_registers
    )


def test_merged_sketches_equal_sketch_of_union():
    assert np.array_equal(
        set_sketch.merge(build_sketch(range(700)), build_sketch(range(400, 703))),
        build_sketch(range(703)),
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [(range(900), range(100, 1000)), (range(50), range(200)), (range(3), range(4))],
)
def test_similarity_estimate_is_close_to_exact_jaccard(first, second):
    jaccard = len(set(first) & set(second)) / len(set(first) | set(second))
    sizes = np.array([len(first)]), np.array([len(second)])
    estimate, evidence_against = set_sketch.estimate_similarity(
        build_sketch(first), build_sketch(second), *sizes, threshold=0.75
    )
    assert estimate[0] == pytest.approx(jaccard, abs=0.05) and (
        evidence_against[0] > 15
    ) == (jaccard < 0.75)


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    texts = {
        1: "a b c d e f g",
        2: "A b c d e f g h",
        3: "a b c d e f",
        4: "É x",
        5: "é x",
        6: "é  X",
        7: "",
        8: "",
    }
    assert collect_by_id(
        group_near_duplicates(make_documents_df(spark, texts)), *RESULT_COLUMNS
    ) == {
        1: (3, 1, True),
        2: (4, 1, False),
        3: (2, 3, True),
        4: (1, 4, True),
        5: (1, 5, True),
        6: (1, 5, False),
        7: (0, 7, True),
        8: (0, 8, True),
    }


def test_groups_match_brute_force(spread):
    texts = generate_overlapping_texts()
    assert collect_by_id(
        group_near_duplicates(make_documents_df(spread, texts)), *RESULT_COLUMNS
    ) == brute_force.find_near_duplicates(texts)


def test_groups_match_brute_force_for_transitive_chains_and_shared_passages(spark):
    rng = random.Random(4)
    chain = [generate_text(rng, 120)]
    passage = generate_text(rng, 100)
    for _ in range(40):
        chain.append(mutate_text(rng, chain[-1], 3))
    texts_with_passage = [
        f"{passage} {generate_text(rng, rng.randint(12, 40))}" for _ in range(150)
    ]
    texts = (
        chain
        + texts_with_passage
        + [mutate_text(rng, text, 2) for text in texts_with_passage[:60]]
    )
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    actual = collect_by_id(
        group_near_duplicates(make_documents_df(spark, texts), block_rows=32),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force.find_near_duplicates(texts)
