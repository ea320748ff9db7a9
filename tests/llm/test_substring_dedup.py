"""Tests for removing all occurrences of repeated word sequences."""

import random

import numpy as np
import pyarrow as pa
import pytest

from retail_lake.llm import corpus, substring_dedup
from retail_lake.llm.substring_dedup import remove_repeated_passages
from retail_lake.llm.words import Words
from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents_df,
    generate_text,
    generate_overlapping_texts,
)
from tests.llm.results import collect_by_id

RESULT_COLUMNS = ("n_words", "spans", "kept")


def test_removes_all_occurrences_matching_case_and_ignoring_whitespace(spark):
    texts = {1: "a b c d", 2: "x  a\tb\nc y", 3: "A b c", 4: "p q p q p r", 5: "c d"}
    assert collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), length=3),
        *RESULT_COLUMNS,
    ) == {
        1: (4, [(0, 3)], "d"),
        2: (5, [(1, 4)], "x y"),
        3: (3, [], "A b c"),
        4: (6, [(0, 5)], "r"),
        5: (2, [], "c d"),
    }


@pytest.mark.parametrize(
    "length, bucket_bytes", [(35, 8 << 20), (35, 3000), (8, 3000), (1, 9000)]
)
def test_matches_brute_force_regardless_of_window_bucketing(
    spread, length, bucket_bytes
):
    texts = generate_overlapping_texts()
    actual = collect_by_id(
        remove_repeated_passages(
            make_documents_df(spread, texts), length, bucket_bytes
        ),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force.without_repeated_passages(texts, length)


def test_salts_hot_minimiser_without_missing_rare_duplicates(spark):
    rng = random.Random(2)
    phrase = generate_text(rng, 33)
    texts = {
        doc_id: f"{generate_text(rng, 2)} {phrase} {generate_text(rng, 2)}"
        for doc_id in range(2000)
    }
    texts |= {-1 - doc_id: texts[doc_id] for doc_id in range(20)}
    docs = corpus.select_texts(make_documents_df(spark, texts))
    buckets = substring_dedup._plan_buckets(docs, 35, bucket_bytes=40_000)
    sizes = np.bincount(
        pa.concat_tables(
            substring_dedup._assign_buckets(docs.toArrow().to_batches(), 35, buckets)
        )["bucket"]
    )
    assert len(buckets.hot) and sizes.max() < sizes.sum() / 10
    actual = collect_by_id(
        remove_repeated_passages(docs, bucket_bytes=40_000), *RESULT_COLUMNS
    )
    assert actual == brute_force.without_repeated_passages(texts, 35)


def test_super_kmers_limit_shuffle_amplification():
    _, starts, ends = substring_dedup._super_kmers(
        Words(pa.array([generate_text(random.Random(3), 20_000)])), 35
    )
    assert (ends - starts - 34).sum() == 20_000 - 34 and (
        ends - starts
    ).sum() < 3.5 * 20_000


def test_distinguishes_sequences_despite_hash_collisions(monkeypatch):
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words, starts, ends, seed: original_hashes(words, starts, ends)
        * np.uint64(seed),
    )
    starts = np.arange(4)
    a, b, a_duplicate, c = Words(pa.array(["a b a c"])).identities(starts, starts + 1)
    assert a == a_duplicate and len({a, b, c}) == 3
