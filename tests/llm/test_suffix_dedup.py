"""Tests for deduplicating long byte strings, keeping the first occurrence, and for the underlying string sort."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retail_lake.llm import arrays, corpus, suffix_dedup
from retail_lake.llm.multikey import sort_strings
from retail_lake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.made_up import (
    make_documents_df,
    generate_text,
    generate_overlapping_texts,
)
from tests.llm.results import collect_by_id


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"aaaaaaa"]), max_size=6).map(
            b"".join
        ),
        max_size=40,
    )
)
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(strings):
    data, offsets = arrays.flatten_bytes(pa.array(strings, pa.binary()))
    order, prefix_lengths = sort_strings(data, offsets[:-1], np.diff(offsets))
    ordered = [strings[index] for index in order]
    assert ordered == sorted(strings)
    assert prefix_lengths[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    texts = {1: "abcdef", 2: "ghabcdij", 3: "efgh", 4: "zzzzzz"}
    assert collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, texts), length=4),
        "spans",
        "kept",
    ) == {
        1: ([], b"abcdef"),
        2: ([(2, 6)], b"ghij"),
        3: ([], b"efgh"),
        4: ([(1, 6)], b"z"),
    }


@pytest.mark.parametrize(
    "options",
    [
        {"length": 100},
        {"length": 100, "bucket_bytes": 2000},
        {"length": 30, "bucket_bytes": 3000, "max_ranges": 7},
        {"length": 1, "bucket_bytes": 9000},
    ],
    ids=str,
)
def test_matches_brute_force_regardless_of_suffix_bucketing(spread, options):
    texts = generate_overlapping_texts()
    actual = collect_by_id(
        remove_repeated_bytes(make_documents_df(spread, texts), **options),
        "spans",
        "kept",
    )
    assert actual == brute_force.without_repeated_bytes(texts, options["length"])


def test_distributes_suffixes_with_common_prefix_across_buckets(spark):
    rng = random.Random(1)
    phrase = generate_text(rng, 14)[:85]
    texts = {
        doc_id: f"{generate_text(rng, 3)} {phrase} {generate_text(rng, 3)}"
        for doc_id in range(3000)
    }
    docs = corpus.select_texts(make_documents_df(spark, texts))
    ranges = suffix_dedup._sample_ranges(docs, 100, bucket_bytes=30_000, max_ranges=100)
    sizes = np.bincount(
        pa.concat_tables(
            suffix_dedup._assign_buckets(docs.toArrow().to_batches(), ranges)
        )["bucket"]
    )
    assert len(ranges.hot) and sizes.max() < sizes.sum() / 10
    actual = collect_by_id(
        remove_repeated_bytes(docs, bucket_bytes=30_000), "spans", "kept"
    )
    assert actual == brute_force.without_repeated_bytes(texts, 100)


def test_whole_characters_option_preserves_partially_matched_characters(spark):
    # In UTF-8, "ä" and "ö" share their first byte; "ä" and "Ĥ" share their last.
    docs = make_documents_df(spark, {1: "äxyzä", 2: "Ĥxyzö"})
    assert collect_by_id(remove_repeated_bytes(docs, 4), "kept")[2] == b"\xc4\xb6"
    assert (
        collect_by_id(remove_repeated_bytes(docs, 4, whole_characters=True), "kept")[
            2
        ].decode()
        == "Ĥö"
    )
