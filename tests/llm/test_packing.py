"""Tests for splitting tokenized documents into pieces and packing them into sequences."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retail_lake.llm import packing, queries
from retail_lake.llm.bin_completion import (
    best_fit,
    count_bins,
    complete_bins,
    lower_bound,
)
from retail_lake.operators.frames import create_small_dataframe
from tests.brute_force import group_by_key
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, generate_overlapping_texts


def expected_pieces(
    texts: dict, tokenizer_file: str, capacity: int
) -> dict[tuple, tuple[int, bytes]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            pieces[doc_id, piece] = (
                max(end - capacity, 0),
                ids[max(end - capacity, 0) : end].tobytes(),
            )
    return pieces


def count_sequences(rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequences = group_by_key(
        (row.sequence_id, (row.offset, row.length, row.doc_id, row.piece))
        for row in rows
    )
    for pieces in sequences.values():
        total_length = 0
        for offset, length, *_ in sorted(pieces):
            assert offset == total_length
            total_length += length
        assert total_length <= capacity
    return len(sequences)


def assert_plan_covers_counts(plan: list, counts: Counter, capacity: int) -> None:
    assert all(
        sum(length * per_bin for length, per_bin in pattern) <= capacity
        for pattern, _ in plan
    )
    assert (
        sum(
            (
                Counter({length: per_bin * num_bins})
                for pattern, num_bins in plan
                for length, per_bin in pattern
            ),
            Counter(),
        )
        == counts
    )


def test_bin_completion_can_use_fewer_bins_than_best_fit():
    counts = Counter([5, 4, 4, 3, 2, 2])
    assert (
        count_bins(best_fit(counts, 10)),
        count_bins(complete_bins(counts, 10, 1000)),
    ) == (3, 2)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20) | st.integers(4, 9), max_size=11))
def test_bin_completion_is_optimal_on_small_inputs(lengths):
    plan = complete_bins(Counter(lengths), 20, 10**6)
    assert_plan_covers_counts(plan, Counter(lengths), 20)
    assert (
        lower_bound(Counter(lengths), 20)
        <= count_bins(plan)
        == brute_force.min_bin_count(lengths, 20)
    )


@pytest.mark.parametrize("max_steps", [0, 500, 50_000])
def test_step_limited_search_still_packs_billions_of_items(max_steps):
    rng = random.Random(5)
    counts = Counter({length: rng.randrange(1, 10**9) for length in range(20, 257)})
    plan = complete_bins(counts, 256, max_steps)
    assert_plan_covers_counts(plan, counts, 256)
    assert count_bins(plan) <= count_bins(best_fit(counts, 256))


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_packed_token_ids_match_tokenizer_output(spread, name):
    texts = generate_overlapping_texts()
    path = queries.vocabulary_file(name)
    packed_df = packing.pack(
        packing.tokenize_and_split(make_documents_df(spread, texts), path, 64), 64
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    actual = {
        (row.doc_id, row.piece): (
            row.start,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in rows
    }
    assert actual == expected_pieces(texts, path, 64) and len(actual) == len(rows)
    assert count_sequences(rows, 64) <= count_bins(
        best_fit(Counter(row.length for row in rows), 64)
    )


def test_sample_corpus_packing_is_near_optimal(
    spark, sample_dir, sample_texts, tokenizer_file
):
    rows = queries.packed_documents(spark, sample_dir).collect()
    expected = expected_pieces(sample_texts, tokenizer_file, 2048)
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece_key, start, len(ids) // 4, zlib.crc32(ids))
        for piece_key, (start, ids) in expected.items()
    )
    assert (
        count_sequences(rows, 2048)
        <= lower_bound(Counter(row.length for row in rows), 2048) + 1
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 8"):
        packing.pack(
            create_small_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )
