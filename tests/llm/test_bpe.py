"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from retail_lake.llm import bpe, queries
from retail_lake.llm.chunks import SPLIT_PATTERN, encode_by_chunks
from retail_lake.llm.merge_replay import Vocabulary
from retail_lake.operators.frames import create_small_dataframe
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, generate_overlapping_texts
from tests.llm.results import collect_by_id

BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_FRAGMENTS = [
    *"as.,'1 \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000é€क中📦",
    "'ll",
    "  ",
]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return brute_force.read_ranks(queries.vocabulary_file(queries.MULTILINGUAL_RANKS))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("abc", min_size=1, max_size=20), min_size=1, max_size=8),
)
def test_merge_replay_matches_tiktoken_for_any_rank_order(merged_tokens, words):
    token_ranks = {
        token: rank
        for rank, token in enumerate(BYTES + [text.encode() for text in merged_tokens])
    }
    expected = brute_force.tiktoken_ids(dict(enumerate(words)), token_ranks, ".+")
    assert Vocabulary(token_ranks).encode_words(pa.array(words)).to_pylist() == list(
        expected.values()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunking_never_splits_a_pattern_match(texts):
    def get_match_lengths(text: str) -> list[int]:
        return list(map(len, regex.findall(SPLIT_PATTERN, text)))

    def encode(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [get_match_lengths(chunk.decode()) for chunk in chunks.to_pylist()],
            pa.list_(pa.int32()),
        )

    assert encode_by_chunks(pa.array(texts), encode).to_pylist() == list(
        map(get_match_lengths, texts)
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s?|\s"])
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, ranks, pattern):
    texts = generate_overlapping_texts()
    encoded_df = bpe.encode(make_documents_df(spark, texts), vocabulary, pattern)
    assert collect_by_id(encoded_df, "ids") == brute_force.tiktoken_ids(
        texts, ranks, pattern
    )
    assert collect_by_id(bpe.decode(encoded_df, vocabulary), "decoded") == {
        key: (texts[key] or "").encode() for key in texts
    }


def test_sample_corpus_token_counts_and_digests_match_tiktoken(
    spark, sample_dir, sample_texts, ranks
):
    def digest(text: str | None) -> str:
        return hashlib.sha256((text or "").encode()).hexdigest()

    assert collect_by_id(
        queries.token_counts(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == {
        doc_id: (
            len(ids),
            digest(",".join(map(str, ids))),
            digest(sample_texts[doc_id]),
        )
        for doc_id, ids in brute_force.tiktoken_ids(
            sample_texts, ranks, SPLIT_PATTERN
        ).items()
    }


def test_unknown_ids_decode_to_null(spark, vocabulary, ranks):
    id_lists = [[ranks[b"a"]], None, [], [None], [-1], [10**9]]
    df = create_small_dataframe(
        spark,
        [(key, ids, 7) for key, ids in enumerate(id_lists)],
        "key int, ids array<int>, decoded int",
    )
    assert collect_by_id(bpe.decode(df, vocabulary), "decoded") == dict(
        enumerate([b"a", b"", b"", None, None, None])
    )
