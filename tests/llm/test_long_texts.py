"""Tests that texts larger than one batch are processed without truncation."""

import random

import pytest
from tokenizers import Tokenizer

from retail_lake.llm import arrays, bpe, packing
from retail_lake.llm.line_templates import TemplateTreeConfig, remove_recurring_lines
from retail_lake.llm.near_duplicates import group_near_duplicates
from retail_lake.llm.substring_dedup import remove_repeated_passages
from retail_lake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, generate_text
from tests.llm.results import collect_by_id


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Return a passage, a long text ending in it, a near-duplicate of that text, and a single long word."""
    rng = random.Random(16)
    passage = generate_text(rng, 50)
    body = generate_text(rng, arrays.BATCH_BYTES // 13, "cc")
    return {
        1: passage,
        2: f"{body}\n{passage}",
        3: f"{body[9999:]} more",
        4: "z" * 50_000,
    }


def test_deduplication(spark, texts):
    docs = make_documents_df(spark, texts)
    assert len(texts[2].encode()) > arrays.BATCH_BYTES
    assert collect_by_id(
        remove_repeated_bytes(docs), "spans", "kept"
    ) == brute_force.without_repeated_bytes(texts, 100)
    passages = collect_by_id(remove_repeated_passages(docs), "n_words", "spans", "kept")
    assert passages == brute_force.without_repeated_passages(texts, 35)
    groups = collect_by_id(
        group_near_duplicates(docs), "n_shingles", "component_id", "kept"
    )
    assert groups == brute_force.find_near_duplicates(texts)
    assert collect_by_id(
        remove_recurring_lines(docs, TemplateTreeConfig(recurrence=2)), "removed"
    ) == {1: [], 2: [1], 3: [], 4: []}


def test_tokenization(spark, texts, vocabulary, tokenizer_file):
    docs = make_documents_df(spark, texts)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    decoded = collect_by_id(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary), "decoded"
    )
    assert decoded == {doc_id: text.encode() for doc_id, text in texts.items()}
    lengths = collect_by_id(
        packing.tokenize_and_split(docs, tokenizer_file)
        .groupBy("doc_id")
        .sum("length"),
        "sum(length)",
    )
    assert lengths == {
        doc_id: len(tokenizer.encode(text).ids) + 1 for doc_id, text in texts.items()
    }
