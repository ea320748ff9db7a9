"""Tests for removing boilerplate lines that match a recurring template."""

import random

import pytest

from retail_lake.llm import queries
from retail_lake.llm.line_templates import TemplateTreeConfig, remove_recurring_lines
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    generate_text,
)
from tests.llm.results import collect_by_id


def test_generalises_variable_fields_and_keeps_other_lines(spark):
    rng = random.Random(7)
    bodies = [f"{generate_text(rng, 9)}\n\n2024 12" for _ in range(6)]
    texts = {
        n: f"Posted by {generate_text(rng, 1)} on 0{n}/05 in the forum\n{body}"
        for n, body in enumerate(bodies)
    }
    texts[6] = "\n".join(["the same line again"] * 9)
    docs = make_documents_df(spark, texts)
    assert collect_by_id(remove_recurring_lines(docs), "kept") == dict(
        enumerate([texts[0], *bodies[1:], texts[6]])
    )
    assert collect_by_id(
        remove_recurring_lines(docs, keep_first=False), "removed"
    ) == dict(enumerate([[0]] * 6 + [[]]))
    assert (
        collect_by_id(
            remove_recurring_lines(docs, TemplateTreeConfig(recurrence=7)), "kept"
        )
        == texts
    )


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 4000])
def test_matches_brute_force_for_hot_and_regular_leaves(spread, bucket_bytes):
    rng = random.Random(8)
    notices = [generate_text(rng, rng.randint(1, 12)) for _ in range(60)]

    def generate_line() -> str:
        notice = rng.choice([notices[0], rng.choice(notices)])
        return rng.choice(
            [
                notice,
                mutate_text(rng, notice, 1),
                f"{notice} {rng.randrange(99)}\r",
                generate_text(rng, 6),
                "",
            ]
        )

    texts = dict(
        enumerate(
            EDGE_CASE_TEXTS * 5
            + ["\n".join(generate_line() for _ in range(4)) for _ in range(700)]
        )
    )
    actual = collect_by_id(
        remove_recurring_lines(
            make_documents_df(spread, texts), bucket_bytes=bucket_bytes
        ),
        "removed",
        "kept",
    )
    for doc_id, removed in brute_force.find_recurring_lines(texts, 2, 5, 70).items():
        kept_lines = (
            line
            for line_no, line in enumerate((texts[doc_id] or "").split("\n"))
            if line_no not in removed
        )
        assert actual[doc_id] == (removed, "\n".join(kept_lines))


def generate_bylines(suffixes: list[str]) -> dict[int, str]:
    """Generate one byline per suffix, with two name fields drawn from 500 synthetic values each."""
    rng = random.Random(9)
    first_names, last_names = (
        ["".join(rng.choices("abcdefghij", k=8)) for _ in range(500)] for _ in range(2)
    )
    return {
        n: f"Posted by {rng.choice(first_names)} {rng.choice(last_names)} {suffix}"
        for n, suffix in enumerate(suffixes)
    }


@pytest.mark.parametrize("hot", [False, True])
@pytest.mark.parametrize("count", [200, 20_000])
def test_detects_template_regardless_of_field_value_frequency(spark, count, hot):
    docs = make_documents_df(spark, generate_bylines(["in the main forum"] * count))
    removed = collect_by_id(
        remove_recurring_lines(docs, bucket_bytes=10 * count if hot else 8 << 20),
        "removed",
    )
    removed_count = sum(map(len, removed.values()))
    assert removed_count == count - 1 and removed[0] == []


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 200_000])
def test_detects_rare_templates_sharing_a_leaf_with_a_frequent_template(
    spark, bucket_bytes
):
    texts = generate_bylines(
        ["in the main forum"] * 20_000
        + ["at our little shop"] * 30
        + ["and said only once"]
    )
    texts |= {
        n: "Posted by mistake and then taken down again" for n in range(30_000, 30_005)
    }
    removed = collect_by_id(
        remove_recurring_lines(
            make_documents_df(spark, texts), bucket_bytes=bucket_bytes
        ),
        "removed",
    )
    assert sorted(doc_id for doc_id, lines in removed.items() if not lines) == [
        0,
        20_000,
        20_030,
        30_000,
    ]


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 100])
def test_removes_variable_only_lines_if_exact_duplicates_and_not_numeric(
    spark, bucket_bytes
):
    # The addresses are synthetic test data.
    footer = "support@example.com\nhttps://example.com/terms-v2"
    texts = {
        n: f"{footer}\nuser{n}@example.com\n2024-12 3.5\nv1 v2 v3 v4 w{n}"
        for n in range(300)
    }
    removed = collect_by_id(
        remove_recurring_lines(
            make_documents_df(spark, texts), bucket_bytes=bucket_bytes
        ),
        "removed",
    )
    assert removed == {n: [0, 1] if n else [] for n in texts}


def test_sample_corpus_boilerplate_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force.find_recurring_lines(sample_texts, 2, 5, 70)
    assert collect_by_id(
        queries.boilerplate_lines(spark, sample_dir), "removed"
    ) == expected and any(expected.values())
