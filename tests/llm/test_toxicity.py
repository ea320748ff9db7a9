"""Tests for toxicity scoring. The insults are synthetic words."""

import os
import random

import numpy as np
import pytest

from retail_lake.llm import corpus, queries
from retail_lake.llm.kneser_ney import DISCOUNT
from retail_lake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from retail_lake.operators.frames import create_small_dataframe
from tests.llm.made_up import SYLLABLES, make_documents_df, mutate_text, generate_text
from tests.llm.results import collect_by_id

INSULTS = ["blorvax", "snixgrub", "quelphod"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_sample_text(rng: random.Random, toxic: bool) -> str:
    words = generate_text(
        rng, rng.randint(30, 90), rng.choice(list(SYLLABLES))
    ).split() + rng.choices(INSULTS, k=4 * toxic)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(12)
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    docs = make_documents_df(
        spark,
        {doc_id: generate_sample_text(rng, toxic) for doc_id, toxic in labels}
        | {600: None},
    )
    return fit_toxicity(
        docs,
        create_small_dataframe(
            spark,
            [*labels, (0, 0), (1, None), (None, 1), (600, 1), (999, 1)],
            LABEL_SCHEMA,
        ),
    )


@pytest.mark.parametrize("context", [b"", b"k", b"blorv", b"zzzzz"])
def test_probabilities_are_positive_and_sum_to_one_in_seen_and_unseen_contexts(
    model, context
):
    probabilities = model.models.probabilities(
        (int.from_bytes(context, "big") << 8) + np.arange(256)
    )
    assert (
        probabilities.sum(axis=0) == pytest.approx([1, 1]) and probabilities.min() > 0
    )


def test_classifies_unseen_texts_and_treats_unknown_words_as_neutral(spark, model):
    rng = random.Random(13)
    texts = {doc_id: generate_sample_text(rng, doc_id < 20) for doc_id in range(80)}
    texts |= {
        80: "wholly unfamiliar vocabulary " * 30,
        81: None,
        82: "",
        83: texts[0].replace("blor", "BLOR"),
    }
    texts[84] = " ".join([generate_text(rng, 100_000), *rng.choices(INSULTS, k=6000)])
    scores = collect_by_id(
        score_toxicity(make_documents_df(spark, texts), model), "score"
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == {
        *range(20),
        83,
        84,
    }
    assert (
        scores[81] == scores[82] > 0
        and scores[83] == pytest.approx(scores[0])
        and max(scores.values()) <= 1
    )


def test_scores_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, model, monkeypatch
):
    rng = random.Random(17)
    docs = make_documents_df(
        spark, {doc_id: generate_sample_text(rng, doc_id < 5) for doc_id in range(20)}
    )
    expected = collect_by_id(score_toxicity(docs, model), "score")
    monkeypatch.setattr("retail_lake.llm.kneser_ney.BROADCAST_WORDS", 0)
    assert collect_by_id(score_toxicity(docs, model), "score") == expected


@pytest.mark.parametrize(
    "labels", [[], [(doc_id, 1) for doc_id in range(20)]], ids=["none", "one class"]
)
def test_empty_or_single_class_labels_give_constant_scores(spark, labels):
    rng = random.Random(14)
    docs = make_documents_df(
        spark, {doc_id: generate_sample_text(rng, doc_id < 5) for doc_id in range(20)}
    )
    scores = list(
        collect_by_id(
            score_toxicity(
                docs,
                fit_toxicity(docs, create_small_dataframe(spark, labels, LABEL_SCHEMA)),
            ),
            "score",
        ).values()
    )
    assert scores == pytest.approx([scores[0] if labels else 0.5] * 20, abs=1e-3)


def test_learns_rare_insults_from_large_corpus(spark):
    rng = random.Random(15)
    rare_insults = " kajyx tiqwy muvox raxeq nojaz wafyp"
    unknown_words = " kapyx tibwy mudox rageq nohaz walyp"
    labels = [(doc_id, int(doc_id % 12 == 0)) for doc_id in range(1200)]
    # The long word pads the corpus to 18 million n-grams, so each rare insult n-gram has a frequency below 1e-6.
    texts = {
        n: f"{generate_sample_text(rng, toxic)} {'ha' * 7500}"
        + rare_insults * (toxic and n < 144)
        for n, toxic in labels
    }
    model = fit_toxicity(
        make_documents_df(spark, texts),
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
    )
    clean_text = generate_sample_text(rng, False)
    scores = collect_by_id(
        score_toxicity(
            make_documents_df(
                spark,
                {
                    0: clean_text,
                    1: clean_text + unknown_words,
                    2: clean_text + rare_insults,
                },
            ),
            model,
        ),
        "score",
    )
    assert max(scores[0], scores[1]) < queries.TOXICITY_THRESHOLD <= scores[2]


def test_training_counts_near_duplicates_once_and_keeps_texts_that_only_share_a_line(
    spark,
):
    rng = random.Random(16)
    shared_line = generate_text(rng, 20)
    original = generate_text(rng, 200)
    texts = [f"{shared_line}\n{generate_text(rng, 40)} x" for _ in range(60)] + [
        f"{mutate_text(rng, original, 1)} y" for _ in range(20)
    ]
    labels_df = create_small_dataframe(
        spark, [(doc_id, 0) for doc_id in range(len(texts))], LABEL_SCHEMA
    )
    models = fit_toxicity(
        make_documents_df(spark, dict(enumerate(texts))), labels_df, order=1
    ).models
    p_x, p_y, p_unseen = models.probabilities(np.array(list(b"xyz")))[:, 0]
    num_texts_with_x = (p_x - p_unseen) / (p_y - p_unseen) * (1 - DISCOUNT) + DISCOUNT
    assert num_texts_with_x == pytest.approx(60)


def test_detects_toxic_held_out_documents_in_larger_sample(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        corpus.read_table(spark, data_dir, "labels"), "doc_id"
    )
    intersection_count, union_count = labelled_df.selectExpr(
        "count_if(predicted + toxic = 2)", "count_if(predicted + toxic > 0)"
    ).first()
    assert intersection_count >= 0.9 * union_count > 0


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels_df = corpus.read_table(spark, sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, sample_dir)
    flipped_df = labels_df.join(scores_df, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    corpus.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(
        queries.toxicity_scores(spark, str(tmp_path)), "score"
    ) == pytest.approx(collect_by_id(scores_df, "score"))
