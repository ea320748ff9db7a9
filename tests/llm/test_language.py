"""Tests for language identification, using synthetic languages, pages and URLs."""

import random

import pytest
from pyspark.sql.functions import avg, col, count, count_if, lit, replace

from retail_lake.llm import corpus, language, queries
from retail_lake.operators.frames import create_small_dataframe
from tests.llm.made_up import SYLLABLES, generate_text
from tests.llm.results import collect_by_id

EVIDENCE_SCHEMA = "doc_id long, text string, host string, declared string"
# A word that is equally frequent in all three languages.
LOANWORD = "hyx"


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = random.Random(9)
    rows = [
        (doc_id, f"{generate_text(rng, 40, lang)} {LOANWORD}", lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(-1, None, "aa"), (-2, generate_text(rng, 900, "bb"), None)]
    return language.fit_language_model(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )


def predict_languages(
    spark, model: language.LanguageModel, rows: list[tuple]
) -> list[str]:
    features_df = create_small_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], EVIDENCE_SCHEMA
    )
    predictions = collect_by_id(
        language.identify_languages(features_df, model), "language"
    )
    return [predictions[doc_id] for doc_id in range(len(rows))]


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    docs_df = corpus.read_table(spark, sample_dir, "documents")
    fitted_model = language.fit_language_model(
        docs_df.filter("doc_id % 2 = 0"), sample_rows=300
    )
    predictions_df = language.identify_languages(
        language.extract_document_features(docs_df.filter("doc_id % 2 = 1")),
        fitted_model,
    )
    assert (
        predictions_df.join(docs_df, "doc_id")
        .agg(avg((col("language") == col("lang")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_host_domain_suffix_and_declared_language_only_decide_ambiguous_text(
    spread, model
):
    rng = random.Random(10)
    sites = [
        ("aa", "www.one.test", 200),
        ("bb", "news.two.example", 60),
        ("cc", "other.one.test", 30),
    ]
    background = [
        (generate_text(rng, 20, lang), host, lang)
        for lang, host, num_pages in sites
        for _ in range(num_pages)
    ]
    cases = {
        (LOANWORD, None, None): "aa",
        (LOANWORD, "other.one.test", None): "cc",
        (LOANWORD, "new.one.test", None): "aa",
        (LOANWORD, "new.two.example", None): "bb",
        (LOANWORD, "unseen.example", None): "bb",
        (LOANWORD, None, "cc"): "cc",
        (generate_text(rng, 20, "bb"), "www.one.test", "aa"): "bb",
    }
    assert predict_languages(spread, model, [*cases, *background])[
        : len(cases)
    ] == list(cases.values())


def test_ignores_uninformative_declared_language(spark, model):
    rng = random.Random(11)
    background = [
        (generate_text(rng, 20, lang), None, "cc") for lang in ["aa"] * 300 + ["cc"] * 5
    ]
    assert (
        predict_languages(spark, model, [(LOANWORD, None, "cc"), *background])[0]
        == "aa"
    )


def test_unknown_languages_are_undetermined(spark, model):
    texts = [None, "", "12 + 34 = 46", "qqq jjxq xjq qxxj jqq", "语言识别测试文本"]
    assert predict_languages(
        spark, model, [(text, "www.one.test", "aa") for text in texts]
    ) == ["und"] * len(texts)


def test_extracts_features_from_html_and_url(spark):
    pages = [
        (
            1,
            "HTTPS://me@Shop.Example:8080/a",
            '<html LANG="bb-BB"><style>p{}</style><p>x &amp; y<!-- z --></p>',
        ),
        (
            2,
            "//one.test./",
            '<meta content="cc" http-equiv="Content-Language"><script>a</p>',
        ),
        (3, "no address", "1 < 2"),
        (4, None, None),
    ]
    features_df = language.extract_page_features(
        create_small_dataframe(spark, pages, "page_id long, url string, html string")
    )
    actual = collect_by_id(
        features_df.withColumn("text", replace("text", lit(" "))),
        "text",
        "host",
        "declared",
    )
    assert actual == {
        1: ("xy", "shop.example", "bb"),
        2: ("", "one.test", "cc"),
        3: ("1<2", None, None),
        4: (None,) * 3,
    }


def test_classifies_every_sample_document_and_page(spark, sample_dir):
    counts_df = queries.corpus_languages(spark, sample_dir).agg(
        count("doc_id"), count("page_id"), count_if("kept")
    )
    num_docs, num_pages, num_kept = counts_df.first()
    assert [num_docs, num_pages] == [
        corpus.read_table(spark, sample_dir, name).count()
        for name in ("documents", "pages")
    ]
    assert num_kept > 0.98 * (num_docs + num_pages)
