"""Contract tests for every operator and pipeline stage: null ids, duplicate rows, column conflicts and empty input."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

import corpus_pipeline
from retail_lake.llm import bpe, language, packing, queries, toxicity
from retail_lake.llm.line_templates import remove_recurring_lines
from retail_lake.llm.merge_replay import Vocabulary
from retail_lake.llm.multi_index import find_nearest_neighbours
from retail_lake.llm.near_duplicates import group_near_duplicates
from retail_lake.llm.substring_dedup import remove_repeated_passages
from retail_lake.llm.suffix_dedup import remove_repeated_bytes
from retail_lake.llm.vector_dedup import group_embeddings
from retail_lake.operators.frames import create_small_dataframe
from tests.comparison import assert_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_clustered_vectors,
    make_invalid_vectors,
    generate_text,
)

SCHEMA = "doc_id long, vec_id long, text string, embedding array<float>, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = """
    kept spans removed n_words ids piece start end length offset sequence_id count row bucket component_id n_shingles
    language confidence rejected host declared own label score ratio rank query_id list cell copies hash size a.b
""".split()


def pack(docs: DataFrame) -> DataFrame:
    return packing.pack(
        packing.tokenize_and_split(
            docs, queries.vocabulary_file(queries.PACKING_TOKENIZER)
        )
    )


def identify(docs: DataFrame) -> DataFrame:
    return language.identify_languages(
        language.extract_document_features(docs), language.fit_language_model(docs)
    )


def score(docs: DataFrame) -> DataFrame:
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, docs.withColumn("toxic", col("doc_id") % 2))
    )


JOBS = {
    "packing": pack,
    "suffixes": remove_repeated_bytes,
    "neighbours": lambda df: find_nearest_neighbours(df, df),
    "lines": remove_recurring_lines,
    "tokens": lambda docs: bpe.encode(
        docs, Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"ka": 256})
    ),
    "near copies": group_near_duplicates,
    "near vectors": group_embeddings,
    "language": identify,
    "passages": remove_repeated_passages,
    "toxicity": score,
} | {
    f"stage {name}": lambda docs, run=run: run(docs.sparkSession, docs, "")
    for name, run in corpus_pipeline.STAGES
}


def check(spark, name: str) -> None:
    rng = random.Random(15)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(rng, 60)] * 5
        + [generate_text(rng, 40, "bb") for _ in range(6)]
    )
    vectors = [
        *generate_clustered_vectors(17).values(),
        *make_invalid_vectors().values(),
    ]
    rows = [
        (
            key,
            key,
            text,
            vector,
            rng.choice(["aa", "aa", None]),
            rng.choice(["one", None]),
            None,
        )
        for key, (text, vector) in enumerate(zip(texts, vectors))
    ]
    clean_df = create_small_dataframe(spark, rows, SCHEMA)
    dirty_rows = [
        *rows[10:],
        (None, None, *rows[-1][2:]),
        (*rows[15][:2], None, None, None, None, None),
    ]
    dirty_df = create_small_dataframe(spark, dirty_rows + rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )

    expected_df, empty_df = (
        JOBS[name](df).drop("embedding") for df in (clean_df, clean_df.limit(0))
    )
    assert_rows(JOBS[name](dirty_df).select(expected_df.columns), expected_df)
    assert (
        not expected_df.isEmpty()
        and empty_df.dtypes == expected_df.dtypes
        and empty_df.collect() == []
    )


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected case. Cases run concurrently because such small inputs leave most cores idle."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check, spark.newSession(), name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_handles_dirty_rows_conflicting_columns_and_empty_input(outcomes, name):
    outcomes[name].result()
