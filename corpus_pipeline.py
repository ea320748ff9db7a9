"""Convert raw documents to packed training sequences: language filtering, three deduplication stages, and packing.

Every stage takes a Spark session, the previous stage's output, and the data directory. All but the last return the
``documents`` columns, with ``n_chars`` recomputed from the text; other columns are dropped. Every stage drops rows
with a null id, deduplicates by id, breaks ties by the smaller id, processes texts of any length without truncation,
and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from retail_lake.llm import corpus, language, packing
from retail_lake.llm.line_templates import remove_recurring_lines
from retail_lake.llm.near_duplicates import group_near_duplicates
from retail_lake.llm.queries import PACKING_TOKENIZER, vocabulary_file
from retail_lake.llm.suffix_dedup import remove_repeated_bytes
from retail_lake.operators.frames import evaluate_once
from retail_lake.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of the ``lang`` labels, and set ``lang`` to that language.

    Drops null texts, texts without letters and texts whose language is unclear. A null ``lang`` or ``source`` is
    allowed. If no document has a language label, there is nothing to train on, so the filter is skipped.
    """
    docs = _prepare_documents(docs)
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    predictions = language.identify_languages(
        language.extract_document_features(docs), model
    )
    flagged = predictions.join(docs.select("doc_id", "lang"), "doc_id").withColumn(
        "rejected", ~language.is_identified()
    )
    changes = corpus.checkpoint_rows(
        flagged.filter("rejected OR NOT language <=> lang").select(
            "doc_id", "language", "rejected"
        )
    )
    valid_docs = docs.join(changes, "doc_id", "left").filter("rejected IS NOT TRUE")
    return valid_docs.withColumn("lang", coalesce("language", "lang")).select(COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, then drop null or blank documents."""
    return _replace_text(remove_recurring_lines(docs.select(COLUMNS)), col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Null and blank texts never match, so they are kept."""
    docs = _prepare_documents(docs)
    duplicate_ids = corpus.checkpoint_rows(
        group_near_duplicates(docs).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte spans at character boundaries, then drop null or blank documents."""
    return _replace_text(
        remove_repeated_bytes(docs.select(COLUMNS), whole_characters=True),
        col("kept").cast("string"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position. A null text yields a single end token."""
    return packing.pack(
        packing.tokenize_and_split(docs, vocabulary_file(PACKING_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = corpus.checkpoint_rows(stage(spark, docs, sf_dir))
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return corpus.deduplicate_by_id(docs.select(COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_docs = docs.withColumn("text", evaluate_once(text)).withColumn(
        "n_chars", length("text").cast("long")
    )
    return updated_docs.filter(col("text").rlike(r"\S")).select(COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
