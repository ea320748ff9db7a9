"""Queries that run each operator over the full tables in a folder, returning digests in place of long texts.

The folder contains ``documents``, ``embeddings``, ``pages`` and ``labels`` as Parquet. Vocabularies are read from
``tokenizer_dir``, which defaults to the environment variable TOKENIZER_DIR.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from retail_lake.llm import bpe, language, packing, toxicity
from retail_lake.llm.corpus import read_table
from retail_lake.llm.line_templates import remove_recurring_lines
from retail_lake.llm.merge_replay import Vocabulary
from retail_lake.llm.multi_index import find_nearest_neighbours
from retail_lake.llm.near_duplicates import group_near_duplicates
from retail_lake.llm.substring_dedup import remove_repeated_passages
from retail_lake.llm.suffix_dedup import remove_repeated_bytes
from retail_lake.llm.vector_dedup import group_embeddings

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
QUERY_ID_MODULUS = 50
TOXICITY_THRESHOLD = 0.3


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file on the machine that submits the job."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.tokenize_and_split(
        docs, vocabulary_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and return per-document counts and a digest of the rest."""
    return remove_repeated_bytes(_read_texts(spark, folder)).select(
        "doc_id",
        (octet_length("kept") + _total_span_length()).alias("n_bytes"),
        _total_span_length().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across documents, returning the cleaned text and which lines were removed."""
    cleaned = remove_recurring_lines(_read_texts(spark, folder))
    return cleaned.selectExpr(
        "doc_id", "bigint(size(removed)) AS n_removed", "removed", "kept AS text"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    vocabulary = Vocabulary.from_file(
        vocabulary_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return bpe.round_trip(_read_texts(spark, folder), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and mark one per group to keep."""
    return group_near_duplicates(_read_texts(spark, folder))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group and mark one per group to keep."""
    return group_embeddings(read_table(spark, folder, "embeddings"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_language_model(docs)
    doc_languages = language.identify_languages(
        language.extract_document_features(docs), model
    )
    page_languages = language.identify_languages(
        language.extract_page_features(read_table(spark, folder, "pages")), model
    )
    combined = doc_languages.unionByName(
        page_languages.withColumnRenamed("doc_id", "page_id"), allowMissingColumns=True
    )
    return combined.select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        language.is_identified().alias("kept"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word passages and return per-document counts and a digest of the rest."""
    cleaned = remove_repeated_passages(_read_texts(spark, folder))
    return cleaned.select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from model training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~is_held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _total_span_length() -> Column:
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
