"""Language identification that combines text content with source metadata.

    P(language | all)  ∝  P(text | language) · P(declared language | language) · P(language | host)

The first factor is naive Bayes on byte trigrams. The others are learned without labels, by summing the text-only
posteriors within each group. Priors are smoothed hierarchically: host toward domain, domain toward top-level domain,
and top-level domain toward the whole corpus. Group sums are leave-one-out, so a row is not evidence for itself.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    transform,
    zip_with,
)

from retail_lake.llm import arrays, corpus
from retail_lake.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_LANGUAGES = 512
HASH_BITS = 16
# Fraction of a language's probability mass spread uniformly over all trigrams, including unseen ones.
SMOOTHING = 0.01
# Each byte appears in three trigrams, so scale down to avoid triple-counting it.
TEXT_WEIGHT = 1 / 3
# Prior probability that a declared language is correct, before updating from the corpus.
DECLARED_LANGUAGE_CONFIDENCE = 0.9
# Ordered from least to most specific. A domain is approximated as the last two labels of a host.
HOST_LEVEL_PATTERNS = {
    "suffix": r"\.([^.]+)$",
    "domain": r"([^.]+\.[^.]+)$",
    "host": r"(.+)",
}

HIDDEN_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^<>]*+>|&#?\w++;"
LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of hashed trigrams against a uniform background model."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a score column per language, plus a final one for "und". Text without letters is always "und"."""
        trigram_hashes, offsets = _hash_trigrams(texts)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for lang_index, weights in enumerate(self.weights):
            scores[:, lang_index] = TEXT_WEIGHT * arrays.list_sums(
                weights.astype(np.float64).take(trigram_hashes), offsets
            )
        scores[np.diff(offsets) == 0, :-1] = -np.inf
        return scores


def fit_language_model(docs: DataFrame, sample_rows: int = 20_000) -> LanguageModel:
    """Fit trigram weights for each ``lang`` on the full text of at most ``sample_rows`` labelled documents."""

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in arrays.rebatch_by_text_bytes(batches):
            labels = batch["lang"].dictionary_encode()
            for label, row_indices in arrays.groups(labels.indices.to_numpy()):
                language, (trigram_hashes, _) = labels.dictionary[
                    label
                ].as_py(), _hash_trigrams(batch["text"].take(row_indices))
                totals[language] = totals.get(language, 0) + np.bincount(
                    trigram_hashes, minlength=1 << HASH_BITS
                )
        for language, counts in totals.items():
            trigram_hashes = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(trigram_hashes)),
                    "cell": trigram_hashes,
                    "count": counts[trigram_hashes],
                }
            )

    labelled = corpus.deduplicate_by_id(docs).withColumn(
        "lang", col("lang").cast("string")
    )
    sample = corpus.bounded_sample(
        labelled.filter(~col("lang").isin("", UNDETERMINED)), "doc_id", sample_rows
    )
    languages = sorted(
        row.lang
        for row in sample.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang names more than {MAX_LANGUAGES} languages.")
    partial_counts = corpus.select_texts(sample, "lang").mapInArrow(
        count_trigrams, "lang string, cell long, count long"
    )
    sparse_counts = (
        partial_counts.groupBy("lang", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    counts = np.zeros((len(languages), 1 << HASH_BITS))
    counts[
        [*map(languages.index, sparse_counts["lang"].to_pylist())],
        sparse_counts["cell"].to_numpy(),
    ] = sparse_counts["count"].to_numpy()
    relative_freqs = counts / np.maximum(
        counts.mean(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return LanguageModel(
        tuple(languages),
        np.log((1 - SMOOTHING) * relative_freqs + SMOOTHING).astype(np.float32),
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract ``doc_id``, visible ``text``, ``host`` and ``declared`` language from ``page_id``, ``url`` and ``html``."""
    return pages.select(
        col("page_id").alias("doc_id"),
        regexp_replace("html", HIDDEN_MARKUP, " ").alias("text"),
        _first_match(lower("url"), HOST).alias("host"),
        coalesce(
            *(
                _first_match(col("html"), pattern)
                for pattern in LANGUAGE_DECLARATION_PATTERNS
            )
        ).alias("declared"),
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Extract features from plain-text documents, using ``source`` as the host and a null declared language."""
    return docs.select(
        "doc_id",
        "text",
        col("source").cast("string").alias("host"),
        lit(None).alias("declared"),
    )


def identify_languages(
    features: DataFrame, model: LanguageModel, prior_strength: float = 10.0
) -> DataFrame:
    """Return each ``doc_id`` with its most likely ``language`` and the posterior probability as ``confidence``.

    ``features`` must have ``doc_id``, ``text``, ``host`` and ``declared``. Each level of the host hierarchy acts as a
    prior worth ``prior_strength`` rows for the level below.

    The language is "und" if the text is null, has no letters, or matches none of the model's languages. A null host
    or declared language contributes no evidence. Ties are broken alphabetically, and texts are never truncated. Rows
    with a null id are dropped, the rest are deduplicated by id, and extra columns are ignored. Empty input returns an
    empty result.
    """
    languages = [*model.languages, UNDETERMINED]

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_bytes(batches):
            scores = model.log_likelihoods(batch["text"])
            probs = np.exp(scores - scores.max(axis=1, keepdims=True))
            probs /= probs.sum(axis=1, keepdims=True)
            text_probs = arrays.list_array(
                probs.ravel(), np.arange(len(batch) + 1) * len(languages)
            )
            yield batch.drop_columns("text").append_column("own", text_probs)

    def sum_votes(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            array(*(F.sum(col("own")[i]) for i in range(len(languages)))).alias("votes")
        )

    def update_prior(df: DataFrame, key: str, prior_col: str) -> DataFrame:
        """Update the distribution in ``prior_col`` with the soft votes of the other rows that share the key."""
        other_votes = zip_with(
            "votes",
            "own",
            lambda votes, text_prob: greatest(votes - text_prob, lit(0.0)),
        )
        updated = zip_with(
            other_votes,
            _normalise(prior_col),
            lambda votes, prior: votes + prior_strength * prior,
        )
        joined = lookup_join(
            df,
            corpus.checkpoint_rows(sum_votes(texts.filter(col(key).isNotNull()), key)),
            key,
        )
        return joined.withColumn(prior_col, coalesce(updated, prior_col)).drop("votes")

    metadata_cols = [col(name).cast("string") for name in ("host", "declared")]
    texts = corpus.select_texts(corpus.deduplicate_by_id(features), *metadata_cols)
    texts = corpus.checkpoint_rows(
        texts.mapInArrow(
            score_batches,
            "doc_id long, host string, declared string, own array<double>",
        )
    )
    texts = texts.withColumns(
        {
            level: _first_match(col("host"), pattern)
            for level, pattern in HOST_LEVEL_PATTERNS.items()
        }
    )
    votes = [(total or 0) + 1 for total in sum_votes(texts).first().votes]
    corpus_prior = lit([total / math.fsum(votes) for total in votes])

    df = texts.withColumn("prior", corpus_prior)
    for level in HOST_LEVEL_PATTERNS:
        df = update_prior(df, level, "prior")
    declared_one_hot = transform(
        lit(languages),
        lambda language: language.eqNullSafe(col("declared")).cast("int"),
    )
    declared_prior = zip_with(
        declared_one_hot,
        corpus_prior,
        lambda is_declared, prior: DECLARED_LANGUAGE_CONFIDENCE * is_declared
        + (1 - DECLARED_LANGUAGE_CONFIDENCE) * prior,
    )
    df = update_prior(
        df.withColumn("given_declared", declared_prior), "declared", "given_declared"
    )

    # P(declared | language) is proportional to P(language | declared) / P(language).
    joint = transform(
        "own",
        lambda text_prob, i: text_prob
        * col("prior")[i]
        * col("given_declared")[i]
        / corpus_prior[i],
    )
    best_position = array_position("joint", array_max("joint")).cast("int")
    return df.withColumn("joint", joint).select(
        "doc_id",
        element_at(lit(languages), best_position).alias("language"),
        array_max(_normalise("joint")).alias("confidence"),
    )


def is_identified(min_confidence: float = 0.5) -> Column:
    """Return a predicate for ``identify_languages`` rows with a known language and at least ``min_confidence``."""
    return (col("language") != UNDETERMINED) & (col("confidence") >= min_confidence)


def _first_match(text: Column, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))


def _normalise(col_name: str) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(col_name, lambda value: value / total)

    return aggregate(
        col_name, lit(0.0), lambda total, value: total + value, divide_by_total
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and each text's offset into those hashes.

    A to Z are lowercased, non-letter ASCII bytes separate words, and all non-ASCII bytes count as letters.
    """
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
    ).lower()
    data, offsets = arrays.flatten_bytes(texts)
    letters = np.insert(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets, 0
    )
    starts = np.flatnonzero(letters[1:])
    hashes = arrays.keep_leading_bytes(
        arrays.uint64_windows(letters)[starts], 3
    ) * arrays.GOLDEN >> np.uint64(64 - HASH_BITS)
    return hashes.view(np.int64), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )
