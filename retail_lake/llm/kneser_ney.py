"""Two interpolated Kneser-Ney models of how words are spelled, one for each of two classes of documents.

An n-gram is up to seven bytes in one number, its last byte lowest. It never reaches back beyond the start of its
word, and a space ends the word. The highest order counts occurrences, with a word counted once per text; each lower
one counts in how many contexts an n-gram occurs.

The classes share these counts. An n-gram's count is split between them as its occurrences are, but the rarer it is,
the more that split is drawn toward the split of its context. So a rare expression is about equally likely in both
models, and only what has been seen often enough tells the classes apart. Positive text is taken to be negative
text with telling expressions mixed in, so all other n-grams are split as the whole text is. Otherwise the models
would mostly learn which languages and topics happen to be in each class.

The models are tables that keep every n-gram, and no task holds them whole. Each distinct word is rated once, by joins.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from retail_lake.llm import arrays, corpus
from retail_lake.llm.words import SPACE, Words
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.operators.joins import lookup_join

DISCOUNT = 0.75
# The split of an n-gram's context weighs as much as this many of its own occurrences.
SHARED_WEIGHT = 15.0
# An n-gram is telling if it raises the odds of the positive class this many times.
INFORMATIVE_ODDS = 4.0
# Up to this order both classes back off to the very same distributions, which keeps unknown words neutral.
SHARED_ORDERS = 3
# A positive text draws this share of its words from its own model, and the others from the negative one.
DOCUMENT_WORD_WEIGHT = 0.1
# A text counts as having this many more neutral words, and no word as more than one in this many. So one odd word
# decides neither a short text nor one that repeats it over and over.
NEUTRAL_WORDS = 100
CLASSES = ("negative", "positive")
NGRAM_BATCH_BYTES = 4 << 20
# The ratios of up to this many words, 32 MB, go to every executor, which spares shuffling the words of all texts.
BROADCAST_WORDS = 1 << 21
MIN_BACKOFF = float(np.finfo(float).eps)


@dataclass(frozen=True)
class ClassModels:
    """Both models, from single bytes up to the highest ``order``, as tables that last as long as the application.

    By ``length``, ``grams`` has each n-gram's discounted probability in each class, ``contexts`` has what each context
    leaves to backoff, and ``telling`` lists the contexts in which the classes differ.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    telling: DataFrame

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """For a few n-grams, the probability of the last byte after the others, with one column per class."""
        asked = create_small_dataframe(
            self.grams.sparkSession,
            [(gram,) for gram in set(grams.tolist())],
            "gram long",
        )
        found = {gram: values for gram, *values in self._interpolated(asked).collect()}
        return np.array([found[gram] for gram in grams.tolist()])

    def log_ratios(self, texts: DataFrame) -> DataFrame:
        """Each ``doc_id`` with its ``ratio``: the log-likelihood per word as positive text less that as negative."""
        words = texts.mapInArrow(_extract_vocabulary, "text binary").distinct()
        uses = texts.mapInArrow(
            _compute_word_weights, "doc_id long, word long, share double"
        )
        ratios = self._word_ratios(words)
        if ratios.count() <= BROADCAST_WORDS:
            rated = uses.join(broadcast(ratios), "word")
        else:
            rated = lookup_join(uses, ratios, "word", how="inner")
        sums = corpus.checkpoint_rows(
            rated.groupBy("doc_id").agg(
                _exact_sum(col("share") * col("ratio")).alias("ratio")
            )
        )
        return corpus.join_annotations(texts.select("doc_id"), sums).fillna(
            0.0, "ratio"
        )

    def _word_ratios(self, words: DataFrame) -> DataFrame:
        """The ``ratio`` of each ``word`` with a telling context. That of any other word is exactly 0."""
        order = self.order
        spelled = words.mapInArrow(
            lambda batches: _extract_word_ngrams(batches, order),
            "word long, place long, gram long",
        )
        differing = lookup_join(
            self._endings(spelled), self.telling, "length", "context", how="left_semi"
        )
        differing = corpus.checkpoint_rows(
            differing.select(*spelled.columns).distinct()
        )
        rated = lookup_join(
            differing, self._interpolated(differing.select("gram").distinct()), "gram"
        )
        sums = rated.groupBy("word").agg(
            _exact_sum(log("positive") - log("negative")).alias("own")
        )
        top = greatest("own", lit(0.0))
        mixed = top + log(
            DOCUMENT_WORD_WEIGHT * exp(col("own") - top)
            + (1 - DOCUMENT_WORD_WEIGHT) * exp(-top)
        )
        return corpus.checkpoint_rows(sums.select("word", mixed.alias("ratio")))

    def _interpolated(self, grams: DataFrame) -> DataFrame:
        """Each distinct ``gram`` with its probability in each class."""

        def probability(name: str) -> Column:
            def refine(lower: Column, step: Column) -> Column:
                return lower * coalesce(step[f"{name}_backoff"], lit(1.0)) + coalesce(
                    step[name], lit(0.0)
                )

            return aggregate("steps", lit(1 / 256), refine).alias(name)

        steps = lookup_join(self._endings(grams), self.contexts, "length", "context")
        steps = lookup_join(
            steps, self.grams.withColumnRenamed("gram", "ending"), "length", "ending"
        )
        step = struct("length", *CLASSES, *(f"{name}_backoff" for name in CLASSES))
        ordered = steps.groupBy("gram").agg(
            sort_array(collect_list(step)).alias("steps")
        )
        return ordered.select("gram", *map(probability, CLASSES))

    def _endings(self, grams: DataFrame) -> DataFrame:
        """A row for each ``length``, with the ``ending`` of that length and its ``context``."""
        endings = _explode_ngram_orders(grams, self.order).withColumn(
            "ending", _ngram_suffix()
        )
        return endings.withColumn("context", shiftright("ending", 8))


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """How often each ``gram`` of the highest order is ``seen`` in ``text``, and how often under a true ``label``."""
    if not 1 <= order <= 7:
        raise ValueError("order must be from 1 to 7.")
    counted = texts.mapInArrow(
        lambda batches: _count_batch_ngrams(batches, order),
        "gram long, seen long, positive long",
    )
    return corpus.checkpoint_rows(counted.groupBy("gram").agg(*_count_aggregations()))


def fit_class_models(counts: DataFrame, order: int) -> ClassModels:
    """Estimate both models from one or more results of ``count_grams``."""
    total, positive = counts.agg(*_count_aggregations()).fillna(0).first()
    ending = _ngram_suffix().alias("gram")
    grams = (
        _explode_ngram_orders(counts, order)
        .groupBy("length", ending)
        .agg(*_count_aggregations())
    )
    highest = grams.filter(col("length") == order).withColumn("count", col("seen"))
    shortened = grams.filter("length > 1").withColumn("length", col("length") - 1)
    lower = shortened.groupBy("length", ending).agg(
        *_count_aggregations(), F.count("*").alias("count")
    )

    rated = _compute_discounted_probabilities(
        highest.union(lower), overall_odds=(positive + 1) / (total - positive + 1)
    )
    rated = corpus.checkpoint_rows(rated).withColumn("context", shiftright("gram", 8))
    left = (
        greatest(1 - _exact_sum(col(name)), lit(MIN_BACKOFF)).alias(f"{name}_backoff")
        for name in CLASSES
    )
    contexts = corpus.checkpoint_rows(rated.groupBy("length", "context").agg(*left))
    telling = corpus.checkpoint_rows(
        rated.filter("telling").select("length", "context").distinct()
    )
    return ClassModels(
        order, rated.select("length", "gram", *CLASSES), contexts, telling
    )


def _explode_ngram_orders(grams: DataFrame, order: int) -> DataFrame:
    return grams.withColumn("length", explode(sequence(lit(1), lit(order))))


def _ngram_suffix() -> Column:
    return expr("gram & (shiftleft(1L, 8 * length) - 1)")


def _exact_sum(values: Column) -> Column:
    """A sum that does not depend on the order of the rows."""
    return F.sum(values.cast("decimal(30, 18)")).cast("double")


def _count_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("seen", "positive")]


def _compute_discounted_probabilities(
    grams: DataFrame, overall_odds: float
) -> DataFrame:
    """The discounted probability of each n-gram in each class. A context has at most 256 of them."""
    context = Window.partitionBy("length", shiftright("gram", 8))
    usual = (F.sum("positive").over(context) + 0.5) / (F.sum("seen").over(context) + 1)
    own = (col("positive") + SHARED_WEIGHT * usual) / (col("seen") + SHARED_WEIGHT)
    overall, telling = (
        odds / (1 + odds) for odds in (overall_odds, INFORMATIVE_ODDS * overall_odds)
    )
    is_telling = (own > telling) & (col("length") > SHARED_ORDERS)
    split = grams.withColumns(
        {"share": when(is_telling, own).otherwise(overall), "telling": is_telling}
    )
    direct = (
        (
            (col("count") - DISCOUNT)
            * share
            / F.sum(col("count") * share).over(context)
        ).alias(name)
        for name, share in zip(CLASSES, (1 - col("share"), col("share")))
    )
    return split.select("length", "gram", "telling", *direct)


def _count_batch_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_bytes(batches, NGRAM_BATCH_BYTES):
        usage = _TermFrequencies(batch["text"])
        spelling = _WordNgrams(usage.vocabulary, order)
        labels = batch["label"].to_numpy(zero_copy_only=False)[usage.texts]
        seen = spelling.count(usage.words)
        positive = spelling.count(usage.words[labels])
        yield pa.record_batch(
            {"gram": spelling.grams, "seen": seen, "positive": positive}
        )


def _extract_vocabulary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_bytes(batches, NGRAM_BATCH_BYTES):
        words = _tokenize_lowercase(batch["text"])
        yield pa.record_batch(
            {
                "text": arrays.binary_array(words.data, words.starts)
                .unique()
                .cast(pa.binary())
            }
        )


def _extract_word_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """The n-gram at each place of each word, which is named by a 64-bit hash."""
    for batch in arrays.rebatch_by_text_bytes(batches):
        spelling = _WordNgrams(batch["text"], order)
        lengths = np.diff(spelling.gram_offsets)
        words = np.repeat(Words(batch["text"]).word_hashes(), lengths)
        grams = spelling.grams[spelling.gram_at]
        yield pa.record_batch(
            {
                "word": words.view(np.int64),
                "place": arrays.concat_ranges(0, lengths),
                "gram": grams,
            }
        )


def _compute_word_weights(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """How much each of a text's distinct words weighs in it."""
    for batch in arrays.rebatch_by_text_bytes(batches):
        usage = _TermFrequencies(batch["text"])
        lengths = np.bincount(usage.texts, usage.uses)[usage.texts]
        shares = np.minimum(usage.uses / (lengths + NEUTRAL_WORDS), 1 / NEUTRAL_WORDS)
        words = Words(usage.vocabulary).word_hashes().view(np.int64)[usage.words]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].to_numpy()[usage.texts],
                "word": words,
                "share": shares,
            }
        )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    """Words are lower-cased, and ASCII characters other than letters separate them."""
    folded = bytes(
        byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
    )
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    return Words(
        arrays.binary_array(
            np.frombuffer(data.tobytes().translate(folded), np.uint8), offsets
        )
    )


class _TermFrequencies:
    """Which ``texts`` have how many ``uses`` of which ``words`` of their ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        words = _tokenize_lowercase(texts)
        coded = arrays.binary_array(words.data, words.starts).dictionary_encode()
        pairs, self.uses = np.unique(
            arrays.parent_indices(words.counts) << 32 | coded.indices.to_numpy(),
            return_counts=True,
        )
        self.texts = pairs >> 32
        self.words = pairs & 0xFFFFFFFF
        self.vocabulary = coded.dictionary


class _WordNgrams:
    """The words of a vocabulary, each ending in a space, as numbers of distinct n-grams."""

    def __init__(self, vocabulary: pa.Array, order: int):
        letters, self.gram_offsets = arrays.flatten_bytes(vocabulary)
        backwards = arrays.uint64_windows(letters[::-1])[: len(letters)][::-1]
        grams = arrays.keep_leading_bytes(
            backwards,
            np.minimum(arrays.concat_ranges(1, np.diff(self.gram_offsets)), order),
        )
        coded = pa.array(grams.astype(np.int64)).dictionary_encode()
        self.grams = coded.dictionary.to_numpy()
        self.gram_at = coded.indices.to_numpy()

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the given words."""
        copies = np.repeat(
            np.bincount(words, minlength=len(self.gram_offsets) - 1),
            np.diff(self.gram_offsets),
        )
        return np.bincount(self.gram_at, copies, len(self.grams)).astype(np.int64)
