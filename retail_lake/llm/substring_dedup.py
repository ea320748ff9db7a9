"""Exact substring deduplication: remove all occurrences of repeated word sequences using super-k-mer partitioning.

The *minimiser* of a window is the minimum hash of its short word n-grams. Identical windows share a minimiser, and
consecutive windows usually do, so each such run is shuffled to the minimiser's bucket as one string, a *super-k-mer*.
Each word is shuffled about three times rather than once per window. Each bucket sorts its windows for exact counts.

To handle skew, a minimiser that would overflow a bucket is salted across several. Each bucket computes partial counts,
and a second aggregation sums them by window text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col

from retail_lake.llm import arrays, corpus, windows
from retail_lake.llm.words import Words
from retail_lake.operators.joins import lookup_join

MINIMISER_WORDS = 5
SAMPLE_DENOMINATOR = 50
# A hot minimiser must account for at least 1 / MAX_HOT_KEYS of the sample, which bounds the number of hot keys.
MAX_HOT_KEYS = 1 << 20
MIN_HOT_SAMPLES = 4
# Salting limits each (minimiser, salt) pair to roughly this fraction of a bucket.
BUCKET_SHARE = 0.25

SHUFFLE_SCHEMA = "bucket long, bytes binary, doc_id array<long>, start array<int>, salted array<boolean>, size array<int>"
WINDOW_COUNTS_SCHEMA = f"{windows.SPANS_SCHEMA}, window binary, copies long"


@dataclass(frozen=True)
class BucketPlan:
    """The bucket count, the sorted ``hot`` minimisers, and the number of salts for each hot minimiser."""

    count: int
    hot: np.ndarray
    salts: np.ndarray


def remove_repeated_passages(
    docs: DataFrame, length: int = 35, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of ``length`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a document. Words are split on ASCII
    whitespace and matched exactly against the original input. Returns the documents with ``n_words``, ``spans`` (the
    maximal removed ranges, as word offsets) and ``kept`` (the remaining words joined by spaces). Each task processes
    about ``bucket_bytes`` at a time; this setting does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped, rows are
    deduplicated by id, and empty input gives empty output. Other columns pass through unless an output column has
    the same name.
    """
    if length < 1:
        raise ValueError("length must be at least 1.")
    docs = corpus.deduplicate_by_id(docs)
    texts = corpus.select_texts(docs)
    plan = _plan_buckets(texts, length, bucket_bytes)
    segments = texts.mapInArrow(
        lambda batches: windows.pack_segments(_assign_buckets(batches, length, plan)),
        SHUFFLE_SCHEMA,
    )
    window_counts = corpus.checkpoint_rows(
        windows.apply_per_bucket(
            segments, lambda _, rows: _count_windows(rows, length), WINDOW_COUNTS_SCHEMA
        )
    )

    spans = window_counts.filter("window IS NULL")
    if len(plan.hot):
        partial_counts = window_counts.filter("window IS NOT NULL")
        duplicate_windows = (
            partial_counts.groupBy("window")
            .agg(F.sum("copies").alias("total"))
            .filter("total > 1")
        )
        spans = spans.union(
            lookup_join(
                partial_counts.filter("copies = 1"),
                duplicate_windows,
                "window",
                how="left_semi",
            )
        )

    remove_spans_udf = arrow_udf(
        _remove_spans, f"n_words long, spans {windows.SPAN_LIST_TYPE}, kept string"
    )
    result = windows.with_spans(docs, spans).withColumn(
        "kept", remove_spans_udf(corpus.text_or_empty(), "spans")
    )
    return result.withColumns(
        {name: col(f"kept.{name}") for name in ("n_words", "spans", "kept")}
    )


def _super_kmers(
    words: Words, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each super-k-mer's minimiser and start and end word offsets. Each has fewer than ``2 * length`` words."""
    window_counts = np.maximum(words.counts - length + 1, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
    ngram_size = min(MINIMISER_WORDS, length)
    ngram_starts = np.arange(words.offsets[-1] - ngram_size + 1)
    minimisers = windows.sliding_minimum(
        words.hashes(ngram_starts, ngram_starts + ngram_size), length - ngram_size + 1
    )[starts]
    run_starts = np.flatnonzero(
        arrays.key_change_mask(minimisers, arrays.parent_indices(window_counts))
    )
    run_starts = np.flatnonzero(
        arrays.concat_ranges(0, np.diff(run_starts, append=len(starts))) % length == 0
    )
    return (
        minimisers[run_starts].view(np.int64),
        starts[run_starts],
        starts[run_starts] + np.diff(run_starts, append=len(starts)) + length - 1,
    )


def _plan_buckets(texts: DataFrame, length: int, bucket_bytes: int) -> BucketPlan:
    def measure_super_kmers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_bytes(batches):
            words = Words(batch["text"])
            minimisers, word_starts, word_ends = _super_kmers(words, length)
            yield pa.record_batch(
                {
                    "minimiser": minimisers,
                    "bytes": words.starts[word_ends] - words.starts[word_starts],
                }
            )

    shuffle_bytes = corpus.text_bytes(texts) * (
        1 + 2 * (length - 1) / (length - min(MINIMISER_WORDS, length) + 2)
    )
    num_buckets = corpus.bucket_count(texts, shuffle_bytes, bucket_bytes)
    bytes_per_salt = max(BUCKET_SHARE * shuffle_bytes / num_buckets, 1)
    sample = corpus.one_in(texts, SAMPLE_DENOMINATOR).mapInArrow(
        measure_super_kmers, "minimiser long, bytes long"
    )
    estimated_bytes = (SAMPLE_DENOMINATOR * F.sum("bytes")).alias("bytes")
    key_stats = sample.groupBy("minimiser").agg(
        F.count("*").alias("seen"), estimated_bytes
    )
    hot_keys = key_stats.filter(
        (col("seen") >= MIN_HOT_SAMPLES)
        & (col("bytes") > max(bytes_per_salt, shuffle_bytes / MAX_HOT_KEYS))
    )
    salt_counts = (
        hot_keys.select("minimiser", ceil(col("bytes") / bytes_per_salt).alias("salts"))
        .toArrow()
        .sort_by("minimiser")
    )
    return BucketPlan(
        num_buckets,
        salt_counts["minimiser"].to_numpy(),
        salt_counts["salts"].to_numpy(),
    )


def _assign_buckets(
    batches: Iterable[pa.RecordBatch], length: int, plan: BucketPlan
) -> Iterator[pa.Table]:
    """Yield super-k-mers with their bucket ids, salting hot minimisers."""
    for batch in arrays.rebatch_by_text_bytes(batches):
        words = Words(batch["text"])
        minimisers, word_starts, word_ends = _super_kmers(words, length)
        doc_idx = np.searchsorted(words.offsets, word_starts, "right") - 1
        doc_ids = batch["doc_id"].to_numpy()[doc_idx]
        starts = word_starts - words.offsets[doc_idx]
        hot_idx = arrays.find_sorted_indices(plan.hot, minimisers)
        salts = (
            arrays.hash64(doc_ids + (starts << 32))
            % np.append(plan.salts, 1).astype(np.uint64)[hot_idx]
        )
        yield pa.table(
            {
                "bucket": (
                    (arrays.hash64(minimisers) + salts) % np.uint64(plan.count)
                ).astype(np.int64),
                "doc_id": doc_ids,
                "start": starts.astype(np.int32),
                "salted": hot_idx >= 0,
                "bytes": words.strings(word_starts, word_ends),
            }
        )


def _count_windows(rows: pa.RecordBatch, length: int) -> pa.Table:
    """Return the spans of duplicate windows in a bucket, plus a partial count for each distinct salted window."""
    words = Words(rows["bytes"])
    window_counts = words.counts - length + 1
    row_idx = arrays.parent_indices(window_counts)
    word_starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
    window_ids = words.identities(word_starts, word_starts + length)
    occurrences = np.bincount(window_ids)[window_ids]
    doc_ids = rows["doc_id"].to_numpy()[row_idx]
    starts = rows["start"].to_numpy()[row_idx] + word_starts - words.offsets[row_idx]
    is_duplicate = occurrences > 1
    spans = windows.merge_spans(
        doc_ids[is_duplicate], starts[is_duplicate], starts[is_duplicate] + length
    )

    salted_idx = np.flatnonzero(rows["salted"].to_numpy(zero_copy_only=False)[row_idx])
    distinct_idx = salted_idx[np.unique(window_ids[salted_idx], return_index=True)[1]]
    window_texts = words.strings(
        word_starts[distinct_idx], word_starts[distinct_idx] + length
    ).cast(pa.binary())
    partial_counts = {
        "doc_id": doc_ids[distinct_idx],
        "start": starts[distinct_idx],
        "end": starts[distinct_idx] + length,
    }
    partial_counts |= {"window": window_texts, "copies": occurrences[distinct_idx]}
    return pa.concat_tables(
        [spans, pa.table(partial_counts)], promote_options="default"
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    chunks = []
    for batch in arrays.rebatch_by_text_bytes(
        [pa.record_batch({"text": texts, "spans": found})]
    ):
        words = Words(batch["text"])
        row_idx, starts, ends = windows.merge_span_lists(batch["spans"])
        byte_offsets = (
            words.starts[word_idx]
            for word_idx in (
                words.offsets,
                words.offsets[row_idx] + starts,
                words.offsets[row_idx] + ends,
            )
        )
        remaining_text = arrays.binary_array(
            *windows.remove_spans(words.data, *byte_offsets)
        ).cast(pa.string())
        fields = [
            pa.array(words.counts),
            windows.build_span_lists(row_idx, starts, ends, len(batch)),
            pc.ascii_rtrim(remaining_text, " "),
        ]
        chunks.append(pa.StructArray.from_arrays(fields, ["n_words", "spans", "kept"]))
    return pa.concat_arrays(chunks)
