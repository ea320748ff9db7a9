"""Deduplicate long byte strings with a distributed sparse suffix array, keeping the first occurrence.

Sorting every suffix would shuffle each byte a hundred times. Instead, each window selects an *anchor*: the position of
its minimum-hash byte n-gram. Identical windows select the same position and adjacent windows usually share an anchor,
so only suffixes that start at anchors are sorted. Each suffix includes the bytes of its windows, some of which precede
the anchor. This shuffles about 3.5 times the text size, with no false negatives.

Suffixes are range-partitioned by prefix using sampled splitters. For hot prefixes that would overflow a bucket, one
suffix per window is emitted instead, ordered by its full content and then by position. Identical windows can therefore
land in different ranges, so each bucket also compares its suffixes with its lower-bound splitter.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from retail_lake.llm import arrays, corpus, windows
from retail_lake.llm.multikey import sort_strings

SHUFFLE_SCHEMA = "bucket long, bytes binary, doc_id array<long>, start array<int>, lead array<int>, size array<int>"

PREFIX_BYTES = 24
# A doc_id and a start offset, eight bytes each.
POSITION_BYTES = 16
SAMPLES_PER_RANGE = 48
# A prefix must occur at least this many times in the sample to be considered hot.
MIN_HOT_SAMPLES = 8
SUFFIXES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class RangePartitionPlan:
    """Suffix partitioning: range-partition by ``splitters``, then hash each range into ``fan_out`` buckets."""

    length: int
    hot: np.ndarray
    splitters: np.ndarray
    splitter_rows: pa.Table
    fan_out: int


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    bucket_bytes: int = 16 << 20,
    max_ranges: int = 1 << 13,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches may overlap, never cross documents and are
    computed on the original input. Returns the documents with ``spans`` (the maximal removed ranges, as UTF-8 byte
    offsets) and ``kept`` (the remaining bytes). With ``whole_characters``, partially covered characters are retained
    so that ``kept`` is valid UTF-8.

    Each task sorts about ``bucket_bytes`` at a time. ``max_ranges`` bounds the sample size and splitter count; if the
    corpus needs more buckets, each range is hash-partitioned further. Neither setting affects the result.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are dropped, rows are
    deduplicated by id, and empty input gives empty output. Other columns pass through unless an output column has
    the same name.
    """
    if length < 1:
        raise ValueError("length must be at least 1.")
    docs = corpus.deduplicate_by_id(docs)
    texts = corpus.select_texts(docs)
    plan = _sample_ranges(texts, length, bucket_bytes, max_ranges)
    segments = texts.mapInArrow(
        lambda batches: windows.pack_segments(_assign_buckets(batches, plan)),
        SHUFFLE_SCHEMA,
    )
    spans = corpus.checkpoint_rows(
        windows.apply_per_bucket(
            segments,
            lambda bucket, rows: _find_duplicate_spans(bucket, rows, plan),
            windows.SPANS_SCHEMA,
        )
    )

    @arrow_udf(f"spans {windows.SPAN_LIST_TYPE}, kept binary")
    def remove_spans_udf(text: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = arrays.rebatch_by_text_bytes(
            [pa.record_batch({"text": text, "spans": span_lists})]
        )
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(*chunk.columns, whole_characters)
                for chunk in chunks
            ]
        )

    result = windows.with_spans(docs, spans).withColumn(
        "kept", remove_spans_udf(corpus.text_or_empty(), "spans")
    )
    return result.withColumns({"spans": col("kept.spans"), "kept": col("kept.kept")})


def _sample_ranges(
    texts: DataFrame, length: int, bucket_bytes: int, max_ranges: int
) -> RangePartitionPlan:
    """Estimate hot prefixes and range splitters from an evenly spaced sample of windows."""
    total_bytes = corpus.text_bytes(texts)
    bytes_per_window = 1 + 2 * length / (length - _prefix_length(length) + 2)
    num_buckets = corpus.bucket_count(
        texts, total_bytes * bytes_per_window, bucket_bytes
    )
    num_ranges = min(num_buckets, max_ranges)
    sample = _sample_windows(
        texts,
        length,
        stride=max(math.ceil(total_bytes / (num_ranges * SAMPLES_PER_RANGE)), 1),
    )

    suffix_batches = [
        suffixes
        for batch in arrays.rebatch_by_text_bytes(sample.to_batches())
        for suffixes in _extract_anchored_suffixes(batch, length)
    ]
    prefixes = np.concatenate(
        [
            np.zeros(0, f"S{_prefix_length(length)}"),
            *(_prefix_keys(suffixes, length) for suffixes in suffix_batches),
        ]
    )
    distinct_prefixes, prefix_counts = np.unique(prefixes, return_counts=True)
    hot_prefixes = distinct_prefixes[
        prefix_counts >= max(MIN_HOT_SAMPLES, len(sample) / num_buckets / 2)
    ]

    is_hot = arrays.find_sorted_indices(hot_prefixes, prefixes) >= 0
    rows = _suffix_rows(
        sample["doc_id"].to_numpy(),
        sample["start"].to_numpy(),
        0,
        sample["text"].combine_chunks(),
    )
    keys = np.where(is_hot, _window_keys(rows, length), prefixes)
    order = np.argsort(keys, kind="stable")
    # A hot window is weighted by its full length, but duplicates within a batch are shuffled only once.
    is_first = _find_first_occurrences(rows) == np.arange(len(rows))
    cumulative_bytes = np.cumsum(
        np.where(is_hot & is_first, length, bytes_per_window)[order]
    )
    splitter_idx = order[
        np.flatnonzero(
            np.diff(
                cumulative_bytes * num_ranges // (cumulative_bytes.max(initial=0) + 1)
            )
        )
    ]
    return RangePartitionPlan(
        length,
        hot_prefixes,
        keys[splitter_idx],
        pa.table(rows).take(splitter_idx),
        math.ceil(num_buckets / num_ranges),
    )


def _sample_windows(texts: DataFrame, length: int, stride: int) -> pa.Table:
    """Sample one in every ``stride`` windows, returning ``doc_id``, ``start`` and ``text``."""
    first_start = pmod(xxhash64("doc_id"), lit(stride))
    last_start = octet_length("text").cast("long") - length
    starts = when(
        first_start <= last_start, sequence(first_start, last_start, lit(stride))
    )
    texts_with_starts = texts.select(
        "doc_id", col("text").cast("binary").alias("bytes"), starts.alias("starts")
    )
    window = substring("bytes", col("start").cast("int") + 1, length).alias("text")
    return (
        texts_with_starts.withColumn("start", explode("starts"))
        .select("doc_id", "start", window)
        .toArrow()
    )


def _prefix_length(length: int) -> int:
    return min(PREFIX_BYTES, (length + 1) // 2)


def _suffix_rows(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    anchor_offset: np.ndarray | int,
    segments: pa.Array,
) -> pa.RecordBatch:
    """Build rows for suffixes that begin ``anchor_offset`` bytes into ``segments`` at document offsets ``starts``."""
    anchor_offsets = np.broadcast_to(anchor_offset, len(starts)).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "lead": anchor_offsets,
            "bytes": segments.cast(pa.large_binary()),
        }
    )


def _extract_anchored_suffixes(
    batch: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one suffix for each run of windows that share an anchor."""
    data, offsets = arrays.flatten_bytes(batch["text"])
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    if not window_counts.any():
        return
    prefix_length = _prefix_length(length)
    packed_bytes = arrays.uint64_windows(data)
    hashes = np.zeros(len(data) - prefix_length + 1, np.uint64)
    for byte_offset in range(0, prefix_length, 8):
        hashes += arrays.keep_leading_bytes(
            packed_bytes[byte_offset : byte_offset + len(hashes)],
            prefix_length - byte_offset,
        )
        hashes *= arrays.GOLDEN
    position_mask = np.uint64(0xFFFFFFFF)
    anchor_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    starts = arrays.concat_ranges(offsets[:-1], window_counts)
    anchors = (
        windows.sliding_minimum(anchor_keys, length - prefix_length + 1)[starts]
        & position_mask
    ).view(np.int64)

    run_starts = np.flatnonzero(arrays.key_change_mask(anchors))
    sizes = np.diff(run_starts, append=len(starts)) + length - 1
    anchors = anchors[run_starts]
    starts = starts[run_starts]
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    doc_ids = batch["doc_id"].to_numpy()
    for chunk in arrays.slice_by_size(sizes, SUFFIXES_PER_BATCH * length):
        chunk_starts = starts[chunk]
        chunk_doc_idx = doc_idx[chunk]
        segments = arrays.substrings(data, chunk_starts, sizes[chunk])
        yield _suffix_rows(
            doc_ids[chunk_doc_idx],
            chunk_starts - offsets[chunk_doc_idx],
            anchors[chunk] - chunk_starts,
            segments,
        )


def _explode_windows(rows: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Explode each suffix's segment into one suffix row per window."""
    data, offsets = arrays.flatten_bytes(rows["bytes"])
    window_counts = np.diff(offsets) - length + 1
    for chunk in arrays.slice_by_size(window_counts, SUFFIXES_PER_BATCH):
        row_idx = chunk.start + arrays.parent_indices(window_counts[chunk])
        window_offsets = arrays.concat_ranges(0, window_counts[chunk])
        segments = arrays.substrings(
            data, offsets[row_idx] + window_offsets, np.full(len(row_idx), length)
        )
        yield _suffix_rows(
            rows["doc_id"].to_numpy()[row_idx],
            rows["start"].to_numpy()[row_idx] + window_offsets,
            0,
            segments,
        )


def _prefix_keys(rows: pa.RecordBatch, length: int) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(rows["bytes"])
    prefixes = sliding_window_view(data, _prefix_length(length))[
        offsets[:-1] + rows["lead"].to_numpy()
    ]
    return prefixes.view(f"S{_prefix_length(length)}").ravel()


def _window_keys(rows: pa.RecordBatch, length: int) -> np.ndarray:
    """Build sort keys for single-window rows, ordering by content, then ``doc_id``, then ``start``."""
    unsigned_ids = rows["doc_id"].to_numpy() ^ np.iinfo(np.int64).min
    positions = (
        np.column_stack((unsigned_ids, rows["start"].to_numpy() + 1))
        .astype(">i8")
        .view(np.uint8)
    )
    content = arrays.flatten_bytes(rows["bytes"])[0].reshape(-1, length)
    return np.hstack((content, positions)).view(f"S{length + POSITION_BYTES}").ravel()


def _find_first_occurrences(rows: pa.RecordBatch) -> np.ndarray:
    """Return, for each suffix, the row index of the earliest suffix with an identical segment."""
    segment_ids = rows["bytes"].dictionary_encode().indices.to_numpy()
    order = np.lexsort(
        (rows["start"].to_numpy(), rows["doc_id"].to_numpy(), segment_ids)
    )
    return order[arrays.key_change_mask(segment_ids[order])][segment_ids]


def _assign_buckets(
    batches: Iterable[pa.RecordBatch], plan: RangePartitionPlan
) -> Iterator[pa.Table]:
    """Yield suffixes and removal markers with their bucket ids."""
    for batch in arrays.rebatch_by_text_bytes(batches):
        for suffixes in _extract_anchored_suffixes(batch, plan.length):
            rows, markers = _deduplicate_suffixes(suffixes, plan)
            keys = _prefix_keys(rows, plan.length)
            is_hot = arrays.find_sorted_indices(plan.hot, keys) >= 0
            yield from (
                markers,
                _with_bucket(rows.filter(~is_hot), keys[~is_hot], plan),
            )
            for hot_windows in _explode_windows(rows.filter(is_hot), plan.length):
                hot_windows, markers = _deduplicate_suffixes(hot_windows, plan)
                yield from (
                    markers,
                    _with_bucket(
                        hot_windows, _window_keys(hot_windows, plan.length), plan
                    ),
                )


def _deduplicate_suffixes(
    rows: pa.RecordBatch, plan: RangePartitionPlan
) -> tuple[pa.RecordBatch, pa.Table]:
    """Return the first occurrence of each segment, and removal markers for the rest, which are known duplicates.

    A marker has empty ``bytes``, and its ``lead`` is the length of the span to remove.
    """
    is_first = _find_first_occurrences(rows) == np.arange(len(rows))
    duplicates = rows.filter(~is_first)
    starts = duplicates["start"].to_numpy()
    ends = starts + np.diff(arrays.flatten_bytes(duplicates["bytes"])[1])
    doc_ids, starts, ends = (
        column.to_numpy()
        for column in windows.merge_spans(duplicates["doc_id"].to_numpy(), starts, ends)
    )
    markers = _suffix_rows(doc_ids, starts, ends - starts, pa.repeat(b"", len(starts)))
    buckets = doc_ids % ((len(plan.splitters) + 1) * plan.fan_out)
    return rows.filter(is_first), pa.table(markers).append_column(
        "bucket", pa.array(buckets)
    )


def _with_bucket(
    rows: pa.RecordBatch, keys: np.ndarray, plan: RangePartitionPlan
) -> pa.Table:
    content = keys.view(np.uint8).reshape(-1, keys.itemsize)[:, : plan.length]
    hashes = arrays.hash64(content @ arrays.hash64(np.arange(content.shape[1])))
    subpartitions = (hashes % np.uint64(plan.fan_out)).astype(np.int64)
    buckets = np.searchsorted(plan.splitters, keys) * plan.fan_out + subpartitions
    return pa.table(rows).append_column("bucket", pa.array(buckets))


def _find_duplicate_spans(
    bucket: int, bucket_rows: pa.RecordBatch, plan: RangePartitionPlan
) -> pa.Table:
    """Return the spans of the windows in one bucket that have an earlier occurrence."""
    # A splitter is an actual window and the last in its range, so it represents identical windows in all lower ranges.
    splitter_idx = bucket // plan.fan_out - 1
    rows = pa.concat_batches(
        [
            bucket_rows,
            *(
                plan.splitter_rows.slice(splitter_idx, 1).to_batches()
                if splitter_idx >= 0
                else []
            ),
        ]
    )
    doc_ids, starts, anchor_offsets = (
        rows[name].to_numpy().astype(np.int64) for name in ("doc_id", "start", "lead")
    )
    data, offsets = arrays.flatten_bytes(rows["bytes"])
    sizes = np.diff(offsets)
    anchors = offsets[:-1] + anchor_offsets
    marker_idx = np.flatnonzero(sizes == 0)
    suffix_idx = np.flatnonzero(sizes)

    forward_order, forward_lcp = sort_strings(
        data, anchors[suffix_idx], (sizes - anchor_offsets)[suffix_idx]
    )
    shares_prefix = np.maximum(forward_lcp, np.roll(forward_lcp, -1)) >= _prefix_length(
        plan.length
    )
    suffix_idx = suffix_idx[forward_order[shares_prefix]]
    forward_lcp = forward_lcp[shares_prefix]
    backward_order, backward_lcp = sort_strings(
        data[::-1], len(data) - anchors[suffix_idx], anchor_offsets[suffix_idx]
    )
    suffix_doc_ids = doc_ids[suffix_idx]
    positions = (starts + anchor_offsets)[suffix_idx]
    bytes_before = anchor_offsets[suffix_idx]
    corpus_order = np.lexsort((positions, suffix_doc_ids))
    backward_rank = np.argsort(backward_order)
    bytes_after = (sizes - anchor_offsets)[suffix_idx]

    # Two windows that start ``shift`` bytes before their anchors are identical if the longest common prefix (LCP)
    # from the anchor is at least ``shift`` bytes backward and ``length - shift`` bytes forward.
    duplicate_mask = np.zeros(
        (len(suffix_idx), bytes_before.max(initial=0) + 1), np.int8
    )
    for shift in range(duplicate_mask.shape[1]):
        candidates = corpus_order[
            ((bytes_before >= shift) & (bytes_after >= plan.length - shift))[
                corpus_order
            ]
        ]
        forward_group = np.cumsum(forward_lcp < plan.length - shift)[candidates]
        backward_group = np.cumsum(backward_lcp < shift)[backward_rank[candidates]]
        window_ids = (
            pa.array(forward_group << 32 | backward_group)
            .dictionary_encode()
            .indices.to_numpy()
        )
        duplicate_mask[
            candidates[~arrays.key_change_mask(np.maximum.accumulate(window_ids))],
            shift,
        ] = 1

    transitions = np.diff(duplicate_mask, prepend=np.int8(0), append=np.int8(0))
    (row_idx, shift_starts), (_, shift_ends) = np.nonzero(transitions == 1), np.nonzero(
        transitions == -1
    )
    return windows.merge_spans(
        np.concatenate((doc_ids[marker_idx], suffix_doc_ids[row_idx])),
        np.concatenate((starts[marker_idx], positions[row_idx] - shift_ends + 1)),
        np.concatenate(
            (
                (starts + anchor_offsets)[marker_idx],
                positions[row_idx] - shift_starts + plan.length,
            )
        ),
    )


def _remove_duplicate_spans(
    texts: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    row_idx, starts, ends = windows.merge_span_lists(span_lists)
    starts, ends = starts + offsets[row_idx], ends + offsets[row_idx]
    if whole_characters:
        # A UTF-8 character has up to three continuation bytes (10xxxxxx). The buffer never starts with one, so
        # wrapping around is safe.
        for _ in range(3):
            starts += data.take(starts, mode="wrap") >> 6 == 2
            ends -= data.take(ends, mode="wrap") >> 6 == 2
        row_idx, starts, ends = (
            values[starts < ends] for values in (row_idx, starts, ends)
        )
    spans = windows.build_span_lists(
        row_idx, starts - offsets[row_idx], ends - offsets[row_idx], len(texts)
    )
    remaining_bytes = arrays.binary_array(
        *windows.remove_spans(data, offsets, starts, ends)
    )
    return pa.StructArray.from_arrays(
        [spans, remaining_bytes.cast(pa.binary())], ["spans", "kept"]
    )
