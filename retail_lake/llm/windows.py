"""Shared helpers for the two sliding-window operators: minimisers, shuffling text segments, and merging spans."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from retail_lake.llm import arrays
from retail_lake.llm.corpus import join_annotations

SPANS_SCHEMA = "doc_id long, start long, end long"
SPAN_LIST_TYPE = "array<struct<start: long, end: long>>"

BUFFER_BYTES = 16 << 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def pack_segments(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pack text segments by ``bucket`` to reduce the number of rows and bytes shuffled.

    Each packed row holds its segments' ``bytes``, compressed together, and lists of their ``size`` and other columns.
    """
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield _pack(pa.concat_tables(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _pack(pa.concat_tables(buffer))


def apply_per_bucket(
    packed: DataFrame, func: Callable[[int, pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Shuffle packed rows by bucket and call ``func`` with each bucket's ID and all of its unpacked segments."""
    return packed.groupBy("bucket").applyInArrow(
        lambda key, group: func(key[0].as_py(), _unpack(group)), schema
    )


def merge_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Sort spans and merge adjacent or overlapping ones within each document. End offsets are exclusive."""
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts, ends = (
        values[order].astype(np.int64) for values in (doc_ids, starts, ends)
    )
    is_new_span = arrays.key_change_mask(doc_ids)
    doc_shift = np.cumsum(is_new_span) << 32
    max_ends = np.maximum.accumulate(ends + doc_shift) - doc_shift
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return pa.table(
        {
            "doc_id": doc_ids[is_new_span],
            "start": starts[is_new_span],
            "end": max_ends[np.roll(is_new_span, -1)],
        }
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` list to each document, or null if it has none. The document length bounds the list size."""
    return join_annotations(
        docs,
        spans.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("spans")
        ),
    )


def merge_span_lists(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the spans in a batch from ``with_spans`` and return their row indices, starts and ends."""
    starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
    merged = merge_spans(
        arrays.parent_indices(span_lists.value_lengths().fill_null(0).to_numpy()),
        starts,
        ends,
    )
    return tuple(values.to_numpy() for values in merged.columns)


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Group sorted spans into one list for each of ``num_rows`` rows."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return arrays.list_array(
        spans, np.searchsorted(row_indices, np.arange(num_rows + 1))
    )


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remove sorted, disjoint, non-empty byte ranges from a string buffer and return the new bytes and offsets."""
    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return (
        data[keep_mask],
        offsets
        - arrays.lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )


def _pack(segments: pa.Table) -> pa.RecordBatch:
    (batch,) = segments.sort_by("bucket").combine_chunks().to_batches()
    bounds = np.append(
        np.flatnonzero(arrays.key_change_mask(batch["bucket"].to_numpy())), len(batch)
    )
    data, offsets = arrays.flatten_bytes(batch["bytes"])
    compressed = pa.array(
        map(zstandard.ZstdCompressor().compress, np.split(data, offsets[bounds[1:-1]])),
        pa.binary(),
    )
    metadata = batch.drop_columns(["bucket", "bytes"]).append_column(
        "size", pa.array(np.diff(offsets), pa.int32())
    )
    list_columns = {
        name: arrays.list_array(metadata[name], bounds)
        for name in metadata.column_names
    }
    return pa.record_batch(
        {"bucket": batch["bucket"].take(bounds[:-1]), "bytes": compressed}
        | list_columns
    )


def _unpack(packed: pa.Table) -> pa.RecordBatch:
    decompress = zstandard.ZstdDecompressor().decompress
    data = np.frombuffer(
        b"".join(decompress(payload.as_buffer()) for payload in packed["bytes"]),
        np.uint8,
    )
    list_columns = packed.drop_columns(["bucket", "bytes"])
    columns = {
        name: list_columns[name].combine_chunks().flatten()
        for name in list_columns.column_names
    }
    offsets = arrays.lengths_to_offsets(columns.pop("size").to_numpy())
    return pa.record_batch(columns | {"bytes": arrays.binary_array(data, offsets)})
