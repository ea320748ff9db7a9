"""Shuffle-free byte-level BPE encoding and decoding of a corpus.

Each task deduplicates the words in its partition and applies the merges to all of them at once, so a merge costs one
step regardless of how many words it affects.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from retail_lake.llm import arrays, corpus
from retail_lake.llm.chunks import SPLIT_PATTERN, encode_by_chunks, encode_distinct
from retail_lake.llm.merge_replay import Vocabulary

ENCODED_SCHEMA = "doc_id long, ids array<int>"

REPLAY_BYTES = 8 << 20
SPLIT_BATCH_SIZE = 1 << 14
IDS_PER_BATCH = 1 << 19


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each document, encoding each match of ``pattern`` independently.

    There are no special tokens and no truncation. Null or empty text produces no tokens. If a pair repeats within a
    word, the leftmost occurrence is merged first. Rows with a null ``doc_id`` are dropped and the rest are
    deduplicated by it. Empty input produces empty output, and other columns are ignored.
    """
    return corpus.select_texts(corpus.deduplicate_by_id(docs)).mapInArrow(
        _make_encoder(vocabulary, pattern), ENCODED_SCHEMA
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the token ``ids`` column with a binary ``decoded`` column.

    A null or empty list decodes to empty bytes, and a list with a null or unknown id decodes to null. Other columns
    pass through, except that an existing ``decoded`` column is overwritten.
    """
    df = df.drop("decoded")
    return df.mapInArrow(
        lambda batches: (
            batch.drop_columns("ids") for batch in _with_decoded(batches, vocabulary)
        ),
        StructType([*df.drop("ids").schema, StructField("decoded", BinaryType())]),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return the output of ``encode`` plus a ``decoded`` column, using one Python worker per task instead of two."""
    encoder = _make_encoder(vocabulary, pattern)
    texts = corpus.select_texts(corpus.deduplicate_by_id(docs))
    return texts.mapInArrow(
        lambda batches: _with_decoded(encoder(batches), vocabulary),
        f"{ENCODED_SCHEMA}, decoded binary",
    )


def _make_encoder(
    vocabulary: Vocabulary, pattern: str
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    split_regex = regex.compile(pattern)
    if split_regex.groups:
        raise ValueError("The split pattern may not have capturing groups.")

    def encode_strings(strings: pa.Array) -> pa.Array:
        strings = strings.cast(pa.large_string())
        words = []
        counts = []
        for start in range(0, len(strings), SPLIT_BATCH_SIZE):
            matches = list(
                map(
                    split_regex.findall,
                    strings[start : start + SPLIT_BATCH_SIZE].to_pylist(),
                )
            )
            words.append(pa.array(chain.from_iterable(matches), pa.large_string()))
            counts.extend(map(len, matches))
        words = pa.chunked_array(words, pa.large_string()).combine_chunks()
        return encode_distinct(
            words, arrays.lengths_to_offsets(counts), vocabulary.encode_words
        )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_bytes(batches, REPLAY_BYTES):
            texts = batch["text"]
            ids = (
                encode_by_chunks(texts, encode_strings)
                if pattern == SPLIT_PATTERN
                else encode_strings(texts)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_batches


def _with_decoded(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
        for rows in arrays.slice_by_size(lengths, IDS_PER_BATCH):
            ids = batch["ids"][rows].flatten().fill_null(-1).to_numpy()
            valid_ids = np.ma.masked_outside(ids, 0, len(vocabulary.tokens) - 1)
            tokens = arrays.list_array(
                vocabulary.tokens.take(pa.array(valid_ids)),
                arrays.lengths_to_offsets(lengths[rows]),
            )
            decoded = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(
                pa.binary()
            )
            yield batch[rows].append_column("decoded", decoded)
