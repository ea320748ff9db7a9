"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

The corpus is aggregated into a histogram of piece lengths, with at most one row per possible length. Bin completion
plans all sequences from the histogram, and each piece is assigned a slot by its rank among pieces of the same length.
"""

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)
from tokenizers import Tokenizer, normalizers

from retail_lake.llm import arrays, corpus
from retail_lake.llm.bin_completion import Packing, complete_bins
from retail_lake.llm.chunks import encode_by_chunks
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.operators.ranking import with_position

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PIECE_KEY = ["doc_id", "piece"]
SLOTS_SCHEMA = "length long, first long, last long, each long, first_sequence long, first_offset long"
ID_TYPE = np.dtype("<u4")

TOKENIZE_BATCH_BYTES = 8 << 20
BYTES_PER_CALL = 1 << 13
WORDS_PER_CALL = 512
# Latin or Cyrillic letters with an optional leading space.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens, remainder first.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` and ``length`` in tokens, and ``ids`` as little-endian
    uint32 values. No other special tokens are added, but any that appear literally in a text are encoded as their ids.

    A null or empty text produces one piece containing only ``eos_id``, and long texts are not truncated. Rows with a
    null id are dropped, duplicate ids count once, empty input gives empty output, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    supports_chunking = _splits_like_byte_level(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in arrays.rebatch_by_text_bytes(batches, TOKENIZE_BATCH_BYTES):
            if supports_chunking:
                token_ids = encode_by_chunks(
                    batch["text"], lambda chunks: _tokenize_chunks(tokenizer, chunks)
                )
            else:
                token_ids = _tokenize(tokenizer, batch["text"])
            yield _split_token_ids(
                batch["doc_id"].to_numpy(), token_ids, capacity, eos_id
            )

    return corpus.select_texts(corpus.deduplicate_by_id(docs)).mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, max_steps: int = 1_000_000
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a zero-based ``sequence_id`` and ``offset`` with no gaps.

    Pieces are keyed by ``doc_id`` and ``piece``, which also break ties between equal lengths. Each must have a
    ``length`` from 1 to ``capacity``. The result is never worse than best-fit decreasing, and is optimal if the search
    finishes within ``max_steps``. Empty input gives empty output. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = corpus.checkpoint_rows(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    # Safe to broadcast: the plan's size is bounded by capacity and max_steps, regardless of the number of pieces.
    slots = broadcast(
        create_small_dataframe(
            pieces.sparkSession,
            _generate_slots(complete_bins(counts, capacity, max_steps)),
            SLOTS_SCHEMA,
        )
    )

    ranked = with_position(pieces.select(*PIECE_KEY, "length"), PIECE_KEY, ["length"])
    matched = ranked.join(slots, "length").filter("position BETWEEN first AND last")
    assignments = matched.selectExpr(
        *PIECE_KEY,
        "first_sequence + (position - first) DIV each AS sequence_id",
        "first_offset + (position - first) % each * length AS offset",
    )
    return pieces.join(assignments, PIECE_KEY)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_tokens: concat(acc, piece_tokens)
    )
    boundary_columns = col("pieces.doc_id").alias("doc_ids"), col(
        "pieces.offset"
    ).alias("offsets")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", token_ids.alias("ids"), *boundary_columns)
    )


def _splits_like_byte_level(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer produces the same token ids when texts are first split into chunks."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_within_chunks = all(
        re.fullmatch(r"<[^\s.,]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in tokenizer_config.get("added_tokens", [])
    )
    return (
        is_plain_byte_level
        and added_tokens_within_chunks
        and not tokenizer_config.get("normalizer")
    )


def _tokenize_chunks(tokenizer: Tokenizer, chunks: pa.Array) -> pa.Array:
    """Return the token ids of each chunk. Plain words need no pre-tokenization and go directly to the model."""
    chunks = chunks.cast(pa.large_string())
    is_plain_word = pc.match_substring_regex(chunks, PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    words = chunks.filter(is_plain_word)
    encoded = [_tokenize(tokenizer, chunks.filter(~is_plain_word))]
    to_byte_level = normalizers.ByteLevel().normalize_str
    tokenize_word = tokenizer.model.tokenize
    for start in range(0, len(words), WORDS_PER_CALL):
        byte_level_words = to_byte_level(
            "|".join(words[start : start + WORDS_PER_CALL].to_pylist())
        ).split("|")
        encoded.append(
            pa.array(
                [
                    [token.id for token in tokenize_word(word)]
                    for word in byte_level_words
                ],
                pa.list_(pa.int32()),
            )
        )
    return pa.concat_arrays(encoded).take(
        np.argsort(np.argsort(is_plain_word, kind="stable"))
    )


def _tokenize(tokenizer: Tokenizer, strings: pa.Array) -> pa.Array:
    """Tokenize each string independently and return its token ids."""
    byte_lengths = np.diff(arrays.flatten_bytes(strings)[1])
    strings = strings.cast(pa.large_string())
    token_ids = [np.zeros(0, np.int32)]
    counts = np.zeros(len(strings), np.int64)
    for batch_slice in arrays.slice_by_size(byte_lengths, BYTES_PER_CALL):
        encoding = tokenizer.encode(
            strings[batch_slice].to_pylist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        token_ids.append(np.array(encoding.ids, np.int32))
        counts[batch_slice] = np.bincount(
            np.array(encoding.word_ids, np.int64),
            minlength=batch_slice.stop - batch_slice.start,
        )
    return arrays.list_array(
        np.concatenate(token_ids), arrays.lengths_to_offsets(counts)
    )


def _split_token_ids(
    doc_ids: np.ndarray, token_ids: pa.Array, capacity: int, eos_id: int
) -> pa.RecordBatch:
    values, token_counts = arrays.flatten_lists(token_ids)
    values = np.insert(values, np.cumsum(token_counts), eos_id).astype(ID_TYPE)
    num_full_pieces, remainders = np.divmod(token_counts.astype(np.int64), capacity)
    doc_idx = arrays.parent_indices(num_full_pieces + 1)
    piece_idx = arrays.concat_ranges(0, num_full_pieces + 1)
    ends = remainders[doc_idx] + 1 + piece_idx * capacity
    lengths = np.minimum(ends, capacity)
    token_bytes = arrays.binary_array(
        values.view(np.uint8), arrays.lengths_to_offsets(lengths) * ID_TYPE.itemsize
    )
    columns = [
        doc_ids[doc_idx],
        piece_idx.astype(np.int32),
        ends - lengths,
        lengths,
        token_bytes.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _generate_slots(packing: Packing) -> Iterator[tuple[int, ...]]:
    """Yield a row for each length in each bin pattern, with the one-based rank range of the pieces assigned to it."""
    assigned_counts, sequence_id = {}, 0
    for pattern, num_bins in packing:
        offset = 0
        for length, pieces_per_bin in pattern:
            previous_count = assigned_counts.get(length, 0)
            assigned_counts[length] = previous_count + pieces_per_bin * num_bins
            yield length, previous_count + 1, assigned_counts[
                length
            ], pieces_per_bin, sequence_id, offset
            offset += pieces_per_bin * length
        sequence_id += num_bins
