"""Chunked tokenization that encodes each distinct word in a batch only once.

A match of the byte-level split pattern never extends from a visible character into whitespace, or from a letter into
a comma or period, and the pattern has no lookbehind. Text can therefore be split at these boundaries and the chunks
tokenized independently without changing the token ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from retail_lake.llm import arrays
from retail_lake.llm.words import is_space

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encoder = Callable[[pa.Array], pa.Array]


def encode_by_chunks(texts: pa.Array, encode: Encoder) -> pa.Array:
    """Return the token ids of each text, using ``encode`` to map distinct chunks to lists of ids."""
    data, offsets = arrays.flatten_bytes(texts)
    spaces = np.flatnonzero(is_space(data))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace always has the lead byte C2, E1, E2 or E3.
    after_visible = (
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 > 0xC2) & (prev2 < 0xE0)
        | (prev3 == 0xE0)
        | (prev3 > 0xE3)
    )
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    after_letter = data.take(punctuation - 1, mode="clip") - np.uint8(ord("a")) < 26
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[spaces[after_visible]] = boundaries[punctuation[after_letter]] = (
        boundaries[offsets]
    ) = True
    boundaries = np.flatnonzero(boundaries)
    return encode_distinct(
        arrays.binary_array(data, boundaries),
        np.searchsorted(boundaries, offsets),
        encode,
    )


def encode_distinct(chunks: pa.Array, offsets: np.ndarray, encode: Encoder) -> pa.Array:
    """Encode each distinct chunk once, then concatenate the ids of the chunks between consecutive offsets."""
    dict_array = chunks.dictionary_encode()
    ids = encode(dict_array.dictionary).take(dict_array.indices)
    return arrays.list_array(ids.values, ids.offsets.to_numpy()[offsets])
