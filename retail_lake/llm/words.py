"""Word tokenization for batches of texts, with hashes and collision-free IDs for word sequences.

A word is a run of bytes other than ASCII whitespace.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from retail_lake.llm import arrays

SPACE = ord(" ")
COMPARISON_BATCH_BYTES = 8 << 20


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == SPACE) | (data - np.uint8(9) < 5)


class Words:
    """A tokenized batch of texts. ``data`` holds all words contiguously, each followed by one space.

    ``starts`` holds the byte offsets of the words, and ``offsets`` holds the word offsets of the texts.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.flatten_bytes(texts)
        data = np.insert(data, offsets[1:], SPACE)
        space_mask = is_space(data)
        is_word_end = space_mask & ~np.append(True, space_mask[:-1])
        self.offsets = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )
        self.data = np.where(space_mask, np.uint8(SPACE), data)[
            is_word_end | ~space_mask
        ]
        self.starts = np.append(0, np.flatnonzero(self.data == SPACE) + 1)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return each word range ``[start, end)`` as a space-separated string. Ranges must be non-empty."""
        return arrays.substrings(
            self.data, self.starts[start], self.starts[end] - self.starts[start] - 1
        )

    def word_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = arrays.uint64_windows(self.data)
        lengths = np.diff(self.starts)
        salt = arrays.hash64(np.array([seed]))
        hashes = arrays.hash64(
            arrays.keep_leading_bytes(chunks[self.starts[:-1]], lengths) ^ salt
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * arrays.concat_ranges(1, tail_counts)
        tail_chunks = arrays.keep_leading_bytes(
            chunks[self.starts[word_indices] + offsets], lengths[word_indices] - offsets
        )
        hashes[long_words] += arrays.list_sums(
            arrays.hash64(tail_chunks ^ arrays.hash64(offsets + (seed << 32))),
            arrays.lengths_to_offsets(tail_counts),
        )
        return hashes

    def hashes(self, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return a 64-bit polynomial rolling hash of each word sequence, computed from its word hashes."""
        word_hashes = self.word_hashes(seed)
        powers = np.cumprod(np.full(len(word_hashes), arrays.GOLDEN))
        prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))
        inverse_powers = np.cumprod(
            np.full(
                len(word_hashes) + 1, pow(int(arrays.GOLDEN), -1, 1 << 64), np.uint64
            )
        )
        return arrays.hash64(
            (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]
        )

    def identities(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return dense, zero-based IDs that are equal if and only if the word sequences are equal.

        Sequences are sorted by hash, and neighbours with the same hash are compared in full. On a hash collision,
        all sequences are rehashed with a new seed and sorted again.
        """
        for seed in count():
            hashes = self.hashes(start, end, seed)
            order = np.argsort(hashes)
            is_new_hash = arrays.key_change_mask(hashes[order])
            ties = np.flatnonzero(~is_new_hash)
            if self._all_equal(start, end, order[ties], order[ties - 1]):
                ids = np.empty(len(order), np.int64)
                ids[order] = np.cumsum(is_new_hash) - 1
                return ids

    def _all_equal(
        self, start: np.ndarray, end: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> bool:
        sizes = self.starts[end[left]] - self.starts[start[left]]
        pairs = (
            (left[batch], right[batch])
            for batch in arrays.slice_by_size(sizes, COMPARISON_BATCH_BYTES)
        )
        return all(
            self.strings(start[a], end[a]).equals(self.strings(start[b], end[b]))
            for a, b in pairs
        )
