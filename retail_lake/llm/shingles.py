"""Word shingle sets for comparing documents by Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from retail_lake.llm import arrays
from retail_lake.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the shingle ``width`` in words and the minimum Jaccard similarity in ``percent``."""

    width: int = 5
    percent: int = 75

    def holds(
        self, intersection_sizes: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard threshold, given the intersection and set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            sizes + other_sizes - intersection_sizes
        )


class Shingles:
    """The distinct, ASCII-lower-cased word shingles of each text in a batch.

    A non-blank text with fewer than ``width`` words is a single shingle. Shingles are stored in flat arrays, with
    per-text counts in ``sizes``. Within a batch, ``ids`` are equal if and only if the shingles are equal.
    """

    def __init__(self, texts: pa.Array, width: int):
        self.words = words = Words(pc.ascii_lower(texts))
        counts = np.where(
            words.counts >= width, words.counts - width + 1, words.counts > 0
        )
        text_idx = arrays.parent_indices(counts)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        ends = np.minimum(starts + width, words.offsets[1:][text_idx])
        ids = words.identities(starts, ends)
        self._first = np.zeros_like(starts)
        self._end = np.zeros_like(ends)
        self._first[ids], self._end[ids] = starts, ends
        text_shingle_keys = arrays.distinct(text_idx << 32 | ids)
        self.texts = text_shingle_keys >> 32
        self.ids = text_shingle_keys & 0xFFFFFFFF
        self.sizes = np.bincount(self.texts, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        return self.words.hashes(self._first[self.ids], self._end[self.ids])
