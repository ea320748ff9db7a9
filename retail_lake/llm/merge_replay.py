"""Vectorised byte-pair encoding (BPE) that applies a vocabulary's merges to a batch of words in rank order."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from retail_lake.llm import arrays

NONE = -1


class Vocabulary:
    """Byte-level BPE vocabulary whose token ids are merge ranks. The lowest-ranked adjacent pair in a word merges first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

        merges = sorted(
            (*pair, rank)
            for token, rank in ranks.items()
            if (pair := _last_merge(token, ranks))
        )
        left, right, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        self.pairs = left << 32 | right
        self.made = np.append(merged_ids, NONE).astype(np.int32)
        # Producing one of these tokens can enable a lower-ranked merge, which must run before their next occurrence merges.
        self.out_of_order = frozenset(
            left[left > merged_ids].tolist() + right[right > merged_ids].tolist()
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each adjacent pair, or ``NONE`` if the pair does not merge."""
        return self.made[
            arrays.find_sorted_indices(self.pairs, left.astype(np.int64) << 32 | right)
        ]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids. A word already in the vocabulary is encoded as a single token."""
        words = words.cast(pa.large_binary())
        whole_word_ids = pc.index_in(words, self.tokens).fill_null(NONE).to_numpy()
        data, offsets = arrays.flatten_bytes(
            pc.if_else(whole_word_ids == NONE, words, b"?")
        )
        symbols = self.byte_ids[data]
        symbols[offsets[:-1][whole_word_ids != NONE]] = whole_word_ids[
            whole_word_ids != NONE
        ]
        symbols = _MergeReplay(self, symbols, offsets).run()
        token_positions = np.flatnonzero(symbols != NONE)
        return arrays.list_array(
            symbols[token_positions], np.searchsorted(token_positions, offsets)
        )


class _MergeReplay:
    """BPE merge state: a doubly linked list of tokens per word, with an inverted index from pairs to their positions.

    Pairs are keyed by their merged token id. Position -1 is a sentinel for the boundary at either end of a word.
    """

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
    ):
        self.vocabulary = vocabulary
        self.offsets = offsets
        self.symbols = np.append(symbols, np.int32(NONE))
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.after = positions + 1
        self.before = positions - 1
        self.after[offsets[1:] - 1] = self.before[offsets] = self.after[-1] = -1
        self.pair_at = np.full(len(positions), NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._post(positions)

    def run(self) -> np.ndarray:
        """Apply all merges. The result holds each token id at its first byte position and ``NONE`` elsewhere."""
        while self.due:
            rank = heapq.heappop(self.due)
            positions = arrays.distinct(np.concatenate(self.index.pop(rank)))
            positions = positions[self.pair_at[positions] == rank]
            if len(positions):
                self._merge(rank, self._ready(rank, positions))
        return self.symbols

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that can merge in this step, preserving left-to-right order within each word."""
        if rank in self.vocabulary.out_of_order:
            is_leftmost = arrays.key_change_mask(
                np.searchsorted(self.offsets, positions, "right")
            )
            self._post(positions[~is_leftmost])
            return positions[is_leftmost]
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        run_starts = np.flatnonzero(np.append(True, ~overlaps))
        return positions[
            arrays.concat_ranges(0, np.diff(run_starts, append=len(positions))) % 2 == 0
        ]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        self.symbols[positions] = rank
        self.symbols[right_positions] = self.pair_at[right_positions] = NONE
        self.after[positions] = next_positions = self.after[right_positions]
        self.before[next_positions] = positions
        self._post(np.concatenate((self.before[positions], positions)))

    def _post(self, positions: np.ndarray) -> None:
        """Index and enqueue the pairs starting at these positions. Stale entries are skipped when dequeued."""
        pair_ranks = self.vocabulary.merged(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.pair_at[positions] = pair_ranks
        positions = positions[pair_ranks != NONE]
        pair_ranks = pair_ranks[pair_ranks != NONE]
        if not len(pair_ranks):
            return
        for rank, indices in arrays.groups(pair_ranks):
            if rank not in self.index:
                heapq.heappush(self.due, rank)
            self.index.setdefault(rank, []).append(positions[indices])


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int] | None:
    """Run BPE on the token's bytes and return the final pair, if any. No other pair can produce this token."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        adjacent_pairs = map(bytes.__add__, parts, parts[1:])
        best = min(
            (
                (ranks[pair], i)
                for i, pair in enumerate(adjacent_pairs)
                if pair in ranks
            ),
            default=None,
        )
        if best is None:
            return None
        parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None
