"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorized over all unsorted ranges of a bucket."""

import numpy as np

from retail_lake.llm import arrays

# A key is seven bytes of a string followed by the count of valid bytes, so that a prefix sorts before its extensions.
KEY_BYTES = 7


def sort_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of substrings of ``data`` and each one's longest common prefix (LCP) with its predecessor.

    LCPs are lengths in bytes. Each unsorted range is partitioned three ways around a random pivot key. The less-than
    and greater-than partitions are split again at the same depth, and the equal partition by its next key.
    """
    windows = arrays.uint64_windows(data)
    rng = np.random.default_rng(0)

    def read_keys(indices: np.ndarray, depth: np.ndarray) -> np.ndarray:
        valid_bytes = np.minimum(lengths[indices] - depth, KEY_BYTES)
        return arrays.keep_leading_bytes(
            windows[starts[indices] + depth], valid_bytes
        ).byteswap() | valid_bytes.astype(np.uint64)

    order = np.arange(len(starts))
    keys = read_keys(order, np.zeros_like(order))
    split_depths = np.zeros_like(order)
    low, size, depth = (
        np.array([value] * (len(order) > 1), np.int64) for value in (0, len(order), 0)
    )
    while len(low):
        positions = arrays.concat_ranges(low, size)
        active_keys = keys[positions]
        pivots = keys[low + rng.integers(size)]
        pivot_keys = np.repeat(pivots, size)
        partition_masks = [
            active_keys < pivot_keys,
            active_keys == pivot_keys,
            active_keys > pivot_keys,
        ]
        sizes = np.array(
            [
                np.add.reduceat(
                    mask, arrays.lengths_to_offsets(size)[:-1], dtype=np.int64
                )
                for mask in partition_masks
            ]
        )
        lows = low + np.cumsum(sizes, axis=0) - sizes
        sources = np.concatenate([positions[mask] for mask in partition_masks])
        targets = arrays.concat_ranges(lows.ravel(), sizes.ravel())
        order[targets], keys[targets] = order[sources], keys[sources]

        depths = np.array([depth] * 3)
        is_boundary = (sizes > 0) & (lows > low)
        split_depths[lows[is_boundary]] = depths[is_boundary]
        is_unsorted = sizes > 1
        is_unsorted[1] &= pivots & np.uint64(0xFF) == KEY_BYTES
        depths[1] += KEY_BYTES
        needs_next_key = is_unsorted[1]
        next_key_positions = arrays.concat_ranges(
            lows[1, needs_next_key], sizes[1, needs_next_key]
        )
        keys[next_key_positions] = read_keys(
            order[next_key_positions],
            np.repeat(depths[1, needs_next_key], sizes[1, needs_next_key]),
        )
        low, size, depth = lows[is_unsorted], sizes[is_unsorted], depths[is_unsorted]

        is_duplicate_run = (sizes[1] > 1) & ~needs_next_key
        duplicate_counts = sizes[1, is_duplicate_run] - 1
        split_depths[
            arrays.concat_ranges(lows[1, is_duplicate_run] + 1, duplicate_counts)
        ] = np.repeat(depths[1, is_duplicate_run] - KEY_BYTES, duplicate_counts)

    lcp, depth = np.zeros_like(order), split_depths[1:]
    differences = read_keys(order[1:], depth) ^ read_keys(order[:-1], depth)
    matching_bytes = sum(
        differences >> np.uint64(8 * byte_idx) == 0
        for byte_idx in range(1, KEY_BYTES + 1)
    )
    lcp[1:] = np.minimum(
        depth + matching_bytes, np.minimum(lengths[order[1:]], lengths[order[:-1]])
    )
    return order, lcp
