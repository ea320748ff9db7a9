"""SetSketch (Ertl, 2021): a set sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates an ascending sequence of exponentially spaced points, each assigned to a random register. A
register stores its minimum point, quantised to a logarithmic scale on which smaller points have larger values. Zero
marks an empty register.
"""

import math

import numpy as np

from retail_lake.llm import arrays

# With this base and rate, two-byte registers support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

POINTS_PER_BATCH = 1 << 15
SIMILARITY_GRID_SIZE = 64


def sketch(hashes: np.ndarray, set_sizes: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set from the concatenated 64-bit hashes of the sets' elements."""
    min_points = np.full((len(set_sizes), num_registers), np.inf)
    set_idx = arrays.parent_indices(set_sizes)
    last_points = np.zeros(len(hashes))
    num_drawn = 0
    while len(hashes):
        steps = min(max(POINTS_PER_BATCH // len(hashes), 1), num_registers)
        random_u64 = arrays.hash64(
            hashes
            + np.arange(num_drawn, num_drawn + steps, dtype=np.uint64)[:, None]
            * arrays.GOLDEN
        )
        random_u32 = random_u64.view(np.uint32)
        points = 32 * math.log(2) - np.log(random_u32[:, 0::2] + 0.5)
        points[0] += last_points
        if steps > 1:
            np.cumsum(points, axis=0, out=points)
        register_idx = set_idx * num_registers + (
            random_u32[:, 1::2] * np.int64(num_registers) >> 32
        )
        np.minimum.at(min_points.reshape(-1), register_idx.ravel(), points.ravel())
        # Drop elements whose latest point is at or above every minimum in their set, as they cannot update a register.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_idx])
        hashes = hashes[active]
        set_idx = set_idx[active]
        last_points = points[-1][active]
        num_drawn = num_drawn + steps
    registers = np.floor(
        1 - np.log(min_points / (RATE * num_registers)) / math.log(BASE)
    )
    return np.clip(registers, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


def log_likelihood(
    first: np.ndarray,
    second: np.ndarray,
    first_sizes: np.ndarray,
    second_sizes: np.ndarray,
    similarity: np.ndarray,
) -> np.ndarray:
    """For each pair of sketches, compute the log-likelihood of each Jaccard similarity in its row of ``similarity``.

    The likelihood is based on the number of higher, lower and equal registers, given the sizes of both sets.
    """
    num_higher = (first > second).sum(axis=1, keepdims=True)
    num_lower = (first < second).sum(axis=1, keepdims=True)
    first_fraction = (first_sizes / (first_sizes + second_sizes))[:, None]

    def probability_higher(exclusive_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)

    p_higher = probability_higher(first_fraction - (1 - first_fraction) * similarity)
    p_lower = probability_higher(1 - first_fraction - first_fraction * similarity)
    outcomes = (
        (num_higher, p_higher),
        (num_lower, p_lower),
        (first.shape[1] - num_higher - num_lower, 1 - p_higher - p_lower),
    )
    return sum(
        count * np.log(np.maximum(probability, 1e-300))
        for count, probability in outcomes
    )


def estimate_similarity(
    first: np.ndarray,
    second: np.ndarray,
    first_sizes: np.ndarray,
    second_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's maximum-likelihood similarity and the log-likelihood ratio against meeting ``threshold``."""
    max_similarity = np.minimum(first_sizes, second_sizes) / np.maximum(
        first_sizes, second_sizes
    )
    grid = max_similarity[:, None] * np.linspace(0, 1, SIMILARITY_GRID_SIZE)
    candidates = np.column_stack((grid, np.minimum(max_similarity, threshold)))
    log_likelihoods = log_likelihood(
        first, second, first_sizes, second_sizes, candidates
    )
    estimates = np.take_along_axis(
        candidates, log_likelihoods.argmax(axis=1, keepdims=True), axis=1
    ).ravel()
    return estimates, log_likelihoods.max(axis=1) - np.where(
        candidates >= threshold, log_likelihoods, -np.inf
    ).max(axis=1)
