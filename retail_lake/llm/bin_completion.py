"""Bin packing by bin completion (Korf, 2003) on a histogram of item lengths.

Items of equal length are interchangeable, so a packing is a list of (bin pattern, bin count) pairs. The problem size
therefore depends only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping

# The contents of one bin as (length, item count) pairs, in descending order of length.
BinPattern = tuple[tuple[int, int], ...]
Packing = list[tuple[BinPattern, int]]


def count_bins(packing: Packing) -> int:
    """Return the number of bins in a packing."""
    return sum(num_bins for _, num_bins in packing)


def lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count, including unfillable space in bins with an item over half the capacity."""
    small_lengths = sorted(
        (length for length in counts if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for length in sorted(
        (length for length in counts if 2 * length > capacity), reverse=True
    ):
        while small_lengths and small_lengths[-1] <= capacity - length:
            carry += small_lengths[-1] * counts[small_lengths.pop()]
        residual = (capacity - length) * counts[length]
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(
        -(sum(length * count for length, count in counts.items()) + waste) // capacity
    )


def best_fit(counts: Mapping[int, int], capacity: int) -> Packing:
    """Pack with best-fit decreasing: place each item, longest first, in the fullest bin that can hold it."""
    bins_by_residual: dict[int, Packing] = {capacity: [((), sum(counts.values()))]}
    residuals = [capacity]

    def add_bins(residual: int, pattern: BinPattern, num_bins: int) -> None:
        if num_bins:
            if not bins_by_residual.get(residual):
                insort(residuals, residual)
            bins_by_residual.setdefault(residual, []).append((pattern, num_bins))

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(residuals, length)
            residual = residuals[index]
            pattern, num_bins = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
            per_bin = min(residual // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            remaining -= per_bin * num_filled
            add_bins(residual, pattern, num_bins - num_filled)
            add_bins(
                residual - per_bin * length, (*pattern, (length, per_bin)), num_filled
            )
    return [
        (pattern, count)
        for residual in residuals
        for pattern, count in bins_by_residual[residual]
        if pattern
    ]


def complete_bins(counts: Mapping[int, int], capacity: int, max_steps: int) -> Packing:
    """Return the best packing found. It always includes every item and is optimal unless ``max_steps`` is reached."""
    return _BranchAndBoundSearch(counts, capacity, max_steps).run()


class _BranchAndBoundSearch:
    """Branch-and-bound search over patterns for the bin that holds the longest remaining item.

    Best fit provides the initial incumbent and completes partial packings during the search to find better ones.
    Branches that waste too much space to improve on the incumbent are pruned.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)
        self.volume = sum(length * count for length, count in self.counts.items())
        self.path: Packing = []
        self.bins = 0
        self.best = best_fit(self.counts, capacity)
        self.best_bins = count_bins(self.best)

    def run(self) -> Packing:
        min_bins = lower_bound(self.counts, self.capacity)
        stack = [self._branches()]
        last_attempt_volume = self.volume
        while stack and self.best_bins > min_bins and self.steps_left > 0:
            branch = next(stack[-1], None)
            if branch is None:
                stack.pop()
                if self.path:
                    pattern, num_bins = self.path.pop()
                    self._take(pattern, -num_bins)
                continue
            self.path.append(branch)
            self._take(*branch)
            if self.volume <= 0.9 * last_attempt_volume:
                last_attempt_volume = self.volume
                self._finish_by_best_fit()
            stack.append(self._branches())
        return self.best

    def _finish_by_best_fit(self) -> None:
        remainder = best_fit(self.counts, self.capacity)
        if self.bins + count_bins(remainder) < self.best_bins:
            self.best, self.best_bins = self.path + remainder, self.bins + count_bins(
                remainder
            )

    def _allowed_waste(self) -> int:
        return (self.best_bins - 1 - self.bins) * self.capacity - self.volume

    def _take(self, pattern: BinPattern, num_bins: int) -> None:
        self.bins += num_bins
        for length, per_bin in pattern:
            if not self.counts[length]:
                insort(self.lengths, length)
            self.counts[length] -= per_bin * num_bins
            self.volume -= length * per_bin * num_bins
            if not self.counts[length]:
                del self.counts[length], self.lengths[bisect_left(self.lengths, length)]

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield undominated patterns, fullest first, each with its maximum bin count and then with a single bin."""
        waste = 0
        while self.lengths and waste <= min(
            self._allowed_waste(), self.capacity - self.lengths[-1]
        ):
            longest = self.lengths[-1]
            for completion in self._summing_to(
                self.capacity - longest - waste, [longest]
            ):
                items = Counter([longest, *completion])
                if not self._dominated(completion, items, waste):
                    max_bins = min(
                        self.counts[length] // per_bin
                        for length, per_bin in items.items()
                    )
                    for num_bins in sorted({max_bins, 1}, reverse=True):
                        if waste * num_bins <= self._allowed_waste():
                            yield tuple(items.items()), num_bins
            waste += 1

    def _summing_to(self, target: int, selected: list[int]) -> Iterator[list[int]]:
        """Yield completions that fill exactly ``target`` using items no longer than the last one selected."""
        if not target:
            yield selected[1:]
            return
        max_length = selected[-1] - (len(selected) > 1)
        for index in reversed(
            range(bisect_right(self.lengths, min(target, max_length)))
        ):
            length = self.lengths[index]
            for count in range(
                min(target // length, self.counts[length] - (length == selected[0])),
                0,
                -1,
            ):
                self.steps_left -= 1
                if self.steps_left <= 0:
                    return
                if not 0 < target - count * length < self.lengths[0]:
                    yield from self._summing_to(
                        target - count * length, selected + [length] * count
                    )

    def _dominated(self, completion: list[int], items: Counter, waste: int) -> bool:
        """Check if an unpacked item could be added, or replace a shorter item or several of no greater total length."""
        multi_item_bitset = subset_bitset = 0
        for length in completion:
            multi_item_bitset |= subset_bitset << length
            subset_bitset |= (subset_bitset | 1) << length
        sums = (
            total
            for total, bit in enumerate(reversed(bin(multi_item_bitset)))
            if bit == "1"
        )
        swaps = [(size + 1, size + waste) for size in {0, *completion}] + [
            (total, total + waste) for total in sums
        ]
        return any(
            self.counts[length] > items[length]
            for min_length, max_length in swaps
            for length in self.lengths[
                bisect_left(self.lengths, min_length) : bisect_right(
                    self.lengths, max_length
                )
            ]
        )
