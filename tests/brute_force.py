"""Brute-force reference implementations of the operators."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def count_frequent_pairs(baskets: Iterable[set]) -> dict[tuple, int]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count >= 2}


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return components


def distance_km(a: tuple, b: tuple) -> float:
    def to_cartesian(lat: float, lng: float) -> tuple:
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                1,
                math.dist(
                    to_cartesian(*map(math.radians, a)),
                    to_cartesian(*map(math.radians, b)),
                )
                / 2,
            )
        )
    )
