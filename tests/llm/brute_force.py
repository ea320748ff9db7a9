"""Brute-force reference implementations of the corpus operators."""

import base64
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import combinations, groupby
from pathlib import Path

import numpy as np
import tiktoken

from tests.brute_force import find_connected_components, group_by_key

Texts = Mapping[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_true_spans(flags: Sequence[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for flag, indices in groupby(range(len(flags)), flags.__getitem__)
        if flag
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def without_repeated_bytes(texts: Texts, length: int) -> dict[int, tuple[list, bytes]]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        covered = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                covered[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        result[doc_id] = find_true_spans(covered), bytes(
            byte for byte, is_duplicate in zip(data, covered) if not is_duplicate
        )
    return result


def without_repeated_passages(
    texts: Texts, length: int
) -> dict[int, tuple[int, list, str]]:
    tokens_by_doc = {doc_id: tuple(words(text)) for doc_id, text in texts.items()}
    counts = Counter(
        tokens[start : start + length]
        for tokens in tokens_by_doc.values()
        for start in range(len(tokens) - length + 1)
    )
    result = {}
    for doc_id, tokens in tokens_by_doc.items():
        covered = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            if counts[tokens[start : start + length]] > 1:
                covered[start : start + length] = [True] * length
        result[doc_id] = (
            len(tokens),
            find_true_spans(covered),
            " ".join(
                word for word, is_duplicate in zip(tokens, covered) if not is_duplicate
            ),
        )
    return result


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def find_near_duplicates(texts: Texts) -> dict[int, tuple[int, int, bool]]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations((doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2)
    components = find_connected_components(
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    )
    cluster_ids = {
        doc_id: min(components.get(doc_id, [doc_id])) for doc_id in shingle_sets
    }
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    }


def find_recurring_lines(
    texts: Texts, prefix_length: int, min_count: int, min_constant_pct: int
) -> dict[int, list[int]]:
    """Return the line numbers to drop per document, keeping each recurring template in its first document."""

    def mask_variables(line: str) -> list[str | None]:
        tokens = [
            None if re.search("[0-9@]", token) else token for token in words(line)
        ]
        return (
            [" ".join(words(line))]
            if not any(tokens) and ("@" in line or any(map(str.isalpha, line)))
            else tokens
        )

    tokens_by_line = {
        (doc_id, line_no): mask_variables(line)
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
    }
    fields_by_line = {
        line_key: [
            (len(tokens), *tokens[:prefix_length], position, token)
            for position, token in enumerate(tokens)
            if token
        ]
        for line_key, tokens in tokens_by_line.items()
    }
    counts = Counter(field for fields in fields_by_line.values() for field in fields)
    cardinality = Counter(
        field[:-1] for field, count in counts.items() if count >= min_count
    )
    templates = {}
    for line_key, candidates in fields_by_line.items():
        constants = tuple(field for field in candidates if counts[field] >= min_count)
        if constants and 100 * len(constants) >= min_constant_pct * len(candidates):
            min_constants = math.ceil(min_constant_pct * len(candidates) / 100)
            typical_count = sorted(counts[field] for field in constants)[-min_constants]
            typical_cardinality = sorted(
                cardinality[field[:-1]] for field in constants
            )[min_constants - 1]
            frequent = tuple(
                field for field in constants if 2 * counts[field] >= typical_count
            )
            low_cardinality = tuple(
                field
                for field in constants
                if cardinality[field[:-1]] <= 2 * typical_cardinality
            )
            templates[line_key] = {constants, frequent, low_cardinality}
    docs_by_template = group_by_key(
        (template, doc_id)
        for (doc_id, _), candidates in templates.items()
        for template in candidates
    )
    dropped = {doc_id: [] for doc_id in texts}
    for (doc_id, line_no), candidates in templates.items():
        if any(
            len(docs_by_template[template]) >= min_count
            and doc_id != min(docs_by_template[template])
            for template in candidates
        ):
            dropped[doc_id].append(line_no)
    return dropped


def pairwise_cosine_similarities(
    vectors: Mapping[int, list | None], dimension: int
) -> dict[int, dict[int, float]]:
    """Return the cosine similarity of each valid vector to every other valid vector."""
    non_null = {
        key: values for key, values in vectors.items() if values and None not in values
    }
    ids = [
        key
        for key, vector in non_null.items()
        if len(vector) == dimension and all(map(math.isfinite, vector)) and any(vector)
    ]
    points = np.array([vectors[key] for key in ids])
    norms = np.sqrt((points * points).sum(axis=1))
    rows = (
        (points * point).sum(axis=1) / (norms * norm)
        for point, norm in zip(points, norms)
    )
    return {
        key: {other: cosine for other, cosine in zip(ids, row) if other != key}
        for key, row in zip(ids, rows)
    }


def min_bin_count(lengths: Sequence[int], capacity: int) -> int:
    @cache
    def pack(remaining: tuple[int, ...], loads: tuple[int, ...]) -> int:
        if not remaining:
            return len(loads)
        feasible_bins = (
            i for i, load in enumerate(loads) if load + remaining[0] <= capacity
        )
        options = [
            (*loads, remaining[0]),
            *(
                (*loads[:i], loads[i] + remaining[0], *loads[i + 1 :])
                for i in feasible_bins
            ),
        ]
        return min(pack(remaining[1:], tuple(sorted(option))) for option in options)

    return pack(tuple(lengths), ())


def read_ranks(path: str) -> dict[bytes, int]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def tiktoken_ids(
    texts: Texts, ranks: dict[bytes, int], pattern: str
) -> dict[int, list[int]]:
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return {
        doc_id: encoding.encode_ordinary(text or "") for doc_id, text in texts.items()
    }
