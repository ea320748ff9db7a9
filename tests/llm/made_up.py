"""Small test corpora. All texts, languages, insults and addresses are synthetic; some are deliberately malformed."""

import random
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from retail_lake.operators.frames import create_small_dataframe

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu ra ri ru wa".split(),
    "bb": "sch pf gel ber ost ech ver zog bö für ßel dorf".split(),
    "cc": "жу ло ми да пре ско вь ны щё гра".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One",
    "ONE\ttwo  three\n",
    "one two three",
    "É é\xa0non-breaking\u2003spaces\x1c\x85are no separators",
    "\x00\x00 nul \x00 bytes \x00" * 12,
    "📦" * 70,
    "a" * 333,
    "ab " * 120,
    "it's they'll 1234567 3.14, x.y,z <|endoftext|>  \n\n  end ",
]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random words with no long repeated sequences."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def generate_overlapping_texts(seed: int = 0) -> dict[int, str | None]:
    """Generate edge-case texts, exact duplicates, near duplicates and partial overlaps, keyed by document id.

    One passage appears in a third of the documents.
    """
    rng = random.Random(seed)
    originals = [
        generate_text(rng, rng.randint(20, 150), rng.choice(list(SYLLABLES)))
        for _ in range(30)
    ]
    passage = generate_text(rng, 60, "bb")
    texts = (
        EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[-5:]
        + originals
        + rng.choices(originals, k=10)
    )
    texts += [
        mutate_text(rng, text, rng.randint(1, 5))
        for text in rng.choices(originals, k=25)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, rng.randrange(30))}"
        for _ in range(45)
    ]
    texts += [
        rng.choice(originals)[rng.randrange(60) :] + rng.choice(originals) * 2
        for _ in range(8)
    ]
    ids = rng.sample(range(-500, 500), len(texts) - 2) + [-(2**63), 2**63 - 1]
    return dict(zip(ids, texts))


def generate_clustered_vectors(
    count: int, dimension: int = 24, seed: int = 0
) -> dict[int, list[float]]:
    """Generate loosely clustered vectors with near and exact duplicates. About a fifth of the rows share one vector."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(12, dimension))[
        rng.integers(12, size=count)
    ] + rng.normal(size=(count, dimension))
    source_indices = rng.integers(count, size=count // 3)
    noise = rng.choice([0, 0.1, 0.6, 0.7], (count // 3, 1))
    points[: count // 3] = points[source_indices] + noise * rng.normal(
        size=(count // 3, dimension)
    )
    points[rng.integers(count, size=count // 5)] = points[-1]
    return dict(
        zip(rng.permutation(count).tolist(), points.astype(np.float32).tolist())
    )


def make_invalid_vectors(dimension: int = 24) -> dict[int, list | None]:
    padding = [1.0] * (dimension - 1)
    invalid = [
        None,
        [],
        [0.0] * dimension,
        [None, *padding],
        [float("nan"), *padding],
        [float("inf"), *padding],
        padding,
    ]
    return dict(zip(range(-50, -1000, -50), invalid * 2))


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[Sequence]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def make_embeddings_df(
    spark: SparkSession, vectors: Mapping[int, list | None] | Iterable[Sequence]
) -> DataFrame:
    rows = vectors.items() if isinstance(vectors, Mapping) else vectors
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)
