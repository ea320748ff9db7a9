"""Sample corpus and vocabulary fixtures. TOKENIZER_DIR points to the directory containing the vocabulary files."""

import pyarrow.parquet as pq
import pytest

from retail_lake.llm.merge_replay import Vocabulary
from retail_lake.llm.queries import (
    MULTILINGUAL_RANKS,
    PACKING_TOKENIZER,
    vocabulary_file,
)


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str | None]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_vectors(sample_dir) -> dict[int, list[float] | None]:
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    return dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return vocabulary_file(PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(vocabulary_file(MULTILINGUAL_RANKS))
