"""Tests for the CLI and for exact deduplication results on the sample corpus, compared with reference SQL."""

import pytest

from retail_lake.llm import queries, sql
from retail_lake.llm.__main__ import QUERIES, main
from tests.comparison import assert_matches_sql

SQL = {
    queries.repeated_bytes: sql.REPEATED_BYTES,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.document_groups: sql.DOCUMENT_GROUPS,
    queries.embedding_groups: sql.EMBEDDING_GROUPS,
}


@pytest.mark.parametrize("query", SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, SQL[query])


def test_cli_writes_query_result(spark, sample_dir, sample_texts, tmp_path):
    main(["token_counts", "--data", sample_dir, "--output", f"{tmp_path}/counts"])
    assert len(QUERIES) == 10 and spark.read.parquet(
        f"{tmp_path}/counts"
    ).count() == len(sample_texts)
