"""Helpers for comparing Spark results with expected rows or DuckDB results, within floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

Rows = DataFrame | Iterable[Sequence]

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Once ``df`` has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows(actual: Rows, expected: Rows, ordered=False) -> None:
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for index, (left, right) in enumerate(zip(actual, expected)):
        assert len(left) == len(right) and all(
            map(_equal, left, right)
        ), f"row {index}: {left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, ordered=False) -> None:
    expected = run_sql(data_dir, sql)
    columns = [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    assert columns == list(
        zip(expected.columns, map(str, expected.types))
    ), f"{columns} != {expected.description}"
    assert_rows(df, expected.fetchall(), ordered)


def _equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    numbers = [float(f"{value:.9g}") for value in row if isinstance(value, int | float)]
    return [
        "" if isinstance(value, int | float) else repr(value) for value in row
    ], numbers
