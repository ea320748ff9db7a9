"""Helpers for collecting results that have one row per id."""

from pyspark.sql import DataFrame


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``df`` into a dict keyed by its first column. Values are scalars for one column, tuples for several."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        key: tuple(values) if len(values) > 1 else values[0] for key, *values in rows
    }
    assert len(values_by_id) == len(rows), "an id has several rows"
    return values_by_id
