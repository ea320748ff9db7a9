"""Referential integrity checks that find orphan IDs and zip codes in the clean tables and suggest repairs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lpad,
    nullif,
    regexp_extract,
    struct,
    when,
)

from retail_lake.functions.text import lower_case
from retail_lake.operators.frames import union_all
from retail_lake.operators.joins import lookup_join
from retail_lake.schemas import SOURCE_COLUMNS

# Child table -> {foreign key column: parent table}. Each foreign key references its parent's first column.
FOREIGN_KEYS = {
    "orders": {"customer_id": "customers"},
    "order_items": {
        "order_id": "orders",
        "product_id": "products",
        "seller_id": "sellers",
    },
    "payments": {"order_id": "orders"},
    "reviews": {"order_id": "orders"},
    "customers": {"customer_zip_code_prefix": "geolocation"},
    "sellers": {"seller_zip_code_prefix": "geolocation"},
}
ZIP_DIGITS = 5


def find_orphan_keys(get_clean_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each foreign key value that has no exact match in its parent table, with its row count."""
    return _find_unmatched_keys(
        get_clean_table, _get_parent_keys(get_clean_table)
    ).drop("parent")


def suggest_key_repairs(get_clean_table: Callable[[str], DataFrame]) -> DataFrame:
    """Match orphan keys to parent keys, ignoring case and padding or, for zip codes, leading zeros and suffixes.

    If several parent keys match, only one that is already in normalized form is suggested.
    """
    parent_keys = _get_parent_keys(get_clean_table)
    key = col("missing_value")
    canonical_key = F.max(when(key == _normalize_key(), key))
    suggestions = parent_keys.groupBy("parent", _normalize_key().alias("plain")).agg(
        coalesce(canonical_key, when(count("*") == 1, F.max(key))).alias(
            "suggested_value"
        )
    )
    unmatched_df = _find_unmatched_keys(get_clean_table, parent_keys).withColumn(
        "plain", _normalize_key()
    )
    return (
        lookup_join(unmatched_df, suggestions, "parent", "plain")
        .dropna(subset="suggested_value")
        .drop("parent", "plain")
    )


def _get_parent_keys(get_clean_table: Callable[[str], DataFrame]) -> DataFrame:
    parents = sorted(
        {parent for columns in FOREIGN_KEYS.values() for parent in columns.values()}
    )
    key_dfs = (
        get_clean_table(parent).select(lit(parent), SOURCE_COLUMNS[parent][0])
        for parent in parents
    )
    return union_all(df.toDF("parent", "missing_value") for df in key_dfs)


def _find_unmatched_keys(
    get_clean_table: Callable[[str], DataFrame], parent_keys: DataFrame
) -> DataFrame:
    """Anti-join foreign key values against ``parent_keys``, aggregating first so a hot key is looked up only once."""

    def unpivot_foreign_keys(table: str) -> DataFrame:
        key_structs = (
            struct(
                lit(name).alias("column_name"),
                lit(parent).alias("parent"),
                col(name).alias("value"),
            )
            for name, parent in FOREIGN_KEYS[table].items()
        )
        return get_clean_table(table).select(
            lit(table).alias("table_name"), inline(array(*key_structs))
        )

    counts = (
        union_all(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .dropna(subset="value")
        .groupBy(
            "table_name", "column_name", "parent", col("value").alias("missing_value")
        )
        .agg(count("*").alias("row_count"))
    )
    return counts.join(parent_keys, ["missing_value", "parent"], "left_anti").select(
        *counts.columns
    )


def _normalize_key() -> Column:
    value = col("missing_value")
    digits = regexp_extract(value, rf"\A(\d{{1,{ZIP_DIGITS}}})(?:-\d+)?\z", 1)
    normalized_zip = lpad(nullif(digits, lit("")), ZIP_DIGITS, "0")
    return when(col("parent") == "geolocation", normalized_zip).otherwise(
        lower_case(value)
    )
