"""Convert raw text into typed, deduplicated tables.

Duplicates are detected on the raw text, before parsing: rows that differ only as ``58.9`` and ``58.90`` are distinct.
Rows missing required IDs are dropped before deduplicating by key, so a later valid version can be kept instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from retail_lake.functions.text import location_code
from retail_lake.operators.dedup import (
    deduplicate_rows,
    keep_first,
    keep_last,
    split_duplicate_candidates,
)
from retail_lake.operators.joins import lookup_join
from retail_lake.plans.rules import DEFAULT_TRANSLATION, get_source_rules
from retail_lake.schemas import CATEGORY, LOAD_SEQ, SOURCE_COLUMNS
from retail_lake.settings import Settings

ZIP, LAT, LNG, CITY, STATE = SOURCE_COLUMNS["geolocation"]

# Sources that only need ``clean_rows``.
PLAIN_SOURCES = ("customers", "sellers", "orders", "order_items", "payments", "reviews")


def filter_required_ids(raw: DataFrame, source: str) -> DataFrame:
    """Keep the raw rows that have all IDs required by their source."""
    return raw.filter(get_source_rules(raw, source).has_ids())


def filter_valid_rows(raw: DataFrame, source: str) -> DataFrame:
    """Keep the raw rows that have all required IDs and whose required values are valid."""
    return filter_required_ids(raw, source).filter(
        get_source_rules(raw, source).has_values()
    )


def apply_column_rules(raw: DataFrame, source: str) -> DataFrame:
    """Parse each raw column according to its rule. No rows are dropped."""
    return get_source_rules(raw, source).convert(raw)


def deduplicate_by_key(df: DataFrame, source: str) -> DataFrame:
    """Keep the first-loaded row for each key of a source."""
    return keep_first(df, [get_source_rules(df, source).key], LOAD_SEQ)


def deduplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows on all source columns."""
    return raw.drop(LOAD_SEQ).dropDuplicates()


def clean_rows(raw: DataFrame, source: str) -> DataFrame:
    """Clean customers, sellers, orders, order items, payments or reviews.

    Sources with a key are deduplicated by key, and the others by the full raw row.
    """
    valid_rows = filter_valid_rows(raw, source)
    if get_source_rules(raw, source).key is None:
        return apply_column_rules(deduplicate_raw_rows(valid_rows), source)
    # Converting first reduces shuffle size and keeps downstream filters from re-parsing the text.
    return deduplicate_by_key(apply_column_rules(valid_rows, source), source).drop(
        LOAD_SEQ
    )


def clean_rows_for_write(raw: DataFrame, source: str) -> DataFrame:
    """Like ``clean_rows``, but shuffles only potential duplicates. Intended for a table about to be written."""
    key_col = get_source_rules(raw, source).key
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        filter_required_ids(raw, source),
        [key_col] if key_col else raw.drop(LOAD_SEQ).columns,
    )
    return (
        apply_column_rules(filter_valid_rows(unique_rows, source), source)
        .drop(LOAD_SEQ)
        .union(clean_rows(duplicate_candidates, source))
    )


def clean_translation(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse the category translations. Load order is kept, as later entries override earlier ones."""
    return apply_column_rules(deduplicate_rows(raw, LOAD_SEQ), "category_translation")


def get_latest_translations(translation: DataFrame) -> DataFrame:
    """Return the latest English name, which may be null, for each category in the clean translation table."""
    latest = keep_last(
        translation.dropna(subset="product_category_name"),
        ["product_category_name"],
        LOAD_SEQ,
    )
    return latest.select(
        "product_category_name", col("product_category_name_english").alias(CATEGORY)
    )


def clean_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """Return one row per product, with valid measurements, a category and its English translation."""
    return with_english_category(clean_rows(raw, "products"), translation)


def with_english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add or refresh each product's English category name from the clean translation table."""
    translated = lookup_join(
        products.drop(CATEGORY),
        get_latest_translations(translation),
        "product_category_name",
    )
    return translated.fillna({CATEGORY: DEFAULT_TRANSLATION})


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """Return one row per zip: the mean of its valid points (duplicates included) and its most frequent city and state.

    Points are pre-aggregated by raw spelling, so text is standardized once per spelling rather than once per point,
    and only the partial sums are shuffled.
    """
    rules = get_source_rules(raw, "geolocation")
    points = raw.select(
        ZIP, CITY, STATE, rules.read(LAT).alias(LAT), rules.read(LNG).alias(LNG)
    )
    spelling_totals = points.groupBy(ZIP, CITY, STATE).agg(
        count(col(LAT) + col(LNG)).alias("points"),
        F.sum(when(isnotnull(LNG), col(LAT))).alias(LAT),
        F.sum(when(isnotnull(LAT), col(LNG))).alias(LNG),
    )
    standardized = spelling_totals.withColumns(
        {name: rules.read(name) for name in (ZIP, CITY, STATE)}
    )
    name_totals = (
        standardized.filter(when(col("points") > 0, isnotnull(ZIP)))
        .unpivot([ZIP, "points", LAT, LNG], [CITY, STATE], "field", "name")
        .groupBy(ZIP, "field", "name")
        .agg(*(F.sum(name).alias(name) for name in ("points", LAT, LNG)))
    )

    def value_for_field(field: str, value_col: str) -> Column:
        return when(col("field") == field, col(value_col))

    def most_frequent(field: str) -> Column:
        return F.min(
            when(
                value_for_field(field, "name").isNotNull(),
                struct(-col("points"), "name"),
            )
        )["name"]

    # The unpivot counts each point once under city and once under state, so the city rows alone cover all points.
    zips = name_totals.groupBy(ZIP).agg(
        *(
            (
                F.sum(value_for_field(CITY, axis))
                / F.sum(value_for_field(CITY, "points"))
            ).alias(axis)
            for axis in (LAT, LNG)
        ),
        *(most_frequent(field).alias(field) for field in (CITY, STATE)),
    )
    country = Settings.of(raw.sparkSession).country
    return zips.withColumn(
        "geolocation_location_code", location_code(col(STATE), country)
    )
