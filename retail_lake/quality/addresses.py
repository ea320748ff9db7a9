"""Data quality checks for customer and seller addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    overlay,
    sequence,
    struct,
    when,
)

from retail_lake.functions.geo import in_range
from retail_lake.functions.text import city_form, without_accents
from retail_lake.operators.joins import lookup_join
from retail_lake.plans.cleaning import CITY, LAT, LNG, STATE, ZIP

# A city name is flagged as a typo only if the suggested name is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 3


def count_addresses_by_city(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Count customer and seller addresses by state and city. A null state is treated as a separate state."""
    addresses = customers.select("customer_state", "customer_city").union(
        sellers.select("seller_state", "seller_city")
    )
    with_city_df = addresses.toDF("state", "city").dropna(subset="city")
    return with_city_df.groupBy("state", "city").agg(count("*").alias("address_count"))


def find_spelling_variants(city_counts: DataFrame) -> DataFrame:
    """Add each city's number of accent-only variants and most frequent spelling to ``count_addresses_by_city`` rows."""
    # Each window partition holds one row per spelling of a single city name.
    variant_window = Window.partitionBy("state", "plain_city")
    preferred_city = F.min(struct(-col("address_count"), "city")).over(variant_window)[
        "city"
    ]
    return city_counts.withColumn("plain_city", without_accents(col("city"))).select(
        *city_counts.columns,
        count("*").over(variant_window).alias("variant_count"),
        preferred_city.alias("preferred_city")
    )


def find_deletion_typos(
    city_counts: DataFrame, min_frequency_ratio: float = TYPO_FREQUENCY_RATIO
) -> DataFrame:
    """Find ``count_addresses_by_city`` rows one character short of a much more frequent city in the same state.

    Avoids pairwise comparison by generating every single-character deletion of each name and joining on those.
    """
    city, position = col("city"), col("place")
    positions_df = city_counts.withColumn(
        "place", explode(sequence(lit(1), length(city)))
    )
    most_common = F.min(struct((-col("address_count")).alias("rank"), city))
    deletion_variant = city_form(overlay(city, lit(""), position, 1))
    suggestions = positions_df.groupBy(
        col("state").alias("its_state"), deletion_variant.alias("short_name")
    ).agg(
        most_common["city"].alias("suggested_city"),
        (-most_common["rank"]).alias("suggested_count"),
    )
    matches = city_counts.join(
        suggestions,
        col("state").eqNullSafe(col("its_state")) & (city == col("short_name")),
    )
    return matches.filter(
        col("suggested_count") >= min_frequency_ratio * col("address_count")
    ).drop("its_state", "short_name")


def geocode(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Look up each customer's coordinates, city and state by zip code, and flag city or state mismatches."""
    has_valid_coordinates = in_range(LAT, LNG)
    zip_lookup = geolocation.select(
        col(ZIP).alias("zip"),
        when(has_valid_coordinates, col(LAT)).alias("lat"),
        when(has_valid_coordinates, col(LNG)).alias("lng"),
        col(CITY).alias("zip_city"),
        col(STATE).alias("zip_state"),
    )
    status = (
        when(isnull("zip"), "no_zip")
        .when(isnull("known"), "unknown_zip")
        .when(col("customer_state") != col("zip_state"), "state_differs")
        .when(col("customer_city") != col("zip_city"), "city_differs")
        .otherwise("ok")
    )
    addresses = customers.withColumnRenamed("customer_zip_code_prefix", "zip")
    joined_df = lookup_join(addresses, zip_lookup.withColumn("known", lit(True)), "zip")
    return joined_df.select("customer_id", *zip_lookup.columns, status.alias("status"))
