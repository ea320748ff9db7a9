"""Outlier detection for values that pass cleaning but are far from their group's exact median."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    try_divide,
    when,
)

from retail_lake.functions.geo import distance_km, in_range
from retail_lake.functions.numbers import round_for_comparison
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize
from retail_lake.operators.ranking import MEDIAN, exact_quantiles
from retail_lake.plans import cleaning
from retail_lake.schemas import LINE_KEY, LOAD_SEQ

MIN_PRICED_UNITS = 5
PRICE_FACTOR = 5
MAX_DISTANCE_KM = 50


def find_price_outliers(
    items: DataFrame, factor: float = PRICE_FACTOR, min_units: int = MIN_PRICED_UNITS
) -> DataFrame:
    """Return order line prices that are more than ``factor`` times above or below the product's median price.

    Products with fewer than ``min_units`` units sold, or a median of 0, are skipped.
    """
    prices = materialize(
        items.groupBy(*LINE_KEY, "price").agg(count("*").alias("row_count"))
    )
    medians = exact_quantiles(
        prices, ["product_id"], "price", {"median_price": MEDIAN}, col("row_count")
    )
    eligible_medians = medians.filter(
        (col("value_count") >= min_units) & (col("median_price") > 0)
    )
    ratio = round_for_comparison(try_divide("price", "median_price"))
    direction = (
        when(ratio > factor, "high").when(ratio < 1 / factor, "low").alias("direction")
    )
    joined_df = lookup_join(prices, eligible_medians, "product_id", how="inner")
    return joined_df.select(
        *LINE_KEY, "price", "median_price", "row_count", direction
    ).dropna(subset="direction")


def find_coordinate_outliers(
    raw_geolocation: DataFrame, max_distance_km: float = MAX_DISTANCE_KM
) -> DataFrame:
    """Return points that are out of range or more than ``max_distance_km`` from their zip code's median point."""
    parsed_df = cleaning.apply_column_rules(
        cleaning.filter_valid_rows(raw_geolocation, "geolocation"), "geolocation"
    )
    points = parsed_df.select(LOAD_SEQ, cleaning.ZIP, cleaning.LAT, cleaning.LNG).toDF(
        LOAD_SEQ, "zip", "lat", "lng"
    )
    has_valid_coordinates = in_range("lat", "lng")

    coordinates = points.select(
        "zip",
        posexplode(when(has_valid_coordinates, array("lat", "lng"))).alias(
            "axis", "degrees"
        ),
    )
    medians = exact_quantiles(
        coordinates, ["zip", "axis"], "degrees", {"median": MEDIAN}
    )
    centres = medians.groupBy("zip").agg(
        min_by("median", "axis").alias("centre_lat"),
        max_by("median", "axis").alias("centre_lng"),
    )

    distance = when(
        has_valid_coordinates, distance_km("lat", "lng", "centre_lat", "centre_lng")
    )
    reason = when(has_valid_coordinates, "far").otherwise("out_of_range")
    distances_df = lookup_join(points, centres, "zip").withColumns(
        {"reason": reason, "distance_km": distance}
    )
    return distances_df.filter(
        coalesce(col("distance_km") > max_distance_km, lit(True))
    ).drop("centre_lat", "centre_lng")
