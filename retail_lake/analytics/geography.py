"""Customer and seller locations and shipping distances. Locations are approximated by zip code centroids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct, desc

from retail_lake.functions.geo import distance_km
from retail_lake.functions.numbers import or_zero
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.kmeans import update_centres, nearest_centre
from retail_lake.operators.lineage import materialize
from retail_lake.operators.proximity import aggregate_within_radius
from retail_lake.schemas import PURCHASED

NEARBY_KM = 50
NUM_HUBS = 8
HUB_ITERATIONS = 10


def with_routes(
    lines: DataFrame,
    order_customers: DataFrame,
    sellers: DataFrame,
    zip_points: DataFrame,
) -> DataFrame:
    """Add each line's purchase time, both states, and the distance ``km`` from seller to customer where known."""
    points = materialize(zip_points)

    def with_coordinates(df: DataFrame, role: str, *extra_cols: str) -> DataFrame:
        zip_col = f"{role}_zip_code_prefix"
        role_points = points.toDF(zip_col, f"{role}_lat", f"{role}_lng")
        return lookup_join(
            df.select(*extra_cols, f"{role}_state", zip_col), role_points, zip_col
        ).drop(zip_col)

    customer_lines = lookup_join(
        lines,
        with_coordinates(order_customers, "customer", "order_id", PURCHASED),
        "order_id",
    )
    routes = lookup_join(
        customer_lines, with_coordinates(sellers, "seller", "seller_id"), "seller_id"
    )
    coordinate_cols = ("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return routes.withColumn("km", distance_km(*coordinate_cols)).drop(*coordinate_cols)


def summarize_shipping_lanes(routes: DataFrame) -> DataFrame:
    """Aggregate sales, freight and distance by seller state and customer state."""
    return routes.groupBy("seller_state", "customer_state").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("total_precio").alias("revenue"),
        F.sum("freight_total").alias("freight"),
        count("km").alias("located_count"),
        avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
    )


def count_customers_by_zip(customers: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Return the geocoded zip codes that have customers, with their ``customer_count``."""
    zip_counts = customers.groupBy(col("customer_zip_code_prefix").alias("zip")).agg(
        count("*").alias("customer_count")
    )
    return zip_counts.join(zip_points, "zip")


def find_nearby_sellers(
    customers: DataFrame,
    sellers: DataFrame,
    zip_points: DataFrame,
    radius_km: float = NEARBY_KM,
) -> DataFrame:
    """For each geocoded zip code with customers, count the sellers within the radius and find the nearest of them."""
    points = materialize(zip_points)
    customer_zips = materialize(count_customers_by_zip(customers, points))
    seller_zips = sellers.groupBy(col("seller_zip_code_prefix").alias("zip")).agg(
        F.min("seller_id").alias("label"), count("*").alias("weight")
    )
    nearby_sellers = aggregate_within_radius(
        customer_zips.withColumnRenamed("zip", "origin"),
        seller_zips.join(points, "zip"),
        radius_km,
    )
    return customer_zips.join(
        nearby_sellers.withColumnRenamed("origin", "zip"), "zip", "left"
    ).select(
        "zip",
        "customer_count",
        or_zero("weight").alias("seller_count"),
        col("label").alias("nearest_seller_id"),
        col("distance").alias("nearest_km"),
    )


def place_hubs(
    customer_zips: DataFrame,
    num_hubs: int = NUM_HUBS,
    max_iterations: int = HUB_ITERATIONS,
) -> DataFrame:
    """Assign zip codes to hubs with customer-weighted k-means, initialized from the zips with the most customers.

    Assignments come from the last iteration, and hub coordinates are the centres after that iteration's update.
    """
    coordinate_cols = ("lat", "lng")
    points = materialize(customer_zips)
    previous_hubs = hubs = list(
        map(
            tuple,
            points.orderBy(desc("customer_count"), "zip")
            .select(*coordinate_cols)
            .take(num_hubs),
        )
    )
    for _ in range(max_iterations):
        previous_hubs, hubs = hubs, update_centres(
            points, coordinate_cols, "customer_count", hubs
        )
        if hubs == previous_hubs:
            break
    hub_rows = [(hub_id, *hub) for hub_id, hub in enumerate(hubs, 1)]
    hub_locations = create_small_dataframe(
        customer_zips.sparkSession, hub_rows, "hub int, hub_lat double, hub_lng double"
    )
    assignments = points.withColumn(
        "hub", nearest_centre(coordinate_cols, previous_hubs)
    ).join(broadcast(hub_locations), "hub", "left")
    return assignments.select("zip", "customer_count", *hub_locations.columns)
