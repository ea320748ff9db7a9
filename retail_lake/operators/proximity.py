"""Exact geospatial radius search that avoids comparing every origin with every nearby target.

Targets are pre-aggregated into nested cubic cells, so the poles and the date line need no special handling. Each
origin is joined to a bounded number of surrounding top-level cells. A cell entirely within the radius contributes
its aggregate; a cell is expanded only if it crosses the radius boundary or may contain the nearest target.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    count,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    posexplode,
    radians,
    sin,
    sqrt,
    struct,
    when,
    zip_with,
)

from retail_lake.functions.geo import EARTH_RADIUS_KM, distance_km
from retail_lake.functions.numbers import round_for_comparison
from retail_lake.operators.frames import repartition_without_coalescing
from retail_lake.operators.joins import lookup_join
from retail_lake.operators.lineage import materialize

# Cell edge lengths as fractions of the radius, largest first. Each must be a power-of-two multiple of the next.
CELL_SIZES = (1 / 4, 1 / 32)
# Tolerance for floating-point error and for distances that tie at six decimals.
MARGIN_KM = 1e-5
AXES = ("x", "y", "z")


def aggregate_within_radius(
    origins: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    """Aggregate the targets within the radius of each origin.

    ``origins`` has a unique ``origin``, ``lat`` and ``lng``; ``targets`` has ``label``, ``weight``, ``lat`` and
    ``lng``. For each origin with targets in range, returns their total ``weight`` and the ``label`` and ``distance``
    of the nearest one, breaking ties by smallest label.
    """
    locations = targets.groupBy("lat", "lng").agg(
        F.min("label").alias("label"), F.sum("weight").alias("weight")
    )
    tree = materialize(
        _build_cell_tree(
            _with_cartesian_coordinates(locations),
            [radius_km * size for size in CELL_SIZES],
        )
    )

    frontier = _filter_candidate_nodes(
        _join_neighbouring_cells(origins, tree.filter("depth = 0"), radius_km),
        radius_km,
    )
    for depth in range(1, len(CELL_SIZES) + 1):
        frontier = _filter_candidate_nodes(
            _expand_frontier(frontier, tree.filter(col("depth") == depth), radius_km),
            radius_km,
        )

    nearest = F.min(struct(round_for_comparison("distance"), "node.label", "distance"))
    return frontier.groupBy("origin").agg(
        F.sum("node.weight").alias("weight"),
        nearest["label"].alias("label"),
        nearest["distance"].alias("distance"),
    )


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    """Add Earth-centred Cartesian coordinates in kilometres."""
    lat, lng = radians("lat"), radians("lng")
    unit_vector = (cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat))
    return points.withColumns(
        {axis: EARTH_RADIUS_KM * value for axis, value in zip(AXES, unit_vector)}
    )


def _grid_cell(edge_km: float) -> Column:
    return array(*(floor(col(axis) / edge_km) for axis in AXES))


def _build_cell_tree(points: DataFrame, edges_km: list[float]) -> DataFrame:
    """Build ``(depth, parent, node)`` rows with one level per cell size and the individual points as leaves.

    A node holds its cell, an anchor point, its total weight and ``reach``, a bounding radius around the anchor.
    """
    path = array(
        *(
            cell.cast("array<double>")
            for cell in (*map(_grid_cell, edges_km), array("lat", "lng"))
        )
    )
    memberships = points.withColumn("path", path).select(
        "*", posexplode("path").alias("depth", "cell")
    )

    anchor = F.min(struct("lat", "lng", "label"))
    diagonal = sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in AXES))
    arc = 2 * EARTH_RADIUS_KM * asin(least(diagonal / (2 * EARTH_RADIUS_KM), lit(1)))
    node = struct(
        "cell",
        *(anchor[name].alias(name) for name in ("lat", "lng", "label")),
        F.sum("weight").alias("weight"),
        when(count("*") > 1, arc + MARGIN_KM).otherwise(0).alias("reach"),
    )
    parent = get("path", col("depth") - 1).alias("parent")
    return (
        memberships.groupBy("depth", parent, "cell")
        .agg(node.alias("node"))
        .drop("cell")
    )


def _join_neighbouring_cells(
    origins: DataFrame, root_cells: DataFrame, radius_km: float
) -> DataFrame:
    """Join each origin to the cells anchored in its own grid region or one of the 26 adjacent regions.

    A region is at least as wide as the radius plus a cell's diagonal, so no cell that overlaps the radius is missed.
    """
    region = _grid_cell(radius_km * (1 + 2 * CELL_SIZES[0]))
    offsets = lit([list(offset) for offset in product((-1, 0, 1), repeat=len(AXES))])
    anchors = _with_cartesian_coordinates(
        root_cells.select("node", "node.lat", "node.lng")
    ).withColumn("step", explode(offsets))
    nodes = anchors.select(
        zip_with(region, "step", lambda coord, offset: coord + offset).alias("region"),
        "node",
    )
    origin_regions = _with_cartesian_coordinates(
        repartition_without_coalescing(origins, "origin")
    ).select("origin", "lat", "lng", region.alias("region"))
    return lookup_join(origin_regions, nodes, "region", how="inner").drop("region")


def _expand_frontier(
    frontier: DataFrame, children: DataFrame, radius_km: float
) -> DataFrame:
    """Replace a cell with its children if it crosses the radius or may contain a point nearer than all anchors."""
    distance = col("distance")
    bounding_radius = col("node.reach")
    # Window partitions stay small: they contain only cells, and the number of cells within the radius is bounded.
    min_anchor_distance = F.min(distance).over(Window.partitionBy("origin"))
    should_expand = (bounding_radius > 0) & (
        (distance + bounding_radius > radius_km)
        | (distance - bounding_radius <= min_anchor_distance)
    )
    flagged = frontier.withColumn("parent", when(should_expand, col("node.cell")))
    expanded = lookup_join(
        flagged.drop("node").dropna(subset="parent"), children, "parent", how="inner"
    )
    output_cols = ("origin", "lat", "lng", "node")
    return (
        flagged.filter(isnull("parent"))
        .select(*output_cols)
        .union(expanded.select(*output_cols))
    )


def _filter_candidate_nodes(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Keep origin-node pairs whose node may overlap the radius, adding the ``distance`` to the node's anchor."""
    with_distance = pairs.withColumn(
        "distance", distance_km("lat", "lng", "node.lat", "node.lng")
    )
    return with_distance.filter(col("distance") - col("node.reach") <= radius_km)
