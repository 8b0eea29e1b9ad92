"""Morphology, clustering and vectorization of lit pixels, all across tile boundaries."""

from pyspark.sql import DataFrame, SparkSession

from trackatlas.functions.grid import PIXELS_PER_DEGREE
from trackatlas.operators.clusters import dense_clusters
from trackatlas.operators.components import connected_networks
from trackatlas.operators.outlines import trace_outlines
from trackatlas.operators.patches import despeckle, distance_buffer
from trackatlas.operators.roads import road_graph
from trackatlas.operators.thinning import thin_pixels
from trackatlas.queries.inputs import (
    read_ground_pixels,
    read_valid_points,
    read_pixel_hits,
)


def despeckle_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove pixels with no lit neighbour, since isolated pixels are not part of a track."""
    return despeckle(read_pixel_hits(spark, data_dir))


def distance_to_tracks(
    spark: SparkSession, data_dir: str, max_distance: int = 8
) -> DataFrame:
    """Compute the Manhattan distance to the nearest track for pixels within ``max_distance``."""
    return distance_buffer(read_ground_pixels(spark, data_dir), max_distance)


def connected_track_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label lit pixels by connected component, whose size distinguishes roads from fragments."""
    return connected_networks(read_ground_pixels(spark, data_dir))


def dense_cell_clusters(
    spark: SparkSession, data_dir: str, min_points: int = 20
) -> DataFrame:
    """Find junctions, stops and other hot spots of any shape by clustering dense cells."""
    return dense_clusters(read_valid_points(spark, data_dir), min_points)


def thin_centerlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skeletonize overlapping tracks and filled areas into lines one pixel wide."""
    return thin_pixels(read_ground_pixels(spark, data_dir))


def trace_coverage_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contiguous covered area as a polygon with holes, in ground pixel coordinates."""
    return trace_outlines(read_ground_pixels(spark, data_dir))


def tile_coverage_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace coverage polygons, split at whole degrees so that none is larger than a tile."""
    return trace_outlines(
        read_ground_pixels(spark, data_dir), cut_every=PIXELS_PER_DEGREE
    )


def vectorize_road_graph(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Vectorize the tracks into a road graph with one simplified line per edge.

    Each edge has the ID, ground pixel and degree of both its nodes, its length, and its geometry as
    WKT in longitude and latitude. ``is_spur`` marks dead ends of one or two steps.
    """
    nodes, edges = road_graph(read_ground_pixels(spark, data_dir), tolerance)
    endpoint_columns = []
    for endpoint in ("from", "to"):
        node_columns = [f"{endpoint}_{name}" for name in ("node", "ux", "uy", "degree")]
        edges = edges.join(
            nodes.select("node_id", "ux", "uy", "degree").toDF(*node_columns),
            node_columns[0],
        )
        endpoint_columns += node_columns
    return edges.select(
        "edge_id",
        *endpoint_columns,
        "steps",
        "is_spur",
        "vertices",
        "length_m",
        "line_wkt",
    )


def road_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes where three or more roads (excluding spurs) meet, with coordinates."""
    nodes, _ = road_graph(read_ground_pixels(spark, data_dir), tolerance=1.0)
    return nodes.where("roads >= 3")
