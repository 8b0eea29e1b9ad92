"""Statistics on points, map coverage and map usage."""

from pyspark.sql import DataFrame, SparkSession

from trackatlas.operators import coverage, views
from trackatlas.operators.areas import count_area_points, filter_valid_areas
from trackatlas.operators.quadtree import quadtree_leaves
from trackatlas.queries.inputs import read_valid_points, read_live_records
from trackatlas.sources.tables import read_table


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tiles, lit pixels and uncompressed bytes at each level of the point pyramid."""
    return coverage.summarise_levels(read_valid_points(spark, data_dir))


def tile_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tile's point, cell and file counts, extent and rank within its level."""
    return coverage.catalogue_tiles(read_valid_points(spark, data_dir))


def covered_ground_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the covered ground area in square kilometres per degree of latitude."""
    return coverage.covered_area(read_valid_points(spark, data_dir))


def coverage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pixels that incoming files add to the map, per day and level."""
    files = read_table(spark, data_dir, "gps_files")
    return coverage.coverage_growth(read_valid_points(spark, data_dir), files)


def tile_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that request each tile and flag whether it exists in the store."""
    requests = read_table(spark, data_dir, "map_views")
    return views.tile_demand(requests, read_live_records(spark, data_dir))


def area_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points, cells and pixels within each valid polygon, including its boundary."""
    areas = filter_valid_areas(read_table(spark, data_dir, "map_areas"))
    return count_area_points(read_valid_points(spark, data_dir), areas)


def adaptive_quadtree(
    spark: SparkSession, data_dir: str, capacity: int = 500
) -> DataFrame:
    """Partition the map into quadtree leaves of up to ``capacity`` points for balanced serving."""
    return quadtree_leaves(read_valid_points(spark, data_dir), capacity)
