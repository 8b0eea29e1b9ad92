"""Approximate queries based on sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackatlas.operators import sketches
from trackatlas.operators.density import point_pyramid
from trackatlas.operators.points import points_on_globe
from trackatlas.operators.sampling import sample_per_tile
from trackatlas.operators.similarity import find_duplicate_files, find_similar_files
from trackatlas.queries.inputs import read_valid_points
from trackatlas.sources.scratch import create_output_folder
from trackatlas.sources.tables import read_table, write_table
from trackatlas.sources.text import write_points

LEGEND_PERCENTS = (10, 25, 50, 75, 90, 95, 99)


def approx_level_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of tiles and lit pixels per level before running a build."""
    return sketches.estimate_level_sizes(read_valid_points(spark, data_dir))


def approx_tile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cells per tile across files and feed, using one stored sketch per source.

    Sketches of new data can be merged with the stored ones without rescanning these points.
    """
    file_points = read_valid_points(spark, data_dir).selectExpr(
        "'files' AS source", "lat_e7", "lon_e7"
    )
    feed_points = points_on_globe(read_table(spark, data_dir, "gps_feed"))
    points = file_points.unionByName(
        feed_points.selectExpr("'feed' AS source", "lat_e7", "lon_e7")
    )
    path = f"{create_output_folder(spark, 'sketches')}/cells"
    return sketches.estimate_tile_cells(
        write_table(sketches.sketch_tile_cells(points), path)
    )


def approx_shade_breaks(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = LEGEND_PERCENTS
) -> DataFrame:
    """Estimate percentiles of points per pixel at each level, for a heat map legend."""
    density = point_pyramid(read_valid_points(spark, data_dir))
    return sketches.estimate_weight_percentiles(density, percentiles)


def approx_hot_cells(
    spark: SparkSession, data_dir: str, min_fraction: float = 0.001
) -> DataFrame:
    """Find heavy hitters: cells containing at least ``min_fraction`` of all points.

    These typically indicate stuck receivers or default coordinates.
    """
    return sketches.estimate_hot_cells(read_valid_points(spark, data_dir), min_fraction)


def approx_split_keys(
    spark: SparkSession, data_dir: str, num_ranges: int = 16
) -> DataFrame:
    """Choose bulk-load split keys that divide the store into ranges of similar byte size."""
    return sketches.choose_split_keys(
        read_table(spark, data_dir, "tile_store"), num_ranges
    )


def sample_points_per_tile(
    spark: SparkSession, data_dir: str, sample_size: int = 100
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` points per tile.

    The sample is also written as point files for trial builds.
    """
    sample = sample_per_tile(read_valid_points(spark, data_dir), sample_size)
    write_points(sample, f"{create_output_folder(spark, 'sample')}/points")
    return sample


def similar_point_files(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of files that share most of their cells, such as a track uploaded twice."""
    return find_similar_files(read_valid_points(spark, data_dir), threshold)


def duplicate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that a build can skip because another file covers exactly the same cells."""
    return find_duplicate_files(read_valid_points(spark, data_dir))
