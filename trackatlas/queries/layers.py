"""Derived map layers and exports for external tools."""

from pyspark.sql import DataFrame, SparkSession

from trackatlas.operators import density, layers
from trackatlas.operators.areas import area_pyramids, filter_valid_areas
from trackatlas.operators.codec import compress_tiles
from trackatlas.operators.points import points_on_globe
from trackatlas.operators.views import render_views
from trackatlas.plans import exports
from trackatlas.queries.inputs import read_valid_points, read_live_tiles
from trackatlas.sources.scratch import create_output_folder
from trackatlas.sources.tables import read_table, write_table


def _write_output_table(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    return write_table(
        df, f"{create_output_folder(df.sparkSession, name)}/table", partition_by
    )


def density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point and cell counts per pixel at every level, as input for heat maps."""
    return _write_output_table(
        density.density_pyramid(read_valid_points(spark, data_dir)), "density", "z"
    )


def grey_shade_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a greyscale pyramid, shading each pixel by its cell-count rank within its level."""
    tiles = density.grey_tiles(
        density.density_pyramid(read_valid_points(spark, data_dir))
    )
    return _write_output_table(tiles, "grey").select(
        "row_key", "z", "lit", "shade_sum", "grey_md5"
    )


def smooth_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth per-pixel cell counts with a 5x5 binomial kernel into a seamless heat map layer."""
    return density.smooth_density(read_valid_points(spark, data_dir))


def thicken_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dilated copy of the map, expanding each lit pixel to its eight neighbours."""
    tiles = compress_tiles(layers.dilate_tiles(read_live_tiles(spark, data_dir)))
    return _write_output_table(tiles, "bold").select(
        "row_key", "z", "added", "lit", "raster_md5"
    )


def shared_pixel_tiles(
    spark: SparkSession, data_dir: str, min_devices: int = 3
) -> DataFrame:
    """Write a map that is safe to publish: only pixels visited by at least ``min_devices``."""
    fixes = points_on_globe(read_table(spark, data_dir, "gps_feed"))
    tiles = compress_tiles(layers.shared_tiles(fixes, min_devices))
    return _write_output_table(tiles, "shared").select(
        "row_key", "z", "lit", "hidden", "raster_md5"
    )


def web_mercator_tiles(
    spark: SparkSession, data_dir: str, max_zoom: int = 12
) -> DataFrame:
    """Write the points as the 256-pixel Web Mercator tiles that common map viewers expect."""
    tiles = layers.mercator_tiles(read_valid_points(spark, data_dir), max_zoom)
    return _write_output_table(tiles, "mercator", "zoom").drop("payload")


def extract_region_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one pyramid per region from the points inside it, partitioned by ``area_id``."""
    regions = filter_valid_areas(read_table(spark, data_dir, "map_areas"), "region")
    tiles = compress_tiles(area_pyramids(read_valid_points(spark, data_dir), regions))
    stored_tiles = _write_output_table(tiles, "regions", "area_id")
    return stored_tiles.select("area_id", "row_key", "z", "lit", "raster_md5")


def render_map_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an image of each requested viewport, stitched from the live tiles it covers."""
    images = render_views(
        read_table(spark, data_dir, "map_views"), read_live_tiles(spark, data_dir)
    )
    return _write_output_table(images, "views").drop("image")


def export_png_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live tiles as a ``z/x/y.png`` tree and read back each file's metadata."""
    folder = f"{create_output_folder(spark, 'images')}/images"
    exports.export_images(read_table(spark, data_dir, "tile_store"), folder)
    return exports.read_images(spark, folder).select(
        "path", "row_key", "width", "height", "lit", "raster_md5", "png_bytes"
    )


def export_pixel_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lit pixels of the finest stored level as CSV, with latitude and longitude."""
    path = f"{create_output_folder(spark, 'positions')}/csv"
    return exports.export_positions(read_table(spark, data_dir, "tile_store"), path)
