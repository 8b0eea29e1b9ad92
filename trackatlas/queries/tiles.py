"""Individual pipeline steps that convert between pixels, tiles, pyramid levels and payloads."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from trackatlas.functions.grid import ADDRESS_COLUMNS, RASTER_BYTES
from trackatlas.functions.keys import STORE_KEY_COLUMNS, parse_key, tile_key
from trackatlas.operators import codec, pyramid
from trackatlas.operators.blocks import distinct_pixels
from trackatlas.operators.points import locate_points
from trackatlas.plans.exports import unpack_store
from trackatlas.queries.inputs import (
    read_valid_points,
    read_live_records,
    read_pixel_hits,
)
from trackatlas.sources.scratch import create_output_folder
from trackatlas.sources.tables import read_table
from trackatlas.sources.tile_table import as_records, sort_by_key


def _build_base_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pyramid.pyramid_tiles(read_pixel_hits(spark, data_dir), levels=[0])


def tile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the row key of each tile in the point pyramid and parse it back to an address."""
    addresses = pyramid.pyramid_addresses(
        locate_points(read_valid_points(spark, data_dir))
    )
    return addresses.select(tile_key().alias("row_key")).withColumns(parse_key())


def group_tile_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pixels by level-0 tile, with the number of distinct cells per pixel."""
    return pyramid.group_tile_pixels(read_valid_points(spark, data_dir))


def rasterize_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert pixel hits to one sparse raster per tile, holding the indexes of its lit pixels."""
    return pyramid.rasterize_tiles(read_pixel_hits(spark, data_dir))


def group_parent_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the store's live tiles by parent tile address."""
    return pyramid.group_parent_tiles(read_live_records(spark, data_dir))


def mosaic_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch sibling tiles into 2x2 mosaics at full resolution."""
    return pyramid.mosaic_tiles(read_pixel_hits(spark, data_dir))


def downsample_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each mosaic to a level-1 tile. A pixel is lit if any of its four children is."""
    return pyramid.downsample_mosaics(mosaic_tiles(spark, data_dir))


def build_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lit pixels of all nine levels from level-0 pixel hits."""
    return pyramid.pyramid_pixels(read_pixel_hits(spark, data_dir))


def encode_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each level-0 tile as one byte per pixel and return the raster's size and MD5."""
    return codec.encode_tiles(_build_base_tiles(spark, data_dir)).selectExpr(
        "row_key", "length(raster) AS raw_bytes", "md5(raster) AS raster_md5"
    )


def compress_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each level-0 tile's raster into a payload with a single zlib call."""
    return codec.compress_tiles(
        _build_base_tiles(spark, data_dir), deflate=zlib.compress
    ).select(
        "row_key", lit(RASTER_BYTES).alias("raw_bytes"), "lit", "raster_md5", "payload"
    )


def decompress_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress the store's live tiles into pixel rows and write a list of skipped tiles."""
    skipped_path = f"{create_output_folder(spark, 'unpack')}/skipped"
    return unpack_store(read_table(spark, data_dir, "tile_store"), skipped_path)


def sort_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the pixel pyramid's tiles in load order: by level, then lexicographically by key."""
    blocks = pyramid.pyramid_blocks(distinct_pixels(read_pixel_hits(spark, data_dir)))
    tiles = blocks.groupBy(*ADDRESS_COLUMNS).agg(expr("sum(bit_count(bits)) AS lit"))
    return sort_by_key(tiles.select(tile_key().alias("row_key"), "z", "lit"))


def tile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the pixel pyramid's tiles to wide-column records, with the payload as the value."""
    tiles = pyramid.pyramid_tiles(distinct_pixels(read_pixel_hits(spark, data_dir)))
    return as_records(codec.compress_tiles(tiles, digest=False)).select(
        *STORE_KEY_COLUMNS, "payload"
    )
