"""Derived map layers: dilated, anonymised and Web Mercator tiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from trackatlas.functions.bits import (
    aggregate_bitmask,
    block_coordinates,
    pixel_bitmask,
)
from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    E7,
    MAX_LON_E7,
    PIXEL_COLUMNS,
    TILE_XY_COLUMNS,
    tile_and_pixel,
    is_valid_tile,
    world_pixel,
)
from trackatlas.operators.blocks import (
    distinct_pixels,
    group_blocks_by_tile,
    pack_pixels,
    explode_tile_pixels,
    unpack_blocks,
)
from trackatlas.operators.codec import compress_tiles
from trackatlas.operators.points import locate_points
from trackatlas.operators.pyramid import coarsen, pyramid_blocks, with_levels

# The Web Mercator tiling scheme: square tiles of a square map that excludes the poles.
MERCATOR_TILE_SIZE = 256
MERCATOR_MAX_LAT_E7 = 850_511_287


def dilate_tiles(tiles: DataFrame) -> DataFrame:
    """Dilate the decoded tiles by one pixel in every direction, counting the pixels ``added``.

    The nine copies of each pixel are aggregated into blocks map-side, before any shuffle.
    """
    dilated = (
        explode_tile_pixels(tiles)
        .withColumns(world_pixel())
        .selectExpr("z", "gx", "gy", "explode(array(-1, 0, 1)) AS dx")
        .selectExpr("z", "gx + dx AS gx", "gy", "dx", "explode(array(-1, 0, 1)) AS dy")
        .withColumn("gy", expr("gy + dy"))
    )
    valid_pixels = (
        dilated.where("gx >= 0 AND gy >= 0")
        .withColumns(tile_and_pixel())
        .where(is_valid_tile())
    )
    blocks = pack_pixels(
        valid_pixels,
        ADDRESS_COLUMNS,
        aggregate_bitmask("dx = 0 AND dy = 0").alias("old_bits"),
    )
    return group_blocks_by_tile(
        blocks, expr("sum(bit_count(bits & ~old_bits)) AS added")
    )


def shared_tiles(fixes: DataFrame, min_devices: int) -> DataFrame:
    """Build a pyramid of the pixels visited by at least ``min_devices`` devices, checked per level.

    ``hidden`` counts a tile's pixels that were suppressed for having too few devices.
    """
    visits = distinct_pixels(
        locate_points(fixes.dropna(subset="device_id")), ["device_id", *TILE_XY_COLUMNS]
    )
    device_pixels = unpack_blocks(pyramid_blocks(visits, by=["device_id"]))
    pixels = device_pixels.groupBy("z", *PIXEL_COLUMNS).agg(expr("count(*) AS devices"))
    blocks = pixels.groupBy(*ADDRESS_COLUMNS, *block_coordinates()).agg(
        aggregate_bitmask(f"devices >= {min_devices}").alias("bits"),
        expr(f"count_if(devices < {min_devices}) AS hidden"),
    )
    return group_blocks_by_tile(blocks, expr("sum(hidden) AS hidden")).where(
        "size(blocks) > 0"
    )


def mercator_tiles(points: DataFrame, max_zoom: int) -> DataFrame:
    """Build compressed presence tiles from zoom 0 (coarsest) to ``max_zoom`` (at most 22)."""
    map_size = MERCATOR_TILE_SIZE << max_zoom
    # Longitude uses exact integer arithmetic. Latitude is projected as an absolute offset from the
    # equator, which preserves the most precision for points near a pixel boundary.
    x_expr = f"(lon_e7 + {MAX_LON_E7}L) * {map_size} div {2 * MAX_LON_E7}"
    equator_offset = f"{map_size // 2} * asinh(tan(radians(abs(lat_e7) / {E7}))) / pi()"
    y_expr = f"{map_size // 2} + floor(-sign(lat_e7) * {equator_offset})"
    projected = points.where(f"abs(lat_e7) <= {MERCATOR_MAX_LAT_E7}").selectExpr(
        f"least({x_expr}, {map_size - 1}) AS gx",
        f"greatest(0, least({y_expr}, {map_size - 1})) AS gy",
    )
    total_points = expr("sum(points) AS points")
    located = projected.withColumns(
        {**tile_and_pixel(MERCATOR_TILE_SIZE), "points": lit(1)}
    )
    # Only tile totals are needed, so assign each block's point count to one of its pixels.
    blocks = pack_pixels(
        located, TILE_XY_COLUMNS, total_points, F.max(pixel_bitmask()).alias("carrier")
    )
    assigned_points = when(pixel_bitmask() == col("carrier"), col("points")).otherwise(
        0
    )
    base_pixels = unpack_blocks(blocks).withColumn("points", assigned_points)
    pixels = coarsen(
        with_levels(base_pixels, range(max_zoom + 1)), "z", MERCATOR_TILE_SIZE
    )
    tiles = group_blocks_by_tile(
        pack_pixels(pixels, ADDRESS_COLUMNS, total_points), total_points
    )
    return compress_tiles(tiles, size=MERCATOR_TILE_SIZE).selectExpr(
        f"{max_zoom} - z AS zoom",
        "tile_x AS web_x",
        "tile_y AS web_y",
        "points",
        "lit",
        "raster_md5 AS image_md5",
        "payload",
    )
