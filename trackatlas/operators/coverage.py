"""Map coverage statistics by level, tile, latitude band and file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, desc, expr, lit, radians, rank, sin

from trackatlas.functions.bits import (
    BLOCK_COLUMNS,
    aggregate_bitmask,
    block_coordinates,
    pixel_bitmask,
)
from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    FIRST_SOUTH_ROW,
    PIXEL_COLUMNS,
    PIXELS_PER_DEGREE,
    RASTER_BYTES,
    TILE_XY_COLUMNS,
    latitude_at,
)
from trackatlas.functions.keys import tile_key
from trackatlas.functions.sphere import EARTH_RADIUS_M
from trackatlas.operators.blocks import (
    distinct_ground_pixels,
    distinct_pixels,
    group_blocks_by_tile,
    pack_pixels,
    unpack_blocks,
)
from trackatlas.operators.cells import CELL_AXES
from trackatlas.operators.joins import lookup_join
from trackatlas.operators.points import locate_points
from trackatlas.operators.pyramid import expand_levels, pyramid_blocks

_SECONDS_PER_DAY = 86_400


def summarise_levels(points: DataFrame) -> DataFrame:
    """Return the tile count, lit pixel counts and uncompressed size of each pyramid level."""
    blocks = pyramid_blocks(distinct_pixels(locate_points(points)))
    tiles = blocks.groupBy(*ADDRESS_COLUMNS).agg(expr("sum(bit_count(bits)) AS lit"))
    return tiles.groupBy("z").agg(
        expr("count(*) AS tiles"),
        expr("sum(lit) AS lit"),
        expr("max(lit) AS max_tile_lit"),
        expr(f"count(*) * {RASTER_BYTES} AS raw_bytes"),
    )


def catalogue_tiles(points: DataFrame) -> DataFrame:
    """Return each tile's point, cell and file counts, bounding box and rank within its level.

    One pass computes two grouping sets: by pixel and cell block, and by tile and file. Both are
    rolled up the pyramid together; pixel rows have no ``file_id`` and file rows have no pixel.
    """
    pixel_keys = [*PIXEL_COLUMNS, *BLOCK_COLUMNS]
    file_keys = [*TILE_XY_COLUMNS, "file_id"]
    base_counts = (
        locate_points(points)
        .select("*", *block_coordinates(**CELL_AXES))
        .groupingSets([pixel_keys, file_keys], *pixel_keys, "file_id")
        .agg(
            expr("count(*) AS points"),
            bit_or(pixel_bitmask(**CELL_AXES)).alias("cell_bits"),
        )
        .groupBy(*PIXEL_COLUMNS, "file_id")
        .agg(
            expr("sum(IF(px IS NULL, 0, points)) AS points"),
            expr("sum(IF(px IS NULL, 0, bit_count(cell_bits))) AS cells"),
        )
    )
    sums = expr("sum(points) AS points"), expr("sum(cells) AS cells")
    extent = [
        expr(f"{agg}({name}) AS {agg}_{name}")
        for name in ("px", "py")
        for agg in ("min", "max")
    ]
    tiles = (
        expand_levels(base_counts)
        .groupBy("z", *PIXEL_COLUMNS, "file_id")
        .agg(*sums)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(*sums, expr("count(file_id) AS files"), expr("count(px) AS lit"), *extent)
    )
    # A level has at most 65,702 tiles, which bounds the window partition size.
    busy_rank = (
        rank().over(Window.partitionBy("z").orderBy(desc("points"))).cast("bigint")
    )
    return tiles.select(
        tile_key().alias("row_key"), "*", busy_rank.alias("busy_rank")
    ).drop(*TILE_XY_COLUMNS)


def covered_area(points: DataFrame) -> DataFrame:
    """Return the count and area of lit ground pixels in each one-degree latitude band."""
    top, bottom = (radians(latitude_at(expr(edge))) for edge in ("uy", "uy + 1"))
    height = sin(top) - sin(bottom)
    pixel_km2 = (
        radians(lit(1 / PIXELS_PER_DEGREE)) * height * (EARTH_RADIUS_M / 1000) ** 2
    )
    pixels = distinct_ground_pixels(locate_points(points))
    pixels_per_row = pixels.groupBy("uy").agg(expr("count(*) AS pixels"))
    band = expr(
        f"CAST({FIRST_SOUTH_ROW} - uy div {PIXELS_PER_DEGREE} AS INT) AS north_deg"
    )
    return pixels_per_row.groupBy(band).agg(
        expr("sum(pixels) AS pixels"),
        F.sum(col("pixels") * pixel_km2).alias("area_km2"),
    )


def _pixels_by_file_attribute(
    points: DataFrame, files: DataFrame, attribute: str, how: str
) -> DataFrame:
    """Return distinct level-0 pixels per value of a ``files`` column, joining at block level."""
    file_blocks = pack_pixels(locate_points(points), ["file_id", *TILE_XY_COLUMNS])
    joined = lookup_join(
        file_blocks, files.select("file_id", attribute), ["file_id"], how
    )
    return unpack_blocks(
        joined.groupBy(attribute, *TILE_XY_COLUMNS, *BLOCK_COLUMNS).agg(
            expr("bit_or(bits) AS bits")
        )
    )


def coverage_growth(points: DataFrame, files: DataFrame) -> DataFrame:
    """Count touched, newly lit and cumulative lit pixels per level and UTC arrival date."""
    epoch_day = f"CAST(floor(unix_seconds(arrived_at) / {_SECONDS_PER_DAY}) AS INT)"
    dated_files = files.withColumn(
        "arrival_date", expr(f"date_from_unix_date({epoch_day})")
    )
    pixels = _pixels_by_file_attribute(points, dated_files, "arrival_date", "inner")
    # In both windows, a partition holds at most one row per calendar day.
    block_window = Window.partitionBy(*ADDRESS_COLUMNS, *BLOCK_COLUMNS).orderBy(
        "arrival_date"
    )
    previous_bits = bit_or("bits").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_counts = (
        pyramid_blocks(pixels, by=["arrival_date"])
        .withColumn("earlier", previous_bits)
        .groupBy("z", "arrival_date")
        .agg(
            expr("sum(bit_count(bits)) AS touched"),
            expr("sum(bit_count(bits & ~coalesce(earlier, 0))) AS new_lit"),
        )
    )
    cumulative_window = Window.partitionBy("z").orderBy("arrival_date")
    return daily_counts.withColumn(
        "total_lit", F.sum("new_lit").over(cumulative_window)
    )


def retract_files(points: DataFrame, files: DataFrame) -> DataFrame:
    """Rebuild tiles without the withdrawn files, returning only those with ``lost`` pixels."""
    withdrawn = files.where("withdrawn_at IS NOT NULL").withColumn(
        "withdrawn", lit(True)
    )
    blocks = (
        expand_levels(_pixels_by_file_attribute(points, withdrawn, "withdrawn", "left"))
        .groupBy(*ADDRESS_COLUMNS, *block_coordinates())
        .agg(
            aggregate_bitmask("withdrawn IS NULL").alias("bits"),
            aggregate_bitmask("withdrawn").alias("taken"),
        )
    )
    return group_blocks_by_tile(
        blocks, expr("sum(bit_count(taken & ~bits)) AS lost")
    ).where("lost > 0")
