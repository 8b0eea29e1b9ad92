"""Build the tile pyramid by downsampling level-0 pixels to every coarser level.

A world pixel at level z is the level-0 pixel shifted right by z bits. All levels are therefore
computed in one pass, with no dependency between consecutive levels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    LEVELS,
    PIXEL_COLUMNS,
    TILE_XY_COLUMNS,
    TILE_SIZE,
    TOP_LEVEL,
)
from trackatlas.functions.keys import parent_key, tile_key
from trackatlas.operators.blocks import (
    distinct_pixels,
    group_blocks_by_tile,
    pack_pixels,
)
from trackatlas.operators.cells import sum_counts, partial_pixel_counts


def coarsen(
    pixels: DataFrame, level_delta: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Map each pixel to its tile and position ``level_delta`` (an SQL expression) levels higher."""
    coords = {}
    for tile, pixel in (("tile_x", "px"), ("tile_y", "py")):
        coords[tile] = expr(f"{tile} >> ({level_delta})")
        coords[pixel] = expr(
            f"(({tile_size} * {tile} + {pixel}) >> ({level_delta})) % {tile_size}"
        )
    return pixels.withColumns(coords)


def with_levels(df: DataFrame, levels: Sequence[int] = LEVELS) -> DataFrame:
    """Explode each row into one row per level ``z``."""
    return df.withColumn("z", expr(f"explode(array({', '.join(map(str, levels))}))"))


def expand_levels(
    pixels: DataFrame, levels: Sequence[int] = LEVELS, base: int = 0
) -> DataFrame:
    """Map pixels at level ``base`` to each of ``levels``, without deduplicating the result."""
    return coarsen(with_levels(pixels, levels), f"z - {base}")


def expand_tiles(tiles: DataFrame) -> DataFrame:
    """Replicate each level-0 tile row to its containing tile at every level."""
    return with_levels(tiles).withColumns(
        {name: expr(f"{name} >> z") for name in TILE_XY_COLUMNS}
    )


def pyramid_addresses(pixels: DataFrame) -> DataFrame:
    """Return the distinct addresses, at all levels, of the tiles containing the level-0 pixels."""
    return (
        expand_tiles(pixels.select(*TILE_XY_COLUMNS).distinct())
        .select(*ADDRESS_COLUMNS)
        .distinct()
    )


def pyramid_blocks(
    pixels: DataFrame,
    levels: Sequence[int] = LEVELS,
    base: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pack pixels into distinct blocks at each level, building one pyramid per ``by`` group.

    Deduplicate pixels first: duplicates do not affect the result but are replicated at every level.
    """
    return pack_pixels(expand_levels(pixels, levels, base), [*by, *ADDRESS_COLUMNS])


def pyramid_tiles(
    pixels: DataFrame,
    levels: Sequence[int] = LEVELS,
    base: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Group the output of ``pyramid_blocks`` into tiles with ``row_key`` and ``blocks``."""
    return group_blocks_by_tile(pyramid_blocks(pixels, levels, base, by), by=by)


def pyramid_pixels(pixels: DataFrame) -> DataFrame:
    """Expand level-0 pixel hits into one row per lit pixel and level."""
    return distinct_pixels(expand_levels(distinct_pixels(pixels)), ADDRESS_COLUMNS)


def group_tile_pixels(points: DataFrame) -> DataFrame:
    """Return each level-0 tile's distinct ``cells`` count and its ``pixels`` in row-major order."""
    row_major = "sort_array(collect_list(struct(py, px, cells)))"
    pixels_sql = (
        f"transform({row_major}, p -> struct(p.px AS px, p.py AS py, p.cells AS cells))"
    )
    return (
        sum_counts(partial_pixel_counts(points), PIXEL_COLUMNS)
        .groupBy(*TILE_XY_COLUMNS)
        .agg(expr("sum(cells) AS cells"), expr(f"{pixels_sql} AS pixels"))
    )


def rasterize_tiles(pixels: DataFrame) -> DataFrame:
    """Collect the sorted raster indexes of each level-0 tile's lit pixels into ``idxs``."""
    indexes = expr(f"sort_array(collect_list(px + {TILE_SIZE} * py)) AS idxs")
    tiles = (
        distinct_pixels(pixels)
        .groupBy(*TILE_XY_COLUMNS)
        .agg(indexes, expr("count(*) AS lit"))
    )
    return tiles.select(
        *TILE_XY_COLUMNS, tile_key(z="0").alias("row_key"), "idxs", "lit"
    )


def group_parent_tiles(tiles: DataFrame) -> DataFrame:
    """Group tiles by parent, collecting the one to four child keys and summing ``lit``."""
    return (
        tiles.where(f"z < {TOP_LEVEL}")
        .select(parent_key().alias("parent_key"), expr("z + 1 AS z"), "row_key", "lit")
        .groupBy("parent_key", "z")
        .agg(
            expr("CAST(count(*) AS INT) AS children"),
            expr("sort_array(collect_list(row_key)) AS child_keys"),
            expr("sum(lit) AS child_lit"),
        )
    )


def mosaic_tiles(pixels: DataFrame) -> DataFrame:
    """Map each distinct pixel to its position in the 2x2 mosaic of sibling tiles."""
    return distinct_pixels(pixels).selectExpr(
        "tile_x >> 1 AS parent_x",
        "tile_y >> 1 AS parent_y",
        f"px + {TILE_SIZE} * (tile_x & 1) AS mx",
        f"py + {TILE_SIZE} * (tile_y & 1) AS my",
    )


def downsample_mosaics(mosaics: DataFrame) -> DataFrame:
    """Downsample mosaics to tiles, counting the lit pixels of each 2x2 window in ``lit_below``.

    The tile size is odd, so the middle column and row combine pixels from two child tiles.
    """
    downsampled = mosaics.selectExpr(
        "parent_x AS tile_x", "parent_y AS tile_y", "mx >> 1 AS px", "my >> 1 AS py"
    )
    return downsampled.groupBy(*PIXEL_COLUMNS).agg(
        expr("CAST(count(*) AS INT) AS lit_below")
    )
