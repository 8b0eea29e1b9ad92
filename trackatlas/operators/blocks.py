"""Conversions between pixel rows, block rows and tile rows.

Pixels are shuffled as blocks (see ``functions.bits``). Map-side aggregation reduces each task's
points to one row per block, so skew from a stuck GPS receiver or a dense tile cannot overload a
reducer. Blocks are grouped by tile only afterwards, when each tile has at most 22,801 rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, inline

from trackatlas.functions.bits import BLOCK_COLUMNS, block_coordinates, pixel_bitmask
from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    GROUND_COLUMNS,
    TILE_XY_COLUMNS,
    ground_pixel,
)
from trackatlas.functions.keys import tile_key
from trackatlas.session import get_task_count


def pack_pixels(
    pixels: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    x: str = "px",
    y: str = "py",
) -> DataFrame:
    """Group pixels by ``keys`` and block, computing the ``bits`` bitmask and any ``agg_exprs``."""
    bits = bit_or(pixel_bitmask(x, y)).alias("bits")
    return pixels.groupBy(*keys, *block_coordinates(x, y)).agg(bits, *agg_exprs)


def unpack_blocks(blocks: DataFrame, x: str = "px", y: str = "py") -> DataFrame:
    """Explode each block into one row per lit pixel, preserving the other columns."""
    passthrough_cols = [
        name for name in blocks.columns if name not in (*BLOCK_COLUMNS, "bits")
    ]
    set_bits = blocks.selectExpr("*", "explode(sequence(0, 63)) AS bit").where(
        "bit_get(bits, bit) = 1"
    )
    coord_exprs = [
        f"8 * block_x + (bit & 7) AS {x}",
        f"8 * block_y + (bit >> 3) AS {y}",
    ]
    return set_bits.selectExpr(*passthrough_cols, *coord_exprs)


def distinct_pixels(
    pixels: DataFrame, keys: Sequence[str] = TILE_XY_COLUMNS
) -> DataFrame:
    """Deduplicate on ``keys``, ``px`` and ``py``, shuffling blocks rather than pixels."""
    return unpack_blocks(pack_pixels(pixels, keys))


def distinct_ground_pixels(pixels: DataFrame) -> DataFrame:
    """Return the distinct ground pixels (``ux``, ``uy``) for the given level-0 pixels."""
    x, y = GROUND_COLUMNS
    return unpack_blocks(
        pack_pixels(pixels.withColumns(ground_pixel()), [], x=x, y=y), x, y
    )


def group_blocks_by_tile(
    blocks: DataFrame, *agg_exprs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per tile and ``by`` group, with ``row_key``, ``blocks`` and any ``agg_exprs``.

    Blocks must be unique within a tile. Empty blocks contribute to the aggregates but are omitted
    from the ``blocks`` array.
    """
    keys = [*by, *ADDRESS_COLUMNS]
    lit_blocks = expr(
        "collect_list(IF(bits != 0, struct(block_x, block_y, bits), NULL))"
    )
    return (
        blocks.repartition(get_task_count(blocks.sparkSession), *keys)
        .groupBy(*keys)
        .agg(lit_blocks.alias("blocks"), *agg_exprs)
        .withColumn("row_key", tile_key())
    )


def explode_tile_blocks(
    tiles: DataFrame, keys: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Explode each tile into one row per block, keeping the ``keys`` columns."""
    return tiles.select(*keys, inline("blocks"))


def explode_tile_pixels(
    tiles: DataFrame, keys: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Explode each tile into one row per lit pixel, keeping the ``keys`` columns."""
    return unpack_blocks(explode_tile_blocks(tiles, keys))
