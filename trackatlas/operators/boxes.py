"""Bounding boxes in world pixels, used to crop map viewports and redact private areas.

A box has a level ``z`` and inclusive corners (``x0``, ``y0``) and (``x1``, ``y1``).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, inline

from trackatlas.functions.bits import BLOCK_COLUMNS, rectangle_bitmask
from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    TILE_SIZE,
    is_valid_tile,
    world_pixel,
)
from trackatlas.functions.keys import tile_key
from trackatlas.operators.blocks import group_blocks_by_tile, explode_tile_blocks
from trackatlas.operators.points import locate_points
from trackatlas.operators.pyramid import with_levels
from trackatlas.operators.versions import filter_by_tile_keys

CORNERS = ("x0", "y0", "x1", "y1")


def split_by_tile(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per valid tile that it overlaps.

    ``from_x``, ``from_y``, ``to_x`` and ``to_y`` bound the overlap in tile-local pixel coordinates.
    """
    overlap_cols = {}
    for axis in "xy":
        first_tile = f"greatest({axis}0, 0) div {TILE_SIZE}"
        last_tile = f"{axis}1 div {TILE_SIZE}"
        tile_index = expr(
            f"explode(sequence(CAST({first_tile} AS INT), CAST({last_tile} AS INT)))"
        )
        boxes = boxes.withColumn(f"tile_{axis}", tile_index)
        origin = f"{TILE_SIZE} * tile_{axis}"
        overlap_cols[f"from_{axis}"] = expr(f"greatest({axis}0 - {origin}, 0)")
        overlap_cols[f"to_{axis}"] = expr(f"least({axis}1 - {origin}, {TILE_SIZE - 1})")
    return boxes.where(is_valid_tile()).withColumns(
        {**overlap_cols, "row_key": tile_key()}
    )


def bounding_boxes(areas: DataFrame) -> DataFrame:
    """Compute the bounding box of each valid area at every level, in world pixels."""
    vertices = locate_points(areas.select("area_id", inline("ring"))).withColumns(
        world_pixel()
    )
    base_boxes = vertices.groupBy("area_id").agg(
        expr("min(gx) AS x0"),
        expr("min(gy) AS y0"),
        expr("max(gx) AS x1"),
        expr("max(gy) AS y1"),
    )
    return with_levels(base_boxes).withColumns(
        {name: expr(f"{name} >> z") for name in CORNERS}
    )


def erase_boxes(tiles: DataFrame, boxes: DataFrame) -> DataFrame:
    """Erase the pixels inside ``boxes`` from decoded tiles and return only the modified tiles.

    Each has an ``erased`` pixel count and its remaining ``blocks``. Boxes are converted to block
    masks and merged before the join, so the cost is O(boxes + blocks), not O(boxes * blocks).
    """
    overlaps = filter_by_tile_keys(split_by_tile(boxes), tiles)
    mask = rectangle_bitmask(
        "from_x - 8 * block_x",
        "from_y - 8 * block_y",
        "to_x - 8 * block_x",
        "to_y - 8 * block_y",
    )
    masks = (
        overlaps.withColumn(
            "block_x", expr("explode(sequence(from_x >> 3, to_x >> 3))")
        )
        .withColumn("block_y", expr("explode(sequence(from_y >> 3, to_y >> 3))"))
        .groupBy(*ADDRESS_COLUMNS, *BLOCK_COLUMNS)
        .agg(bit_or(mask).alias("mask"))
    )
    candidate_blocks = explode_tile_blocks(
        filter_by_tile_keys(tiles, overlaps.select("row_key").distinct())
    )
    blocks = candidate_blocks.join(
        masks.hint("merge"), [*ADDRESS_COLUMNS, *BLOCK_COLUMNS], "left"
    ).selectExpr(
        *ADDRESS_COLUMNS,
        *BLOCK_COLUMNS,
        "bits & mask AS erased_bits",
        "bits & ~coalesce(mask, 0) AS bits",
    )
    return group_blocks_by_tile(
        blocks, expr("sum(bit_count(erased_bits)) AS erased")
    ).where("erased > 0")
