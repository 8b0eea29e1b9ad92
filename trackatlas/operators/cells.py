"""Aggregations that count points and distinct cells.

Like pixels, cells are shuffled in 8x8 blocks, so a track produces one row per block it crosses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackatlas.functions.grid import CELL_COLUMNS, PIXEL_COLUMNS
from trackatlas.operators.blocks import pack_pixels, unpack_blocks
from trackatlas.operators.points import locate_points, quantize_points

CELL_AXES = {"x": "lon_q", "y": "lat_q"}


def distinct_cells(points: DataFrame) -> DataFrame:
    """Return the distinct cells that contain at least one point."""
    blocks = pack_pixels(quantize_points(points), [], **CELL_AXES)
    return unpack_blocks(blocks, **CELL_AXES).select(*CELL_COLUMNS)


def count_cell_points(points: DataFrame) -> DataFrame:
    """Count the ``points`` in each non-empty cell."""
    return (
        quantize_points(points).groupBy(*CELL_COLUMNS).agg(expr("count(*) AS points"))
    )


def partial_pixel_counts(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return partial ``points`` and ``cells`` counts to sum per level-0 pixel and ``by`` group."""
    point_count = expr("count(*) AS points")
    blocks = pack_pixels(
        locate_points(points), [*by, *PIXEL_COLUMNS], point_count, **CELL_AXES
    )
    return blocks.selectExpr(*by, *PIXEL_COLUMNS, "points", "bit_count(bits) AS cells")


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``points`` and ``cells``, grouped by ``keys``."""
    return counts.groupBy(*keys).agg(
        expr("sum(points) AS points"), expr("sum(cells) AS cells")
    )
