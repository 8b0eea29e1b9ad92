"""Column expressions for *blocks*: 8x8 pixel bitmasks, each packed into one BIGINT.

Pixel (x, y) is stored in block (x >> 3, y >> 3), at bit (x & 7) + 8 * (y & 7). Images can then be
overlaid and compared with ``bit_or`` and ``bit_count`` in ordinary hash aggregates. A whole tile
is an array of at most 151 * 151 blocks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, expr, when

BLOCK_COLUMNS = ("block_x", "block_y")
BLOCKS_TYPE = "array<struct<block_x: int, block_y: int, bits: bigint>>"
BYTES_PER_BLOCK = 40

_FIRST_BIT_OF_EVERY_ROW = 0x0101010101010101


def block_coordinates(x: str = "px", y: str = "py") -> list[Column]:
    """Return the ``block_x`` and ``block_y`` columns for a pixel."""
    return [expr(f"{x} >> 3 AS block_x"), expr(f"{y} >> 3 AS block_y")]


def pixel_bitmask(x: str = "px", y: str = "py") -> Column:
    """Return a block bitmask with only this pixel's bit set."""
    return expr(f"1L << (({x} & 7) + 8 * ({y} & 7))")


def aggregate_bitmask(condition: str) -> Column:
    """Aggregate a group's pixels (``px``, ``py``) that match ``condition`` into a block bitmask."""
    return bit_or(when(expr(condition), pixel_bitmask()).otherwise(0))


def pixel_is_lit() -> Column:
    """Check whether pixel (``px``, ``py``) is set in block ``bits``; false for a null block."""
    return expr("coalesce(bit_get(bits, (px & 7) + 8 * (py & 7)) = 1, false)")


def rectangle_bitmask(left: str, top: str, right: str, bottom: str) -> Column:
    """Return the bitmask of a block's intersection with an overlapping rectangle.

    Bounds are inclusive, relative to the block's origin, and may extend beyond the block.
    """
    single_row_mask = (
        f"((255L << greatest({left}, 0)) & (255L >> (7 - least({right}, 7))))"
    )
    # Shift the eighth row into place, since multiplying into the sign bit would overflow.
    columns_mask = f"({single_row_mask} * {_FIRST_BIT_OF_EVERY_ROW >> 8}L | ({single_row_mask} << 56))"
    rows_mask = f"((-1L << (8 * greatest({top}, 0))) & (-1L >>> (8 * (7 - least({bottom}, 7)))))"
    return expr(f"{columns_mask} & {rows_mask}")


def count_common_pixels(left_blocks: str, right_blocks: str) -> Column:
    """Count the pixels that are lit in both tiles. A null tile is treated as empty."""
    left_map, right_map = (
        f"map_from_entries(transform({tile}, b -> ((b.block_y << 16) + b.block_x, b.bits)))"
        for tile in (left_blocks, right_blocks)
    )
    counts = f"map_values(map_zip_with({left_map}, {right_map}, (place, a, b) -> bit_count(a & b)))"
    return expr(
        f"coalesce(aggregate({counts}, 0L, (total, n) -> total + coalesce(n, 0)), 0L)"
    )
