"""Conversions between geographic coordinates, cells, tiles and pixels.

A *cell* is 0.0001 degrees wide. A level-0 *tile* covers one degree; x grows east and y south. Each
level above halves the resolution. There are three pixel coordinate systems:

* ``px``, ``py`` are relative to the top-left corner of their tile;
* *world* pixels ``gx``, ``gy`` place tiles side by side without overlap and halve at each level;
* *ground* pixels ``ux``, ``uy`` overlap a tile's last pixel with the next tile's first, so that
  tracks stay continuous across tile borders.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit

# The geometry of the stored map. Coordinates are degrees times 10^7.
E7 = 10_000_000
MAX_LAT_E7 = 90 * E7
MAX_LON_E7 = 180 * E7
CELL_E7 = 1000
CELLS_PER_DEGREE = 10_000
PIXELS_PER_DEGREE = 1200
TILE_SIZE = 1201
RASTER_BYTES = TILE_SIZE * TILE_SIZE
FIRST_EAST_COLUMN = 180
FIRST_SOUTH_ROW = 91
LAST_COLUMN = 360
LAST_ROW = 181
TOP_LEVEL = 8

LEVELS = range(TOP_LEVEL + 1)
CELL_COLUMNS = ("lat_q", "lon_q")
TILE_XY_COLUMNS = ("tile_x", "tile_y")
ADDRESS_COLUMNS = ("z", *TILE_XY_COLUMNS)
PIXEL_COLUMNS = (*TILE_XY_COLUMNS, "px", "py")
GROUND_COLUMNS = ("ux", "uy")


def is_valid_coordinate(lat_e7: str = "lat_e7", lon_e7: str = "lon_e7") -> Column:
    """Check whether latitude and longitude are in range; null if one is missing."""
    return expr(
        f"{lat_e7} >= -{MAX_LAT_E7} AND {lat_e7} <= {MAX_LAT_E7} "
        f"AND {lon_e7} >= -{MAX_LON_E7} AND {lon_e7} <= {MAX_LON_E7}"
    )


def coordinate_to_cell(coordinate_e7: str) -> Column:
    """Quantize a coordinate to a cell index. Truncates toward zero, so cell 0 is twice as wide."""
    return expr(f"{coordinate_e7} div {CELL_E7}")


def tile_column(lon_q: str = "lon_q") -> Column:
    """Return the level-0 tile column of a cell. Exactly 180 degrees west is clamped to column 0."""
    column = (
        f"{FIRST_EAST_COLUMN} + {lon_q} div {CELLS_PER_DEGREE} - IF({lon_q} < 0, 1, 0)"
    )
    return expr(f"CAST(IF({column} < 0, 0, {column}) AS INT)")


def tile_row(lat_q: str = "lat_q") -> Column:
    """Return the level-0 tile row of a cell. The equator counts as south."""
    row = f"{FIRST_SOUTH_ROW} - {lat_q} div {CELLS_PER_DEGREE} - IF({lat_q} > 0, 1, 0)"
    return expr(f"CAST({row} AS INT)")


def _offset(cell: str, reverse_condition: str) -> Column:
    # Stored maps are rendered with 32-bit floats, and exact arithmetic would move one cell in fifty
    # to another pixel. Every operand must be a FLOAT, or Spark widens the operation to DOUBLE.
    degrees = f"CAST(abs({cell}) / {CELLS_PER_DEGREE} AS FLOAT)"
    fraction = f"({degrees} - CAST(abs({cell}) div {CELLS_PER_DEGREE} AS FLOAT))"
    return expr(f"IF({reverse_condition}, 1F - {fraction}, {fraction})")


def offset_from_left(lon_q: str = "lon_q") -> Column:
    """Return a cell's offset from the left edge of its tile, from 0 to 1."""
    return _offset(lon_q, f"{lon_q} < 0")


def offset_from_top(lat_q: str = "lat_q") -> Column:
    """Return a cell's offset from the top edge of its tile, from 0 to 1."""
    return _offset(lat_q, f"{lat_q} > 0")


def offset_to_pixel(offset: str) -> Column:
    """Convert an offset within a tile to a pixel index from 0 to 1200."""
    return expr(f"CAST({offset} * {PIXELS_PER_DEGREE}F AS INT)")


def is_valid_tile(
    z: str = "z", tile_x: str = "tile_x", tile_y: str = "tile_y"
) -> Column:
    """Check whether the tile column and row are within the bounds of level ``z``."""
    return expr(
        f"{tile_x} >= 0 AND {tile_x} <= ({LAST_COLUMN} >> {z}) "
        f"AND {tile_y} >= 0 AND {tile_y} <= ({LAST_ROW} >> {z})"
    )


def world_pixel() -> dict[str, Column]:
    """Derive the ``gx`` and ``gy`` columns from tile and pixel coordinates."""
    return {f"g{axis}": expr(f"{TILE_SIZE} * tile_{axis} + p{axis}") for axis in "xy"}


def ground_pixel() -> dict[str, Column]:
    """Derive the ``ux`` and ``uy`` columns from level-0 tile and pixel coordinates."""
    return {
        f"u{axis}": expr(f"{PIXELS_PER_DEGREE} * tile_{axis} + p{axis}")
        for axis in "xy"
    }


def tile_and_pixel(tile_size: int = TILE_SIZE) -> dict[str, Column]:
    """Derive ``tile_x``, ``tile_y``, ``px`` and ``py`` from a non-negative world pixel."""
    tile_columns = {
        f"tile_{axis}": expr(f"CAST(g{axis} div {tile_size} AS INT)") for axis in "xy"
    }
    return tile_columns | {
        f"p{axis}": expr(f"CAST(g{axis} % {tile_size} AS INT)") for axis in "xy"
    }


def longitude_at(ux: Column) -> Column:
    """Convert a ground x coordinate, which may be fractional, to longitude in degrees."""
    degrees = ux / PIXELS_PER_DEGREE - FIRST_EAST_COLUMN
    return greatest(lit(-180.0), least(lit(180.0), degrees))


def latitude_at(uy: Column) -> Column:
    """Convert a ground y coordinate, which may be fractional, to latitude in degrees."""
    degrees = FIRST_SOUTH_ROW - uy / PIXELS_PER_DEGREE
    return greatest(lit(-90.0), least(lit(90.0), degrees))
