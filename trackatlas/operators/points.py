"""Parse and validate raw lines and feed rows, and map points to cells, tiles and pixels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from trackatlas.functions import grid

# A line must start with two ASCII integers. Spark's cast is too lenient to validate this,
# because it trims whitespace.
_LINE_PATTERN = r"\A[+-]?[0-9]+,[+-]?[0-9]+(?:,|\z)"

# Use a generator to parse each line once; Catalyst would inline a projection into later filters.
_PARSED_FIELDS_SQL = f"""
    inline_outer(IF(line RLIKE r'{_LINE_PATTERN}', array(struct(
        true AS has_numbers,
        try_cast(substring_index(line, ',', 1) AS BIGINT) AS latitude,
        try_cast(substring_index(substring_index(line, ',', 2), ',', -1) AS BIGINT) AS longitude
    )), NULL))
"""


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column and add ``lat_e7``, ``lon_e7`` and ``fault``.

    Invalid lines get null coordinates and a ``fault`` of ``malformed``, ``overflow`` or
    ``off_globe``. Fields after the second are ignored.
    """
    is_valid = grid.is_valid_coordinate("latitude", "longitude")
    error_reason = (
        when(expr("has_numbers IS NULL"), "malformed")
        .when(expr("latitude IS NULL OR longitude IS NULL"), "overflow")
        .when(~is_valid, "off_globe")
    )
    return lines.selectExpr("*", _PARSED_FIELDS_SQL).select(
        *lines.columns,
        when(is_valid, col("latitude")).alias("lat_e7"),
        when(is_valid, col("longitude")).alias("lon_e7"),
        error_reason.alias("fault"),
    )


def parse_points(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``line`` with the parsed ``lat_e7`` and ``lon_e7`` columns.

    Invalid lines are dropped, or fail the job if ``strict`` is set.
    """
    is_valid = grid.is_valid_coordinate("latitude", "longitude")
    if strict:
        error_message = concat(lit("not a point: "), to_json(struct(*lines.columns)))
        is_valid = assert_true(is_valid, error_message).isNull()
    passthrough_columns = [name for name in lines.columns if name != "line"]
    valid_rows = lines.selectExpr("*", _PARSED_FIELDS_SQL).where(is_valid)
    return valid_rows.selectExpr(
        *passthrough_columns, "latitude AS lat_e7", "longitude AS lon_e7"
    )


def points_on_globe(df: DataFrame) -> DataFrame:
    """Filter to valid coordinates without deduplicating, for duplicate-insensitive operations."""
    return df.where(grid.is_valid_coordinate())


def valid_fixes(feed: DataFrame, *columns: str) -> DataFrame:
    """Return distinct valid GPS fixes with ``point_id``, ``lat_e7``, ``lon_e7`` and ``columns``.

    Feed rows that share a ``point_id`` are exact duplicates.
    """
    return (
        points_on_globe(feed)
        .select("point_id", "lat_e7", "lon_e7", *columns)
        .distinct()
    )


def valid_pixels(hits: DataFrame) -> DataFrame:
    """Return the level-0 pixel rows whose tile and pixel coordinates are non-null and in range."""
    in_tile = f"px >= 0 AND px < {grid.TILE_SIZE} AND py >= 0 AND py < {grid.TILE_SIZE}"
    return hits.where(grid.is_valid_tile(z="0")).where(in_tile)


def quantize_points(points: DataFrame) -> DataFrame:
    """Add each point's cell, ``lat_q`` and ``lon_q``."""
    return points.withColumns(
        {
            "lat_q": grid.coordinate_to_cell("lat_e7"),
            "lon_q": grid.coordinate_to_cell("lon_e7"),
        }
    )


def assign_tiles(cells: DataFrame) -> DataFrame:
    """Add each cell's level-0 tile, ``tile_x`` and ``tile_y``."""
    return cells.withColumns({"tile_x": grid.tile_column(), "tile_y": grid.tile_row()})


def tile_offsets(cells: DataFrame) -> DataFrame:
    """Add each cell's offset from the top-left corner of its tile, ``shift_x`` and ``shift_y``."""
    offsets = {"shift_x": grid.offset_from_left(), "shift_y": grid.offset_from_top()}
    return cells.withColumns(offsets)


def pixel_positions(offsets: DataFrame) -> DataFrame:
    """Add the pixel at each offset, ``px`` and ``py``."""
    return offsets.withColumns(
        {"px": grid.offset_to_pixel("shift_x"), "py": grid.offset_to_pixel("shift_y")}
    )


def locate_cells(cells: DataFrame) -> DataFrame:
    """Add each cell's level-0 tile, offset and pixel."""
    return pixel_positions(tile_offsets(assign_tiles(cells)))


def locate_points(points: DataFrame) -> DataFrame:
    """Add each point's cell and its level-0 tile, offset and pixel."""
    return locate_cells(quantize_points(points))
