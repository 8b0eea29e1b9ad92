"""Individual pipeline steps that convert raw text to points, cells and pixels."""

from pyspark.sql import DataFrame, SparkSession

from trackatlas.functions.grid import CELL_COLUMNS, TILE_XY_COLUMNS
from trackatlas.functions.keys import tile_key
from trackatlas.operators import cells, points
from trackatlas.operators.lines import validate_files
from trackatlas.plans.ingest import ingest_lines
from trackatlas.queries.inputs import read_valid_points, write_point_files
from trackatlas.sources.scratch import create_output_folder
from trackatlas.sources.tables import read_table
from trackatlas.sources.text import read_point_lines


def scan_point_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read point files as raw text lines, including blank and malformed ones."""
    folder = write_point_files(spark, data_dir, create_output_folder(spark, "scan"))
    return read_point_lines(spark, folder).select("line")


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latitude and longitude of every valid line."""
    return read_valid_points(spark, data_dir)


def ingest_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines to a typed table and quarantine the rest with their rejection reason.

    Invalid lines never fail the job. Returns the union of both outputs, with one row per line.
    """
    lines = read_table(spark, data_dir, "gps_lines")
    valid_points, quarantine = ingest_lines(
        lines, f"{create_output_folder(spark, 'ingest')}/lines"
    )
    return valid_points.unionByName(quarantine.drop("line"), allowMissingColumns=True)


def validate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files a strict build would accept, and the first invalid line of the others."""
    lines = read_table(spark, data_dir, "gps_lines")
    return validate_files(lines, read_table(spark, data_dir, "gps_files"))


def quantize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each point to the 0.0001-degree grid, truncating toward zero."""
    return points.quantize_points(read_valid_points(spark, data_dir)).select(
        "file_id", "line_no", *CELL_COLUMNS
    )


def distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct grid cells that contain a point."""
    return cells.distinct_cells(read_valid_points(spark, data_dir))


def assign_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each occupied cell to its one-degree tile."""
    return points.assign_tiles(distinct_cells(spark, data_dir))


def tile_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each occupied cell's offset (0 to 1) from the top-left corner of its tile."""
    return points.tile_offsets(distinct_cells(spark, data_dir))


def pixel_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each occupied cell's pixel coordinates within its tile."""
    return points.pixel_positions(tile_offsets(spark, data_dir)).select(
        *CELL_COLUMNS, "px", "py"
    )


def locate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell, tile, tile key, offset and pixel of each valid fix in the feed."""
    located = points.locate_points(
        points.valid_fixes(read_table(spark, data_dir, "gps_feed"))
    )
    key = tile_key(z="0").alias("tile_key")
    return located.select(
        "point_id",
        *CELL_COLUMNS,
        *TILE_XY_COLUMNS,
        key,
        "shift_x",
        "shift_y",
        "px",
        "py",
    )
