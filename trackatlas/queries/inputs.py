"""Input helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from trackatlas.operators.blocks import distinct_ground_pixels
from trackatlas.operators.codec import (
    IS_VALID_PAYLOAD,
    inspect_tiles,
    decode_valid_tiles,
)
from trackatlas.operators.points import parse_points, valid_fixes, valid_pixels
from trackatlas.operators.versions import current_tiles, filter_map_tiles
from trackatlas.plans.loads import import_store
from trackatlas.sources.tables import read_table
from trackatlas.sources.text import write_point_lines
from trackatlas.sources.tile_table import TileTable


def read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one point per valid line of ``gps_lines``."""
    return parse_points(read_table(spark, data_dir, "gps_lines"))


def write_point_files(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write ``gps_lines`` unchanged as text files under ``folder`` and return the output path."""
    return write_point_lines(
        read_table(spark, data_dir, "gps_lines"), f"{folder}/points"
    )


def read_valid_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated fixes of ``gps_feed`` with their device ID and timestamp."""
    return valid_fixes(read_table(spark, data_dir, "gps_feed"), "device_id", "fixed_at")


def read_pixel_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``base_pixels``."""
    return valid_pixels(read_table(spark, data_dir, "base_pixels"))


def read_ground_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct lit ground pixels from ``base_pixels``."""
    return distinct_ground_pixels(read_pixel_hits(spark, data_dir))


def read_live_tiles(
    spark: SparkSession, data_dir: str, level: int | None = None
) -> DataFrame:
    """Read the live tiles of ``tile_store``, decoded into blocks."""
    return decode_valid_tiles(
        current_tiles(read_table(spark, data_dir, "tile_store"), level)
    )


def read_live_records(
    spark: SparkSession, data_dir: str, keep_payload: bool = False
) -> DataFrame:
    """Read the validated live tiles of ``tile_store`` with pixel counts but no decoded blocks."""
    current = current_tiles(read_table(spark, data_dir, "tile_store"))
    return inspect_tiles(current, digest=False, keep_payload=keep_payload).where(
        IS_VALID_PAYLOAD
    )


def copy_tile_store(spark: SparkSession, data_dir: str, folder: str) -> TileTable:
    """Copy the current state of ``tile_store`` to a writable tile table under ``folder``."""
    return import_store(read_table(spark, data_dir, "tile_store"), f"{folder}/table")


def read_stored_tiles(table: TileTable) -> DataFrame:
    """Read a table's live tiles, computing ``lit`` and ``raster_md5`` from the stored payloads."""
    return inspect_tiles(filter_map_tiles(table.read())).where(IS_VALID_PAYLOAD)
