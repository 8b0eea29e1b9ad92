"""Validation, repair and maintenance queries for the tile store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trackatlas.functions.grid import ADDRESS_COLUMNS
from trackatlas.functions.keys import STORE_KEY_COLUMNS
from trackatlas.operators import changes, versions
from trackatlas.operators.codec import decompress_tiles, inspect_tiles
from trackatlas.plans import upkeep
from trackatlas.queries.inputs import (
    read_live_tiles,
    read_stored_tiles,
    copy_tile_store,
)
from trackatlas.sources.scratch import create_output_folder
from trackatlas.sources.tables import read_table
from trackatlas.sources.tile_table import TileTable

ROLLBACK_CUTOFF = datetime(2024, 3, 20, tzinfo=UTC)


def parse_tile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row key into its tile address, parent and quadrant, or flag it as malformed."""
    return versions.describe_keys(read_table(spark, data_dir, "tile_store"))


def audit_tile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored tile version and report any validation errors."""
    return versions.audit_versions(read_table(spark, data_dir, "tile_store"))


def check_pyramid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parent tile with its children; partial loads leave them inconsistent."""
    return changes.compare_with_children(read_live_tiles(spark, data_dir))


def diff_staged_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the pixels that publishing the latest valid staged tiles would add and remove."""
    staged = versions.staged_as_versions(read_table(spark, data_dir, "tile_staging"))
    latest_staged = versions.get_latest_valid_tiles(staged, decompress_tiles)
    diff_df = changes.diff_tiles(latest_staged, read_live_tiles(spark, data_dir))
    return diff_df.select(
        "row_key", "z", "load_id", "gained", "lost", "common", "verdict"
    )


def tile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective interval and the pixels added and removed per valid tile version."""
    return changes.tile_history(read_table(spark, data_dir, "tile_store"))


def repair_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile levels 1 to 8 with level 0, updating only the inconsistent tiles."""
    table = copy_tile_store(spark, data_dir, create_output_folder(spark, "repair"))
    outcomes = upkeep.repair_pyramid(table)
    stored_tiles = inspect_tiles(versions.filter_map_tiles(table.read()).where("z > 0"))
    return outcomes.join(stored_tiles, ["row_key", "z"], "left").selectExpr(
        "row_key", "z", "outcome", "coalesce(lit, 0) AS lit", "raster_md5"
    )


def compact_tile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with only its current versions, and report the rows and bytes saved."""
    path = f"{create_output_folder(spark, 'compact')}/store"
    compacted = upkeep.compact_store(read_table(spark, data_dir, "tile_store"), path)
    return compacted.selectExpr(
        *STORE_KEY_COLUMNS,
        "load_id",
        "loaded_at",
        "md5(payload) AS payload_md5",
        "dropped_rows",
        "freed_bytes",
    )


def roll_back_tile_store(
    spark: SparkSession, data_dir: str, cutoff: datetime = ROLLBACK_CUTOFF
) -> DataFrame:
    """Fully roll back every load that wrote at or after ``cutoff``, restoring prior versions."""
    path = f"{create_output_folder(spark, 'rollback')}/store"
    outcomes = upkeep.roll_back_store(
        read_table(spark, data_dir, "tile_store"), cutoff, path
    )
    return outcomes.selectExpr(
        *STORE_KEY_COLUMNS,
        "outcome",
        "load_id",
        "md5(payload) AS payload_md5",
        "undone",
    )


def restore_damaged_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each corrupt tile with its latest valid version, and report unrecoverable tiles."""
    table = copy_tile_store(spark, data_dir, create_output_folder(spark, "restore"))
    return upkeep.restore_damaged_tiles(
        table, read_table(spark, data_dir, "tile_store")
    )


def union_tile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all valid versions of each tile to recover pixels overwritten by regional loads."""
    table = TileTable(spark, f"{create_output_folder(spark, 'overlay')}/table")
    tiles = upkeep.recover_overwritten_pixels(
        read_table(spark, data_dir, "tile_store"), table
    )
    return tiles.select("row_key", "z", "versions", "lit", "raster_md5", "recovered")


def regenerate_corrected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the map in a new table with tile rows indexed from 0, not 1, at the north pole."""
    output_dir = create_output_folder(spark, "renumber")
    table = TileTable(spark, f"{output_dir}/table")
    upkeep.renumber_rows(
        read_table(spark, data_dir, "tile_store"), table, f"{output_dir}/set_aside"
    )
    return read_stored_tiles(table).select(
        "row_key", *ADDRESS_COLUMNS, "lit", "raster_md5"
    )


def erase_private_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store with the bounding box of each private area cleared at every level."""
    output_dir = create_output_folder(spark, "erase")
    table = TileTable(spark, f"{output_dir}/table")
    store, areas = (
        read_table(spark, data_dir, name) for name in ("tile_store", "map_areas")
    )
    tiles = upkeep.erase_private_areas(
        store, areas, table, f"{output_dir}/unusable_areas"
    )
    return tiles.join(
        read_stored_tiles(table).select("row_key", "raster_md5"), "row_key", "left"
    )
