"""Full builds and incremental loads of the tile store."""

from pyspark.sql import DataFrame, SparkSession

from trackatlas import cli
from trackatlas.functions.grid import ADDRESS_COLUMNS
from trackatlas.functions.keys import STORE_KEY_COLUMNS
from trackatlas.operators.codec import inspect_tiles
from trackatlas.operators.points import points_on_globe
from trackatlas.plans import loads
from trackatlas.plans.build import build_level_by_level
from trackatlas.queries.inputs import (
    read_valid_points,
    read_live_records,
    write_point_files,
    read_stored_tiles,
    copy_tile_store,
)
from trackatlas.sources.scratch import create_output_folder
from trackatlas.sources.tables import read_table
from trackatlas.sources.tile_table import (
    TileTable,
    read_ranked_levels,
    staging_table,
    tile_quarantine,
    write_levels,
)


def _run_lenient_build(table: TileTable, data_dir: str, folder: str) -> None:
    paths = {
        "input": write_point_files(table.spark, data_dir, folder),
        "staging": f"{folder}/staging",
        "table": table.path,
        "quarantine": f"{folder}/quarantine",
    }
    cli.main(
        ["build", *(f"--{name}={path}" for name, path in paths.items())], table.spark
    )


def build_tile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine levels of the tile store from point files, using the CLI.

    Invalid lines are quarantined. The result describes each record as read back from the table.
    """
    folder = create_output_folder(spark, "build")
    table = TileTable(spark, f"{folder}/table")
    _run_lenient_build(table, data_dir, folder)
    return read_stored_tiles(table).select(
        *STORE_KEY_COLUMNS, *ADDRESS_COLUMNS, "lit", "raster_md5"
    )


def reload_tile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tiles and upsert them into an existing store, leaving other records unchanged."""
    folder = create_output_folder(spark, "reload")
    table = copy_tile_store(spark, data_dir, folder)
    start_version = table.version()
    _run_lenient_build(table, data_dir, folder)
    outcomes = inspect_tiles(loads.outcomes_since(table, start_version))
    return outcomes.select(*STORE_KEY_COLUMNS, "outcome", "lit", "raster_md5")


def resume_tile_build(
    spark: SparkSession, data_dir: str, stop_level: int = 4
) -> DataFrame:
    """Simulate a restart: stop a build before it publishes ``stop_level``, then resume it.

    The second run receives only the paths. ``published_run`` shows which run published each tile.
    """
    folder = create_output_folder(spark, "resume")
    paths = (
        write_point_files(spark, data_dir, folder),
        f"{folder}/staging",
        f"{folder}/quarantine",
    )
    table = TileTable(spark, f"{folder}/table")
    build_level_by_level(table, *paths, stop_before_level=stop_level)
    build_level_by_level(table, *paths)
    return read_stored_tiles(table).selectExpr(
        "row_key", "z", "CAST(load_id AS INT) AS published_run", "lit", "raster_md5"
    )


def write_tile_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the live tiles for a bulk load, as one folder of globally sorted records per level."""
    path = f"{create_output_folder(spark, 'levels')}/levels"
    write_levels(read_live_records(spark, data_dir, keep_payload=True), path)
    return read_ranked_levels(spark, path).selectExpr(
        "row_key",
        "z",
        "col_family",
        "qualifier",
        "key_rank",
        "md5(payload) AS payload_md5",
    )


def publish_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged tiles: quarantine invalid rows and upsert the latest valid row per key."""
    folder = create_output_folder(spark, "publish")
    table = copy_tile_store(spark, data_dir, folder)
    start_version = table.version()
    staging = read_table(spark, data_dir, "tile_staging")
    loads.publish_tiles(table, staging, tile_quarantine(spark, f"{folder}/quarantine"))
    outcomes = loads.outcomes_since(table, start_version)
    return outcomes.selectExpr(
        *STORE_KEY_COLUMNS, "outcome", "load_id", "md5(payload) AS payload_md5"
    )


def finish_stopped_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the missing coarse tiles of each interrupted load from its own level-0 tiles."""
    staging = staging_table(spark, f"{create_output_folder(spark, 'finish')}/staging")
    staging.upsert(
        read_table(spark, data_dir, "tile_staging").dropDuplicates(staging.key)
    )
    built_tiles = loads.finish_stopped_loads(staging)
    return built_tiles.select("load_id", "row_key", "z", "lit", "raster_md5")


def merge_points_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the store, keeping existing pixels and rewriting only changed tiles."""
    table = copy_tile_store(spark, data_dir, create_output_folder(spark, "merge"))
    changes = loads.merge_points(
        table, points_on_globe(read_table(spark, data_dir, "gps_feed"))
    )
    tiles = read_stored_tiles(table).join(changes, "row_key", "left")
    return tiles.selectExpr(
        "row_key",
        "z",
        "IF(added IS NULL, 'kept', IF(was_live, 'updated', 'inserted')) AS outcome",
        "coalesce(added, 0) AS added",
        "lit",
        "raster_md5",
    )


def retract_withdrawn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tile replacements and deletions needed to remove withdrawn files from the map.

    A pixel stays lit as long as any remaining file covers it.
    """
    replacements, deletions = loads.write_retraction(
        read_valid_points(spark, data_dir),
        read_table(spark, data_dir, "gps_files"),
        create_output_folder(spark, "retract"),
    )
    changes = replacements.unionByName(deletions, allowMissingColumns=True)
    return changes.selectExpr(
        "row_key", "z", "lost", "coalesce(lit, 0) AS lit", "raster_md5"
    )
