"""Jobs that load new tiles or points into an existing map, or retract withdrawn data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, struct, when

from trackatlas.functions.grid import ADDRESS_COLUMNS, TILE_XY_COLUMNS
from trackatlas.functions.keys import (
    STORE_KEY_COLUMNS,
    is_valid_key,
    parse_key,
    tile_key,
)
from trackatlas.operators.blocks import (
    group_blocks_by_tile,
    pack_pixels,
    explode_tile_pixels,
    unpack_blocks,
)
from trackatlas.operators.codec import (
    compress_tiles,
    overlay_blocks,
    decode_valid_tiles,
)
from trackatlas.operators.coverage import retract_files
from trackatlas.operators.points import locate_points
from trackatlas.operators.pyramid import (
    coarsen,
    expand_tiles,
    pyramid_addresses,
    pyramid_tiles,
)
from trackatlas.operators.versions import (
    current_versions,
    look_up_tiles,
    filter_map_tiles,
    validate_staged_tiles,
)
from trackatlas.sources.keyed_table import KeyedTable
from trackatlas.sources.scratch import checkpoint
from trackatlas.sources.tables import write_table
from trackatlas.sources.tile_table import TileTable, as_records


def import_store(store: DataFrame, path: str) -> TileTable:
    """Upsert the latest version of each record in a versioned store into a tile table."""
    table = TileTable(store.sparkSession, path)
    table.upsert(current_versions(store))
    return table


def overwrite_from_store(table: TileTable, store: DataFrame) -> None:
    """Overwrite a table's contents and history with a versioned store in one commit."""
    current = checkpoint(current_versions(store))
    join_keys = [*STORE_KEY_COLUMNS, "load_id"]
    table.replace(
        current, earlier=store.join(current.select(*join_keys), join_keys, "left_anti")
    )


def outcomes_since(table: TileTable, version: int) -> DataFrame:
    """Add each record's ``outcome`` since ``version``: ``inserted``, ``replaced`` or ``kept``."""
    previous_keys = table.read(version).selectExpr(
        *STORE_KEY_COLUMNS, "true AS existed"
    )
    outcome = (
        when(col("version") <= version, "kept")
        .when(col("existed"), "replaced")
        .otherwise("inserted")
    )
    joined = table.read().join(previous_keys, list(STORE_KEY_COLUMNS), "left")
    return joined.withColumn("outcome", outcome).drop("existed")


def publish_tiles(table: TileTable, staging: DataFrame, quarantine: KeyedTable) -> None:
    """Upsert the latest valid staged row per key, and quarantine the rejected rows.

    Both steps upsert rows derived only from ``staging``, so the job is idempotent.
    """
    accepted, rejected = validate_staged_tiles(staging)
    quarantine.upsert(rejected)
    table.upsert(accepted)


def compute_changed_tiles(pixels: DataFrame, table: TileTable) -> DataFrame:
    """Compute the tiles changed by merging the pyramid of distinct level-0 pixels into a table.

    Returns ``row_key``, ``was_live``, ``added`` and the new ``payload``. Stored tiles with no input
    pixel are neither shuffled nor decoded, and distant ones are pruned from the scan. Finding the
    affected tiles takes a second scan of ``pixels``.
    """
    affected_keys = pyramid_addresses(pixels).select(tile_key().alias("row_key"))
    stored_tiles = filter_map_tiles(look_up_tiles(table, affected_keys)).select(
        *ADDRESS_COLUMNS, "payload"
    )
    joined = pyramid_tiles(pixels).join(
        stored_tiles.hint("merge"), list(ADDRESS_COLUMNS), "left"
    )
    return overlay_blocks(joined.drop(*ADDRESS_COLUMNS))


def merge_points(table: TileTable, points: DataFrame) -> DataFrame:
    """Merge points into the stored pyramid, rewriting only the tiles that gain a pixel.

    Returns the ``row_key``, ``was_live`` flag and ``added`` pixel count of each changed tile.
    """
    pixels = unpack_blocks(
        checkpoint(pack_pixels(locate_points(points), TILE_XY_COLUMNS))
    )
    changed_tiles = checkpoint(compute_changed_tiles(pixels, table))
    table.load(as_records(changed_tiles))
    return changed_tiles.drop("payload")


def finish_stopped_loads(staging: KeyedTable) -> DataFrame:
    """Backfill each load's pyramid from its own level-0 tiles, and return the added tiles.

    Missing tiles are identified by address alone, so only their source pixels are shuffled. Each
    new tile takes the latest ``staged_at`` of its sources, so it never supersedes a later load.
    """
    staged_tiles = staging.read().where(is_valid_key()).withColumns(parse_key())
    decoded = decode_valid_tiles(
        staged_tiles.select("load_id", "staged_at", *ADDRESS_COLUMNS, "payload")
    )
    valid_tiles = checkpoint(
        decoded.withColumn("blocks", expr("IF(z = 0, blocks, NULL)"))
    )
    base_tiles = valid_tiles.where("z = 0")
    missing_levels = (
        expand_tiles(
            base_tiles.select(
                "load_id", *TILE_XY_COLUMNS, struct(*TILE_XY_COLUMNS).alias("source")
            )
        )
        .join(valid_tiles, ["load_id", *ADDRESS_COLUMNS], "left_anti")
        .groupBy("load_id", "source.tile_x", "source.tile_y")
        .agg(expr("collect_list(z) AS levels"))
    )
    source_tiles = base_tiles.join(
        missing_levels, ["load_id", *TILE_XY_COLUMNS]
    ).withColumn("z", explode("levels"))
    pixels = coarsen(
        explode_tile_pixels(source_tiles, ["load_id", "staged_at", *ADDRESS_COLUMNS]),
        "z",
    )
    max_staged_at = expr("max(staged_at) AS staged_at")
    blocks = pack_pixels(pixels, ["load_id", *ADDRESS_COLUMNS], max_staged_at)
    backfilled_tiles = checkpoint(
        compress_tiles(group_blocks_by_tile(blocks, max_staged_at, by=["load_id"]))
    )
    staging.upsert(backfilled_tiles)
    return backfilled_tiles


def write_retraction(
    points: DataFrame, files: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the tile ``replacements`` and ``deletions`` that retract withdrawn files from the map."""
    changed_tiles = checkpoint(retract_files(points, files).drop(*TILE_XY_COLUMNS))
    replacements = compress_tiles(changed_tiles.where("size(blocks) > 0"))
    deletions = changed_tiles.where("size(blocks) = 0").drop("blocks")
    return (
        write_table(replacements, f"{path}/replacements"),
        write_table(deletions, f"{path}/deletions"),
    )
