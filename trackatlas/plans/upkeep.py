"""Tile store maintenance jobs: repair, restore, roll back, compact, renumber and erase."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from trackatlas.functions.grid import LAST_ROW, TILE_XY_COLUMNS
from trackatlas.functions.keys import STORE_KEY_COLUMNS
from trackatlas.operators.areas import is_valid_area, filter_valid_areas
from trackatlas.operators.blocks import explode_tile_pixels
from trackatlas.operators.boxes import bounding_boxes, erase_boxes
from trackatlas.operators.changes import overlay_versions, plan_repair
from trackatlas.operators.codec import (
    compress_tiles,
    inspect_tiles,
    decode_valid_tiles,
    repartition_evenly,
)
from trackatlas.operators.joins import lookup_join
from trackatlas.operators.pyramid import pyramid_tiles
from trackatlas.operators.versions import (
    VERSION_ORDER,
    current_tiles,
    current_versions,
    distinct_versions,
    filter_map_tiles,
    get_latest_valid_tiles,
    filter_by_tile_keys,
)
from trackatlas.plans.loads import overwrite_from_store
from trackatlas.sources.scratch import checkpoint
from trackatlas.sources.tables import write_table
from trackatlas.sources.tile_table import TileTable, as_records


def repair_pyramid(table: TileTable) -> DataFrame:
    """Reconcile the coarse levels with level 0, changing only incorrect tiles in a single commit.

    Returns the ``outcome`` for each ``row_key`` above level 0.
    """
    plan = checkpoint(plan_repair(decode_valid_tiles(filter_map_tiles(table.read()))))
    upserts = plan.where("outcome IN ('inserted', 'replaced')")
    records = as_records(compress_tiles(repartition_evenly(upserts), digest=False))
    table.load(records, deletes=as_records(plan.where("outcome = 'deleted'")))
    return plan.drop("blocks")


def restore_damaged_tiles(table: TileTable, history: DataFrame) -> DataFrame:
    """Restore each tile whose latest version is corrupt to its latest valid version in ``history``.

    Returns each map tile's ``outcome``, selected version and number of ``skipped`` versions.
    """
    latest_valid = checkpoint(
        get_latest_valid_tiles(
            history, lambda tiles: inspect_tiles(tiles, keep_payload=True)
        )
    )
    metadata = broadcast(
        latest_valid.selectExpr(
            "row_key", f"{VERSION_ORDER} AS chosen", "lit", "raster_md5"
        )
    )
    report = checkpoint(
        distinct_versions(filter_map_tiles(history).drop("payload"))
        .join(metadata, "row_key", "left")
        .groupBy(
            "row_key", col("chosen.load_id").alias("chosen_load"), "lit", "raster_md5"
        )
        .agg(expr(f"count_if(chosen IS NULL OR {VERSION_ORDER} > chosen) AS skipped"))
        .selectExpr(
            "row_key",
            """CASE WHEN chosen_load IS NULL THEN 'lost'
                    WHEN skipped = 0 THEN 'intact'
                    ELSE 'restored' END AS outcome""",
            "skipped",
            "chosen_load AS load_id",
            "lit",
            "raster_md5",
        )
    )
    table.upsert(
        filter_by_tile_keys(latest_valid, report.where("outcome = 'restored'"))
    )
    return report


def recover_overwritten_pixels(history: DataFrame, new_table: TileTable) -> DataFrame:
    """Load the overlay of all valid versions of each map tile, and return the loaded tiles."""
    overlaid = checkpoint(compress_tiles(overlay_versions(history)))
    new_table.load(as_records(overlaid))
    return overlaid


def compact_store(history: DataFrame, path: str) -> DataFrame:
    """Write only the current version of each store key, sorted by key.

    Returns the written rows with the ``dropped_rows`` and ``freed_bytes`` for each key.
    """
    current = checkpoint(current_versions(history))
    written = write_table(
        current.repartitionByRange(*STORE_KEY_COLUMNS).sortWithinPartitions(
            *STORE_KEY_COLUMNS
        ),
        path,
    )
    stats_before = history.groupBy(*STORE_KEY_COLUMNS).agg(
        expr("count(*) AS old_rows"),
        expr("sum(coalesce(length(payload), 0)) AS old_bytes"),
    )
    return written.join(stats_before, list(STORE_KEY_COLUMNS)).selectExpr(
        *written.columns,
        "old_rows - 1 AS dropped_rows",
        "old_bytes - coalesce(length(payload), 0) AS freed_bytes",
    )


def _filter_loads_before(history: DataFrame, cutoff: datetime) -> DataFrame:
    excluded_loads = (
        history.where(col("loaded_at") >= cutoff).select("load_id").distinct()
    )
    return lookup_join(history, excluded_loads, ["load_id"], "left_anti").select(
        *history.columns
    )


def roll_back_table(table: TileTable, cutoff: datetime) -> None:
    """Roll back, in a single commit, every load that wrote any row at or after ``cutoff``.

    Versions overwritten by those loads are restored. Tiles deleted by a repair stay deleted.
    """
    overwrite_from_store(table, _filter_loads_before(table.history(), cutoff))


def roll_back_store(history: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Write a copy of the store, excluding loads that wrote any row at or after ``cutoff``.

    Returns each store key's ``outcome``, new current version and number of ``undone`` versions.
    """
    written = write_table(_filter_loads_before(history, cutoff), path)

    def aggregate_versions(store: DataFrame, *agg_exprs: str) -> DataFrame:
        versions = store.select(*STORE_KEY_COLUMNS, "load_id", "loaded_at").distinct()
        return versions.groupBy(*STORE_KEY_COLUMNS).agg(*map(expr, agg_exprs))

    before = aggregate_versions(
        history,
        "count(*) AS old_versions",
        f"max_by(load_id, {VERSION_ORDER}) AS old_load",
    )
    after = aggregate_versions(written, "count(*) AS versions").join(
        current_versions(written), list(STORE_KEY_COLUMNS)
    )
    return before.join(after, list(STORE_KEY_COLUMNS), "left").selectExpr(
        *STORE_KEY_COLUMNS,
        """CASE WHEN load_id IS NULL THEN 'removed'
                WHEN load_id = old_load THEN 'kept'
                ELSE 'reverted' END AS outcome""",
        "load_id",
        "payload",
        "old_versions - coalesce(versions, 0) AS undone",
    )


def renumber_rows(
    history: DataFrame, new_table: TileTable, quarantine_path: str
) -> DataFrame:
    """Rebuild the map in a new table with level-0 rows 0 to 179 instead of 1 to 180.

    The shift changes which rows share a parent, so every coarse level is rebuilt. Rows that cover
    only the exact poles are out of range; their tiles are written to ``quarantine_path`` and
    returned.
    """
    base_tiles = checkpoint(
        decode_valid_tiles(current_tiles(history, level=0), keep_payload=True)
    )
    is_pole_row = col("tile_y").isin(0, LAST_ROW)
    shifted_tiles = base_tiles.where(~is_pole_row).withColumn(
        "tile_y", expr("tile_y - 1")
    )
    tiles = pyramid_tiles(explode_tile_pixels(shifted_tiles, TILE_XY_COLUMNS))
    new_table.load(as_records(compress_tiles(tiles, digest=False)))
    return write_table(
        base_tiles.where(is_pole_row).select("row_key", "lit", "payload"),
        quarantine_path,
    )


def erase_private_areas(
    history: DataFrame, areas: DataFrame, new_table: TileTable, quarantine_path: str
) -> DataFrame:
    """Copy the live tiles to a new table, masking the bounding box of each private area.

    Nothing else is copied, because older versions would still expose the erased pixels.
    Invalid private areas are written to ``quarantine_path`` for manual correction.
    Returns the number of ``erased`` and remaining ``lit`` pixels for each live tile.
    """
    write_table(
        areas.where("kind = 'private'").where(~is_valid_area()), quarantine_path
    )
    live_tiles = checkpoint(
        decode_valid_tiles(current_tiles(history), keep_payload=True)
    )
    masked_tiles = erase_boxes(
        live_tiles, bounding_boxes(filter_valid_areas(areas, "private"))
    )
    updates = compress_tiles(masked_tiles, digest=False).selectExpr(
        "row_key", "erased", "payload AS new_payload"
    )
    merged_tiles = checkpoint(
        live_tiles.join(updates.hint("merge"), "row_key", "left").selectExpr(
            *STORE_KEY_COLUMNS,
            "z",
            "load_id",
            "loaded_at",
            "coalesce(erased, 0) AS erased",
            "lit - coalesce(erased, 0) AS lit",
            "coalesce(new_payload, payload) AS payload",
        )
    )
    new_table.replace(merged_tiles.where("lit > 0"))
    return merged_tiles.select("row_key", "z", "erased", "lit")
