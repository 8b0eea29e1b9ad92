"""Streaming queries that keep tile tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.streaming import StreamingQuery

from trackatlas.operators.codec import IS_VALID_PAYLOAD, inspect_tiles
from trackatlas.operators.lines import split_pixels_and_invalid_lines
from trackatlas.operators.versions import (
    VERSION_ORDER,
    current_tiles,
    look_up_tiles,
    validate_staged_tiles,
)
from trackatlas.plans.loads import compute_changed_tiles
from trackatlas.sources.keyed_table import BatchMarker, KeyedTable
from trackatlas.sources.tile_table import TileTable, as_records
from trackatlas.streaming.runner import Schedule, start_batches


def line_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table for a stream's invalid lines."""
    return KeyedTable(
        spark, path, "source_file string, line string, fault string, copies bigint"
    )


def start_tile_updates(
    lines_df: DataFrame, table: TileTable, quarantine: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Merge a stream of point lines into the stored pyramid, rewriting only the changed tiles."""

    def update_tiles(batch_df: DataFrame, marker: BatchMarker) -> None:
        pixels_df, rejected_df = split_pixels_and_invalid_lines(batch_df)
        quarantine.upsert(rejected_df, batch=marker)
        table.load(as_records(compute_changed_tiles(pixels_df, table)), batch=marker)

    return start_batches(lines_df, update_tiles, schedule)


def published_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of continuously published tiles, each with its ``origin`` and load time."""
    schema = "row_key string, origin string, load_id bigint, loaded_at timestamp, payload binary"
    return KeyedTable(spark, path, schema, ["row_key"])


def seed_published_table(table: KeyedTable, history_df: DataFrame) -> None:
    """Seed a published table with the current, valid tiles from a versioned store."""
    current_df = inspect_tiles(
        current_tiles(history_df), digest=False, keep_payload=True
    ).where(IS_VALID_PAYLOAD)
    table.upsert(current_df.withColumn("origin", lit("store")))


def get_published_versions(table: KeyedTable, tiles_df: DataFrame) -> DataFrame:
    """Return the published version for each key in ``tiles_df`` as the ``held`` column.

    Payloads are not read, and only the requested keys are merged.
    """
    versions_df = look_up_tiles(table, tiles_df, ["loaded_at", "load_id"])
    return versions_df.selectExpr("row_key", f"{VERSION_ORDER} AS held")


def start_publishing(
    staging_df: DataFrame, table: KeyedTable, quarantine: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Publish a stream of staged tiles, upserting only new keys and newer versions."""

    def publish_batch(batch_df: DataFrame, marker: BatchMarker) -> None:
        valid_df, rejected_df = validate_staged_tiles(batch_df)
        quarantine.upsert(rejected_df, batch=marker)
        versions_df = broadcast(get_published_versions(table, valid_df))
        updates_df = valid_df.join(versions_df, "row_key", "left").where(
            f"held IS NULL OR {VERSION_ORDER} > held"
        )
        table.upsert(updates_df.withColumn("origin", lit("staging")), batch=marker)

    return start_batches(staging_df, publish_batch, schedule)
