"""Queries that replay a stored table through a streaming job, restarting it between batches."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackatlas.functions.keys import parse_key
from trackatlas.operators.codec import inspect_tiles
from trackatlas.queries.inputs import read_live_tiles, read_stored_tiles
from trackatlas.sources.scratch import checkpoint, create_output_folder
from trackatlas.sources.tables import read_table, stream_table
from trackatlas.sources.text import stream_point_lines, write_point_lines
from trackatlas.sources.tile_table import TileTable, tile_quarantine
from trackatlas.streaming import feed, tiles
from trackatlas.streaming.bursts import BurstTracker
from trackatlas.streaming.recent import SlidingWindowMap
from trackatlas.streaming.replay import replay
from trackatlas.streaming.runner import Schedule

_ARRIVAL_TIMES = {"gps_feed": "received_at", "tile_staging": "staged_at"}


def _replay_table_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    start_job: Callable[[DataFrame, Schedule], StreamingQuery],
) -> None:
    """Replay a table through a streaming job by writing batches to a landing directory."""
    landing_dir = f"{folder}/inbox"
    schedule = Schedule(f"{folder}/progress")
    replay(
        read_table(spark, data_dir, table_name),
        arrival=f"unix_micros({_ARRIVAL_TIMES[table_name]})",
        deliver=lambda batch: batch.write.mode("append").parquet(landing_dir),
        start_job=lambda: start_job(
            stream_table(spark, landing_dir, table_name), schedule
        ),
    )


def stream_tile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge point files into the stored pyramid as they arrive, quarantining invalid lines."""
    folder = create_output_folder(spark, "drawing")
    landing_dir = f"{folder}/inbox"
    schedule = Schedule(f"{folder}/progress")
    table = TileTable(spark, f"{folder}/table")
    quarantine = tiles.line_quarantine(spark, f"{folder}/quarantine")

    def start_job():
        lines = stream_point_lines(spark, landing_dir)
        return tiles.start_tile_updates(lines, table, quarantine, schedule)

    replay(
        read_table(spark, data_dir, "gps_lines"),
        arrival="file_id",
        deliver=lambda batch: write_point_lines(batch, landing_dir, "append"),
        start_job=start_job,
    )
    return read_stored_tiles(table).select("row_key", "z", "lit", "raster_md5")


def stream_publish_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged tiles as they arrive. Late-arriving tiles never overwrite newer versions."""
    folder = create_output_folder(spark, "publishing")
    table = tiles.published_table(spark, f"{folder}/table")
    quarantine = tile_quarantine(spark, f"{folder}/quarantine")

    def start_job(staging, schedule):
        return tiles.start_publishing(staging, table, quarantine, schedule)

    tiles.seed_published_table(table, read_table(spark, data_dir, "tile_store"))
    _replay_table_as_stream(spark, data_dir, "tile_staging", folder, start_job)
    return table.read().selectExpr(
        "row_key",
        "origin",
        "load_id",
        "loaded_at AS written_at",
        "md5(payload) AS payload_md5",
    )


def stream_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the distinct cells in the feed, with their first and last message."""
    folder = create_output_folder(spark, "cells")
    table = feed.cell_table(spark, f"{folder}/table")

    def start_job(fixes, schedule):
        return feed.start_cell_tracking(fixes, table, schedule)

    _replay_table_as_stream(spark, data_dir, "gps_feed", folder, start_job)
    return table.read().drop("version")


def stream_tile_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixes, devices and pixels per tile and hour, quarantining late or misdated fixes."""
    folder = create_output_folder(spark, "activity")
    table = feed.activity_table(spark, f"{folder}/table")
    quarantine = feed.untimely_fixes_table(spark, f"{folder}/untimely")

    def start_job(fixes, schedule):
        return feed.start_activity_counts(fixes, table, quarantine, schedule)

    _replay_table_as_stream(spark, data_dir, "gps_feed", folder, start_job)
    return table.read().drop("version")


def stream_new_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of feed pixels missing from the map, with the first observation of each."""
    folder = create_output_folder(spark, "discovery")
    table = feed.discovery_table(spark, f"{folder}/table")
    existing_tiles = checkpoint(read_live_tiles(spark, data_dir, level=0))

    def start_job(fixes, schedule):
        return feed.start_discovery(fixes, existing_tiles, table, schedule)

    _replay_table_as_stream(spark, data_dir, "gps_feed", folder, start_job)
    return table.read().drop("version")


def stream_recent_map(
    spark: SparkSession, data_dir: str, window_duration: timedelta = timedelta(days=7)
) -> DataFrame:
    """Maintain a sliding-window pyramid of the feed, expiring pixels after ``window_duration``."""
    folder = create_output_folder(spark, "recent")
    window_map = SlidingWindowMap(spark, f"{folder}/map", window_duration)
    _replay_table_as_stream(spark, data_dir, "gps_feed", folder, window_map.start)
    stored_tiles = inspect_tiles(window_map.tiles.read()).withColumns(parse_key())
    return stored_tiles.select("row_key", "z", "lit", "raster_md5", "last_fixed_at")


def stream_redraw_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request one redraw per tile and burst of fixes, using a ten-minute session gap."""
    folder = create_output_folder(spark, "bursts")
    tracker = BurstTracker(spark, f"{folder}/tables")
    _replay_table_as_stream(spark, data_dir, "gps_feed", folder, tracker.start)
    tracker.request_open_bursts()
    return tracker.requests.read().drop("is_open", "version")
