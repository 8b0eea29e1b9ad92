"""Streaming jobs that track occupied cells, new pixels and hourly counts from the live feed.

None uses a watermark, so late fixes are never dropped. Fixes are aggregated map-side before any
shuffle, so a stuck receiver or a hot tile does not cause reducer skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from trackatlas.functions.grid import CELL_COLUMNS, PIXEL_COLUMNS, TILE_XY_COLUMNS
from trackatlas.operators.matching import flag_lit_pixels
from trackatlas.operators.points import locate_points, points_on_globe, quantize_points
from trackatlas.sources.keyed_table import BatchMarker, KeyedTable
from trackatlas.sources.scratch import checkpoint
from trackatlas.sources.tables import SCHEMAS
from trackatlas.streaming.ledger import BitmapStateStore, period_start
from trackatlas.streaming.runner import Schedule, start_batches, start_upserts

_HOUR_SECONDS = 3600
_IS_TIMELY = (
    "coalesce(unix_micros(received_at) - unix_micros(fixed_at) "
    f"BETWEEN 0 AND {_HOUR_SECONDS * 1_000_000}, false)"
)

# Index pixels in block-major order, so a track through a block needs only one state store row.
_PIXEL_INDEX = (
    "BIGINT(((py >> 3) << 14) + ((px >> 3) << 6) + ((py & 7) << 3) + (px & 7))"
)
_DISTINCT_MEASURES = {"fixes": "point_id", "devices": "device_id", "lit": _PIXEL_INDEX}


def cell_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of occupied cells."""
    schema = "lat_q bigint, lon_q bigint, first_received_at timestamp, last_received_at timestamp"
    return KeyedTable(spark, path, schema, CELL_COLUMNS)


def start_cell_tracking(
    feed: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Track when each cell was first and last seen, including late-arriving fixes."""
    cells = (
        quantize_points(points_on_globe(feed))
        .groupBy(*CELL_COLUMNS)
        .agg(
            expr("min(received_at) AS first_received_at"),
            expr("max(received_at) AS last_received_at"),
        )
    )
    return start_upserts(cells, table, schedule)


def discovery_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of discovered pixels that are missing from the tile store."""
    schema = (
        "tile_x int, tile_y int, px int, py int, "
        "point_id bigint, device_id bigint, received_at timestamp"
    )
    return KeyedTable(spark, path, schema, PIXEL_COLUMNS)


def start_discovery(
    feed: DataFrame, base_tiles: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Track the earliest fix for each pixel that is unset in the decompressed level-0 tiles.

    An earlier fix that arrives late replaces the one already recorded.
    """

    def process_batch(fixes: DataFrame, batch: BatchMarker) -> None:
        first_fix = expr("min(struct(received_at, point_id, device_id)) AS first_fix")
        pixels = checkpoint(locate_points(fixes).groupBy(*PIXEL_COLUMNS).agg(first_fix))
        affected_tiles = broadcast(pixels.select(*TILE_XY_COLUMNS).distinct())

        def filter_to_affected_tiles(df: DataFrame) -> DataFrame:
            return df.join(affected_tiles, list(TILE_XY_COLUMNS), "left_semi")

        flagged = flag_lit_pixels(
            pixels.withColumn("z", lit(0)), filter_to_affected_tiles(base_tiles)
        )
        existing = table.read(pick_keys=filter_to_affected_tiles).selectExpr(
            *PIXEL_COLUMNS, "struct(received_at, point_id, device_id) AS reported"
        )
        joined = flagged.where("NOT shown").join(existing, list(PIXEL_COLUMNS), "left")
        updates = joined.where("reported IS NULL OR first_fix < reported")
        table.upsert(updates.select(*PIXEL_COLUMNS, "first_fix.*"), batch=batch)

    return start_batches(points_on_globe(feed), process_batch, schedule)


def activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly counts per level-0 tile."""
    schema = "tile_x int, tile_y int, hour_start timestamp, fixes bigint, devices bigint, lit bigint"
    return KeyedTable(spark, path, schema, [*TILE_XY_COLUMNS, "hour_start"])


def untimely_fixes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table for fixes that were received late or have clock skew."""
    return KeyedTable(spark, path, SCHEMAS["gps_feed"], ["point_id"])


def start_activity_counts(
    feed: DataFrame, table: KeyedTable, untimely: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Count distinct fixes, devices and pixels per tile and UTC hour; quarantine untimely fixes.

    A fix is timely if ``received_at`` is within one hour after ``fixed_at``, regardless of
    processing time. Counted values are tracked in a state store under the table's path.
    """
    state_store = BitmapStateStore(table.spark, f"{table.path}/ledger")
    increment_exprs = [
        expr(f"sum(IF(measure = '{name}', news, 0)) AS new_{name}")
        for name in _DISTINCT_MEASURES
    ]
    total_exprs = [
        f"new_{name} + coalesce({name}, 0) AS {name}" for name in _DISTINCT_MEASURES
    ]

    def process_batch(fixes: DataFrame, batch: BatchMarker) -> None:
        untimely.upsert(fixes.where(f"NOT {_IS_TIMELY}").distinct(), batch=batch)
        timely = locate_points(fixes.where(_IS_TIMELY))
        unseen, min_period = state_store.unseen(
            timely, period_start("fixed_at", _HOUR_SECONDS), _DISTINCT_MEASURES
        )
        if min_period is not None:
            unseen_by_hour = unseen.groupBy(
                *TILE_XY_COLUMNS, timestamp_seconds("period").alias("hour_start")
            )
            existing = table.read().where(
                f"hour_start >= timestamp_seconds({min_period}L)"
            )
            joined = unseen_by_hour.agg(*increment_exprs).join(
                existing, table.key, "left"
            )
            table.upsert(joined.selectExpr(*table.key, *total_exprs), batch=batch)
            state_store.upsert(unseen, batch=batch)

    return start_batches(points_on_globe(feed), process_batch, schedule)
