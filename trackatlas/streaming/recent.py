"""Sliding-window tile pyramid that clears pixels as their position fixes expire."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trackatlas.functions.bits import aggregate_bitmask, block_coordinates
from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    TOP_LEVEL,
    tile_and_pixel,
    world_pixel,
)
from trackatlas.operators.blocks import group_blocks_by_tile
from trackatlas.operators.codec import erase_and_overlay_blocks
from trackatlas.operators.points import locate_points, points_on_globe
from trackatlas.operators.pyramid import expand_levels
from trackatlas.operators.versions import look_up_tiles
from trackatlas.sources.keyed_table import BatchMarker, KeyedTable
from trackatlas.sources.scratch import checkpoint, checkpoint_with_metrics
from trackatlas.streaming.runner import Schedule, start_batches

_DAY_MICROS = 86_400_000_000
_DAY = f"(seen - pmod(seen, {_DAY_MICROS}L)) div {_DAY_MICROS}L"

# A region is 65,536 world pixels wide, or about 55 degrees. The map has 28 regions.
_REGION = "concat(gx >> 16, 'x', gy >> 16)"

# A square is the area covered by one top-level pixel. No pixel at any level spans two squares.
_SQUARE = {f"square_{axis}": f"g{axis} >> {TOP_LEVEL}" for axis in "xy"}


class SlidingWindowMap:
    """Maintains ``tiles`` for the fixes in a sliding window ending at the latest received message.

    ``sightings`` records when each level-0 pixel was ``seen``, in microseconds, partitioned by day
    and region. New fixes are overlaid on the stored tiles. To find which pixels are still active,
    a batch reads only the partitions for the expiring day and for regions with expiring sightings.
    Once a day, a full scan compacts the table by dropping expired and duplicate sightings.
    """

    def __init__(self, spark: SparkSession, path: str, window_duration: timedelta):
        self.span_micros = window_duration // timedelta(microseconds=1)
        self.sightings = KeyedTable(
            spark,
            f"{path}/sightings",
            "gx int, gy int, seen bigint",
            part=F.expr(f"concat({_DAY}, '_', {_REGION})"),
        )
        self.tiles = KeyedTable(
            spark,
            f"{path}/tiles",
            "row_key string, last_fixed_at timestamp, payload binary",
            ["row_key"],
        )

    def start(self, fixes_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start updating the map from a stream of fixes, which may arrive out of order."""
        return start_batches(points_on_globe(fixes_df), self._advance, schedule)

    def _advance(self, fixes_df: DataFrame, marker: BatchMarker) -> None:
        pixels_df, metrics = checkpoint_with_metrics(
            locate_points(fixes_df)
            .withColumns(world_pixel())
            .groupBy("gx", "gy")
            .agg(
                F.expr(
                    "unix_micros(max(IF(fixed_at <= received_at, fixed_at, NULL))) AS seen"
                ),
                F.expr("unix_micros(max(received_at)) AS received"),
            ),
            cutoff=F.max("received") - self.span_micros,
        )
        if metrics["cutoff"] is None:
            return
        # Sightings are committed last, so their stored cutoff predates this batch.
        previous_cutoff = self.sightings.notes().get("cutoff", metrics["cutoff"])
        cutoff = max(previous_cutoff, metrics["cutoff"])
        new_df = pixels_df.where(f"seen > {cutoff}L").drop("received")
        is_new_day = cutoff // _DAY_MICROS != previous_cutoff // _DAY_MICROS
        stored_df = (
            self.sightings.read()
            if is_new_day
            else self._fading_regions(previous_cutoff, cutoff)
        )
        latest_df = checkpoint(
            _get_latest_sightings(stored_df.where(f"seen > {previous_cutoff}L"))
        )
        self._redraw(
            new_df.unionByName(
                _filter_squares_with_expired_sightings(latest_df, cutoff)
            ),
            cutoff,
            marker,
        )
        if is_new_day:
            compacted_df = _get_latest_sightings(
                new_df.unionByName(latest_df.where(f"seen > {cutoff}L"))
            )
            self.sightings.replace(compacted_df, {"cutoff": cutoff}, marker)
        else:
            self.sightings.upsert(new_df, notes={"cutoff": cutoff}, batch=marker)

    def _fading_regions(self, previous_cutoff: int, cutoff: int) -> DataFrame:
        """Read all sightings in regions where at least one expires between two same-day cutoffs."""
        day_prefix = f"{cutoff // _DAY_MICROS}_"
        cutoff_day_df = self.sightings.read(
            pick_parts=lambda partition: partition.startswith(day_prefix)
        )
        expiring_df = cutoff_day_df.where(
            f"seen > {previous_cutoff}L AND seen <= {cutoff}L"
        )
        regions = {
            region for (region,) in expiring_df.selectExpr(_REGION).distinct().collect()
        }
        return self.sightings.read(
            pick_parts=lambda partition: partition.split("_")[1] in regions
        )

    def _redraw(
        self, sightings_df: DataFrame, cutoff: int, marker: BatchMarker
    ) -> None:
        blocks_df = (
            expand_levels(sightings_df.withColumns(tile_and_pixel()))
            .groupBy(*ADDRESS_COLUMNS, *block_coordinates())
            .agg(
                aggregate_bitmask(f"seen > {cutoff}L").alias("bits"),
                aggregate_bitmask(f"seen <= {cutoff}L").alias("faded"),
                F.expr("max(seen) AS seen"),
            )
        )
        expired_blocks = F.expr(
            "collect_list(struct(block_x, block_y, faded)) AS faded"
        )
        changes_df = checkpoint(
            group_blocks_by_tile(blocks_df, expired_blocks, F.expr("max(seen) AS seen"))
        )
        stored_df = look_up_tiles(self.tiles, changes_df)
        joined_df = changes_df.join(
            stored_df.hint("merge"), "row_key", "left"
        ).withColumn(
            "last_fixed_at", F.expr("greatest(last_fixed_at, timestamp_micros(seen))")
        )
        updated_df = checkpoint(erase_and_overlay_blocks(joined_df))
        is_empty = col("payload").isNull()
        self.tiles.upsert(
            updated_df.where(~is_empty), updated_df.where(is_empty), batch=marker
        )


def _filter_squares_with_expired_sightings(
    sightings_df: DataFrame, cutoff: int
) -> DataFrame:
    """Return all sightings in squares that contain at least one expired sighting."""
    with_squares_df = sightings_df.withColumns(
        {name: F.expr(expr) for name, expr in _SQUARE.items()}
    )
    affected_squares_df = (
        with_squares_df.where(f"seen <= {cutoff}L").select(*_SQUARE).distinct()
    )
    return with_squares_df.join(affected_squares_df, list(_SQUARE), "left_semi").drop(
        *_SQUARE
    )


def _get_latest_sightings(sightings_df: DataFrame) -> DataFrame:
    return sightings_df.groupBy("gx", "gy").agg(F.expr("max(seen) AS seen"))
