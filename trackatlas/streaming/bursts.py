"""Sessionize GPS fixes, in any arrival order, into one redraw request per tile and burst.

Time is bucketed into tumbling windows as long as the session gap, so a tile's fixes in one window
always belong to the same burst. Fixes are pre-aggregated to one row per window and block before
any sort, and each tile is sessionized from one narrow row per window.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, when
from pyspark.sql.streaming import StreamingQuery

from trackatlas.functions.bits import BLOCK_COLUMNS, BLOCKS_TYPE
from trackatlas.functions.grid import TILE_XY_COLUMNS
from trackatlas.functions.keys import tile_key
from trackatlas.operators.blocks import pack_pixels, explode_tile_blocks
from trackatlas.operators.points import locate_points, points_on_globe
from trackatlas.sources.keyed_table import BatchMarker, KeyedTable
from trackatlas.sources.scratch import checkpoint, checkpoint_with_metrics
from trackatlas.streaming.ledger import BitmapStateStore, period_start
from trackatlas.streaming.runner import Schedule, start_batches

GAP_SECONDS = 600

_MICROS_PER_SECOND = 1_000_000
_GAP_MICROS = GAP_SECONDS * _MICROS_PER_SECOND

# A burst fragment is either a new window or a stored burst. ``piece`` is its start time.
_FRAGMENT_KEY = [*TILE_XY_COLUMNS, "is_stored", "piece"]


class BurstTracker:
    """Consumes the feed and writes each burst to ``requests`` once a later event closes it.

    A late-arriving fix is still merged into its burst, and the request is replaced.
    Times are stored in microseconds. Bursts are keyed by end time, so reads skip old ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.requests = KeyedTable(
            spark,
            f"{path}/requests",
            "row_key string, first_received_at timestamp, last_received_at timestamp, "
            "fixes bigint, lit bigint, is_open boolean",
            ["row_key", "first_received_at"],
        )
        self._bursts = KeyedTable(
            spark,
            f"{path}/bursts",
            "tile_x int, tile_y int, first bigint, last bigint, fixes bigint, lit bigint, "
            f"blocks {BLOCKS_TYPE}",
            [*TILE_XY_COLUMNS, "last"],
        )
        self._ledger = BitmapStateStore(spark, f"{path}/ledger")

    def start(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the streaming query on a feed of GPS fixes."""
        return start_batches(
            locate_points(points_on_globe(feed)), self._advance, schedule
        )

    def request_open_bursts(self) -> None:
        """Emit requests for bursts that are still open. Call only while the stream is stopped.

        If the stream resumes, each open request is replaced once its burst closes.
        """
        if (high_watermark := self._bursts.notes().get("clock")) is not None:
            bursts = self._bursts.read(columns=["first", "fixes", "lit"])
            self.requests.upsert(
                _as_requests(
                    bursts.where(f"last >= {high_watermark - _GAP_MICROS}L"), True
                )
            )

    def _advance(self, fixes: DataFrame, batch: BatchMarker) -> None:
        window_start = period_start("received_at", GAP_SECONDS)
        unseen, min_period = self._ledger.unseen(
            fixes, window_start, {"fixes": "point_id"}
        )
        if min_period is None:
            return
        new_blocks, metrics = checkpoint_with_metrics(
            pack_pixels(
                fixes.withColumns({"is_stored": lit(False), "piece": window_start}),
                _FRAGMENT_KEY,
                expr("min(unix_micros(received_at)) AS first"),
                expr("max(unix_micros(received_at)) AS last"),
            ),
            clock=F.max("last"),
        )
        unseen_by_window = unseen.groupBy(
            *TILE_XY_COLUMNS, col("period").alias("piece")
        )
        new_fragments = (
            new_blocks.groupBy(*_FRAGMENT_KEY)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .join(
                unseen_by_window.agg(F.sum("news").alias("fixes")),
                [*TILE_XY_COLUMNS, "piece"],
            )
        )
        prev_high_watermark = self._bursts.notes().get(
            "clock", min_period * _MICROS_PER_SECOND
        )
        candidates = self._bursts.read().where(
            f"last >= {min(prev_high_watermark, min_period * _MICROS_PER_SECOND) - _GAP_MICROS}L"
        )
        stored_fragments = candidates.withColumns(
            {"is_stored": lit(True), "piece": col("first")}
        )

        fragments = new_fragments.unionByName(
            stored_fragments.select(*new_fragments.columns)
        )
        fragments = checkpoint(_sessionize_fragments(fragments, prev_high_watermark))
        blocks = explode_tile_blocks(stored_fragments, _FRAGMENT_KEY).unionByName(
            new_blocks.drop("first", "last")
        )
        self._commit(
            fragments,
            _merge_fragments(fragments, blocks),
            max(prev_high_watermark, metrics["clock"]),
            batch,
        )
        self._ledger.upsert(unseen, batch=batch)

    def _commit(
        self,
        fragments: DataFrame,
        bursts: DataFrame,
        high_watermark: int,
        batch: BatchMarker,
    ) -> None:
        bursts = checkpoint(bursts)
        superseded = fragments.where("is_stored")
        closed_requests = _as_requests(
            bursts.where(f"last < {high_watermark - _GAP_MICROS}L"), False
        )
        stale_requests = _as_requests(superseded.where("first != start"), False)
        self.requests.upsert(closed_requests, stale_requests, batch=batch)
        self._bursts.upsert(
            bursts, superseded.where("last != end"), {"clock": high_watermark}, batch
        )


def _sessionize_fragments(fragments: DataFrame, prev_high_watermark: int) -> DataFrame:
    """Add burst ``start`` and ``end`` to fragments, keeping changed or previously open bursts."""
    tile_window = Window.partitionBy(*TILE_XY_COLUMNS).orderBy("first", "is_stored")
    prev_end = F.max("last").over(
        tile_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_start = when(
        prev_end.isNull() | (col("first") - prev_end > _GAP_MICROS), col("first")
    )
    sessionized = fragments.withColumn("start", burst_start).withColumn(
        "start", F.max("start").over(tile_window)
    )
    burst_window = Window.partitionBy(*TILE_XY_COLUMNS, "start")
    aggregates = {
        "end": F.max("last").over(burst_window),
        "fixes": F.sum("fixes").over(burst_window),
        "is_unchanged": F.min("is_stored").over(burst_window),
    }
    return sessionized.withColumns(aggregates).where(
        f"NOT is_unchanged OR end >= {prev_high_watermark - _GAP_MICROS}L"
    )


def _merge_fragments(fragments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Merge fragments into bursts. Blocks are ORed first, so each collected list fits one tile."""
    group_keys = [*TILE_XY_COLUMNS, "first", "last", "fixes"]
    fragment_to_burst = fragments.selectExpr(
        *_FRAGMENT_KEY, "start AS first", "end AS last", "fixes"
    )
    merged_blocks = (
        blocks.join(fragment_to_burst, _FRAGMENT_KEY)
        .groupBy(*group_keys, *BLOCK_COLUMNS)
        .agg(expr("bit_or(bits) bits"))
    )
    return merged_blocks.groupBy(*group_keys).agg(
        expr("sum(bit_count(bits)) AS lit"),
        expr("collect_list(struct(block_x, block_y, bits)) AS blocks"),
    )


def _as_requests(bursts: DataFrame, is_open: bool) -> DataFrame:
    timestamps = {
        f"{bound}_received_at": timestamp_micros(bound) for bound in ("first", "last")
    }
    return bursts.withColumns(
        {"row_key": tile_key(z="0"), "is_open": lit(is_open), **timestamps}
    )
