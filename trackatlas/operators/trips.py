"""Derive per-device trips and per-pixel speed statistics from consecutive GPS fixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from trackatlas.functions.keys import tile_key
from trackatlas.operators.ordering import with_group_totals
from trackatlas.operators.points import assign_tiles, locate_points, quantize_points
from trackatlas.operators.speeds import speed_pyramid
from trackatlas.operators.tracks import (
    TRACK_ORDER,
    sequence_track_fixes,
    metres_to,
    seconds_to,
    speed_to,
)
from trackatlas.sources.scratch import checkpoint

# Maximum plausible ground speed, in metres per second.
MAX_SPEED = 70

_PLACE = ("lat_e7", "lon_e7")


def label_trips(
    fixes: DataFrame,
    max_speed: float = MAX_SPEED,
    gap_seconds: int = 300,
    gap_metres: int = 2000,
) -> DataFrame:
    """Drop jumps and split tracks into trips, adding ``trip_no``, ``row_key`` and ``metres``.

    A jump is a fix whose inbound and outbound speeds both exceed ``max_speed``. Among a device's
    remaining fixes, a gap over ``gap_seconds`` or ``gap_metres`` starts a new trip, numbered from 1.
    ``metres`` is the distance from the previous fix in the trip.
    """
    is_jump = (speed_to("previous") > max_speed) & (speed_to("next") > max_speed)
    without_jumps = sequence_track_fixes(fixes, *_PLACE).where(
        ~is_jump.eqNullSafe(True)
    )
    valid_fixes = checkpoint(without_jumps.drop("previous", "next"))
    is_same_trip = (seconds_to("previous") <= gap_seconds) & (
        metres_to("previous") <= gap_metres
    )
    legs = sequence_track_fixes(valid_fixes, *_PLACE).withColumn(
        "metres", when(is_same_trip, metres_to("previous"))
    )
    legs = legs.withColumn("starts", isnull("metres").cast("int")).drop(
        "previous", "next"
    )
    numbered = with_group_totals(legs, "device_id", TRACK_ORDER, "starts")
    return assign_tiles(quantize_points(numbered)).select(
        "device_id",
        col("running_total").alias("trip_no"),
        *TRACK_ORDER,
        *_PLACE,
        tile_key(z="0").alias("row_key"),
        coalesce("metres", lit(0.0)).alias("metres"),
    )


def summarise_trips(labelled_fixes: DataFrame) -> DataFrame:
    """Summarise ``label_trips`` output per trip: start and end time and tile, fixes and distance."""
    sort_key = struct(*TRACK_ORDER)
    return labelled_fixes.groupBy("device_id", "trip_no").agg(
        F.min("fixed_at").alias("started_at"),
        F.max("fixed_at").alias("ended_at"),
        min_by("row_key", sort_key).alias("start_key"),
        max_by("row_key", sort_key).alias("end_key"),
        count("*").alias("fixes"),
        F.sum("metres").alias("metres"),
    )


def speed_map(
    fixes: DataFrame, max_speed: float = MAX_SPEED, max_seconds: int = 60
) -> DataFrame:
    """Compute ``moves``, ``devices`` and ``median_speed`` per level and destination pixel.

    A move is a pair of consecutive fixes 1 to ``max_seconds`` seconds apart. The median is exact,
    and a pixel's moves do not have to fit in a single task.
    """
    fix_pairs = sequence_track_fixes(fixes, *_PLACE).where(
        seconds_to("previous").between(1, max_seconds)
    )
    moves = fix_pairs.withColumn("speed", speed_to("previous")).where(
        col("speed") <= max_speed
    )
    return speed_pyramid(locate_points(moves))
