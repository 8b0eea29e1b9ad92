"""Order GPS fixes into per-device tracks, rasterise track segments and flag implausible jumps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when

from trackatlas.functions.grid import GROUND_COLUMNS, ground_pixel
from trackatlas.functions.sphere import great_circle_m
from trackatlas.operators.ordering import assign_range_slices, with_adjacent_rows
from trackatlas.operators.points import locate_points

TRACK_ORDER = ("fixed_at", "point_id")

_HAS_DEVICE_AND_TIME = "device_id IS NOT NULL AND fixed_at IS NOT NULL"
_MICROS_PER_SECOND = 1_000_000


def sequence_track_fixes(fixes: DataFrame, *columns: str) -> DataFrame:
    """Add the ``previous`` and ``next`` fix per device, dropping fixes with no device or timestamp.

    Both structs hold ``fixed_at`` and ``columns``. Many receivers share a default device id, so a
    device is never assumed to fit in one task. Rows keep their range ``slice`` of ``TRACK_ORDER``.
    """
    adjacent_columns = ["fixed_at", *columns]
    tracked_fixes = fixes.select("point_id", "device_id", *adjacent_columns).where(
        _HAS_DEVICE_AND_TIME
    )
    sliced = assign_range_slices(tracked_fixes, ["device_id", *TRACK_ORDER]).withColumn(
        "kept", col("slice")
    )
    sequenced = with_adjacent_rows(
        sliced, "device_id", TRACK_ORDER, adjacent_columns, adjacent_columns
    )
    return sequenced.drop("position").withColumnRenamed("kept", "slice")


def with_adjacent_fixes(fixes: DataFrame, *columns: str) -> DataFrame:
    """Apply ``sequence_track_fixes``, keeping fixes with no device or timestamp (null neighbours)."""
    untracked_fixes = fixes.select("device_id", *TRACK_ORDER, *columns).where(
        f"NOT ({_HAS_DEVICE_AND_TIME})"
    )
    return (
        sequence_track_fixes(fixes, *columns)
        .drop("slice")
        .unionByName(untracked_fixes, allowMissingColumns=True)
    )


def seconds_to(neighbour: str) -> Column:
    """Return the time in seconds between a fix and its ``previous`` or ``next`` fix."""
    micros_sql = f"abs(unix_micros({neighbour}.fixed_at) - unix_micros(fixed_at))"
    return expr(f"{micros_sql} / {_MICROS_PER_SECOND}")


def metres_to(neighbour: str) -> Column:
    """Return the great-circle distance in metres to the ``previous`` or ``next`` fix."""
    return great_circle_m(
        "lat_e7", "lon_e7", f"{neighbour}.lat_e7", f"{neighbour}.lon_e7"
    )


def speed_to(neighbour: str) -> Column:
    """Return the speed in m/s to an adjacent fix, clamping elapsed time to at least one second."""
    return metres_to(neighbour) / greatest(seconds_to(neighbour), lit(1.0))


def flag_jumps(fixes: DataFrame, max_speed: float) -> DataFrame:
    """Return each fix's inbound and outbound speed, with ``is_jump`` if both exceed ``max_speed``."""
    speeds = with_adjacent_fixes(fixes, "lat_e7", "lon_e7").select(
        "point_id",
        speed_to("previous").alias("speed_in"),
        speed_to("next").alias("speed_out"),
    )
    is_jump_sql = f"speed_in > {max_speed}D AND speed_out > {max_speed}D"
    return speeds.withColumn("is_jump", expr(f"coalesce({is_jump_sql}, false)"))


def draw_lines(fixes: DataFrame, max_seconds: int, max_steps: int) -> DataFrame:
    """Rasterise tracks, counting the ``fixes`` on and ``segments`` crossing each ground pixel.

    Consecutive fixes form a segment if within ``max_seconds`` and 1 to ``max_steps`` pixels apart.
    """
    sequenced = with_adjacent_fixes(
        locate_points(fixes).withColumns(ground_pixel()), *GROUND_COLUMNS
    )
    moves = sequenced.selectExpr("*", "next.ux - ux AS dx", "next.uy - uy AS dy")
    num_steps = expr("greatest(abs(dx), abs(dy))")
    is_segment = (seconds_to("next") <= max_seconds) & (num_steps <= max_steps)
    segments = moves.withColumn("n", when(is_segment, num_steps).otherwise(0))
    # Offset by i whole pixels to keep the dividend positive, so that div acts as floor division.
    coordinate_exprs = [
        f"CAST(u{axis} + IF(i = 0, 0, (2 * i * (d{axis} + n) + n) div (2 * n) - i) AS INT) AS u{axis}"
        for axis in "xy"
    ]
    return (
        segments.withColumn("i", expr("explode(sequence(0, n))"))
        .selectExpr(*coordinate_exprs, "i", "n")
        .groupBy(*GROUND_COLUMNS)
        .agg(expr("count_if(i = 0) AS fixes"), expr("count_if(n > 0) AS segments"))
    )
