"""Map matching and trajectory analysis of the GPS feed."""

from pyspark.sql import DataFrame, SparkSession

from trackatlas.operators.matching import probe_fixes, snap_fixes
from trackatlas.operators.points import valid_fixes
from trackatlas.operators.tracks import draw_lines, flag_jumps
from trackatlas.operators.trips import label_trips, speed_map, summarise_trips
from trackatlas.queries.inputs import read_live_tiles, read_valid_fixes
from trackatlas.sources.scratch import create_output_folder
from trackatlas.sources.tables import read_table, write_table


def probe_points_in_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stored levels that already cover each fix, and the finest of them."""
    fixes = valid_fixes(read_table(spark, data_dir, "gps_feed"))
    return probe_fixes(fixes, read_live_tiles(spark, data_dir))


def snap_points_to_tracks(
    spark: SparkSession, data_dir: str, max_distance: int = 10
) -> DataFrame:
    """Snap each fix to the nearest lit pixel of the stored map within ``max_distance`` pixels."""
    fixes = valid_fixes(read_table(spark, data_dir, "gps_feed"))
    return snap_fixes(fixes, read_live_tiles(spark, data_dir, level=0), max_distance)


def draw_track_lines(
    spark: SparkSession, data_dir: str, max_seconds: int = 60, max_steps: int = 20
) -> DataFrame:
    """Interpolate lines between each device's consecutive fixes to fill gaps in sparse tracks."""
    return draw_lines(read_valid_fixes(spark, data_dir), max_seconds, max_steps)


def flag_jump_fixes(
    spark: SparkSession, data_dir: str, max_speed: float = 70
) -> DataFrame:
    """Flag fixes whose incoming and outgoing speeds both exceed ``max_speed`` (in m/s)."""
    return flag_jumps(read_valid_fixes(spark, data_dir), max_speed)


def split_device_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each device's fixes into trips at time or distance gaps, after dropping GPS jumps.

    Writes the remaining fixes with their trip numbers, then writes and returns the trip summary.
    """
    folder = create_output_folder(spark, "trips")
    labelled_fixes = write_table(
        label_trips(read_valid_fixes(spark, data_dir)), f"{folder}/fixes"
    )
    return write_table(summarise_trips(labelled_fixes), f"{folder}/trips")


def track_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the median speed per pixel at every level, to distinguish footpaths from fast roads."""
    path = f"{create_output_folder(spark, 'speeds')}/layer"
    return write_table(
        speed_map(read_valid_fixes(spark, data_dir)), path, partition_by=["z"]
    )
