"""End-to-end build of a compressed tile pyramid from point files."""

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from trackatlas.functions.grid import LEVELS, TILE_XY_COLUMNS, TOP_LEVEL
from trackatlas.functions.keys import FAMILY, QUALIFIER
from trackatlas.operators.blocks import pack_pixels, explode_tile_pixels, unpack_blocks
from trackatlas.operators.codec import compress_tiles, decode_all_tiles
from trackatlas.operators.lines import split_pixels_and_invalid_lines
from trackatlas.operators.points import locate_points, parse_points
from trackatlas.operators.pyramid import pyramid_tiles
from trackatlas.operators.versions import filter_map_tiles
from trackatlas.sources.files import generate_unique_name
from trackatlas.sources.scratch import checkpoint
from trackatlas.sources.text import read_point_lines
from trackatlas.sources.tile_table import (
    TileTable,
    as_records,
    read_levels,
    write_levels,
)


class InvalidLineError(ValueError):
    """Raised by a strict build when an input line is not a valid geographic point."""


def read_pixels(
    spark: SparkSession, input_path: str, quarantine_path: str | None
) -> DataFrame:
    """Read point files and return their distinct level-0 pixels.

    Invalid lines are written to a new directory under ``quarantine_path``. If that is None, the
    first invalid line in any task raises ``InvalidLineError``.
    """
    lines = read_point_lines(spark, input_path)
    if quarantine_path is not None:
        pixels, invalid_lines = split_pixels_and_invalid_lines(lines)
        invalid_lines.write.parquet(f"{quarantine_path}/{generate_unique_name('run')}")
        return pixels
    blocks = pack_pixels(
        locate_points(parse_points(lines, strict=True)), TILE_XY_COLUMNS
    )
    try:
        return unpack_blocks(checkpoint(blocks))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InvalidLineError(error.getMessageParameters()["errorMessage"]) from None


def stage_tiles(
    tiles: DataFrame,
    staging_path: str,
    family: str = FAMILY,
    qualifier: str = QUALIFIER,
) -> DataFrame:
    """Write compressed tiles, sorted and partitioned by level, and return the staged records.

    Each run uses a unique staging directory, so it never reads files left by another run.
    """
    run_dir = f"{staging_path}/{generate_unique_name('run')}"
    write_levels(
        as_records(compress_tiles(tiles, digest=False), family, qualifier), run_dir
    )
    return read_levels(tiles.sparkSession, run_dir)


def build_tile_store(
    table: TileTable,
    input_path: str,
    staging_path: str,
    quarantine_path: str | None = None,
    top_level: int = TOP_LEVEL,
    family: str = FAMILY,
    qualifier: str = QUALIFIER,
) -> None:
    """Build levels 0 to ``top_level`` from point files and load them in one commit.

    Each built tile fully overwrites the stored one; other records are unchanged. Without
    ``quarantine_path`` the build is strict: any invalid line fails it before anything is staged.
    """
    if top_level not in LEVELS:
        raise ValueError(
            f"the top level must be from 0 to {TOP_LEVEL}, not {top_level}"
        )
    pixels = read_pixels(table.spark, input_path, quarantine_path)
    tiles = pyramid_tiles(pixels, range(top_level + 1))
    table.load(stage_tiles(tiles, staging_path, family, qualifier))


def build_level_by_level(
    table: TileTable,
    input_path: str,
    staging_path: str,
    quarantine_path: str | None = None,
    stop_before_level: int | None = None,
) -> list[int]:
    """Start or resume a build into a new table, and return the levels published by this run.

    Each level is committed together with the build progress, using the run number as ``load_id``.
    A restart resumes from the last published level without re-reading the points.
    With ``stop_before_level`` the run ends early, leaving that level staged but unpublished.
    """
    progress = table.notes()
    if table.version() and "levels_published" not in progress:
        raise ValueError(
            f"{table.path} holds tiles that no level-by-level build has written"
        )
    num_published = progress.get("levels_published", 0)
    if num_published == len(LEVELS):
        return []
    if num_published:
        base_tiles = decode_all_tiles(
            filter_map_tiles(table.read_level(num_published - 1))
        )
        tiles = pyramid_tiles(
            explode_tile_pixels(base_tiles, TILE_XY_COLUMNS),
            LEVELS[num_published:],
            base=num_published - 1,
        )
    else:
        tiles = pyramid_tiles(read_pixels(table.spark, input_path, quarantine_path))
    staged = stage_tiles(tiles, staging_path)
    run_id = progress.get("run", 0) + 1
    levels = list(LEVELS[num_published:stop_before_level])
    for z in levels:
        table.load(
            staged.where(f"z = {z}"),
            run_id,
            notes={"levels_published": z + 1, "run": run_id},
        )
    return levels
