"""Match GPS fixes against the stored map.

Results depend only on a fix's pixel. They are computed once per distinct pixel and then joined
back, so repeated fixes from a stuck receiver cost one lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from trackatlas.functions.bits import BLOCK_COLUMNS, block_coordinates, pixel_is_lit
from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    GROUND_COLUMNS,
    PIXEL_COLUMNS,
    ground_pixel,
)
from trackatlas.functions.keys import tile_key
from trackatlas.operators.blocks import (
    distinct_pixels,
    pack_pixels,
    explode_tile_blocks,
    explode_tile_pixels,
    unpack_blocks,
)
from trackatlas.operators.joins import lookup_join
from trackatlas.operators.points import locate_points
from trackatlas.operators.pyramid import expand_levels
from trackatlas.sources.scratch import checkpoint

# Pixels are joined to nearby track blocks on spatial buckets that are 2^5 pixels wide.
_BUCKET_BITS = 5


def flag_lit_pixels(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add ``shown``: whether a pixel is lit in the decoded tile at its address."""
    stored_blocks = explode_tile_blocks(tiles).hint("merge")
    joined = pixels.select("*", *block_coordinates()).join(
        stored_blocks, [*ADDRESS_COLUMNS, *BLOCK_COLUMNS], "left"
    )
    return joined.select(*pixels.columns, pixel_is_lit().alias("shown"))


def probe_fixes(fixes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Count the levels at which each fix is lit in the decoded tiles, and find the finest one."""
    located = checkpoint(locate_points(fixes).select("point_id", *PIXEL_COLUMNS))
    pixels = distinct_pixels(located).withColumn("finest", struct(*PIXEL_COLUMNS))
    matches = (
        flag_lit_pixels(expand_levels(pixels), tiles)
        .where("shown")
        .select("finest.*", "z")
        .groupBy(*PIXEL_COLUMNS)
        .agg(expr("CAST(count(*) AS INT) AS shown_levels"), expr("min(z) AS finest_z"))
    )
    return lookup_join(located, matches, PIXEL_COLUMNS, "left").select(
        "point_id",
        tile_key(z="0").alias("row_key"),
        expr("coalesce(shown_levels, 0) AS shown_levels"),
        "finest_z",
    )


def nearest_track_pixels(
    pixels: DataFrame, tracks: DataFrame, radius: int
) -> DataFrame:
    """Find the nearest track pixel within ``radius`` of each distinct ground pixel.

    Returns ``snap_ux``, ``snap_uy`` and the squared distance ``dist2``. Ties prefer the
    northernmost, then the westernmost candidate. Unmatched pixels are dropped.
    """
    blocks = pack_pixels(tracks, [], x="ux", y="uy")
    for axis in "xy":
        lower = f"8 * block_{axis} - {radius}"
        upper = f"8 * block_{axis} + 7 + {radius}"
        buckets_expr = f"explode(sequence(({lower}) >> {_BUCKET_BITS}, ({upper}) >> {_BUCKET_BITS}))"
        blocks = blocks.withColumn(f"bucket_{axis}", expr(buckets_expr))
        pixels = pixels.withColumn(f"bucket_{axis}", expr(f"u{axis} >> {_BUCKET_BITS}"))
    axis_distances = [
        f"greatest(0, 8 * block_{a} - u{a}, u{a} - 8 * block_{a} - 7)" for a in "xy"
    ]
    within_radius = (
        " + ".join(f"{dist} * {dist}" for dist in axis_distances)
        + f" <= {radius * radius}"
    )
    candidates = pixels.join(blocks.hint("merge"), ["bucket_x", "bucket_y"]).where(
        within_radius
    )
    # Pack distance, row and column into one sort key, so that min() also breaks ties.
    base = 2 * radius + 1
    sort_key = (
        f"(1L * (dx * dx + dy * dy) * {base} + dy + {radius}) * {base} + dx + {radius}"
    )
    return (
        unpack_blocks(candidates, "x", "y")
        .selectExpr(*GROUND_COLUMNS, "x - ux AS dx", "y - uy AS dy")
        .where(f"dx * dx + dy * dy <= {radius * radius}")
        .groupBy(*GROUND_COLUMNS)
        .agg(expr(f"min({sort_key}) AS best"))
        .selectExpr(
            *GROUND_COLUMNS,
            f"CAST(ux + best % {base} - {radius} AS INT) AS snap_ux",
            f"CAST(uy + best div {base} % {base} - {radius} AS INT) AS snap_uy",
            f"CAST(best div {base * base} AS INT) AS dist2",
        )
    )


def snap_fixes(fixes: DataFrame, base_tiles: DataFrame, radius: int) -> DataFrame:
    """Return each fix's ground pixel and the nearest lit pixel within ``radius``, if any.

    ``base_tiles`` must be decoded level-0 tiles.
    """
    ground_fixes = locate_points(fixes).withColumns(ground_pixel())
    located = checkpoint(ground_fixes.select("point_id", *GROUND_COLUMNS))
    tracks = explode_tile_pixels(base_tiles).withColumns(ground_pixel())
    matches = nearest_track_pixels(
        located.select(*GROUND_COLUMNS).distinct(), tracks, radius
    )
    snapped = lookup_join(located, matches, GROUND_COLUMNS, "left")
    return snapped.select("point_id", *matches.columns)
