"""Per-pixel density counts, and the heat maps and greyscale tiles derived from them."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trackatlas.functions import raster
from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    GROUND_COLUMNS,
    PIXEL_COLUMNS,
    RASTER_BYTES,
    TILE_SIZE,
    ground_pixel,
)
from trackatlas.functions.keys import tile_key
from trackatlas.operators.arrays import map_groups
from trackatlas.operators.cells import sum_counts, partial_pixel_counts
from trackatlas.operators.patches import PATCH, partition_by_patch, explode_along_axis
from trackatlas.operators.points import locate_points
from trackatlas.operators.pyramid import expand_levels
from trackatlas.sources.scratch import checkpoint

SHADES = 255
BLUR_KERNEL = (1, 4, 6, 4, 1)


def density_pyramid(points: DataFrame) -> DataFrame:
    """Count ``points`` and distinct ``cells`` per lit pixel and level."""
    base_counts = sum_counts(partial_pixel_counts(points), PIXEL_COLUMNS)
    return sum_counts(expand_levels(base_counts), ["z", *PIXEL_COLUMNS])


def point_pyramid(points: DataFrame) -> DataFrame:
    """Count only ``points`` per lit pixel and level, which avoids shuffling cells."""
    base_counts = (
        locate_points(points).groupBy(*PIXEL_COLUMNS).agg(expr("count(*) AS points"))
    )
    return (
        expand_levels(base_counts)
        .groupBy("z", *PIXEL_COLUMNS)
        .agg(expr("sum(points) AS points"))
    )


def shade_scale(density: DataFrame) -> DataFrame:
    """Return ``most_cells``, the maximum cell count of a pixel, per level and ``shade``.

    Uses histogram equalisation: a shade is the fraction of the level's pixels with an equal or
    lower cell count, scaled to 255 and rounded up. Ranking runs on the histogram of counts, so
    the pixels themselves are never sorted.
    """
    level_window = Window.partitionBy("z")
    histogram = (
        density.groupBy("z", "cells")
        .agg(expr("count(*) AS pixels"))
        .withColumn("up_to", F.sum("pixels").over(level_window.orderBy("cells")))
        .withColumn("total", F.sum("pixels").over(level_window))
    )
    shade = expr(f"({SHADES} * up_to + total - 1) div total AS shade")
    return histogram.groupBy("z", shade).agg(expr("max(cells) AS most_cells"))


def grey_tiles(density: DataFrame) -> DataFrame:
    """Render each tile as a compressed greyscale raster, using one shade scale per level."""
    weights = checkpoint(
        density.selectExpr(*ADDRESS_COLUMNS, f"px + {TILE_SIZE} * py AS idx", "cells")
    )
    # Safe to collect: the scale has at most 255 rows for each of the nine levels.
    thresholds = np.array(sorted(shade_scale(weights).collect()), np.int64).reshape(
        -1, 3
    )

    def render_tile(address, idx, cells):
        _, shades, max_cells = thresholds[thresholds[:, 0] == address[0]].T
        pixel_shades = shades[np.searchsorted(max_cells, cells)]
        image = np.zeros(RASTER_BYTES, np.uint8)
        image[idx] = pixel_shades
        return (
            [len(idx)],
            [pixel_shades.sum()],
            [raster.md5(image)],
            [raster.deflate(image)],
        )

    output_schema = "lit bigint, shade_sum bigint, grey_md5 string, payload binary"
    tiles = map_groups(
        weights, ADDRESS_COLUMNS, render_tile, ["idx", "cells"], output_schema
    )
    return tiles.withColumn("row_key", tile_key())


def smooth_density(points: DataFrame) -> DataFrame:
    """Blur the distinct cell count per ground pixel into ``heat``, across tile boundaries.

    The separable kernel is applied one axis at a time in integer arithmetic, so the result is exact.
    """
    pixel_counts = partial_pixel_counts(points).withColumns(ground_pixel())
    radius = len(BLUR_KERNEL) // 2
    heat = partition_by_patch(
        pixel_counts.groupBy(*GROUND_COLUMNS).agg(expr("sum(cells) AS heat")), radius
    )
    for axis in "xy":
        weight = f"array{BLUR_KERNEL}[d{axis} + {radius}]"
        exploded = explode_along_axis(heat, axis, radius)
        heat = exploded.groupBy(*PATCH, *GROUND_COLUMNS).agg(
            expr(f"sum(heat * {weight}) AS heat")
        )
    return heat.selectExpr(*GROUND_COLUMNS, f"heat / {sum(BLUR_KERNEL) ** 2} AS heat")
