"""Neighbourhood operations on ground pixels, with one shuffle and no boundary artifacts.

The plane is partitioned into square *patches*. Each patch receives its own pixels and a halo copied
from neighbouring patches. All later aggregations group by patch, so Spark needs no further shuffle,
and the number of pixels in a patch is bounded by its area.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from trackatlas.functions.grid import GROUND_COLUMNS, PIXELS_PER_DEGREE, ground_pixel
from trackatlas.operators.blocks import distinct_pixels
from trackatlas.session import get_task_count

PATCH_BITS = 8
PATCH = ("patch_x", "patch_y")


def with_patches(
    pixels: DataFrame, before: int, after: int, bits: int = PATCH_BITS
) -> DataFrame:
    """Replicate each pixel to every patch within offsets ``-before`` to ``after`` on each axis."""
    for axis in "xy":
        patch_range = (
            f"sequence((u{axis} - {before}) >> {bits}, (u{axis} + {after}) >> {bits})"
        )
        pixels = pixels.withColumn(f"patch_{axis}", expr(f"explode({patch_range})"))
    return pixels


def in_own_patch(bits: int = PATCH_BITS) -> Column:
    """Return whether a ``with_patches`` row is the original pixel rather than a halo copy."""
    return expr(f"ux >> {bits} = patch_x AND uy >> {bits} = patch_y")


def partition_by_patch(pixels: DataFrame, radius: int) -> DataFrame:
    """Partition pixels by patch, with a halo of ``radius`` pixels around each patch."""
    return with_patches(pixels, radius, radius).repartition(
        get_task_count(pixels.sparkSession), *PATCH
    )


def explode_along_axis(
    patch_pixels: DataFrame, axis: str, radius: int | str
) -> DataFrame:
    """Shift a copy of each row by every ``dx`` or ``dy`` up to ``radius``, clipped to its patch."""
    exploded = patch_pixels.withColumn(
        f"d{axis}", expr(f"explode(sequence(-({radius}), {radius}))")
    )
    shifted = exploded.withColumn(f"u{axis}", expr(f"u{axis} + d{axis}"))
    return shifted.where(f"u{axis} >> {PATCH_BITS} = patch_{axis}")


def explode_neighbourhood(pixels: DataFrame, radius: int) -> DataFrame:
    """Replicate each row across its square neighbourhood, adding the offsets ``dx`` and ``dy``.

    Group the result by ``PATCH`` as well as by pixel to avoid a second shuffle.
    """
    return explode_along_axis(
        explode_along_axis(partition_by_patch(pixels, radius), "x", radius), "y", radius
    )


def offset_bit(dx: int, dy: int, radius: int) -> int:
    """Return the bit that represents an offset in a mask from ``neighbourhood_masks``."""
    return 1 << ((dx + radius) + (2 * radius + 1) * (dy + radius))


def offsets_mask(dx: str, dy: str, radius: int) -> Column:
    """Aggregate the ``offset_bit`` of every offset in a group into a bitmask."""
    return expr(
        f"bit_or(1L << (({dx} + {radius}) + {2 * radius + 1} * ({dy} + {radius})))"
    )


def neighbourhood_masks(
    pixels: DataFrame, radius: int, *aggregations: Column
) -> DataFrame:
    """Return pixels within ``radius`` (at most 3) of a lit pixel, with a neighbourhood ``mask``."""
    mask = offsets_mask("-dx", "-dy", radius).alias("mask")
    return (
        explode_neighbourhood(pixels, radius)
        .groupBy(*PATCH, *GROUND_COLUMNS)
        .agg(mask, *aggregations)
        .drop(*PATCH)
    )


def despeckle(pixels: DataFrame) -> DataFrame:
    """Deduplicate level-0 pixels, count their lit ground ``neighbours`` and drop isolated ones."""
    ground_pixels = distinct_pixels(pixels).withColumns(ground_pixel())
    # A ground pixel on a tile border can be the first pixel of one tile and the last of another.
    # ``form`` identifies the variant: bit 0 marks a tile's last column, bit 1 its last row.
    border_flags = f"INT(px = {PIXELS_PER_DEGREE}) + 2 * INT(py = {PIXELS_PER_DEGREE})"
    variants_mask = expr(
        f"bit_or(IF(dx = 0 AND dy = 0, 1 << ({border_flags}), 0)) AS forms"
    )
    return (
        neighbourhood_masks(ground_pixels, 1, variants_mask)
        .withColumn("neighbours", expr("bit_count(mask) - 1"))
        .where("forms != 0 AND neighbours > 0")
        .withColumn("form", expr("explode(array(0, 1, 2, 3))"))
        .where("bit_get(forms, form) = 1")
        .selectExpr(
            f"CAST(ux div {PIXELS_PER_DEGREE} AS INT) - (form & 1) AS tile_x",
            f"CAST(uy div {PIXELS_PER_DEGREE} AS INT) - (form >> 1) AS tile_y",
            f"ux - {PIXELS_PER_DEGREE} * tile_x AS px",
            f"uy - {PIXELS_PER_DEGREE} * tile_y AS py",
            "neighbours",
        )
    )


def distance_buffer(pixels: DataFrame, radius: int) -> DataFrame:
    """Return pixels within Manhattan distance ``radius`` of a lit pixel, with the minimum ``dist``.

    Manhattan distance is separable, so two 1D passes replace one pass with a diamond kernel.
    """
    distances = partition_by_patch(pixels, radius).withColumn("dist", lit(0))
    for axis in "xy":
        exploded = explode_along_axis(distances, axis, f"{radius} - dist")
        distances = exploded.groupBy(*PATCH, *GROUND_COLUMNS).agg(
            expr(f"min(dist + abs(d{axis})) AS dist")
        )
    return distances.drop(*PATCH)
