"""Vectorize covered ground pixels into polygons with holes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from trackatlas.functions.contours import chain_segments, trace_segments
from trackatlas.functions.grid import GROUND_COLUMNS
from trackatlas.functions.lattice import EAST, ID_BITS, SOUTH
from trackatlas.operators.arrays import map_groups
from trackatlas.operators.components import (
    SIDE_BITS,
    decode_pixel_id,
    label_components,
    pixel_id,
)
from trackatlas.operators.patches import PATCH, in_own_patch, with_patches
from trackatlas.sources.scratch import checkpoint_with_metrics

_PATCH_BITS = 9
_PIECE_FIELDS = (
    "root bigint",
    "area bigint",
    "length bigint",
    "least_edge bigint",
    "first_edge bigint",
    "next_edge bigint",
    "corners string",
)


def _trace_patch(_patch, *pixels):
    return list(zip(*trace_segments(*pixels))) or [[]] * len(_PIECE_FIELDS)


def _chain_square(_square, first_edges, next_edges):
    return list(zip(*chain_segments(first_edges, next_edges)))


def _close_rings(segments: DataFrame, side_bits: tuple[int, ...]) -> DataFrame:
    """Recursively merge open segments into rings within progressively larger squares.

    Only segment endpoints are sent to Python; the coordinate strings stay in the JVM.
    """
    is_open = col("first_edge") != col("next_edge")
    segments, metrics = checkpoint_with_metrics(segments, open=count_if(is_open))
    if not metrics["open"]:
        return segments
    x = f"(first_edge >> 2) % {1 << ID_BITS}"
    y = f"first_edge >> {2 + ID_BITS}"
    square_keys = {
        name: expr(f"({coord}) >> {side_bits[0]}") for name, coord in zip(PATCH, (x, y))
    }
    open_segments = segments.where(is_open).withColumns(square_keys)
    output_schema = "first_edge bigint, chain bigint, place bigint"
    positions = map_groups(
        open_segments, PATCH, _chain_square, ["first_edge", "next_edge"], output_schema
    )
    chains = open_segments.join(positions, "first_edge").groupBy("root", "chain")
    merged = chains.agg(
        expr("sum(area) AS area"),
        expr("sum(length) AS length"),
        expr("min(least_edge) AS least_edge"),
        expr("max_by(next_edge, place) AS next_edge"),
        expr(
            "array_join(sort_array(collect_list(struct(place, corners))).corners, '') corners"
        ),
    )
    rings = _close_rings(merged.withColumnRenamed("chain", "first_edge"), side_bits[1:])
    return segments.where(~is_open).unionByName(rings)


def trace_outlines(pixels: DataFrame, cut_every: int | None = None) -> DataFrame:
    """Return one polygon per 4-connected component of distinct ground pixels.

    Boundary segments are traced per patch and merged hierarchically, so only closed rings are
    grouped by component. A continent-wide road network can still produce WKT too large for one row;
    ``cut_every`` bounds polygon size by splitting along a grid with that spacing in pixels.
    """
    links = lit(EAST | SOUTH)
    if cut_every is not None:
        east, south = (
            f"pmod({column} + 1, {cut_every}) > 0" for column in GROUND_COLUMNS
        )
        links = expr(f"IF({east}, {EAST}, 0) + IF({south}, {SOUTH}, 0)")
    labelled = label_components(pixels.withColumn("links", links))
    patch_pixels = with_patches(labelled, 1, 1, _PATCH_BITS).withColumns(
        {"pixel": pixel_id(), "is_own": in_own_patch(_PATCH_BITS)}
    )
    input_columns = ["pixel", "root", *GROUND_COLUMNS, "is_own"]
    segments = map_groups(
        patch_pixels, PATCH, _trace_patch, input_columns, ", ".join(_PIECE_FIELDS)
    )
    ring_sql = "'(' || corners || substring_index(corners, ',', 1) || ')' AS ring"
    # The exterior ring has the smallest edge ID, so it sorts first.
    sorted_rings = f"sort_array(collect_list(struct(least_edge, {ring_sql}))).ring"
    components = _close_rings(segments.drop(*PATCH), SIDE_BITS[1:]).groupBy("root")
    polygons = components.agg(
        expr("sum(area) AS pixels"),
        expr("sum(length) AS perimeter"),
        expr(f"'POLYGON (' || array_join({sorted_rings}, ', ') || ')' AS outline_wkt"),
    )
    with_root_coords = polygons.withColumns(decode_pixel_id("root", "root_"))
    return with_root_coords.select(
        "root_ux", "root_uy", "pixels", "perimeter", "outline_wkt"
    )
