"""Exact point-in-polygon joins using integer arithmetic.

Two equi-joins avoid comparing every point with every edge. The first, on grid squares, finds the
areas whose bounding box contains a point. The second is on *strips*, narrow latitude bands of an
area. Each strip is divided from west to east into *zones* that edges pass through, separated by
gaps that are entirely inside or outside the area. Only points in a zone need an edge test, and only
against that zone's edges. Points are not shuffled if the areas are small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, forall, lead, lit, when

from trackatlas.functions.grid import E7, MAX_LAT_E7, MAX_LON_E7, TILE_XY_COLUMNS
from trackatlas.operators.blocks import distinct_pixels, pack_pixels
from trackatlas.operators.cells import partial_pixel_counts
from trackatlas.operators.joins import lookup_join
from trackatlas.operators.points import locate_points
from trackatlas.operators.pyramid import pyramid_tiles

# Each area gets one strip per vertex, subject to this minimum.
MIN_STRIPS = 32

# Grid squares are one degree wide, or wider if the bounding boxes would cover more than this many.
MAX_GRID_SQUARES = 100_000

_BYTES_PER_EDGE = 56
_ON_BORDER = 1 << 32

# Spark interprets higher-order array functions, so unroll a zone's first few edges for codegen.
_COMPILED_EDGES = 4


def _ray_crossing_sql(edge: str) -> str:
    """Build the SQL ray-casting test for one edge.

    It yields 1 if an eastward ray from the point crosses the edge, ``_ON_BORDER`` if the point is
    on the edge, and 0 otherwise. The edge runs from (ya, xa) north to (yb, xb). Each product fits
    in a BIGINT, but their difference may overflow, so they are compared rather than subtracted.
    """
    ya, xa, yb, xb = (f"{edge}.{name}" for name in ("ya", "xa", "yb", "xb"))
    lhs = f"(lon_e7 - {xa}) * ({yb} - {ya})"
    rhs = f"(lat_e7 - {ya}) * ({xb} - {xa})"
    return f"""CASE WHEN {edge} IS NULL OR lat_e7 < {ya} OR lat_e7 > {yb} THEN 0
        WHEN {lhs} < {rhs} THEN IF(lat_e7 < {yb}, 1, 0)
        WHEN {lhs} > {rhs} OR lon_e7 < least({xa}, {xb}) OR lon_e7 > greatest({xa}, {xb}) THEN 0
        ELSE {_ON_BORDER} END"""


def _zone_contains_point_sql() -> str:
    unrolled_sum = " + ".join(
        _ray_crossing_sql(f"get(edges, {i})") for i in range(_COMPILED_EDGES)
    )
    tail_edges = f"slice(edges, {_COMPILED_EDGES + 1}, size(edges))"
    tail_sum = f"aggregate({tail_edges}, 0L, (tally, edge) -> tally + {_ray_crossing_sql('edge')})"
    total = f"crossings_east + {unrolled_sum} + IF(size(edges) > {_COMPILED_EDGES}, {tail_sum}, 0)"
    # The lowest bit is the crossing parity; the high bits flag a point on the boundary.
    return f"({total}) & {1 - _ON_BORDER} != 0"


def is_valid_area() -> Column:
    """Return whether an area's ring has at least three vertices, all with valid coordinates."""
    all_in_range = forall(
        "ring",
        lambda vertex: vertex.lat_e7.between(-MAX_LAT_E7, MAX_LAT_E7)
        & vertex.lon_e7.between(-MAX_LON_E7, MAX_LON_E7),
    )
    return coalesce(all_in_range & expr("size(ring) >= 3"), lit(False))


def filter_valid_areas(areas: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the valid areas, optionally filtered by ``kind``."""
    valid_areas = areas.where(is_valid_area())
    return valid_areas if kind is None else valid_areas.where(col("kind") == kind)


def _with_bounds(areas: DataFrame) -> DataFrame:
    return areas.selectExpr(
        "area_id",
        "ring",
        "array_min(ring.lat_e7) AS south",
        "array_max(ring.lat_e7) AS north",
        "array_min(ring.lon_e7) AS west",
        "array_max(ring.lon_e7) AS east",
        f"(north - south) div greatest(size(ring), {MIN_STRIPS}) + 1 AS strip_height",
    )


def _choose_grid_size(area_bounds: DataFrame) -> int:
    total_bbox_area = "coalesce(sum(DOUBLE(north - south) * (east - west)), 0)"
    return max(
        E7,
        area_bounds.selectExpr(
            f"ceil(sqrt({total_bbox_area} / {MAX_GRID_SQUARES}))"
        ).first()[0],
    )


def _explode_grid_squares(area_bounds: DataFrame, grid_size: int) -> DataFrame:
    return (
        area_bounds.drop("ring")
        .withColumn(
            "square_y",
            expr(f"explode(sequence(south div {grid_size}, north div {grid_size}))"),
        )
        .withColumn(
            "square_x",
            expr(f"explode(sequence(west div {grid_size}, east div {grid_size}))"),
        )
    )


def _edges_by_strip(area_bounds: DataFrame) -> DataFrame:
    """Return one row per edge and strip it intersects, with conservative longitude bounds."""
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    endpoints = f"zip_with(ring, {next_vertices}, (p, q) -> struct(least(p, q) AS a, greatest(p, q) AS b))"
    strips = "sequence((ya - south) div strip_height, (yb - south) div strip_height)"
    area_cols = "area_id", "south", "strip_height"
    return (
        area_bounds.selectExpr(*area_cols, f"inline({endpoints})")
        .selectExpr(
            *area_cols,
            "a.lat_e7 AS ya",
            "a.lon_e7 AS xa",
            "b.lat_e7 AS yb",
            "b.lon_e7 AS xb",
        )
        .withColumn("strip", expr(f"explode({strips})"))
        .selectExpr(
            "area_id",
            "strip",
            "struct(ya, xa, yb, xb) AS edge",
            "south + strip * strip_height AS base",
            "ya <= base AND base < yb AS crosses_base",
            "try_divide(xb - xa, yb - ya) AS slope",
            "coalesce(xa + slope * (greatest(ya, base) - ya), xa) AS x_in",
            "coalesce(xa + slope * (least(yb, base + strip_height) - ya), xb) AS x_out",
            "floor(least(x_in, x_out)) - 1 AS zone_west",
            "ceil(greatest(x_in, x_out)) + 1 AS zone_east",
        )
    )


def _build_zones(area_bounds: DataFrame) -> DataFrame:
    """Merge the overlapping edge intervals of each strip into zones.

    ``held_to`` extends over the gap east of a zone if that gap is inside the area. Edges that meet
    within a strip share a zone, so every ray through a zone has the same crossing parity as the
    ray along the strip's base.
    """
    strip_window = Window.partitionBy("area_id", "strip").orderBy("zone_west")
    prev_max_east = F.max("zone_east").over(
        strip_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_zone_start = coalesce(col("zone_west") > prev_max_east, lit(True))
    zones = (
        _edges_by_strip(area_bounds)
        .withColumn("start", when(is_zone_start, col("zone_west")))
        .withColumn("zone_west", F.max("start").over(strip_window))
        .groupBy("area_id", "strip", "zone_west")
        .agg(
            expr("max(zone_east) AS zone_east"),
            expr("collect_list(edge) AS edges"),
            expr("count_if(crosses_base) AS crossings"),
        )
    )
    # A closed ring is crossed an even number of times, so parity is the same to the east and west.
    with_parity = zones.withColumn(
        "crossings_east", F.sum("crossings").over(strip_window) % 2
    )
    gap_end = when(expr("crossings_east = 1"), lead("zone_west").over(strip_window) - 1)
    return with_parity.withColumn("held_to", coalesce(gap_end, "zone_east")).drop(
        "crossings"
    )


def points_in_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each point to every area that contains it, adding ``area_id``. Expects valid areas.

    An area contains a point that lies on an edge, or inside the ring by the even-odd rule.
    """
    area_bounds = _with_bounds(areas)
    grid_size = _choose_grid_size(area_bounds)
    keyed_points = points.selectExpr(
        "*", f"lat_e7 div {grid_size} square_y", f"lon_e7 div {grid_size} square_x"
    )
    candidates = (
        lookup_join(
            keyed_points,
            _explode_grid_squares(area_bounds, grid_size),
            ["square_y", "square_x"],
            fact_bytes="96",
        )
        .where(
            "lat_e7 >= south AND lat_e7 <= north AND lon_e7 >= west AND lon_e7 <= east"
        )
        .selectExpr(
            *points.columns, "area_id", "(lat_e7 - south) div strip_height AS strip"
        )
    )
    zone_bytes = f"{_BYTES_PER_EDGE} * (size(edges) + 2)"
    with_zones = lookup_join(
        candidates,
        _build_zones(area_bounds),
        ["area_id", "strip"],
        fact_bytes=zone_bytes,
    )
    return (
        with_zones.where("lon_e7 >= zone_west AND lon_e7 <= held_to")
        # The explode blocks pushdown of the next filter into the join, which would disable codegen.
        .withColumn(
            "edges", expr("explode(array(IF(lon_e7 <= zone_east, edges, NULL)))")
        )
        .where(f"edges IS NULL OR {_zone_contains_point_sql()}")
        .select("area_id", *points.columns)
    )


def area_pyramids(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Build a tile pyramid for each valid area from the points inside it."""
    area_points = locate_points(
        points_in_areas(points.select("lat_e7", "lon_e7"), areas)
    )
    return pyramid_tiles(
        distinct_pixels(area_points, ["area_id", *TILE_XY_COLUMNS]), by=["area_id"]
    )


def count_area_points(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the ``points``, distinct ``cells`` and ``lit`` level-0 pixels in each valid area."""
    area_points = points_in_areas(points.select("lat_e7", "lon_e7"), areas)
    sum_exprs = expr("sum(points) AS points"), expr("sum(cells) AS cells")
    blocks = pack_pixels(
        partial_pixel_counts(area_points, ["area_id"]),
        ["area_id", *TILE_XY_COLUMNS],
        *sum_exprs,
    )
    totals = blocks.groupBy("area_id").agg(
        *sum_exprs, expr("sum(bit_count(bits)) AS lit")
    )
    area_counts = areas.select("area_id", "kind").join(totals, "area_id", "left")
    return area_counts.fillna(0, ["points", "cells", "lit"])
