"""Extract a road graph from rasterized tracks: skeletonize, detect junctions and trace edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, transform

from trackatlas.functions.grid import E7, GROUND_COLUMNS, latitude_at, longitude_at
from trackatlas.functions.lattice import ALL_NEIGHBOURS_MASK, NEIGHBOUR_OFFSETS
from trackatlas.functions.polylines import simplify, walk_chain
from trackatlas.functions.sphere import great_circle_sql
from trackatlas.operators.arrays import map_rows
from trackatlas.operators.components import decode_pixel_id, label_components, pixel_id
from trackatlas.operators.patches import offset_bit, neighbourhood_masks
from trackatlas.operators.thinning import thin_pixels
from trackatlas.sources.scratch import checkpoint

# Insert a node wherever a road leaves a grid square of this size, about 3.4 degrees. This bounds
# the number of pixels per line, even if the line has no junctions.
SECTION_SIZE = 4096

# A dead end of at most this many steps is a *spur*: more likely a thinning artifact than a road.
SPUR_STEPS = 2


def _is_lit(dx: int, dy: int) -> str:
    return f"(mask & {offset_bit(dx, dy, 1)} != 0)"


def fill_pinholes(pixels: DataFrame) -> DataFrame:
    """Fill unlit pixels enclosed on all four sides, which would otherwise become tiny loops."""
    is_enclosed = " AND ".join(_is_lit(dx, dy) for dx, dy in NEIGHBOUR_OFFSETS[::2])
    return (
        neighbourhood_masks(pixels, 1)
        .where(f"{_is_lit(0, 0)} OR {is_enclosed}")
        .select(*GROUND_COLUMNS)
    )


def link_skeleton(skeleton: DataFrame) -> DataFrame:
    """Compute each skeleton pixel's 8-neighbour ``links`` bitmask and ``is_node`` flag.

    A diagonal neighbour is linked only if it is not reachable through an orthogonal neighbour, so
    a staircase pattern becomes a single line rather than a series of junctions.
    """
    link_terms = []
    for direction, (dx, dy) in enumerate(NEIGHBOUR_OFFSETS):
        has_orthogonal_path = (
            f"{_is_lit(dx, 0)} OR {_is_lit(0, dy)}" if dx and dy else "false"
        )
        link_terms.append(
            f"IF({_is_lit(dx, dy)} AND NOT ({has_orthogonal_path}), {1 << direction}, 0)"
        )
    boundary_conditions = []
    for axis, name in enumerate(GROUND_COLUMNS):
        forward_mask = sum(
            1 << direction
            for direction, offset in enumerate(NEIGHBOUR_OFFSETS)
            if offset[axis] > 0
        )
        boundary_conditions.append(
            f"(({name} + 1) % {SECTION_SIZE} = 0 AND links & {forward_mask} != 0)"
        )
    return (
        neighbourhood_masks(skeleton.select(*GROUND_COLUMNS), 1)
        .where(_is_lit(0, 0))
        .selectExpr(*GROUND_COLUMNS, f"{' + '.join(link_terms)} AS links")
        .selectExpr(
            "*",
            f"bit_count(links) != 2 OR {' OR '.join(boundary_conditions)} AS is_node",
        )
    )


def _lines_along_chains(chains: DataFrame, tolerance: float) -> DataFrame:
    def trace_chain(pixels):
        path = walk_chain(*pixels)
        first_step = NEIGHBOUR_OFFSETS.index(
            (path[1][0] - path[0][0], path[1][1] - path[0][1])
        )
        return first_step, len(path) - 1, tuple(simplify(path, tolerance).T)

    pixels_agg = expr("collect_list(struct(ux, uy, links)) AS pixels")
    components = label_components(chains).groupBy("root").agg(pixels_agg).drop("root")
    output_schema = "first_step int, steps int, line array<struct<ux: int, uy: int>>"
    return map_rows(
        components, trace_chain, ["pixels"], output_schema, rows_at_once=1024
    )


def _lines_between_adjacent_nodes(nodes: DataFrame) -> DataFrame:
    # Check only four of the eight directions; the rest would yield the same pairs in reverse.
    directions = ", ".join(
        f"({direction}, {dx}, {dy})"
        for direction, (dx, dy) in enumerate(NEIGHBOUR_OFFSETS[:4])
    )
    return (
        nodes.selectExpr("*", f"inline(array({directions})) AS (first_step, dx, dy)")
        .where("bit_get(links, first_step) = 1")
        .selectExpr(
            "first_step", "struct(ux, uy) AS start", "ux + dx AS ux", "uy + dy AS uy"
        )
        .join(nodes, list(GROUND_COLUMNS), "left_semi")
        .selectExpr("first_step", "1 AS steps", "array(start, struct(ux, uy)) AS line")
    )


def _merge_adjacent_junctions(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Snap line endpoints to the root of each junction cluster left at a crossing by thinning."""
    junctions = nodes.where("bit_count(links) >= 3").selectExpr(
        *GROUND_COLUMNS, f"{ALL_NEIGHBOURS_MASK} AS links"
    )
    snap_targets = checkpoint(
        label_components(junctions)
        .select(pixel_id().alias("node"), "root")
        .where("root != node")
        .withColumns(decode_pixel_id("root"))
        .selectExpr("node", "struct(ux, uy) AS moved")
    )
    snap_distance = (
        "coalesce(greatest(abs(moved.ux - line[0].ux), abs(moved.uy - line[0].uy)), 0)"
    )
    # Each pass snaps the first endpoint and reverses the line. An endpoint adjacent to its cluster
    # root is replaced by the root; one further away is connected to it by an extra segment.
    retained_vertices = "slice(line, IF(gap > 1, 1, 2), size(line))"
    reversed_line = (
        f"reverse(array_prepend({retained_vertices}, coalesce(moved, line[0])))"
    )
    for _ in range(2):
        lines = (
            lines.withColumn("node", pixel_id("line[0].ux", "line[0].uy"))
            .join(snap_targets, "node", "left")
            .withColumn("gap", expr(snap_distance))
            .selectExpr(
                "edge_id", "is_link", "steps + gap AS steps", f"{reversed_line} AS line"
            )
        )
    within_cluster = (
        "is_link AND line[0] = element_at(line, -1) OR size(array_distinct(line)) = 1"
    )
    return lines.where(f"NOT ({within_cluster})").drop("is_link")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by geometry, ignoring direction and keeping the one with the fewest steps.

    Lines on opposite sides of a small hole can end up with identical vertices.
    """
    shortest = expr("min(struct(steps, edge_id, line)) AS shortest")
    return (
        lines.groupBy(expr("least(line, reverse(line))"))
        .agg(shortest)
        .select("shortest.*")
    )


def _with_coordinates_and_endpoints(lines: DataFrame) -> DataFrame:
    def add_coordinates(pixel: Column) -> Column:
        lat = latitude_at(pixel.uy + 0.5)
        lon = longitude_at(pixel.ux + 0.5)
        return pixel.withField("lat", lat).withField("lon", lon)

    georeferenced = lines.withColumn("line", transform("line", add_coordinates))
    return georeferenced.selectExpr(
        "*", "line[0] AS head", "element_at(line, -1) AS tail"
    ).withColumns(
        {
            "from_node": pixel_id("head.ux", "head.uy"),
            "to_node": pixel_id("tail.ux", "tail.uy"),
        }
    )


def _flag_spurs(lines: DataFrame) -> DataFrame:
    endpoints = lines.selectExpr(
        "edge_id", "explode(array(from_node, to_node)) AS node"
    )
    node_degrees = endpoints.groupBy("node").agg(
        *map(expr, ("count(*) n", "min(edge_id) edge_id"))
    )
    dead_end_edges = (
        node_degrees.where("n = 1").selectExpr("edge_id", "true AS is_stub").distinct()
    )
    is_spur = expr(f"is_stub IS NOT NULL AND steps <= {SPUR_STEPS}")
    return lines.join(dead_end_edges, "edge_id", "left").withColumn("is_spur", is_spur)


def _build_nodes(lines: DataFrame) -> DataFrame:
    endpoints = lines.selectExpr(
        "is_spur", "stack(2, from_node, head, to_node, tail) AS (node_id, at)"
    )
    return (
        endpoints.select("node_id", "is_spur", "at.*")
        .groupBy("node_id", *GROUND_COLUMNS, "lat", "lon")
        .agg(
            expr("INT(count(*)) AS degree"), expr("INT(count_if(NOT is_spur)) AS roads")
        )
    )


def _build_edges(lines: DataFrame) -> DataFrame:
    segment_coords = [
        f"{E7} * line[{i}].{axis}" for i in ("i - 1", "i") for axis in ("lat", "lon")
    ]
    segment_lengths = f"transform(sequence(1, size(line) - 1), i -> {great_circle_sql(*segment_coords)})"
    vertex_wkt = (
        "concat(CAST(p.lon AS DECIMAL(9, 6)), ' ', CAST(p.lat AS DECIMAL(9, 6)))"
    )
    return lines.selectExpr(
        "edge_id",
        "from_node",
        "to_node",
        "steps",
        "is_spur",
        "size(line) AS vertices",
        f"aggregate({segment_lengths}, 0D, (metres, leg) -> metres + leg) AS length_m",
        f"'LINESTRING (' || array_join(transform(line, p -> {vertex_wkt}), ', ') || ')' AS line_wkt",
    )


def road_graph(pixels: DataFrame, tolerance: float) -> tuple[DataFrame, DataFrame]:
    """Build a road graph from distinct ground pixels and return its nodes and edges.

    A node is a dead end (``degree`` 1), a waypoint (2) or a junction (3 or more). An edge connects
    two nodes along the tracks' centre line, simplified to within ``tolerance`` pixels. Very short
    dead ends are kept with ``is_spur`` set, and a node's ``roads`` is its degree excluding spurs.
    """
    skeleton = checkpoint(
        link_skeleton(thin_pixels(fill_pinholes(pixels), keep_diagonals=True))
    )
    nodes = skeleton.where("is_node")
    chains = skeleton.where("NOT is_node")
    traced_lines = (
        _lines_along_chains(chains, tolerance)
        .unionByName(_lines_between_adjacent_nodes(nodes))
        .withColumn(
            "edge_id", 8 * pixel_id("line[0].ux", "line[0].uy") + col("first_step")
        )
        .withColumn("is_link", expr("size(line) = 2"))
    )
    merged_lines = checkpoint(
        _deduplicate_lines(_merge_adjacent_junctions(traced_lines, nodes))
    )
    lines = checkpoint(_flag_spurs(_with_coordinates_and_endpoints(merged_lines)))
    return _build_nodes(lines), _build_edges(lines)
