"""Test networks, clusters, centre lines, outlines and roads against a pure Python reference."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np

from tests import plain
from tests.helpers import assert_rows_equal, collect_rows

SIDE_OFFSETS = plain.NEIGHBOUR_OFFSETS[::2]
OUTLINES_SCHEMA = (
    "root_ux int, root_uy int, pixels bigint, perimeter bigint, outline_wkt string"
)


def test_connected_track_networks(run, tables):
    networks = plain.connected_components(tables.ground)
    expected = [
        (*p, *root, len(members)) for root, members in networks.items() for p in members
    ]
    schema = "ux int, uy int, root_ux int, root_uy int, network_pixels bigint"
    assert_rows_equal(run("connected_track_networks"), expected, schema)


def test_dense_cell_clusters(run, tables):
    counts = Counter(point.cell[::-1] for point in tables.points)
    neighbourhoods = {
        c: [c, *((c[0] + dx, c[1] + dy) for dx, dy in plain.NEIGHBOUR_OFFSETS)]
        for c in counts
    }
    core_cells = {
        cell
        for cell in counts
        if sum(counts[neighbour] for neighbour in neighbourhoods[cell]) >= 20
    }
    roots = {
        c: root[::-1]
        for root, cells in plain.connected_components(core_cells).items()
        for c in cells
    }
    clusters = plain.group_by(
        counts,
        lambda cell: min(
            (roots[c] for c in neighbourhoods[cell] if c in core_cells), default=None
        ),
    )
    expected = [
        (
            *root,
            len(core_cells.intersection(cells)),
            len(cells),
            sum(counts[cell] for cell in cells),
        )
        for root, cells in clusters.items()
        if root
    ]
    schema = "root_lat_q bigint, root_lon_q bigint, core_cells bigint, cells bigint, points bigint"
    assert_rows_equal(run("dense_cell_clusters"), expected, schema)


def test_thin_centerlines(run, tables):
    skeleton = plain.thin(tables.ground)
    expected = [
        (*pixel, sum(plain.neighbour_flags(pixel, skeleton))) for pixel in skeleton
    ]
    assert_rows_equal(
        run("thin_centerlines"), expected, "ux int, uy int, neighbours int"
    )


def _parse_points(text: str, coord_type: type) -> list[tuple]:
    return [tuple(map(coord_type, point.split())) for point in text.split(",")]


def _enclosed_pixels(ring: list[tuple[int, int]]) -> set:
    """Return the pixels inside a closed ring, which must be simple and follow pixel edges."""
    path = []
    for (xa, ya), (xb, yb) in zip(ring, ring[1:]):
        assert (xa == xb) != (ya == yb)
        length = abs(xb - xa + yb - ya)
        dx, dy = (xb - xa) // length, (yb - ya) // length
        path += [(xa + step * dx, ya + step * dy) for step in range(length)]
    assert ring[0] == ring[-1] and len(set(path)) == len(path)
    edges = zip(path, path[1:] + path[:1])
    crossings = sorted((min(ya, yb), xa) for (xa, ya), (xb, yb) in edges if xa == xb)
    return {
        (x, y)
        for (y, start), (_, end) in zip(crossings[::2], crossings[1::2])
        for x in range(start, end)
    }


def _assert_outlines(rows: list[tuple], components: dict) -> None:
    assert sorted(row[:2] for row in rows) == sorted(components)
    for root_x, root_y, pixel_count, perimeter, wkt in rows:
        component = components[root_x, root_y]
        expected_perimeter = sum(
            (x + dx, y + dy) not in component
            for x, y in component
            for dx, dy in SIDE_OFFSETS
        )
        assert (pixel_count, perimeter) == (len(component), expected_perimeter)
        assert re.fullmatch(r"POLYGON \(\([^()]+\)(, \([^()]+\))*\)", wkt)
        outer, *holes = (
            _enclosed_pixels(_parse_points(r, int))
            for r in re.findall(r"\(([^()]+)\)", wkt)
        )
        assert outer.difference(*holes) == component
        assert len(outer) - sum(map(len, holes)) == pixel_count


def test_trace_coverage_outlines(run, tables):
    rows = collect_rows(run("trace_coverage_outlines"), OUTLINES_SCHEMA)
    _assert_outlines(rows, plain.connected_components(tables.ground, SIDE_OFFSETS))


def test_tile_coverage_outlines(run, tables):
    components = {}
    for pixels in plain.group_by(
        tables.ground, lambda p: (p[0] // 1200, p[1] // 1200)
    ).values():
        components |= plain.connected_components(set(pixels), SIDE_OFFSETS)
    _assert_outlines(
        collect_rows(run("tile_coverage_outlines"), OUTLINES_SCHEMA), components
    )


def test_road_graph_is_consistent_and_follows_tracks(run, tables):
    edges = run("vectorize_road_graph").collect()
    assert bool(edges) == bool(tables.ground)
    assert len({edge.edge_id for edge in edges}) == len(edges)
    degrees = Counter(node for edge in edges for node in (edge.from_node, edge.to_node))
    for edge in edges:
        assert edge.from_degree == degrees[edge.from_node]
        assert edge.to_degree == degrees[edge.to_node]
        line = _parse_points(
            re.fullmatch(r"LINESTRING \((.*)\)", edge.line_wkt)[1], float
        )
        assert 2 <= len(line) == edge.vertices <= edge.steps + 1
        assert 0 <= edge.length_m <= 132 * edge.steps
        if all(abs(lat) < 90 and abs(lon) < 180 for lon, lat in line):
            pixels = [
                (int(1200 * (lon + 180)), int(1200 * (91 - lat))) for lon, lat in line
            ]
            assert pixels[0] + pixels[-1] == (
                edge.from_ux,
                edge.from_uy,
                edge.to_ux,
                edge.to_uy,
            )
            for pixel in pixels:
                assert pixel in tables.ground or all(
                    plain.neighbour_flags(pixel, tables.ground)[::2]
                )
    spurs = [e for e in edges if e.steps <= 2 and 1 in (e.from_degree, e.to_degree)]
    assert spurs == [edge for edge in edges if edge.is_spur]
    road_counts = degrees - Counter(
        node for edge in spurs for node in (edge.from_node, edge.to_node)
    )
    junctions_df = run("road_junctions").select("node_id", "degree", "roads")
    assert_rows_equal(
        junctions_df,
        [(node, degrees[node], n) for node, n in road_counts.items() if n >= 3],
    )


def test_road_graph_covers_skeleton_without_duplicate_edges_or_adjacent_junctions(
    run, tables
):
    edges = run("vectorize_road_graph").collect()
    lines = [_parse_points(edge.line_wkt[12:-1], float) for edge in edges]
    lines = [
        line
        for line in lines
        if all(abs(lat) < 90 and abs(lon) < 180 for lon, lat in line)
    ]
    assert len({tuple(min(line, line[::-1])) for line in lines}) == len(lines)

    junctions = {(e.from_ux, e.from_uy) for e in edges if e.from_degree >= 3}
    junctions |= {(e.to_ux, e.to_uy) for e in edges if e.to_degree >= 3}
    assert not any(any(plain.neighbour_flags(pixel, junctions)) for pixel in junctions)

    rasterized = set()
    for start, end in (segment for line in lines for segment in pairwise(line)):
        for lon, lat in np.linspace(start, end, 2 + int(2400 * math.dist(start, end))):
            rasterized.add((int(1200 * (lon + 180)), int(1200 * (91 - lat))))
    skeleton = plain.thin(tables.ground)
    connected = [
        pixel for pixel in skeleton if any(plain.neighbour_flags(pixel, skeleton))
    ]
    covered_count = sum(
        pixel in rasterized or any(plain.neighbour_flags(pixel, rasterized))
        for pixel in connected
    )
    assert covered_count >= 0.95 * len(connected)
