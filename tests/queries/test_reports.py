"""Test reports that cannot be expressed in SQL against a pure Python reference."""

from collections import Counter, defaultdict

from tests import plain
from tests.helpers import assert_rows_equal


def test_tile_demand(run, tables):
    requests_by_tile = defaultdict(list)
    for view in tables.views:
        overlap_widths = Counter(
            x // 1201 for x in range(view.left, view.left + view.width)
        )
        overlap_heights = Counter(
            y // 1201 for y in range(view.top, view.top + view.height)
        )
        for x in overlap_widths:
            for y in overlap_heights:
                requests_by_tile[x, y, view.z].append(
                    (overlap_widths[x] * overlap_heights[y], view.requested_at)
                )
    expected = []
    for address, requests in requests_by_tile.items():
        pixel_counts, timestamps = zip(*requests)
        if plain.parse_row_key(plain.key(address)):
            metrics = (
                len(requests),
                sum(pixel_counts),
                max(timestamps),
                address in tables.live,
            )
            expected.append((plain.key(address), address[2], *metrics))
    schema = (
        "row_key string, z int, requests bigint, shown_pixels bigint, "
        "last_requested_at timestamp, is_live boolean"
    )
    assert_rows_equal(run("tile_demand"), expected, schema)


def test_area_point_counts(run, tables):
    expected = []
    for area in tables.areas:
        points = tables.area_points[area.area_id]
        cells = {p.cell for p in points}
        pixels = {p.world for p in points}
        expected.append((area.area_id, area.kind, len(points), len(cells), len(pixels)))
    schema = "area_id bigint, kind string, points bigint, cells bigint, lit bigint"
    assert_rows_equal(run("area_point_counts"), expected, schema)
