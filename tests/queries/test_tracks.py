"""Test GPS fix lookups in the tile store against a pure Python reference."""

from functools import cache

from tests import plain
from tests.helpers import assert_rows_equal


def test_probe_points_in_store(run, tables):
    pixels_by_level = [plain.world_pixels_at_level(tables.live, z) for z in range(9)]
    expected = []
    for fix in tables.fixes:
        matched_levels = [
            z
            for z in range(9)
            if (fix.world[0] >> z, fix.world[1] >> z) in pixels_by_level[z]
        ]
        finest_z = min(matched_levels, default=None)
        expected.append(
            (fix.point_id, plain.key((*fix.tile, 0)), len(matched_levels), finest_z)
        )
    schema = "point_id bigint, row_key string, shown_levels int, finest_z int"
    assert_rows_equal(run("probe_points_in_store"), expected, schema)


def test_snap_points_to_tracks(run, tables):
    base_tiles = {
        address: pixels for address, pixels in tables.live.items() if address[2] == 0
    }
    track_pixels = {
        (1200 * tile[0] + px, 1200 * tile[1] + py)
        for tile in base_tiles
        for px, py in base_tiles[tile]
    }
    offsets = sorted(
        (dx * dx + dy * dy, dy, dx) for dx in range(-10, 11) for dy in range(-10, 11)
    )

    @cache
    def find_nearest(x: int, y: int) -> tuple:
        candidates = (
            (x + dx, y + dy, dist2) for dist2, dy, dx in offsets if dist2 <= 100
        )
        return next(
            (candidate for candidate in candidates if candidate[:2] in track_pixels),
            (None, None, None),
        )

    expected = [
        (fix.point_id, *fix.ground, *find_nearest(*fix.ground)) for fix in tables.fixes
    ]
    schema = "point_id bigint, ux int, uy int, snap_ux int, snap_uy int, dist2 int"
    assert_rows_equal(run("snap_points_to_tracks"), expected, schema)
