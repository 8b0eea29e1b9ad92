"""Test the additional map layers and exports against the Python reference implementation."""

import math
from bisect import bisect_right
from collections import Counter
from fractions import Fraction

import numpy as np

from tests import plain
from tests.helpers import assert_rows_equal
from tests.plain import tile_stats, key


def test_grey_shade_tiles(run, tables):
    cell_pixels = {point.cell: point.world for point in tables.points}.values()
    expected = []
    for z in range(9):
        weights = Counter((gx >> z, gy >> z) for gx, gy in cell_pixels)
        sorted_weights = sorted(weights.values())
        for address, pixels in plain.to_tiles(weights, z).items():
            image = np.zeros((1201, 1201), np.uint8)
            for gx, gy in plain.to_world(address, pixels):
                rank = bisect_right(sorted_weights, weights[gx, gy])
                image[gy % 1201, gx % 1201] = math.ceil(
                    Fraction(255 * rank, len(sorted_weights))
                )
            expected.append(
                (
                    key(address),
                    z,
                    len(pixels),
                    int(image.sum()),
                    plain.md5(image.tobytes()),
                )
            )
    schema = "row_key string, z int, lit bigint, shade_sum bigint, grey_md5 string"
    assert_rows_equal(run("grey_shade_tiles"), expected, schema)


def test_thicken_tracks(run, tables):
    expected = []
    for z in range(9):
        lit_pixels = plain.world_pixels_at_level(tables.live, z)
        dilated = lit_pixels | {
            (x + dx, y + dy)
            for x, y in lit_pixels
            for dx, dy in plain.NEIGHBOUR_OFFSETS
        }
        expected += [
            (
                key(address),
                z,
                len(pixels - tables.live.get(address, set())),
                *tile_stats(pixels),
            )
            for address, pixels in plain.to_tiles(dilated, z).items()
            if plain.parse_row_key(key(address))
        ]
    schema = "row_key string, z int, added bigint, lit bigint, raster_md5 string"
    assert_rows_equal(run("thicken_tracks"), expected, schema)


def test_shared_pixel_tiles(run, tables):
    fixes_with_device = [fix for fix in tables.fixes if fix.device_id is not None]
    expected = []
    for z in range(9):
        visits = {
            (fix.world[0] >> z, fix.world[1] >> z, fix.device_id)
            for fix in fixes_with_device
        }
        device_counts = Counter(visit[:2] for visit in visits)
        visited_tiles = plain.to_tiles(device_counts, z)
        for address, pixels in plain.to_tiles(
            [p for p in device_counts if device_counts[p] >= 3], z
        ).items():
            expected.append(
                (
                    key(address),
                    z,
                    len(pixels),
                    len(visited_tiles[address] - pixels),
                    tile_stats(pixels)[1],
                )
            )
    schema = "row_key string, z int, lit bigint, hidden bigint, raster_md5 string"
    assert_rows_equal(run("shared_pixel_tiles"), expected, schema)


def test_web_mercator_tiles(run, tables):
    projected_points = [
        (
            p.lon + 1_800_000_000,
            (1 - math.asinh(math.tan(math.radians(p.lat / 1e7))) / math.pi) / 2,
        )
        for p in tables.points
        if abs(p.lat) <= 850_511_287
    ]
    expected = []
    for zoom in range(13):
        map_size = 256 * 2**zoom
        pixels = [
            (
                min(map_size * lon_offset // 3_600_000_000, map_size - 1),
                max(0, min(int(map_size * y_frac), map_size - 1)),
            )
            for lon_offset, y_frac in projected_points
        ]
        for tile, tile_pixels in plain.group_by(
            pixels, lambda p: (p[0] // 256, p[1] // 256)
        ).items():
            image = plain.raster([(x % 256, y % 256) for x, y in tile_pixels], 256, 256)
            expected.append(
                (zoom, *tile, len(tile_pixels), len(set(tile_pixels)), plain.md5(image))
            )
    schema = (
        "zoom int, web_x int, web_y int, points bigint, lit bigint, image_md5 string"
    )
    assert_rows_equal(run("web_mercator_tiles"), expected, schema)


def test_extract_region_tiles(run, tables):
    expected = [
        (area.area_id, *tile)
        for area in tables.areas
        if area.kind == "region"
        for tile in plain.summarize_tiles(
            plain.build_pyramid(p.world for p in tables.area_points[area.area_id])
        )
    ]
    schema = "area_id bigint, row_key string, z int, lit bigint, raster_md5 string"
    assert_rows_equal(run("extract_region_tiles"), expected, schema)


def test_render_map_views(run, tables):
    pixels_by_level = [
        np.array(list(plain.world_pixels_at_level(tables.live, z)), int)
        for z in range(9)
    ]
    expected = []
    for view in tables.views:
        translated = pixels_by_level[view.z].reshape(-1, 2) - (view.left, view.top)
        visible = translated[
            ((translated >= 0) & (translated < (view.width, view.height))).all(axis=1)
        ].tolist()
        image = plain.raster(visible, view.width, view.height)
        expected.append((view.view_id, view.z, len(visible), plain.md5(image)))
    schema = "view_id bigint, z int, lit bigint, image_md5 string"
    assert_rows_equal(run("render_map_views"), expected, schema)


def test_export_png_tiles(run, tables):
    expected = [
        (f"{z}/{x}/{y}.png", key((x, y, z)), 1201, 1201, *tile_stats(pixels))
        for (x, y, z), pixels in tables.live.items()
    ]
    images_df = run("export_png_tiles")
    schema = "path string, row_key string, width int, height int, lit bigint, raster_md5 string"
    assert images_df.dtypes[-1] == ("png_bytes", "bigint")
    assert_rows_equal(
        images_df.where("png_bytes > 0").drop("png_bytes"), expected, schema
    )


def test_export_pixel_positions(run, tables):
    expected = [
        (x, y, px, py)
        + (max(-90, min(90, 91 - y - min(py + 0.5, 1200) / 1200)),)
        + (min(180, x - 180 + min(px + 0.5, 1200) / 1200),)
        for (x, y, z), pixels in tables.live.items()
        for px, py in pixels
        if z == 0
    ]
    schema = "tile_x int, tile_y int, px int, py int, lat double, lon double"
    assert_rows_equal(run("export_pixel_positions"), expected, schema)
