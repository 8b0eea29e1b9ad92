"""Test the tile store validation and repair queries against a pure Python reference."""

from tests import plain
from tests.helpers import assert_rows_equal
from tests.plain import tile_stats, key

TILE_STATS_SCHEMA = "lit bigint, raster_md5 string"


def test_audit_tile_store(run, tables):
    expected = [
        (r.row_key, r.load_id, r is rows[-1], bool(r.address), r.state)
        + (len(r.payload or b""), r.pixels and len(r.pixels))
        for store_key, rows in tables.slots.items()
        for r in rows
        if store_key[1:] == ("tile", "gps")
    ]
    schema = (
        "row_key string, load_id bigint, is_current boolean, key_ok boolean, state string, "
        "payload_bytes bigint, lit bigint"
    )
    assert_rows_equal(run("audit_tile_store"), expected, schema)


def test_check_pyramid_levels(run, tables):
    expected = []
    for z in range(1, 9):
        derived_tiles = plain.to_tiles(
            plain.downsample(plain.world_pixels_at_level(tables.live, z - 1)), z
        )
        for address in derived_tiles.keys() | {
            address for address in tables.live if address[2] == z
        }:
            children = [
                (2 * address[0] + dx, 2 * address[1] + dy, z - 1)
                for dx in (0, 1)
                for dy in (0, 1)
            ]
            derived = derived_tiles.get(address, set())
            stored = tables.live.get(address, set())
            counts = map(len, (derived, stored, derived - stored, stored - derived))
            child_count = sum(child in tables.live for child in children)
            expected.append((key(address), z, child_count, *counts, derived == stored))
    schema = (
        "row_key string, z int, children int, expected_lit bigint, stored_lit bigint, "
        "missing_lit bigint, extra_lit bigint, consistent boolean"
    )
    assert_rows_equal(run("check_pyramid_levels"), expected, schema)


def test_diff_staged_tiles(run, tables):
    expected = []
    for address, staged_row in tables.winners.items():
        staged = staged_row.pixels
        stored = tables.live.get(address, set())
        change_type = "new" if not stored else "same" if staged == stored else "changed"
        counts = map(len, (staged - stored, stored - staged, staged & stored))
        expected.append(
            (key(address), address[2], staged_row.load_id, *counts, change_type)
        )
    schema = (
        "row_key string, z int, load_id bigint, gained bigint, lost bigint, common bigint, "
        "verdict string"
    )
    assert_rows_equal(run("diff_staged_tiles"), expected, schema)


def test_tile_change_history(run, tables):
    expected = []
    for versions in tables.tile_versions.values():
        valid_versions = [row for row in versions if row.pixels]
        previous_pixels = set()
        for version_no, (row, next_row) in enumerate(
            zip(valid_versions, [*valid_versions[1:], None]), start=1
        ):
            validity_period = row.loaded_at, next_row and next_row.loaded_at
            counts = map(
                len,
                (
                    row.pixels,
                    row.pixels - previous_pixels,
                    previous_pixels - row.pixels,
                ),
            )
            expected.append(
                (row.row_key, row.load_id, version_no, *validity_period, *counts)
            )
            previous_pixels = row.pixels
    schema = (
        "row_key string, load_id bigint, version_no bigint, valid_from timestamp, "
        "valid_to timestamp, lit bigint, gained bigint, lost bigint"
    )
    assert_rows_equal(run("tile_change_history"), expected, schema)


def test_repair_pyramid(run, tables):
    rebuilt_tiles = plain.build_pyramid(plain.world_pixels_at_level(tables.live, 0))
    expected = []
    for address in rebuilt_tiles.keys() | tables.live.keys():
        stored = tables.live.get(address)
        rebuilt = rebuilt_tiles.get(address, set())
        outcome = (
            "deleted" if not rebuilt else "kept" if stored == rebuilt else "replaced"
        )
        if address[2] > 0:
            expected.append(
                (
                    key(address),
                    address[2],
                    outcome if stored else "inserted",
                    *tile_stats(rebuilt),
                )
            )
    assert_rows_equal(
        run("repair_pyramid"),
        expected,
        f"row_key string, z int, outcome string, {TILE_STATS_SCHEMA}",
    )


def test_restore_damaged_tiles(run, tables):
    expected = []
    for address, versions in tables.tile_versions.items():
        valid_versions = [
            (skipped, row) for skipped, row in enumerate(versions[::-1]) if row.pixels
        ]
        if valid_versions:
            skipped, row = valid_versions[0]
            outcome = "restored" if skipped else "intact"
            expected.append(
                (key(address), outcome, skipped, row.load_id, *tile_stats(row.pixels))
            )
        else:
            expected.append((key(address), "lost", len(versions), None, None, None))
    schema = f"row_key string, outcome string, skipped bigint, load_id bigint, {TILE_STATS_SCHEMA}"
    assert_rows_equal(run("restore_damaged_tiles"), expected, schema)


def test_union_tile_versions(run, tables):
    expected = []
    for address, versions in tables.tile_versions.items():
        if valid_pixel_sets := [row.pixels for row in versions if row.pixels]:
            overlay = set().union(*valid_pixel_sets)
            recovered = len(overlay - tables.live.get(address, set()))
            expected.append(
                (
                    key(address),
                    address[2],
                    len(valid_pixel_sets),
                    *tile_stats(overlay),
                    recovered,
                )
            )
    schema = (
        f"row_key string, z int, versions bigint, {TILE_STATS_SCHEMA}, recovered bigint"
    )
    assert_rows_equal(run("union_tile_versions"), expected, schema)


def test_regenerate_corrected_rows(run, tables):
    shifted_tiles = {
        (x, y - 1, z): pixels
        for (x, y, z), pixels in tables.live.items()
        if 1 <= y <= 180
    }
    expected = [
        (key((x, y, z)), z, x, y, *tile_stats(pixels))
        for (x, y, z), pixels in plain.build_pyramid(
            plain.world_pixels_at_level(shifted_tiles, 0)
        ).items()
    ]
    schema = f"row_key string, z int, tile_x int, tile_y int, {TILE_STATS_SCHEMA}"
    assert_rows_equal(run("regenerate_corrected_rows"), expected, schema)


def test_erase_private_areas(run, tables):
    private_areas = [area for area in tables.areas if area.kind == "private"]
    extents = [
        list(zip(*(plain.place(*vertex).world for vertex in area.ring)))
        for area in private_areas
    ]
    expected = []
    for address, pixels in tables.live.items():
        z, world_pixels = address[2], plain.to_world(address, pixels)
        for xs, ys in extents:
            x_range, y_range = (
                range(min(coords) >> z, (max(coords) >> z) + 1) for coords in (xs, ys)
            )
            world_pixels = {
                (x, y) for x, y in world_pixels if x not in x_range or y not in y_range
            }
        remaining = plain.to_tiles(world_pixels, z).get(address, set())
        expected.append(
            (key(address), z, len(pixels) - len(world_pixels), *tile_stats(remaining))
        )
    schema = f"row_key string, z int, erased bigint, {TILE_STATS_SCHEMA}"
    assert_rows_equal(run("erase_private_areas"), expected, schema)
