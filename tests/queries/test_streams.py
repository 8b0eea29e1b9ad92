"""Test the final state of streams that process payloads against a pure Python batch reference."""

from datetime import timedelta

from tests import plain
from tests.helpers import assert_rows_equal

TILES_SCHEMA = "row_key string, z int, lit bigint, raster_md5 string"


def test_stream_tile_store(run, tables):
    assert_rows_equal(
        run("stream_tile_store"), plain.summarize_tiles(tables.built), TILES_SCHEMA
    )


def test_stream_publish_tiles(run, tables):
    latest_by_tile = {
        address: ("store", tables.tile_versions[address][-1]) for address in tables.live
    }
    for row in tables.good_staged:
        if (
            row.address not in latest_by_tile
            or row.age > latest_by_tile[row.address][1].age
        ):
            latest_by_tile[row.address] = "staging", row
    expected = [
        (row.row_key, origin, row.load_id, row.age[0], plain.md5(row.payload))
        for origin, row in latest_by_tile.values()
    ]
    schema = "row_key string, origin string, load_id bigint, written_at timestamp, payload_md5 string"
    assert_rows_equal(run("stream_publish_tiles"), expected, schema)


def test_stream_new_coverage(run, tables):
    known_pixels = plain.world_pixels_at_level(tables.live, 0)
    expected = []
    for world_pixel, fixes in plain.group_by(
        tables.fixes, lambda fix: fix.world
    ).items():
        if world_pixel not in known_pixels:
            fix = min(fixes, key=lambda fix: (fix.received_at, fix.point_id))
            expected.append(
                (*fix.tile, *fix.pixel, fix.point_id, fix.device_id, fix.received_at)
            )
    schema = (
        "tile_x int, tile_y int, px int, py int, point_id bigint, device_id bigint, "
        "received_at timestamp"
    )
    assert_rows_equal(run("stream_new_coverage"), expected, schema)


def test_stream_recent_map(run, tables):
    cutoff = max(
        (fix.received_at - timedelta(days=7) for fix in tables.fixes), default=None
    )
    recent_fixes = [
        f for f in tables.fixes if f.fixed_at and cutoff < f.fixed_at <= f.received_at
    ]
    last_fixed_at = {
        plain.key((fix.tile[0] >> z, fix.tile[1] >> z, z)): fix.fixed_at
        for fix in sorted(recent_fixes, key=lambda fix: fix.fixed_at)
        for z in range(9)
    }
    tiles = plain.summarize_tiles(
        plain.build_pyramid(fix.world for fix in recent_fixes)
    )
    expected = [(*tile, last_fixed_at[tile[0]]) for tile in tiles]
    assert_rows_equal(
        run("stream_recent_map"), expected, f"{TILES_SCHEMA}, last_fixed_at timestamp"
    )
