"""Test the tile store build and load queries against a pure Python reference."""

from tests import plain
from tests.helpers import assert_rows_equal
from tests.plain import tile_stats, key

STORE_KEY_SCHEMA = "row_key string, col_family string, qualifier string"
TILE_STATS_SCHEMA = "lit bigint, raster_md5 string"


def test_build_tile_store(run, tables):
    expected = [
        (key((x, y, z)), "tile", "gps", z, x, y, *tile_stats(pixels))
        for (x, y, z), pixels in tables.built.items()
    ]
    schema = f"{STORE_KEY_SCHEMA}, z int, tile_x int, tile_y int, {TILE_STATS_SCHEMA}"
    assert_rows_equal(run("build_tile_store"), expected, schema)


def test_reload_tile_store(run, tables):
    records = {
        store_key: ("kept", *tile_stats(rows[-1].pixels))
        for store_key, rows in tables.slots.items()
    }
    for address, pixels in tables.built.items():
        store_key = key(address), "tile", "gps"
        records[store_key] = (
            "replaced" if store_key in records else "inserted",
            *tile_stats(pixels),
        )
    expected = [store_key + values for store_key, values in records.items()]
    assert_rows_equal(
        run("reload_tile_store"),
        expected,
        f"{STORE_KEY_SCHEMA}, outcome string, {TILE_STATS_SCHEMA}",
    )


def test_resume_tile_build(run, tables):
    expected = [
        (row_key, z, 1 if z <= 3 else 2, *stats)
        for row_key, z, *stats in plain.summarize_tiles(tables.built)
    ]
    schema = f"row_key string, z int, published_run int, {TILE_STATS_SCHEMA}"
    assert_rows_equal(run("resume_tile_build"), expected, schema)


def test_write_tile_levels(run, tables):
    expected = [
        (
            key(address),
            z,
            "tile",
            "gps",
            rank,
            plain.md5(tables.tile_versions[address][-1].payload),
        )
        for z, addresses in plain.group_by(
            tables.live, lambda address: address[2]
        ).items()
        for rank, address in enumerate(sorted(addresses, key=key), start=1)
    ]
    schema = (
        "row_key string, z int, col_family string, qualifier string, key_rank bigint, "
        "payload_md5 string"
    )
    assert_rows_equal(run("write_tile_levels"), expected, schema)


def test_publish_tiles(run, tables):
    records = {
        store_key: ("kept", versions[-1])
        for store_key, versions in tables.slots.items()
    }
    for staged_row in tables.winners.values():
        store_key = staged_row.row_key, "tile", "gps"
        records[store_key] = (
            "replaced" if store_key in records else "inserted",
            staged_row,
        )
    expected = [
        (*store_key, outcome, r.load_id, plain.md5(r.payload))
        for store_key, (outcome, r) in records.items()
    ]
    schema = f"{STORE_KEY_SCHEMA}, outcome string, load_id bigint, payload_md5 string"
    assert_rows_equal(run("publish_tiles"), expected, schema)


def test_finish_stopped_loads(run, tables):
    expected = []
    for load_id, rows in plain.group_by(
        tables.good_staged, lambda row: row.load_id
    ).items():
        staged = {row.address: row.pixels for row in rows}
        pyramid = plain.build_pyramid(plain.world_pixels_at_level(staged, 0))
        missing = {
            address: pixels
            for address, pixels in pyramid.items()
            if address not in staged
        }
        expected += [(load_id, *tile) for tile in plain.summarize_tiles(missing)]
    schema = f"load_id bigint, row_key string, z int, {TILE_STATS_SCHEMA}"
    assert_rows_equal(run("finish_stopped_loads"), expected, schema)


def test_merge_points_into_store(run, tables):
    new_tiles = plain.build_pyramid(fix.world for fix in tables.fixes)
    expected = []
    for address in new_tiles.keys() | tables.live.keys():
        existing = tables.live.get(address, set())
        added = new_tiles.get(address, set()) - existing
        outcome = "inserted" if not existing else "updated" if added else "kept"
        expected.append(
            (
                key(address),
                address[2],
                outcome,
                len(added),
                *tile_stats(existing | added),
            )
        )
    schema = f"row_key string, z int, outcome string, added bigint, {TILE_STATS_SCHEMA}"
    assert_rows_equal(run("merge_points_into_store"), expected, schema)


def test_retract_withdrawn_files(run, tables):
    withdrawn_ids = {
        row.file_id for row in tables.rows("gps_files") if row.withdrawn_at
    }
    retained_tiles = plain.build_pyramid(
        point.world for point in tables.points if point.file_id not in withdrawn_ids
    )
    expected = [
        (key(address), address[2], len(pixels) - len(remaining), *tile_stats(remaining))
        for address, pixels in tables.built.items()
        if (remaining := retained_tiles.get(address, set())) != pixels
    ]
    schema = f"row_key string, z int, lost bigint, {TILE_STATS_SCHEMA}"
    assert_rows_equal(run("retract_withdrawn_files"), expected, schema)
