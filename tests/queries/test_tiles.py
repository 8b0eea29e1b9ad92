"""Test queries that encode or decode payloads against a pure Python reference."""

import zlib

from tests import plain
from tests.helpers import assert_rows_equal, collect_rows


def _get_hit_world_pixels(tables) -> set:
    hits = [tuple(vars(row).values()) for row in tables.rows("base_pixels")]
    return {
        (1201 * x + px, 1201 * y + py)
        for x, y, px, py in hits
        if x in range(361)
        and y in range(182)
        and px in range(1201)
        and py in range(1201)
    }


def test_group_parent_tiles(run, tables):
    child_tiles = [address for address in tables.live if address[2] < 8]
    children_by_parent = plain.group_by(
        child_tiles, lambda child: (child[0] // 2, child[1] // 2, child[2] + 1)
    )
    expected = []
    for parent, children in children_by_parent.items():
        keys = sorted(map(plain.key, children))
        lit_count = sum(len(tables.live[child]) for child in children)
        expected.append((plain.key(parent), parent[2], len(children), keys, lit_count))
    schema = "parent_key string, z int, children int, child_keys array<string>, child_lit bigint"
    assert_rows_equal(run("group_parent_tiles"), expected, schema)


def test_compress_tiles(run, tables):
    schema = (
        "row_key string, raw_bytes int, lit bigint, raster_md5 string, payload binary"
    )
    rows = collect_rows(run("compress_tiles"), schema)
    tiles = {
        plain.key(address): pixels
        for address, pixels in plain.to_tiles(_get_hit_world_pixels(tables), 0).items()
    }
    assert sorted(row[0] for row in rows) == sorted(tiles)
    for key, *stats, payload in rows:
        assert stats == [1442401, *plain.tile_stats(tiles[key])]
        assert plain.decode_payload(payload) == ("sound", tiles[key])
        assert payload[:2] == zlib.compress(b"")[:2]


def test_decompress_tiles(run, tables):
    expected = [
        (z, x, y, *pixel)
        for (x, y, z), pixels in tables.live.items()
        for pixel in pixels
    ]
    assert_rows_equal(
        run("decompress_tiles"),
        expected,
        "z int, tile_x int, tile_y int, px int, py int",
    )


def test_sort_tiles_orders_keys_lexicographically_within_each_level(run):
    sort_keys = [(z, key) for key, z, _ in collect_rows(run("sort_tiles"))]
    assert sort_keys == sorted(sort_keys)


def test_tile_cells(run, tables):
    rows = collect_rows(run("tile_cells"))
    expected = plain.build_pyramid(_get_hit_world_pixels(tables))
    assert sorted(
        (*row[:3], plain.decode_payload(row[3])[1]) for row in rows
    ) == sorted(
        (plain.key(address), "tile", "gps", pixels)
        for address, pixels in expected.items()
    )
