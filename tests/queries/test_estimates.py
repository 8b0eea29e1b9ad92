"""Test that each estimate is within its error bound of the exact value computed in Python."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests import plain
from tests.helpers import collect_rows


def test_approx_level_sizes(run, tables):
    rows = collect_rows(
        run("approx_level_sizes"), "z int, tiles_estimate bigint, lit_estimate bigint"
    )
    tiles_by_level = plain.group_by(tables.built, lambda address: address[2])
    assert sorted(row[0] for row in rows) == sorted(tiles_by_level)
    for z, tiles_estimate, lit_estimate in rows:
        exact_lit = sum(len(tables.built[address]) for address in tiles_by_level[z])
        assert tiles_estimate == len(tiles_by_level[z])
        assert abs(lit_estimate - exact_lit) <= max(2, 0.05 * exact_lit)


def test_approx_tile_cells(run, tables):
    rows = collect_rows(
        run("approx_tile_cells"), "row_key string, z int, cells_estimate bigint"
    )
    cell_tiles = {
        point.cell: point.tile for point in tables.points + tables.fixes
    }.values()
    counts = Counter(
        (plain.key((x >> z, y >> z, z)), z) for x, y in cell_tiles for z in range(9)
    )
    assert sorted(row[:2] for row in rows) == sorted(counts)
    for key, z, estimate in rows:
        assert estimate >= 1 and abs(estimate - counts[key, z]) <= max(
            2, 0.05 * counts[key, z]
        )


def test_approx_shade_breaks(run, tables):
    rows = sorted(
        collect_rows(run("approx_shade_breaks"), "z int, pct int, break_weight bigint")
    )
    rows_by_level = plain.group_by(rows, lambda row: row[0])
    assert list(rows_by_level) == (list(range(9)) if tables.points else [])
    for z, level_rows in rows_by_level.items():
        pixel_counts = Counter(
            (p.world[0] >> z, p.world[1] >> z) for p in tables.points
        )
        weights = np.array(list(pixel_counts.values()))
        _, percentiles, breaks = zip(*level_rows)
        assert percentiles == (10, 25, 50, 75, 90, 95, 99) and list(breaks) == sorted(
            breaks
        )
        for percentile, weight in zip(percentiles, breaks):
            assert weight in weights
            assert 100 * np.mean(weights < weight) <= percentile + 0.5
            assert 100 * np.mean(weights <= weight) >= percentile - 0.5


def test_approx_hot_cells(run, tables):
    rows = collect_rows(
        run("approx_hot_cells"), "lat_q bigint, lon_q bigint, points_estimate bigint"
    )
    counts = Counter(point.cell for point in tables.points)
    total = len(tables.points)
    assert {row[:2] for row in rows} >= {
        cell for cell in counts if counts[cell] >= total / 1000
    }
    for lat_q, lon_q, estimate in rows:
        assert (
            counts[lat_q, lon_q] >= total / 2000 >= abs(estimate - counts[lat_q, lon_q])
        )


def test_approx_split_keys(run, tables):
    rows = sorted(
        collect_rows(run("approx_split_keys"), "split_no int, split_key string")
    )
    bytes_by_key = Counter()
    for (key, *_), versions in tables.slots.items():
        bytes_by_key[key] += sum(len(row.payload or b"") for row in versions)
    assert [split_no for split_no, _ in rows] == (
        list(range(1, 16)) if bytes_by_key.total() else []
    )
    for split_no, split_key in rows:
        bytes_before = sum(
            size for key, size in bytes_by_key.items() if key < split_key
        )
        assert (
            bytes_before
            < split_no / 16 * bytes_by_key.total()
            <= bytes_before + bytes_by_key[split_key]
        )


def test_sample_points_per_tile(run, tables):
    schema = (
        "file_id bigint, line_no bigint, lat_e7 bigint, lon_e7 bigint, tile_x int, tile_y int, "
        "weight double"
    )
    samples_by_tile = plain.group_by(
        collect_rows(run("sample_points_per_tile"), schema), lambda row: row[4:6]
    )
    points_by_tile = plain.group_by(tables.points, lambda point: point.tile)
    assert samples_by_tile.keys() == points_by_tile.keys()
    relative_ranks = []
    for tile, points in points_by_tile.items():
        lines = sorted((p.file_id, p.line_no, p.lat, p.lon) for p in points)
        sampled, sample_size = {row[:4] for row in samples_by_tile[tile]}, min(
            len(lines), 100
        )
        assert (
            len(sampled.intersection(lines))
            == len(samples_by_tile[tile])
            == sample_size
        )
        assert {row[6] for row in samples_by_tile[tile]} == {len(lines) / sample_size}
        if len(lines) > sample_size:
            relative_ranks += [
                (i + 0.5) / len(lines)
                for i, line in enumerate(lines)
                if line in sampled
            ]
    assert not relative_ranks or abs(np.mean(relative_ranks) - 0.5) <= 2 / math.sqrt(
        len(relative_ranks)
    )


def test_similar_point_files(run, tables):
    schema = "file_a bigint, file_b bigint, similarity_estimate double"
    rows = collect_rows(run("similar_point_files"), schema)
    points_by_file = plain.group_by(tables.points, lambda point: point.file_id)
    cells = {
        file_id: {point.cell for point in points}
        for file_id, points in points_by_file.items()
    }
    jaccard = {
        (a, b): len(cells[a] & cells[b]) / len(cells[a] | cells[b])
        for a, b in combinations(sorted(cells), 2)
        if not cells[a].isdisjoint(cells[b])
    }
    reported_pairs = {row[:2] for row in rows}
    assert len(reported_pairs) == len(rows)
    assert reported_pairs >= {pair for pair in jaccard if jaccard[pair] >= 0.8}
    for a, b, estimate in rows:
        assert jaccard[a, b] >= 0.6 and abs(estimate - jaccard[a, b]) <= 0.08
