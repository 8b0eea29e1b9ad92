import numpy as np
import pytest

from tests import plain
from tests.helpers import assert_rows_equal, create_df, physical_plan
from trackatlas.operators.areas import points_in_areas


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_self_intersecting_rings_and_boundary_points_across_scales(spark):
    rng = np.random.default_rng(3)
    grid = np.array([(y, x) for y in range(-6, 7) for x in range(-12, 13)])
    rings, points = [], []
    for scale in (1, 7, 1001, 150_000_000):
        vertex_counts = rng.integers(3, 9, 2 if scale > 1001 else 12)
        rings += [
            [tuple(vertex) for vertex in (scale * rng.choice(grid, count)).tolist()]
            for count in vertex_counts
        ]
        points += [
            scale * grid,
            scale * grid - np.sign(grid) * rng.integers(0, 2, grid.shape),
        ]
    points = np.concatenate(points)
    expected = [
        (area_id, *point)
        for area_id, ring in enumerate(rings)
        for point in points[plain.ring_contains(ring, *points.T)].tolist()
    ]
    areas_df = create_df(
        spark, "map_areas", [(i, None, None, ring) for i, ring in enumerate(rings)]
    )
    matched_df = points_in_areas(
        create_df(spark, "lat_e7 bigint, lon_e7 bigint", points.tolist()), areas_df
    )
    assert_rows_equal(matched_df, expected)


def test_join_with_many_global_areas_does_not_shuffle_points(spark):
    global_ring = [
        (-900_000_000, -1_800_000_000),
        (-900_000_000, 1_800_000_000),
        (900_000_000, 0),
    ]
    areas_df = create_df(
        spark,
        "map_areas",
        [(area_id, None, None, global_ring) for area_id in range(50)],
    )
    points_df = create_df(
        spark, "lat_e7 bigint, lon_e7 bigint", [(0, 0), (800_000_000, 900_000_000)]
    )
    matched_df = points_in_areas(points_df, areas_df)
    assert "- Exchange" not in physical_plan(matched_df)
    assert_rows_equal(matched_df, [(area_id, 0, 0) for area_id in range(50)])
