import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_df
from trackatlas.functions.bits import rectangle_bitmask
from trackatlas.operators.points import locate_cells, locate_points

# (latitude, longitude, tile column, tile row, pixel column, pixel row), calculated by hand.
GRID_CASES = [
    (448378000, -5792000, 179, 46, 504, 194),
    (488566000, 23522000, 182, 42, 422, 172),
    (-338688000, 1512093000, 331, 124, 251, 1042),
    (-229068000, -431729000, 136, 113, 992, 1088),
    (0, 0, 180, 91, 0, 0),
    (999, -999, 180, 91, 0, 0),
    (1000, -1000, 179, 90, 1199, 1199),
    (450000000, -10000000, 178, 45, 1200, 1200),
    (-450000000, 10000000, 181, 136, 0, 0),
    (900000000, 1800000000, 360, 0, 0, 1200),
    (-900000000, -1800000000, 0, 181, 1200, 0),
    (-5000000, 1001000000, 280, 91, 119, 600),
    (3000000, 7000000, 180, 90, 840, 840),
]


def test_locate_points_handles_all_hemispheres_and_boundaries(spark):
    points_df = create_df(
        spark, "lat_e7 bigint, lon_e7 bigint", [case[:2] for case in GRID_CASES]
    )
    located_df = locate_points(points_df).select(
        "lat_e7", "lon_e7", "tile_x", "tile_y", "px", "py"
    )
    assert_rows_equal(located_df, GRID_CASES)


@pytest.mark.parametrize("ansi", [True, False])
def test_locate_cells_matches_float32_arithmetic_over_full_range(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cells_df = session.range(-1_800_000, 1_800_001).selectExpr(
        "id div 2 AS lat_q", "id AS lon_q"
    )
    table = locate_cells(cells_df).select("lat_q", "lon_q", "px", "py").toArrow()
    lat_q, lon_q, px, py = (column.to_numpy() for column in table.columns)
    for cell, is_flipped, pixel in ((lon_q, lon_q < 0, px), (lat_q, lat_q > 0, py)):
        fraction = np.abs(cell).astype(np.float32) / np.float32(10000) % np.float32(1)
        offset = np.where(is_flipped, np.float32(1) - fraction, fraction)
        assert np.array_equal(pixel, (offset * np.float32(1200)).astype(int))


def test_rectangle_bitmask_for_all_rectangles_overlapping_block(spark):
    spans = [(low, high) for low in range(-1, 8) for high in range(max(low, 0), 9)]
    expected = []
    for x0, x1 in spans:
        for y0, y1 in spans:
            is_inside = [
                x0 <= bit % 8 <= x1 and y0 <= bit // 8 <= y1 for bit in range(64)
            ]
            bitmask = np.packbits(is_inside, bitorder="little").view("<i8").item()
            expected.append((x0, y0, x1, y1, bitmask))
    boxes_df = create_df(
        spark, "x0 int, y0 int, x1 int, y1 int", [row[:4] for row in expected]
    )
    assert_rows_equal(
        boxes_df.withColumn("bits", rectangle_bitmask(*boxes_df.columns)), expected
    )
