import random

from pyspark.sql.functions import lit

from tests import plain
from tests.helpers import assert_rows_equal, create_df, collect_rows
from trackatlas.functions.lattice import ALL_NEIGHBOURS_MASK
from trackatlas.operators.components import (
    ORIGIN,
    SIDE_BITS,
    decode_pixel_id,
    label_components,
)
from trackatlas.operators.roads import SECTION_SIZE, road_graph
from trackatlas.operators.thinning import thin_pixels

GROUND_SCHEMA = "ux int, uy int"


def _random_pixels_near(x: int, y: int, density: float) -> set:
    rng = random.Random(x + y)
    offsets = range(-15, 15)
    return {
        (x + dx, y + dy) for dx in offsets for dy in offsets if rng.random() < density
    }


def test_components_merge_across_block_boundaries_at_every_scale(spark):
    corners = [(1 << 21) + (3 << bits) - ORIGIN for bits in SIDE_BITS[:3]] + [
        (1 << 21) - ORIGIN
    ]
    pixels = set().union(
        *(_random_pixels_near(x, y, 0.42) for x in corners for y in corners)
    )
    pixels |= {(corners[3] + i, corners[3] + i) for i in range(-700, 26_000)}
    pixels |= {(corners[0] + i, corners[0] - i) for i in range(-2000, 2000)}
    linked_df = create_df(spark, GROUND_SCHEMA, pixels).withColumn(
        "links", lit(ALL_NEIGHBOURS_MASK)
    )
    labelled_df = label_components(linked_df).withColumns(
        decode_pixel_id("root", "root_")
    )
    expected = [
        (*p, *root)
        for root, members in plain.connected_components(pixels).items()
        for p in members
    ]
    assert_rows_equal(labelled_df.select("ux", "uy", "root_ux", "root_uy"), expected)


def test_thinning_in_short_iterations_matches_reference(spark):
    rectangle = {(x, y) for x in range(-9, 14) for y in range(500, 530)}
    pixels = (
        rectangle
        | _random_pixels_near(1024, 1024, 0.85)
        | _random_pixels_near(5000, 5000, 0.3)
    )
    skeleton = plain.thin(pixels)
    expected = [
        (*pixel, sum(plain.neighbour_flags(pixel, skeleton))) for pixel in skeleton
    ]
    assert_rows_equal(
        thin_pixels(create_df(spark, GROUND_SCHEMA, pixels), pass_pairs=3), expected
    )


def test_wide_roads_crossing_at_tile_corner_produce_four_edges(spark):
    road = [(x, y) for x in range(1100, 1301) for y in range(1199, 1202)]
    pixels = {*road, *(pixel[::-1] for pixel in road), (1250, 1250)} - {(1150, 1200)}
    nodes_df, edges_df = road_graph(
        create_df(spark, GROUND_SCHEMA, pixels), tolerance=1.0
    )
    assert_rows_equal(
        nodes_df.where("degree > 1").select("ux", "uy", "degree"), [(1200, 1200, 4)]
    )
    assert_rows_equal(
        edges_df.selectExpr("vertices", "steps BETWEEN 95 AND 100"), [(2, True)] * 4
    )


def test_diagonals_crossing_between_pixels_produce_one_junction(spark):
    pixels = [(5000 + x, 5000 + y) for x in range(40) for y in (x, 39 - x)]
    nodes_df, edges_df = road_graph(
        create_df(spark, GROUND_SCHEMA, pixels), tolerance=1.0
    )
    assert_rows_equal(
        nodes_df.where("degree > 1").select("ux", "uy", "degree"), [(5019, 5019, 4)]
    )
    assert_rows_equal(edges_df.select("vertices"), [(2,)] * 4)


def test_double_width_diagonal_road_produces_one_straight_edge(spark):
    pixels = [
        (5000 + step + offset, 5000 + step) for step in range(40) for offset in (0, 1)
    ]
    nodes_df, edges_df = road_graph(
        create_df(spark, GROUND_SCHEMA, pixels), tolerance=1.0
    )
    assert_rows_equal(
        nodes_df.select("ux", "uy", "degree"), [(5000, 5000, 1), (5040, 5039, 1)]
    )
    assert_rows_equal(edges_df.select("vertices"), [(2,)])


def test_long_road_splits_at_waypoint_and_ring_road_forms_self_loop(spark):
    equator = 91 * 1200
    road = [(x, equator) for x in range(SECTION_SIZE - 1201, SECTION_SIZE + 1200)]
    ring = [
        (50 + x, equator + sign * (9 - abs(x)))
        for x in range(-9, 10)
        for sign in (-1, 1)
    ]
    nodes_df, edges_df = road_graph(
        create_df(spark, GROUND_SCHEMA, {*road, *ring}), tolerance=1.0
    )
    assert sorted(collect_rows(nodes_df.select("degree"))) == [(1,), (1,), (2,), (2,)]
    edge_stats_df = edges_df.selectExpr(
        "from_node = to_node", "steps", "vertices", "INT(length_m / 1000)"
    )
    assert_rows_equal(
        edge_stats_df, [(False, 1200, 2, 111), (False, 1200, 2, 111), (True, 36, 5, 4)]
    )
