"""Test that the speed map is exact for dense and sparse pixels and keeps shuffle volume low."""

import random
from collections import defaultdict
from statistics import median

import pytest

from tests.helpers import assert_rows_equal, create_df
from trackatlas.operators.speeds import speed_pyramid
from trackatlas.operators.trips import speed_map

MOVES_SCHEMA = "tile_x int, tile_y int, px int, py int, device_id bigint, speed double"
LAYER_SCHEMA = (
    "z int, tile_x int, tile_y int, px int, py int, "
    "moves bigint, devices bigint, median_speed double"
)
SPEED_DISTRIBUTIONS = {
    "spread": lambda n, rand: 70 * rand,
    "nearly equal": lambda n, rand: 10 + rand / 1000,
    "half standing, half fast": lambda n, rand: n % 2 * (60 + rand),
    "all standing": lambda n, rand: 0.0,
}


def _to_tile_pixel(gx: int, gy: int) -> tuple:
    return gx // 1201, gy // 1201, gx % 1201, gy % 1201


def _count_shuffled_rows(plan) -> int:
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _count_shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = plan.children()
    return rows_written + sum(
        _count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.mark.parametrize("kind", SPEED_DISTRIBUTIONS)
def test_medians_are_exact_for_dense_and_sparse_pixels_at_every_level(spark, kind):
    rng = random.Random(1)
    positions = [(5000, 5000)] * 400 + [(5001, 5000)] * 3 + [(9000, 9000)] * 401
    for width in (4, 32, 256, 2048):
        positions += [
            (1199 + rng.randrange(width), 1199 + rng.randrange(width))
            for _ in range(500)
        ]
    moves, moves_by_pixel = [], defaultdict(list)
    for n, (gx, gy) in enumerate(positions):
        move = rng.randrange(300), SPEED_DISTRIBUTIONS[kind](n, rng.random())
        moves.append((*_to_tile_pixel(gx, gy), *move))
        for z in range(9):
            moves_by_pixel[z, *_to_tile_pixel(gx >> z, gy >> z)].append(move)
    expected = [
        (
            *pixel,
            len(pixel_moves),
            len(dict(pixel_moves)),
            median(speed for _, speed in pixel_moves),
        )
        for pixel, pixel_moves in moves_by_pixel.items()
    ]
    assert_rows_equal(
        speed_pyramid(create_df(spark, MOVES_SCHEMA, moves)), expected, LAYER_SCHEMA
    )


@pytest.mark.parametrize("apart_e7", [0, 10_000_000], ids=["crowded", "quiet"])
def test_moves_are_not_shuffled_once_per_level(spark, monkeypatch, apart_e7):
    fixes_df = spark.range(20_000).selectExpr(
        "id AS point_id",
        "id % 40 AS device_id",
        "timestamp_seconds(id div 40) AS fixed_at",
        "100000 + pmod(hash(id), 4000L) AS lat_e7",
        f"id % 40 * {apart_e7} + pmod(hash(-id), 4000L) AS lon_e7",
    )
    checkpointed_dfs = []
    original_checkpoint = type(fixes_df).checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(fixes_df), "checkpoint", record_checkpoint)
    layer_df = speed_map(fixes_df)
    assert sum(row.moves for row in layer_df.collect()) == 9 * (20_000 - 40)
    plans = [
        df._jdf.queryExecution().executedPlan() for df in (*checkpointed_dfs, layer_df)
    ]
    assert 20_000 <= sum(map(_count_shuffled_rows, plans)) < 5 * 20_000
