import pytest
from pyspark.errors import SparkRuntimeException

from tests import plain
from tests.helpers import assert_rows_equal, create_df, collect_rows
from trackatlas.operators.blocks import distinct_pixels, explode_tile_pixels
from trackatlas.operators.changes import compare_with_children
from trackatlas.operators.codec import (
    compress_tiles,
    decode_all_tiles,
    decode_valid_tiles,
)
from trackatlas.operators.pyramid import downsample_mosaics, mosaic_tiles, pyramid_tiles

# Pixels in the four children of tile 89-23-1, mapped to their mosaic coordinates.
SIBLING_TILE_PIXELS = {
    (178, 46, 0, 0): (0, 0),
    (178, 46, 1, 1): (1, 1),
    (178, 46, 1200, 10): (1200, 10),
    (179, 46, 0, 11): (1201, 11),
    (179, 46, 1, 11): (1202, 11),
    (178, 47, 4, 0): (4, 1201),
    (179, 47, 1200, 1200): (2401, 2401),
}


def test_parent_middle_column_merges_pixels_from_two_children(spark):
    mosaics_df = mosaic_tiles(create_df(spark, "base_pixels", SIBLING_TILE_PIXELS))
    assert_rows_equal(
        mosaics_df, [(89, 23, *coords) for coords in SIBLING_TILE_PIXELS.values()]
    )
    expected_pixels = [
        (0, 0, 2),
        (600, 5, 2),
        (601, 5, 1),
        (2, 600, 1),
        (1200, 1200, 1),
    ]
    assert_rows_equal(
        downsample_mosaics(mosaics_df), [(89, 23, *pixel) for pixel in expected_pixels]
    )


def test_parent_payload_contains_downsampled_pixels(spark):
    tiles_df = compress_tiles(
        pyramid_tiles(create_df(spark, "base_pixels", SIBLING_TILE_PIXELS), levels=[1])
    )
    [(key, payload)] = collect_rows(tiles_df.select("row_key", "payload"))
    indexes = sorted(px + 1201 * py for px, py in plain.decode_payload(payload)[1])
    assert (key, indexes) == ("89-23-1", [0, 6605, 6606, 720602, 1442400])


def test_payloads_are_independent_of_duplicates_row_order_and_partitioning(spark):
    def build_tiles(pixels_df):
        return compress_tiles(pyramid_tiles(distinct_pixels(pixels_df)))

    shuffled_df = create_df(
        spark, "base_pixels", [*reversed(SIBLING_TILE_PIXELS)] * 3
    ).repartition(7)
    assert_rows_equal(
        build_tiles(shuffled_df),
        collect_rows(build_tiles(create_df(spark, "base_pixels", SIBLING_TILE_PIXELS))),
    )


def test_decode_all_tiles_raises_on_truncated_payload(spark):
    truncated_payload = plain.payload([(1, 1)])[:-5]
    tiles_df = create_df(
        spark, "row_key string, payload binary", [("1-1-0", truncated_payload)]
    )
    with pytest.raises(SparkRuntimeException, match="tile 1-1-0 is corrupt"):
        decode_all_tiles(tiles_df).collect()


def test_fully_lit_tile_round_trips(spark):
    all_pixels_df = spark.range(1201 * 1201).selectExpr(
        "5 AS tile_x", "7 AS tile_y", "INT(id % 1201) AS px", "INT(id div 1201) AS py"
    )
    compressed_df = compress_tiles(pyramid_tiles(distinct_pixels(all_pixels_df))).drop(
        "lit", "raster_md5"
    )
    decoded_df = decode_valid_tiles(compressed_df).cache()

    def downsampled_width(tile_index: int, z: int) -> int:
        return len({(1201 * tile_index + pixel) >> z for pixel in range(1201)})

    expected = [
        (z, downsampled_width(5, z) * downsampled_width(7, z)) for z in range(9)
    ]
    assert_rows_equal(explode_tile_pixels(decoded_df).groupBy("z").count(), expected)
    assert_rows_equal(
        compare_with_children(decoded_df).select("consistent"), [(True,)] * 8
    )
    decoded_df.unpersist()
