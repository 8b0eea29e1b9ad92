"""Convert tiles between ``blocks`` (the processing format) and ``payload`` (the storage format).

Dense rasters exist only inside these operators, one at a time. They are never shuffled.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, expr

from trackatlas.functions import raster
from trackatlas.functions.bits import BLOCKS_TYPE
from trackatlas.functions.grid import TILE_SIZE
from trackatlas.operators.arrays import map_rows
from trackatlas.session import get_task_count

IS_VALID_PAYLOAD = f"state = '{raster.STATE_VALID}'"


def repartition_evenly(tiles: DataFrame) -> DataFrame:
    """Repartition round-robin. Every raster costs the same to decode, whatever its stored size."""
    return tiles.repartition(get_task_count(tiles.sparkSession))


def encode_tiles(tiles: DataFrame) -> DataFrame:
    """Replace ``blocks`` with ``raster``: the uncompressed bytes, one 0 or 1 per pixel."""

    def encode(blocks):
        return (raster.rasterize_tile(blocks).tobytes(),)

    return map_rows(tiles, encode, ["blocks"], "raster binary", rows_at_once=1)


def compress_tiles(
    tiles: DataFrame,
    digest: bool = True,
    size: int = TILE_SIZE,
    deflate: Callable[[np.ndarray], bytes] = raster.deflate,
) -> DataFrame:
    """Replace ``blocks`` with ``lit``, ``raster_md5`` (null without ``digest``) and ``payload``."""
    zero_prefix_cache = {}  # Each task populates its own copy.

    def compress(blocks):
        image = raster.rasterize_tile(blocks, size)
        checksum = raster.md5(image, zero_prefix_cache) if digest else None
        return raster.count_lit(image), checksum, deflate(image)

    return map_rows(
        tiles, compress, ["blocks"], "lit bigint, raster_md5 string, payload binary"
    )


def decompress_tiles(
    tiles: DataFrame, keep_payload: bool = False, spread: bool = True
) -> DataFrame:
    """Replace ``payload`` with ``state``, ``lit`` and ``blocks``. A corrupt tile has no blocks.

    Set ``spread=False`` to skip the shuffle if the tiles are already evenly partitioned.
    """

    def decompress(payload):
        state, image = raster.inflate(payload)
        if image is None:
            return state, None, (np.empty(0, np.int64),) * 3
        return state, raster.count_lit(image), raster.to_blocks(image)

    output_schema = f"state string, lit bigint, blocks {BLOCKS_TYPE}"
    keep_columns = ["payload"] if keep_payload else []
    partitioned = repartition_evenly(tiles) if spread else tiles
    return map_rows(partitioned, decompress, ["payload"], output_schema, keep_columns)


def decode_valid_tiles(
    tiles: DataFrame, keep_payload: bool = False, spread: bool = True
) -> DataFrame:
    """Decode tiles into ``lit`` and ``blocks``, dropping those with an invalid payload."""
    return (
        decompress_tiles(tiles, keep_payload, spread)
        .where(IS_VALID_PAYLOAD)
        .drop("state")
    )


def decode_all_tiles(tiles: DataFrame) -> DataFrame:
    """Decode every tile into ``lit`` and ``blocks``. A corrupt payload fails the job."""
    assertion = assert_true(
        expr(IS_VALID_PAYLOAD), expr("concat('tile ', row_key, ' is ', state)")
    )
    return decompress_tiles(tiles).where(assertion.isNull()).drop("state")


def inspect_tiles(
    tiles: DataFrame, digest: bool = True, keep_payload: bool = False
) -> DataFrame:
    """Replace ``payload`` with its ``state`` and, if valid, ``lit`` and ``raster_md5``."""

    def inspect(payload):
        state, image = raster.inflate(payload)
        if image is None:
            return state, None, None
        return state, raster.count_lit(image), raster.md5(image) if digest else None

    output_schema = "state string, lit bigint, raster_md5 string"
    keep_columns = ["payload"] if keep_payload else []
    return map_rows(
        repartition_evenly(tiles), inspect, ["payload"], output_schema, keep_columns
    )


def overlay_blocks(tiles: DataFrame) -> DataFrame:
    """Merge ``blocks`` into ``payload``, returning ``was_live``, ``added`` and the new ``payload``.

    A missing or corrupt payload is treated as empty. Tiles that gain no pixels are dropped.
    """

    def overlay(blocks, payload):
        _, old_image = raster.inflate(payload)
        image = raster.rasterize_tile(blocks)
        if old_image is None:
            return False, raster.count_lit(image), raster.deflate(image)
        image |= old_image
        added = raster.count_lit(image) - raster.count_lit(old_image)
        return True, added, raster.deflate(image) if added else None

    output_schema = "was_live boolean, added bigint, payload binary"
    return map_rows(tiles, overlay, ["blocks", "payload"], output_schema).where(
        "added > 0"
    )


def erase_and_overlay_blocks(tiles: DataFrame) -> DataFrame:
    """Clear ``faded`` pixels from ``payload``, then overlay ``blocks``. An empty result is null."""

    def erase_and_overlay(blocks_to_erase, blocks, payload):
        _, old_image = raster.inflate(payload)
        image = raster.rasterize_tile(blocks)
        if old_image is not None:
            image |= old_image > raster.rasterize_tile(blocks_to_erase)
        return (raster.deflate(image) if image.any() else None,)

    return map_rows(
        tiles, erase_and_overlay, ["faded", "blocks", "payload"], "payload binary"
    )
