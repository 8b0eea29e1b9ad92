"""Compare and merge tiles across levels, versions and tables.

``tiles`` arguments are decoded tiles, with address columns, ``row_key``, ``lit`` and ``blocks``.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, unix_micros, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackatlas.functions import raster
from trackatlas.functions.bits import (
    BLOCK_COLUMNS,
    BLOCKS_TYPE,
    aggregate_bitmask,
    block_coordinates,
    count_common_pixels,
)
from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    LEVELS,
    RASTER_BYTES,
    TILE_XY_COLUMNS,
    TOP_LEVEL,
)
from trackatlas.functions.keys import STORE_KEY_COLUMNS, parse_key, tile_key
from trackatlas.operators.blocks import group_blocks_by_tile, explode_tile_pixels
from trackatlas.operators.codec import decode_valid_tiles
from trackatlas.operators.ordering import assign_range_slices, with_adjacent_rows
from trackatlas.operators.pyramid import coarsen, pyramid_tiles
from trackatlas.operators.versions import (
    distinct_versions,
    filter_map_tiles,
    with_latest_load,
)
from trackatlas.session import get_task_count
from trackatlas.sources.scratch import checkpoint

_COMPARISON_SCHEMA = (
    "slice int, row_key string, micros bigint, load_id bigint, lit bigint, common bigint, "
    f"blocks {BLOCKS_TYPE}"
)


def compare_with_children(tiles: DataFrame) -> DataFrame:
    """Compare the stored pixels at each address above level 0 with its downsampled children."""
    pixels = explode_tile_pixels(tiles).selectExpr(
        "*",
        "1 << ((tile_x & 1) + 2 * (tile_y & 1)) AS quadrant",
        "explode(array(0, 1)) AS step",
    )
    coarsened = coarsen(pixels, "step").withColumn("z", expr("z + step"))
    blocks = (
        coarsened.where(f"z >= 1 AND z <= {TOP_LEVEL}")
        .groupBy(*ADDRESS_COLUMNS, *block_coordinates())
        .agg(
            aggregate_bitmask("step = 0").alias("stored"),
            aggregate_bitmask("step = 1").alias("expected"),
            expr("bit_or(step * quadrant) AS quadrants"),
        )
    )
    counts = blocks.groupBy(*ADDRESS_COLUMNS).agg(
        expr("bit_count(bit_or(quadrants)) AS children"),
        expr("sum(bit_count(expected)) AS expected_lit"),
        expr("sum(bit_count(stored)) AS stored_lit"),
        expr("sum(bit_count(expected & ~stored)) AS missing_lit"),
        expr("sum(bit_count(stored & ~expected)) AS extra_lit"),
    )
    consistent = expr("missing_lit = 0 AND extra_lit = 0 AS consistent")
    return counts.select(tile_key().alias("row_key"), "*", consistent).drop(
        *TILE_XY_COLUMNS
    )


def plan_repair(tiles: DataFrame) -> DataFrame:
    """Return the changes needed above level 0 to match the pyramid rebuilt from level 0.

    ``outcome`` is ``inserted``, ``replaced``, ``deleted`` or ``kept``, and ``blocks`` is the
    tile's expected content.
    """
    tiles = checkpoint(tiles)
    expected = pyramid_tiles(
        explode_tile_pixels(tiles.where("z = 0"), TILE_XY_COLUMNS), LEVELS[1:]
    )
    stored = tiles.where("z > 0").selectExpr("row_key", "z", "blocks AS stored")
    outcome = (
        when(expr("stored IS NULL"), "inserted")
        .when(expr("blocks IS NULL"), "deleted")
        .when(expr("sort_array(blocks) = sort_array(stored)"), "kept")
        .otherwise("replaced")
    )
    compared = expected.join(stored, ["row_key", "z"], "full")
    return compared.select("row_key", "z", outcome.alias("outcome"), "blocks")


def diff_tiles(tiles: DataFrame, old_tiles: DataFrame) -> DataFrame:
    """Add ``gained``, ``lost`` and ``common`` pixel counts and a ``verdict`` to each tile."""
    old = old_tiles.selectExpr("row_key", "lit AS old_lit", "blocks AS old_blocks")
    joined = tiles.join(old.hint("merge"), "row_key", "left")
    return joined.withColumn(
        "common", count_common_pixels("blocks", "old_blocks")
    ).selectExpr(
        *tiles.columns,
        "lit - common AS gained",
        "coalesce(old_lit, 0) - common AS lost",
        "common",
        """CASE WHEN old_lit IS NULL THEN 'new'
                WHEN lit = common AND old_lit = common THEN 'same'
                ELSE 'changed' END AS verdict""",
    )


def sorted_versions(store: DataFrame) -> DataFrame:
    """Range-partition and sort all map tile rows by key, load time (``micros``) and load ID."""
    sort_columns = ["row_key", "micros", "load_id"]
    versions = filter_map_tiles(store).withColumn("micros", unix_micros("loaded_at"))
    return assign_range_slices(
        versions.select(*sort_columns, "payload"), sort_columns
    ).sortWithinPartitions(*sort_columns)


def _compare_consecutive_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the distinct valid versions in a sorted slice.

    ``common`` counts the pixels shared with the previous version. Only the slice's first and last
    versions include ``blocks``, which are needed for comparisons across slice boundaries.
    """

    def to_block_tuples(image) -> list[tuple]:
        return list(zip(*(field.tolist() for field in raster.to_blocks(image))))

    rows = (row for batch in batches for row in batch.to_pylist())
    previous_row = previous_image = None
    overlap = np.empty(RASTER_BYTES, np.uint8)
    for _, duplicates in groupby(rows, itemgetter("row_key", "load_id")):
        row = next(duplicates)
        _, image = raster.inflate(row.pop("payload"))
        if image is None:
            continue
        if previous_row is None:
            row["blocks"] = to_block_tuples(image)
        else:
            row["common"] = 0
            if row["row_key"] == previous_row["row_key"]:
                row["common"] = raster.count_lit(
                    np.bitwise_and(image, previous_image, out=overlap)
                )
            yield previous_row
        previous_row = row | {"lit": raster.count_lit(image)}
        previous_image = image
    if previous_row is not None:
        yield previous_row | {"blocks": to_block_tuples(previous_image)}


def tile_history(store: DataFrame) -> DataFrame:
    """Return each decodable map tile version with its validity period and pixels gained and lost.

    Payloads are shuffled once, range-partitioned by key and load time.
    """
    version_order = ["micros", "load_id"]
    schema = to_arrow_schema(StructType.fromDDL(_COMPARISON_SCHEMA))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(_compare_consecutive_versions(batches), 10_000):
            yield pa.RecordBatch.from_pylist(rows, schema)

    compared = sorted_versions(store).mapInArrow(compare, _COMPARISON_SCHEMA)
    with_adjacent = with_adjacent_rows(
        compared, "row_key", version_order, ["lit", "blocks"], ["micros"]
    )
    common = coalesce("common", count_common_pixels("blocks", "previous.blocks"))
    return with_adjacent.withColumn("common", common).selectExpr(
        "row_key",
        "load_id",
        "position AS version_no",
        "timestamp_micros(micros) AS valid_from",
        "timestamp_micros(next.micros) AS valid_to",
        "lit",
        "lit - common AS gained",
        "coalesce(previous.lit, 0) - common AS lost",
    )


def overlay_versions(store: DataFrame) -> DataFrame:
    """Union the pixels of all valid ``versions`` of each map tile.

    ``recovered`` counts the pixels missing from the live tile. Payloads are shuffled once,
    range-partitioned by key and load ID, and a tile's versions are partially aggregated per block
    before the next shuffle. A hot key with many versions spans several partitions.
    """
    rows = with_latest_load(filter_map_tiles(store), store).selectExpr(
        *STORE_KEY_COLUMNS, "load_id", "load_id = newest_load AS is_current", "payload"
    )
    # Sampled ranges are uneven. Doubling the count keeps the largest sort below a task's even share.
    num_partitions = 2 * get_task_count(store.sparkSession)
    versions = distinct_versions(
        rows.repartitionByRange(num_partitions, "row_key", "load_id")
    )
    parsed = versions.withColumns(parse_key()).select(
        *ADDRESS_COLUMNS, "is_current", "payload"
    )
    blocks = (
        decode_valid_tiles(parsed, spread=False)
        .selectExpr(
            *ADDRESS_COLUMNS, "is_current", "posexplode(blocks) AS (place, block)"
        )
        .select(*ADDRESS_COLUMNS, "is_current", "place", "block.*")
        .groupBy(*ADDRESS_COLUMNS, *BLOCK_COLUMNS)
        .agg(
            expr("bit_or(bits) AS bits"),
            expr("bit_or(IF(is_current, bits, 0)) AS live_bits"),
            expr("count_if(place = 0) AS versions_begun"),
        )
    )
    return group_blocks_by_tile(
        blocks,
        expr("sum(versions_begun) AS versions"),
        expr("sum(bit_count(bits & ~live_bits)) AS recovered"),
    )
