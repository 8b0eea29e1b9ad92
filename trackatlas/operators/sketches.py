"""Approximate aggregates from mergeable sketches, for queries not worth a full shuffle."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from trackatlas.functions.grid import (
    ADDRESS_COLUMNS,
    LEVELS,
    TILE_XY_COLUMNS,
    world_pixel,
)
from trackatlas.functions.keys import STORE_KEY_COLUMNS, tile_key
from trackatlas.operators.blocks import distinct_pixels
from trackatlas.operators.ordering import assign_range_slices, with_running_total
from trackatlas.operators.points import assign_tiles, locate_points, quantize_points
from trackatlas.operators.pyramid import expand_tiles
from trackatlas.sources.scratch import checkpoint_with_metrics

# A HyperLogLog (HLL) sketch has at most 2^14 one-byte registers, for a standard error of 0.8%.
SKETCH_BITS = 14
MERGE_BUCKETS = 256

# Number of Misra-Gries counters for each cell that could reach the ``share`` threshold.
COUNTERS_PER_HOT_CELL = 8

_CELL_ID = "(lat_q << 32) + lon_q"


def _with_merge_bucket(points: DataFrame) -> DataFrame:
    """Add ``lane``, a pre-aggregation bucket, so no reducer merges a sketch from every map task."""
    return points.withColumn("lane", spark_partition_id() % MERGE_BUCKETS)


def estimate_level_sizes(points: DataFrame) -> DataFrame:
    """Estimate the number of tiles and lit pixels a build would produce at each level.

    Only level-0 blocks are shuffled, and one HLL sketch per level counts their pixels. There are
    few enough level-0 tiles to collect as a set, from which all levels' tile counts are derived.
    """
    pixel_ids = {
        f"level_{z}": expr(f"(BIGINT(gx >> {z}) << 32) + (gy >> {z})") for z in LEVELS
    }
    sketches = [
        hll_sketch_agg(ids, SKETCH_BITS).alias(name) for name, ids in pixel_ids.items()
    ]
    estimates = [hll_sketch_estimate(hll_union_agg(name)) for name in pixel_ids]
    pixels = distinct_pixels(locate_points(points)).withColumns(world_pixel())
    summary = (
        _with_merge_bucket(pixels)
        .groupBy("lane")
        .agg(expr("collect_set(256 * tile_x + tile_y) AS tiles"), *sketches)
        .agg(
            expr("array_distinct(flatten(collect_list(tiles))) AS tiles"),
            array(*estimates).alias("lit"),
        )
    )
    level_tiles = (
        "transform(tiles, tile -> 256 * (tile div 256 >> z) + (tile % 256 >> z))"
    )
    return (
        summary.where("size(tiles) > 0")
        .selectExpr("tiles", "posexplode(lit) AS (z, lit_estimate)")
        .selectExpr(
            "z",
            f"1L * size(array_distinct({level_tiles})) AS tiles_estimate",
            "lit_estimate",
        )
    )


def sketch_tile_cells(points: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of distinct cells for each ``source`` and pyramid tile."""
    base_sketches = (
        _with_merge_bucket(assign_tiles(quantize_points(points)))
        .groupBy("source", *TILE_XY_COLUMNS, "lane")
        .agg(expr(f"hll_sketch_agg({_CELL_ID}, {SKETCH_BITS}) AS sketch"))
    )
    merged_sketch = expr("hll_union_agg(sketch) AS sketch")
    tiles = (
        expand_tiles(base_sketches)
        .groupBy("source", *ADDRESS_COLUMNS)
        .agg(merged_sketch)
    )
    return tiles.select("source", tile_key().alias("row_key"), "z", "sketch")


def estimate_tile_cells(sketches: DataFrame) -> DataFrame:
    """Estimate each tile's distinct cell count from the union of its sketches."""
    estimate = expr("hll_sketch_estimate(hll_union_agg(sketch)) AS cells_estimate")
    return sketches.groupBy("row_key", "z").agg(estimate)


def estimate_weight_percentiles(
    density: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of points per pixel at each level, with at most 0.05% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    breaks = density.groupBy("z").agg(
        percentile_approx("points", quantiles, 2000).alias("breaks")
    )
    breaks_by_percentile = map_from_arrays(lit(list(percentiles)), "breaks")
    return breaks.select(
        "z", explode(breaks_by_percentile).alias("pct", "break_weight")
    )


def estimate_hot_cells(points: DataFrame, share: float) -> DataFrame:
    """Return every cell with at least ``share`` of the points, and none with less than 7/8 of that.

    Each task keeps a Misra-Gries heavy-hitters summary. Regardless of input order, the summed
    counters underestimate a cell's true count by less than ``share / 8`` of all points.
    """
    capacity = math.ceil(COUNTERS_PER_HOT_CELL / share)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        total_rows = 0
        for batch in batches:
            total_rows += batch.num_rows
            weights = np.concatenate([counts, np.ones(batch.num_rows, np.int64)])
            cells, inverse = np.unique(
                np.append(cells, batch[0].to_numpy()), return_inverse=True
            )
            counts = np.bincount(inverse, weights).astype(np.int64)
            if len(cells) > capacity:
                counts -= np.partition(counts, -capacity - 1)[-capacity - 1]
                cells = cells[counts > 0]
                counts = counts[counts > 0]
        # A final row with a null cell holds the residual, so the counts sum to the input row count.
        yield pa.record_batch({"cell": cells, "points": counts})
        yield pa.record_batch(
            {"cell": pa.nulls(1, pa.int64()), "points": [total_rows - counts.sum()]}
        )

    cell_ids = quantize_points(points).selectExpr(f"{_CELL_ID} AS cell")
    counters = cell_ids.mapInArrow(summarise_partition, "cell bigint, points bigint")
    cell_counts, metrics = checkpoint_with_metrics(
        counters.groupBy("cell").agg(expr("sum(points) AS points_estimate")),
        total=expr("coalesce(sum(points_estimate), 0)"),
    )
    threshold = (share - 1 / capacity) * metrics["total"]
    return cell_counts.where(
        f"cell IS NOT NULL AND points_estimate >= {threshold}D"
    ).selectExpr(
        "(cell + (1L << 31)) >> 32 AS lat_q",
        "cell - (lat_q << 32) AS lon_q",
        "points_estimate",
    )


def choose_split_keys(store: DataFrame, num_ranges: int) -> DataFrame:
    """Return the keys that split a store into ``num_ranges`` key ranges of similar byte size.

    Payload sizes are first summed across each key's versions. A split is placed at each key where
    the running total reaches a multiple of the target range size.
    """
    payload_sizes = store.selectExpr(
        *STORE_KEY_COLUMNS, "load_id", "length(payload) AS bytes"
    ).where("bytes > 0")
    bytes_per_key = (
        payload_sizes.distinct().groupBy("row_key").agg(expr("sum(bytes) AS bytes"))
    )
    running_totals = with_running_total(
        assign_range_slices(bytes_per_key, ["row_key"]), ["row_key"], "bytes"
    )
    split_ranges = running_totals.selectExpr(
        "row_key",
        f"{num_ranges} * (running_total - bytes) div grand_total + 1 AS first_split",
        f"least({num_ranges} * running_total div grand_total, {num_ranges - 1}) AS last_split",
    ).where("first_split <= last_split")
    split_numbers = "sequence(CAST(first_split AS INT), CAST(last_split AS INT))"
    return split_ranges.selectExpr(
        f"explode({split_numbers}) AS split_no", "row_key AS split_key"
    )
