"""Exact median speed per pixel at every zoom level, without shuffling each move once per level.

A pixel is *hot* if it has too many moves for a single task, so its ancestors are hot too. Each move
is partitioned by its coarsest non-hot pixel (the ``home`` column), and that level and all finer
ones are aggregated within the partition. Hot pixels are aggregated separately from counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    struct,
)

from trackatlas.functions.grid import LEVELS, PIXEL_COLUMNS, TOP_LEVEL
from trackatlas.operators.joins import MAX_HOT_KEYS
from trackatlas.operators.ordering import assign_range_slices, with_group_totals
from trackatlas.operators.pyramid import coarsen, expand_levels
from trackatlas.session import get_task_count
from trackatlas.sources.scratch import checkpoint, checkpoint_with_metrics

# Approximate number of moves a task can sort across all levels without spilling.
MOVES_PER_TASK = 200_000

_KEY = ["z", *PIXEL_COLUMNS]
# Bands are narrowest at low speeds, where the distribution is densest. 268 bands cover 0-70 m/s.
_SPEED_BAND_SQL = "floor(32 * sqrt(speed))"
_CONTAINS_MEDIAN = (
    "group_total BETWEEN 2 * (running_total - count) AND 2 * running_total"
)


def speed_pyramid(moves: DataFrame) -> DataFrame:
    """Compute the ``moves`` and ``devices`` counts and the ``median_speed`` per level and pixel.

    Each move must have a non-null level-0 pixel, ``device_id`` and ``speed``.
    """
    moves = moves.select(*PIXEL_COLUMNS, "device_id", "speed")
    moves, metrics = checkpoint_with_metrics(moves, total=count("*"))
    total_moves = metrics["total"]
    num_partitions = max(
        get_task_count(moves.sparkSession), total_moves // MOVES_PER_TASK
    )
    # Use a quarter of the average partition size, raised if needed to bound the broadcast size.
    hot_threshold = max(
        total_moves // (4 * num_partitions), len(LEVELS) * total_moves // MAX_HOT_KEYS
    )
    move_counts = (
        expand_levels(moves).groupBy(_KEY).agg(count("*").alias("group_total"))
    )
    hot_pixels = broadcast(
        checkpoint(move_counts.where(col("group_total") > hot_threshold))
    )
    pixel_stats = _aggregate_regular_pixels(
        moves, hot_pixels, num_partitions
    ).unionByName(_aggregate_hot_pixels(moves, hot_pixels))
    return pixel_stats.hint("rebalance", "z")


def _aggregate_regular_pixels(
    moves: DataFrame, hot_pixels: DataFrame, num_partitions: int
) -> DataFrame:
    """Aggregate non-hot pixels in one shuffle: both groupings include the partition key ``home``."""
    expanded_moves = expand_levels(moves.withColumn("finest", struct(*PIXEL_COLUMNS)))
    regular_moves = expanded_moves.join(hot_pixels, _KEY, "left_anti")
    regular_moves = regular_moves.withColumns(
        {"home": F.hash(*_KEY), "home_z": col("z")}
    )
    parents = coarsen(regular_moves, "1").withColumn("z", col("z") + 1)
    base_pixels = (
        parents.join(hot_pixels, _KEY, "left")
        .where(f"home_z = {TOP_LEVEL} OR group_total IS NOT NULL")
        .select("finest.*", "home", "home_z", "device_id", "speed")
        .repartition(num_partitions, "home")
        .groupBy("px", "py", "tile_x", "tile_y", "home", "home_z")
        .agg(
            collect_list("speed").alias("speeds"),
            collect_set("device_id").alias("devices"),
        )
    )
    middle_sum_sql = "speeds[(size(speeds) - 1) >> 1] + speeds[size(speeds) >> 1]"
    return (
        expand_levels(base_pixels)
        .where("z <= home_z")
        .groupBy("px", "py", "tile_x", "tile_y", "z", "home")
        .agg(
            expr("sort_array(flatten(collect_list(speeds))) AS speeds"),
            expr("array_distinct(flatten(collect_list(devices))) AS devices"),
        )
        .selectExpr(
            *_KEY,
            "CAST(size(speeds) AS BIGINT) AS moves",
            "CAST(size(devices) AS BIGINT) AS devices",
            f"({middle_sum_sql}) / 2 AS median_speed",
        )
    )


def _aggregate_hot_pixels(moves: DataFrame, hot_pixels: DataFrame) -> DataFrame:
    """Aggregate hot pixels by counting moves per speed band and ranking only the median bands.

    Speeds outside those bands collapse to -inf or +inf, which preserves the median. Ranks are
    running counts over range slices, so even a single band can span multiple tasks.
    """
    expanded_moves = expand_levels(moves).withColumn("band", expr(_SPEED_BAND_SQL))
    hot_moves = expanded_moves.join(hot_pixels, _KEY)
    median_bands = (
        hot_moves.groupBy(*_KEY, "group_total", "band")
        .count()
        .withColumn(
            "running_total",
            F.sum("count").over(Window.partitionBy(_KEY).orderBy("band")),
        )
        .where(_CONTAINS_MEDIAN)
        .groupBy(_KEY)
        .agg(F.min("band").alias("low"), F.max("band").alias("high"))
    )
    clipped_speed_sql = (
        "IF(band < low, double('-inf'), IF(band > high, double('inf'), speed))"
    )
    speeds = expanded_moves.join(broadcast(median_bands), _KEY).withColumn(
        "speed", expr(clipped_speed_sql)
    )
    counts = speeds.groupBy(*_KEY, "speed").count()
    counts = counts.select(struct(*_KEY).alias("pixel"), "speed", "count")
    ranked = with_group_totals(
        assign_range_slices(counts, ["pixel", "speed"]), "pixel", ["speed"], "count"
    )
    median_rows = ranked.where(_CONTAINS_MEDIAN).selectExpr(
        "pixel.*", "group_total AS moves", "speed"
    )
    medians = median_rows.groupBy(*_KEY, "moves").agg(
        avg("speed").alias("median_speed")
    )
    device_counts = hot_moves.groupBy(_KEY).agg(
        count_distinct("device_id").alias("devices")
    )
    return medians.join(device_counts, _KEY).select(
        *_KEY, "moves", "devices", "median_speed"
    )
