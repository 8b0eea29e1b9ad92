"""Deterministic sampling of raw points, stratified so that every tile is represented."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, count, expr, row_number

from trackatlas.functions.grid import TILE_XY_COLUMNS
from trackatlas.operators.points import assign_tiles, quantize_points
from trackatlas.sources.scratch import checkpoint_with_metrics


def sample_per_tile(
    points: DataFrame, size: int, seed: int = 0, margin: float = 3.0
) -> DataFrame:
    """Sample ``size`` points per level-0 tile, or all if it has fewer, and add their ``weight``.

    Points are ranked by a seeded hash of ``file_id`` and ``line_no``, and the lowest hashes are
    selected. Per-tile counts are computed first, so only about ``margin * size`` points per tile
    are shuffled. If any tile is undersampled, sampling is retried with a larger margin; the margin
    never affects which points are selected.
    """
    tiled_points = assign_tiles(quantize_points(points)).select(
        *points.columns, *TILE_XY_COLUMNS
    )
    # There is at most one row per level-0 tile, which bounds the broadcast size.
    tile_counts, expected = checkpoint_with_metrics(
        tiled_points.groupBy(*TILE_XY_COLUMNS).agg(expr("count(*) AS tile_points")),
        rows=expr(f"coalesce(sum(least(tile_points, {size})), 0)"),
    )
    sample_key = expr(f"(xxhash64(file_id, line_no, {seed}L) >>> 11) / {1 << 53}")
    candidates = tiled_points.join(
        broadcast(tile_counts), list(TILE_XY_COLUMNS)
    ).withColumn("lot", sample_key)
    rank = row_number().over(
        Window.partitionBy(*TILE_XY_COLUMNS).orderBy("lot", "file_id", "line_no")
    )
    while True:
        selected = (
            candidates.where(f"lot * tile_points < {margin * size}D")
            .withColumn("place", rank)
            .where(f"place <= {size}")
            .selectExpr(
                *tiled_points.columns,
                f"tile_points / least(tile_points, {size}) AS weight",
            )
        )
        sample, actual = checkpoint_with_metrics(selected, rows=count("*"))
        if actual["rows"] >= expected["rows"]:
            return sample
        margin *= 4
