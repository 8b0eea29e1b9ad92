"""Compute tile demand and render images for requested map viewports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from trackatlas.functions import raster
from trackatlas.functions.bits import BYTES_PER_BLOCK
from trackatlas.functions.grid import ADDRESS_COLUMNS, TILE_SIZE, TOP_LEVEL, world_pixel
from trackatlas.operators.arrays import map_rows
from trackatlas.operators.boxes import CORNERS, split_by_tile
from trackatlas.operators.joins import lookup_join
from trackatlas.operators.points import locate_points, points_on_globe
from trackatlas.session import get_task_count

MAX_VIEW_SIDE = 4096

# Requests for the same viewport share one render if their ids differ only in this many low bits.
# This limits re-rendering of popular views such as a start page, and caps id lists at 2^12 entries.
SHARED_ID_BITS = 12


def view_windows(views: DataFrame) -> DataFrame:
    """Convert valid views to bounding boxes with ``view_id`` and ``requested_at``; keep duplicates."""
    valid_views = points_on_globe(views).where(
        f"z BETWEEN 0 AND {TOP_LEVEL} "
        f"AND width BETWEEN 1 AND {MAX_VIEW_SIDE} AND height BETWEEN 1 AND {MAX_VIEW_SIDE}"
    )
    view_centres = locate_points(valid_views).withColumns(world_pixel())
    return view_centres.selectExpr(
        "view_id",
        "requested_at",
        "z",
        "(gx >> z) - (width >> 1) AS x0",
        "(gy >> z) - (height >> 1) AS y0",
        "x0 + width - 1 AS x1",
        "y0 + height - 1 AS y1",
    )


def tile_demand(views: DataFrame, live_tiles: DataFrame) -> DataFrame:
    """Aggregate request statistics per tile, and flag whether each tile is live in the store."""
    demand = (
        split_by_tile(view_windows(views).distinct())
        .groupBy("row_key", "z")
        .agg(
            expr("count(*) AS requests"),
            expr("sum((to_x - from_x + 1) * (to_y - from_y + 1)) AS shown_pixels"),
            expr("max(requested_at) AS last_requested_at"),
        )
    )
    live_keys = broadcast(live_tiles.selectExpr("row_key", "true AS is_live"))
    return demand.join(live_keys, "row_key", "left").fillna({"is_live": False})


def _draw_view(
    pieces: raster.Blocks, width: int, height: int
) -> tuple[int, str, bytes]:
    image = raster.rasterize_blocks(*pieces, width, height)
    return raster.count_lit(image), raster.md5(image), raster.deflate(image)


def render_views(views: DataFrame, tiles: DataFrame) -> DataFrame:
    """Render a compressed ``image`` for each valid view from the decoded tiles at its zoom level.

    Tiles are cropped in the join stage, so only visible blocks are shuffled.
    """
    viewport_key = ["z", *CORNERS, "id_range"]
    # Viewport rows are tiny but their images are large. Spark would optimise away a repartition on
    # the full viewport key, and then coalesce the partitions by size.
    repartition_args = get_task_count(views.sparkSession), *CORNERS, "id_range"
    viewports = (
        view_windows(views)
        .withColumn("id_range", expr(f"view_id >> {SHARED_ID_BITS}"))
        .groupBy(*viewport_key)
        .agg(expr("collect_set(view_id) AS view_ids"))
        .repartition(*repartition_args)
    )
    tile_bytes_sql = f"{BYTES_PER_BLOCK} * (size(blocks) + 1)"
    source_tiles = tiles.select(*ADDRESS_COLUMNS, "blocks")
    joined = lookup_join(
        split_by_tile(viewports), source_tiles, ADDRESS_COLUMNS, "left", tile_bytes_sql
    )
    visible_blocks_sql = f"""
        transform(
            filter(blocks, b -> b.block_y >= (from_y >> 3) AND b.block_y <= (to_y >> 3)
                            AND b.block_x >= (from_x >> 3) AND b.block_x <= (to_x >> 3)),
            b -> struct({TILE_SIZE} * tile_x + 8 * b.block_x - x0 AS x,
                        {TILE_SIZE} * tile_y + 8 * b.block_y - y0 AS y,
                        b.bits AS bits))
    """
    stitched = (
        joined.selectExpr(*viewport_key, "view_ids", f"{visible_blocks_sql} AS pieces")
        .repartition(*repartition_args)
        .groupBy(*viewport_key)
        .agg(
            expr("first(view_ids) AS ids"),
            expr("flatten(collect_list(pieces)) AS pieces"),
        )
        .selectExpr(
            "ids", "z", "pieces", "x1 - x0 + 1 AS width", "y1 - y0 + 1 AS height"
        )
    )
    output_schema = "lit bigint, image_md5 string, image binary"
    rendered = map_rows(
        stitched, _draw_view, ["pieces", "width", "height"], output_schema
    )
    return rendered.selectExpr(
        "explode(ids) AS view_id", "z", "lit", "image_md5", "image"
    )
