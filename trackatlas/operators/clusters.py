"""Grid-based density clustering of cells, similar to DBSCAN (Ester et al., 1996).

Cells are treated as the pixels of a plane, with ``ux`` for longitude and ``uy`` for latitude.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from trackatlas.functions.grid import GROUND_COLUMNS
from trackatlas.functions.lattice import ALL_NEIGHBOURS_MASK, find_neighbour_indices
from trackatlas.operators.arrays import map_groups
from trackatlas.operators.cells import count_cell_points
from trackatlas.operators.components import decode_pixel_id, label_components, pixel_id
from trackatlas.operators.patches import (
    PATCH,
    in_own_patch,
    explode_neighbourhood,
    with_patches,
)
from trackatlas.sources.scratch import checkpoint

_PATCH_BITS = 10


def _sum_patch_neighbourhoods(_patch, cells: np.ndarray, points: np.ndarray):
    return (
        cells,
        points,
        points + np.append(points, 0)[find_neighbour_indices(cells)].sum(axis=0),
    )


def _with_neighbourhood_counts(cells: DataFrame) -> DataFrame:
    """Add ``around``: the total point count of each cell and its eight neighbours.

    Most neighbours are empty, so a lookup is far cheaper than exploding a row for each of them.
    """
    patch_cells = with_patches(cells, 1, 1, _PATCH_BITS).withColumn("cell", pixel_id())
    output_schema = "cell bigint, points bigint, around bigint"
    counts = map_groups(
        patch_cells, PATCH, _sum_patch_neighbourhoods, ["cell", "points"], output_schema
    )
    owned_cells = counts.withColumns(decode_pixel_id("cell")).where(
        in_own_patch(_PATCH_BITS)
    )
    return owned_cells.select(*GROUND_COLUMNS, "points", "around")


def dense_clusters(points: DataFrame, min_points: int) -> DataFrame:
    """Return one row per cluster, with its root cell and size.

    A cell is *core* if its 3x3 neighbourhood has at least ``min_points`` points. Adjacent core
    cells form a cluster, and a border cell joins the adjacent cluster with the smallest root.
    """
    cells = count_cell_points(points).selectExpr(
        "CAST(lon_q AS INT) AS ux", "CAST(lat_q AS INT) AS uy", "points"
    )
    is_core = col("around") >= min_points
    cell_counts = checkpoint(_with_neighbourhood_counts(cells))
    core_cells = label_components(
        cell_counts.where(is_core).withColumn("links", lit(ALL_NEIGHBOURS_MASK))
    )
    assignments = (
        explode_neighbourhood(core_cells, 1)
        .groupBy(*PATCH, *GROUND_COLUMNS)
        .agg(expr("min(root) AS root"))
    )
    return (
        assignments.join(cell_counts, list(GROUND_COLUMNS))
        .groupBy("root")
        .agg(
            count_if(is_core).alias("core_cells"),
            expr("count(*) AS cells"),
            expr("sum(points) AS points"),
        )
        .withColumns(decode_pixel_id("root"))
        .selectExpr(
            "CAST(uy AS BIGINT) AS root_lat_q",
            "CAST(ux AS BIGINT) AS root_lon_q",
            "core_cells",
            "cells",
            "points",
        )
    )
