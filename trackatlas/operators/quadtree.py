"""Adaptive quadtree partitioning: balance point counts by using smaller squares in dense areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trackatlas.functions.grid import world_pixel
from trackatlas.operators.points import locate_points
from trackatlas.session import get_task_count
from trackatlas.sources.scratch import checkpoint

# A node at this depth is one level-0 world pixel; the root at depth 0 covers the whole map.
MAX_DEPTH = 19

# Nodes at this depth (branches) are 256 pixels wide and are the partition key for deeper nodes.
BRANCH_DEPTH = 11

_BRANCH = ("branch_x", "branch_y")


def _find_leaves(
    base_nodes: DataFrame, depths: range, capacity: int, within: Sequence[str]
) -> DataFrame:
    """Find the leaves at ``depths`` by rolling up the nodes ``x``, ``y`` at the last depth.

    Counts never increase with depth, so a non-root node exists if and only if its parent exceeds
    ``capacity``.
    """
    nodes = (
        base_nodes.withColumn(
            "depth", expr(f"explode(sequence({depths[0]}, {depths[-1]}))")
        )
        .withColumns(
            {f"node_{axis}": expr(f"{axis} >> ({depths[-1]} - depth)") for axis in "xy"}
        )
        .groupBy(*within, "depth", "node_x", "node_y")
        .agg(expr("sum(points) AS points"), expr("sum(lit) AS lit"))
    )
    sibling_window = Window.partitionBy(
        *within, "depth", expr("node_x >> 1"), expr("node_y >> 1")
    )
    return (
        nodes.withColumn("parent_points", F.sum("points").over(sibling_window))
        .where(f"depth = 0 OR parent_points > {capacity}")
        .where(f"depth = {MAX_DEPTH} OR points <= {capacity}")
        .select("depth", "node_x", "node_y", "points", "lit")
    )


def quadtree_leaves(points: DataFrame, capacity: int) -> DataFrame:
    """Return the leaves produced by splitting every node with more than ``capacity`` points.

    All depths are computed at once rather than iteratively: upper depths from per-branch totals,
    and lower depths within the partition that holds the branch's pixels.
    """
    branch_shift = MAX_DEPTH - BRANCH_DEPTH
    pixels = checkpoint(
        locate_points(points)
        .withColumns(world_pixel())
        .groupBy(expr("gx AS x"), expr("gy AS y"))
        .agg(expr("count(*) AS points"))
    ).selectExpr(
        "*",
        "1L AS lit",
        *(f"{axis} >> {branch_shift} AS branch_{axis}" for axis in "xy"),
    )
    branch_totals = pixels.groupBy(expr("branch_x AS x"), expr("branch_y AS y")).agg(
        expr("sum(points) AS points"), expr("sum(lit) AS lit")
    )
    dense_branch_pixels = (
        pixels.repartition(get_task_count(points.sparkSession), *_BRANCH)
        .withColumn("branch_points", F.sum("points").over(Window.partitionBy(*_BRANCH)))
        .where(f"branch_points > {capacity}")
    )
    upper_leaves = _find_leaves(
        branch_totals, range(BRANCH_DEPTH + 1), capacity, within=()
    )
    lower_leaves = _find_leaves(
        dense_branch_pixels,
        range(BRANCH_DEPTH + 1, MAX_DEPTH + 1),
        capacity,
        within=_BRANCH,
    )
    return upper_leaves.unionByName(lower_leaves)
