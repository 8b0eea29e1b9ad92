"""Find centres of activity by running k-means on the unit sphere over all occupied cells.

Spark runs the k-means iterations over every cell. Initial centres are fitted to a coarse grid of
bounded size, which is close enough to usually converge in one or two iterations. Results do not
depend on row order or partitioning, so runs are reproducible.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, element_at, expr, lit

from trackatlas.functions.grid import CELLS_PER_DEGREE
from trackatlas.sources.scratch import checkpoint

# Stop once moving every centre to its cluster mean would cut the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002

# The globe has fewer than this many grid squares of 2^13 cells per side.
MAX_GRID_SQUARES = 100_000
_COARSEST_BITS = 13
_SQUARES_PER_CENTRE = 64
_SEEDING_ATTEMPTS = 8
_SEEDING_STEPS = 15

# Round centres to a centimetre, well above the floating-point error from varying summation order.
_DECIMALS = 7


def _to_unit_vectors(degrees: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(degrees).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _to_degrees(vectors: np.ndarray) -> np.ndarray:
    x, y, z = vectors.T
    radians = np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    return np.around(np.degrees(radians), _DECIMALS)


def _with_canonical_longitude(cells_df: DataFrame) -> DataFrame:
    """Add ``meridian``: ``lon_q`` normalized to a single value at the poles and the date line."""
    pole = 90 * CELLS_PER_DEGREE
    date_line = 180 * CELLS_PER_DEGREE
    meridian = (
        f"IF(abs(lat_q) = {pole}, 0, IF(lon_q = -{date_line}, {date_line}, lon_q))"
    )
    return cells_df.withColumn("meridian", expr(meridian))


def _summarize_grid(cells_df: DataFrame, target_squares: int) -> np.ndarray:
    """Return latitude, longitude and weight per occupied square, at most ``MAX_GRID_SQUARES``."""
    bits = _COARSEST_BITS
    while True:
        squares_df = (
            _with_canonical_longitude(cells_df)
            .groupBy(expr(f"lat_q >> {bits}"), expr(f"meridian >> {bits}"))
            .agg(F.sum("lat_q"), F.sum("meridian"), count("*"))
        )
        sums = np.array(sorted(squares_df.collect()), float).reshape(-1, 5)[:, 2:]
        if not 0 < len(sums) < min(target_squares, MAX_GRID_SQUARES // 4) or bits == 0:
            return np.column_stack(
                [sums[:, :2] / sums[:, 2:] / CELLS_PER_DEGREE, sums[:, 2]]
            )
        # Reducing the shift by one bit splits each square into at most four.
        bits = max(0, bits - int(np.log2(MAX_GRID_SQUARES / len(sums)) // 2))


def _fit_weighted_kmeans(vectors: np.ndarray, weights: np.ndarray, k: int, seed: int):
    """Run k-means++ once on the weighted grid squares and return the cost and centres."""
    rng = np.random.default_rng(seed)
    centres = np.empty((k, 3))
    costs = np.full(len(vectors), 4.0)
    for i in range(k):
        centres[i] = rng.choice(vectors, p=weights * costs / (weights @ costs))
        costs = np.minimum(costs, ((vectors - centres[i]) ** 2).sum(axis=1))
    for _ in range(_SEEDING_STEPS):
        distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        sums = np.zeros_like(centres)
        np.add.at(sums, distances.argmin(axis=1), vectors * weights[:, None])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    return weights @ distances.min(axis=1), centres


def assign_cells(cells_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each cell's unit vector, the ``cluster_no`` of its nearest centre and its ``cost``.

    ``centres`` has one row of latitude and longitude per cluster. Ties go to the first centre.
    """
    lat, lon = (
        f"radians({name} / {CELLS_PER_DEGREE})" for name in ("lat_q", "meridian")
    )
    distances = ", ".join(
        " + ".join(
            f"({axis} - {coord!r}D) * ({axis} - {coord!r}D)"
            for axis, coord in zip("xyz", centre)
        )
        for centre in _to_unit_vectors(centres).tolist()
    )
    return (
        _with_canonical_longitude(cells_df)
        .selectExpr(
            *cells_df.columns,
            f"cos({lat}) * cos({lon}) AS x",
            f"cos({lat}) * sin({lon}) AS y",
            f"sin({lat}) AS z",
        )
        .selectExpr("*", f"CAST(array({distances}) AS ARRAY<DOUBLE>) AS distances")
        .selectExpr("*", "array_min(distances) AS cost")
        .selectExpr("*", "CAST(array_position(distances, cost) AS INT) AS cluster_no")
        .drop("distances")
    )


def refine_centres(cells_df: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run k-means iterations over all cells until they converge and no cluster is empty."""
    centres = centres.copy()
    while True:
        assigned_df = assign_cells(cells_df, centres)
        totals = np.array(
            sorted(assigned_df.groupBy("cluster_no").sum("cost", *"xyz").collect())
        )
        if len(totals) < len(centres):
            empty_cluster = min(set(range(len(centres))) - set(totals[:, 0] - 1))
            farthest = assigned_df.orderBy(desc("cost"), "lat_q", "lon_q").first()
            centres[empty_cluster] = _to_degrees(
                np.array([[farthest.x, farthest.y, farthest.z]])
            )
            continue
        cost, sums = totals[:, 1].sum(), totals[:, 2:]
        means = _to_degrees(sums)
        squared_shifts = (
            (_to_unit_vectors(means) - _to_unit_vectors(centres)) ** 2
        ).sum(axis=1)
        if (
            np.linalg.norm(sums, axis=1) @ squared_shifts
            <= CONVERGENCE_TOLERANCE * cost
        ):
            return centres
        centres = means


def fit_centres(cells_df: DataFrame, k: int) -> DataFrame:
    """Fit ``k`` centres to distinct cells, or one per location if there are fewer than ``k``.

    Each row includes the number of ``cells`` and their ``cost``, the sum of squared chord lengths.
    """
    cells_df = checkpoint(cells_df)
    summary = _summarize_grid(cells_df, _SQUARES_PER_CENTRE * k)
    centres = summary[:, :2]
    if len(summary) > k:
        vectors = _to_unit_vectors(summary[:, :2])
        weights = summary[:, 2]
        fits = [
            _fit_weighted_kmeans(vectors, weights, k, seed)
            for seed in range(_SEEDING_ATTEMPTS)
        ]
        centres = refine_centres(
            cells_df, _to_degrees(min(fits, key=lambda fit: fit[0])[1])
        )
    lat, lon = (
        element_at(lit(degrees).cast("array<double>"), col("cluster_no"))
        for degrees in centres.T.tolist()
    )
    return (
        assign_cells(cells_df, centres)
        .groupBy("cluster_no")
        .agg(expr("count(*) AS cells"), expr("sum(cost) AS cost"))
        .select("cluster_no", lat.alias("lat"), lon.alias("lon"), "cells", "cost")
    )


def collect_centres(centres_df: DataFrame) -> np.ndarray:
    """Collect the result of ``fit_centres`` into the array that ``assign_cells`` expects."""
    return np.array(
        centres_df.orderBy("cluster_no").select("lat", "lon").collect()
    ).reshape(-1, 2)
