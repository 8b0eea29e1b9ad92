"""Classify GPS fixes as noise or valid track points.

A noisy fix is far from both the previous and the next fix, adds a detour between them, and lies in
a low-density area. The density signal also works for fixes without a device or a timestamp.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from trackatlas.functions.sphere import great_circle_m
from trackatlas.learning import logistic
from trackatlas.operators.joins import lookup_join
from trackatlas.operators.tracks import metres_to, seconds_to, with_adjacent_fixes
from trackatlas.sources.scratch import checkpoint

# Fixes separated by a longer time gap belong to different trips.
MAX_TRIP_GAP_SECONDS = 120

# Grid square sizes for density counts, as powers of two of 1e-7 degrees: about 90 m, 360 m, 1.5 km.
_DENSITY_GRID_BITS = (13, 15, 17)

# Position jitter of a good receiver, in metres. Shorter distances carry no signal.
_GPS_JITTER_M = 30

_REGULARISATION = 1e-3

FEATURES = (
    f"coalesce(log1p(least(metres_in, metres_out) / {_GPS_JITTER_M}), 0)",
    f"coalesce(log1p(greatest(metres_in, metres_out) / {_GPS_JITTER_M}), 0)",
    f"coalesce(log1p(abs(metres_in + metres_out - metres_past) / {_GPS_JITTER_M}), 0)",
    f"IF(metres_in + metres_out IS NULL, 0, log1p(metres_past / {_GPS_JITTER_M}))",
    "IF(metres_in + metres_out IS NULL, 1, 0)",
    "IF(coalesce(metres_in, metres_out) IS NULL, 1, 0)",
    "IF(lat_e7 = 0 AND lon_e7 = 0, 1, 0)",
    *(f"1 / sqrt(crowd_{bits})" for bits in _DENSITY_GRID_BITS),
)


def _grid_square_columns(bits: int) -> dict[str, Column]:
    return {f"{axis}_{bits}": expr(f"{axis}_e7 >> {bits}") for axis in ("lat", "lon")}


def _compute_densities(fixes: DataFrame) -> DataFrame:
    """Count the fixes in each square of the finest grid and in its enclosing coarser squares."""
    squares = {
        name: column
        for bits in _DENSITY_GRID_BITS
        for name, column in _grid_square_columns(bits).items()
    }
    densities = fixes.withColumns(squares).groupBy(*squares).count()
    # Each window also partitions by the coarser squares, so all reuse the first window's shuffle.
    partition_cols = []
    for bits in reversed(_DENSITY_GRID_BITS):
        partition_cols += _grid_square_columns(bits)
        densities = densities.withColumn(
            f"crowd_{bits}", F.sum("count").over(Window.partitionBy(partition_cols))
        )
    return densities.select(
        *_grid_square_columns(_DENSITY_GRID_BITS[0]),
        *(f"crowd_{bits}" for bits in _DENSITY_GRID_BITS),
    )


def extract_fix_features(fixes: DataFrame) -> DataFrame:
    """Compute ``features`` for each distinct fix with valid coordinates, without using labels."""
    fixes = checkpoint(fixes)
    square_cols = _grid_square_columns(_DENSITY_GRID_BITS[0])
    distances = {
        name: when(seconds_to(neighbour) <= MAX_TRIP_GAP_SECONDS, metres_to(neighbour))
        for name, neighbour in (("metres_in", "previous"), ("metres_out", "next"))
    }
    direct_m = great_circle_m(
        "previous.lat_e7", "previous.lon_e7", "next.lat_e7", "next.lon_e7"
    )
    adjacent_df = with_adjacent_fixes(fixes, "lat_e7", "lon_e7")
    distances_df = adjacent_df.withColumns(
        {**distances, "metres_past": direct_m, **square_cols}
    )
    joined_df = lookup_join(
        distances_df.drop("previous", "next"),
        _compute_densities(fixes),
        list(square_cols),
    )
    return joined_df.selectExpr("point_id", f"array({', '.join(FEATURES)}) AS features")


def _predict_noise(features_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    scored_df = features_df.select(
        "point_id", logistic.score(model).alias("noise_score")
    )
    return scored_df.withColumn("predicted_noise", expr("noise_score >= 0.5"))


def train_noise_model(fixes: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Train on the non-holdout labels and return the noise score of every fix.

    Writes the ``model`` and its holdout metrics (``quality.json``) under ``path``.
    """
    features_df = checkpoint(extract_fix_features(fixes))
    known_labels = labels.selectExpr(
        "point_id", "holdout", "is_noise AS label", "1 AS weight"
    ).dropna()
    examples = features_df.join(known_labels, "point_id")
    model = logistic.train(examples, len(FEATURES), _REGULARISATION, path)
    return _predict_noise(features_df, model)


def score_fixes(fixes: DataFrame, path: str) -> DataFrame:
    """Score new fixes with the model that ``train_noise_model`` saved under ``path``."""
    return _predict_noise(extract_fix_features(fixes), logistic.load(path))
