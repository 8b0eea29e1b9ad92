"""Predict road gaps: unlit pixels that probably belong to a road.

Training is self-supervised. For every pixel near a track, the model takes its 7x7 neighbourhood
with the centre masked and predicts whether the centre is lit. Unlit pixels predicted to be lit
are the gaps. Whole patches are held out, so the model is evaluated on unseen roads.
"""

from collections.abc import Container, Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trackatlas.functions.grid import GROUND_COLUMNS
from trackatlas.functions.lattice import NEIGHBOUR_OFFSETS
from trackatlas.learning import logistic
from trackatlas.operators.patches import offset_bit, offsets_mask, neighbourhood_masks
from trackatlas.sources.scratch import checkpoint

NEIGHBOURHOOD_RADIUS = 3
HOLDOUT_SHARE = 0.25

_HOLDOUT_PATCH_BITS = 6
_REGULARISATION = 1e-5
_STEPS = range(-NEIGHBOURHOOD_RADIUS, NEIGHBOURHOOD_RADIUS + 1)
_OFFSETS = [(dx, dy) for dx in _STEPS for dy in _STEPS]


def _bits(offsets: Iterable[tuple[int, int]]) -> str:
    return f"{sum(offset_bit(dx, dy, NEIGHBOURHOOD_RADIUS) for dx, dy in offsets)}L"


def _lit_count_sql(squared_distances: Container[int]) -> str:
    ring_offsets = [
        (dx, dy) for dx, dy in _OFFSETS if dx * dx + dy * dy in squared_distances
    ]
    return f"bit_count(mask & {_bits(ring_offsets)})"


def _opposite_pairs_sql(steps: int) -> str:
    """Build SQL counting lit pixels ``steps`` from the centre whose opposite pixel is also lit."""
    ring_offsets = [offset for offset in _OFFSETS if max(map(abs, offset)) == steps]
    return f"bit_count(mask & mirrored & {_bits(ring_offsets)})"


def _neighbour_runs_sql() -> str:
    """Build SQL counting the runs of lit neighbours around the centre. A road gap has two."""
    pairs = zip(NEIGHBOUR_OFFSETS, NEIGHBOUR_OFFSETS[1:] + NEIGHBOUR_OFFSETS[:1])
    return " + ".join(
        f"INT(mask & {_bits([unlit, lit])} = {_bits([lit])})" for unlit, lit in pairs
    )


def _max_collinear_sql() -> str:
    """Build SQL for the maximum lit count on a line through the centre (slopes in steps of 1/4)."""
    line_masks = set()
    for rise, intercept in product(range(-4, 5), range(4)):
        line = [(step, (rise * step + intercept) // 4) for step in _STEPS if step]
        line_masks |= {_bits(line), _bits(offset[::-1] for offset in line)}
    return f"greatest({', '.join(f'bit_count(mask & {line})' for line in sorted(line_masks))})"


FEATURES = (
    *(
        f"INT({_lit_count_sql([squared])} > {count})"
        for squared in (1, 2)
        for count in range(3)
    ),
    *map(_lit_count_sql, ([4], [5], [8, 9], [10, 13, 18])),
    *map(_opposite_pairs_sql, (1, 2, 3)),
    *(f"INT(best_line > {count})" for count in range(2, 6)),
    "INT(arms = 2)",
    "INT(arms > 2)",
)


def predict_gaps(pixels_df: DataFrame, min_score: float, path: str) -> DataFrame:
    """Return unlit pixels near ``pixels_df`` with a ``road_score`` of at least ``min_score``.

    ``pixels_df`` must contain distinct ground pixels. Writes the ``model`` and its holdout
    metrics (``quality.json``) under ``path``.
    """
    patch_hash = f"xxhash64(ux >> {_HOLDOUT_PATCH_BITS}, uy >> {_HOLDOUT_PATCH_BITS})"
    masks_df = neighbourhood_masks(
        pixels_df,
        NEIGHBOURHOOD_RADIUS,
        offsets_mask("dx", "dy", NEIGHBOURHOOD_RADIUS).alias("mirrored"),
    )
    stats_df = masks_df.selectExpr(
        "*", f"{_neighbour_runs_sql()} AS arms", f"{_max_collinear_sql()} AS best_line"
    )
    features_df = checkpoint(stats_df).selectExpr(
        *GROUND_COLUMNS,
        f"array({', '.join(FEATURES)}) AS features",
        f"mask & {offset_bit(0, 0, NEIGHBOURHOOD_RADIUS)} != 0 AS label",
        f"({patch_hash} >>> 11) / {1 << 53} < {HOLDOUT_SHARE} AS holdout",
    )
    # The features have low cardinality, so any number of pixels aggregates to few weighted rows.
    examples_df = features_df.groupBy("features", "label", "holdout").agg(
        expr("count(*) AS weight")
    )
    model = logistic.train(examples_df, len(FEATURES), _REGULARISATION, path)
    unlit_df = features_df.where("NOT label").select(
        *GROUND_COLUMNS, logistic.score(model).alias("road_score")
    )
    return unlit_df.where(col("road_score") >= min_score)
