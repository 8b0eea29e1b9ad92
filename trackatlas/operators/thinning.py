"""Distributed thinning (skeletonisation) of lit areas to one-pixel-wide centre lines.

Changes propagate by one pixel per pass, so a patch with a wide halo can run many passes
independently and still match global thinning exactly. Only thicker areas need another sweep, and
only the patches near them are reprocessed.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from trackatlas.functions import lattice
from trackatlas.functions.grid import GROUND_COLUMNS
from trackatlas.operators.arrays import map_groups
from trackatlas.operators.components import decode_pixel_id, pixel_id
from trackatlas.operators.patches import PATCH, in_own_patch, with_patches
from trackatlas.sources.scratch import checkpoint_with_metrics

PASS_PAIRS_PER_SWEEP = 24

_PATCH_BITS = 9


def _run_thinning_sweep(
    patched: DataFrame, passes: int, min_neighbours: int
) -> DataFrame:
    """Thin each patch and return non-halo pixels still ``lit`` or removed in the last two passes."""

    def thin_patch(_patch, pixels: np.ndarray, is_own: np.ndarray):
        removal_pass, neighbours = lattice.thin(pixels, passes, min_neighbours)
        output_mask = is_own & ((removal_pass == 0) | (removal_pass >= passes - 1))
        return (
            pixels[output_mask],
            removal_pass[output_mask] == 0,
            neighbours[output_mask],
        )

    patch_pixels = patched.withColumns(
        {"pixel": pixel_id(), "is_own": in_own_patch(_PATCH_BITS)}
    )
    output_schema = "pixel bigint, lit boolean, neighbours int"
    thinned = map_groups(
        patch_pixels, PATCH, thin_patch, ["pixel", "is_own"], output_schema
    )
    return thinned.withColumns(decode_pixel_id("pixel")).drop("pixel")


def thin_pixels(
    pixels: DataFrame,
    keep_diagonals: bool = False,
    pass_pairs: int = PASS_PAIRS_PER_SWEEP,
) -> DataFrame:
    """Return the Zhang-Suen skeleton of distinct ground pixels, with lit ``neighbours`` counts.

    The algorithm erodes two-pixel-wide diagonal lines from their ends. ``keep_diagonals`` prevents
    this by preserving pixels with only two neighbours (Lü and Wang, 1986).
    """
    passes = 2 * pass_pairs
    run_sweep = partial(
        _run_thinning_sweep, passes=passes, min_neighbours=3 if keep_diagonals else 2
    )

    def with_halo(df: DataFrame) -> DataFrame:
        return with_patches(
            df.select(*GROUND_COLUMNS), passes + 1, passes + 1, _PATCH_BITS
        )

    state = run_sweep(with_halo(pixels))
    while True:
        state, metrics = checkpoint_with_metrics(state, fading=count_if(~col("lit")))
        lit_pixels = state.where("lit")
        if not metrics["fading"]:
            return lit_pixels.select(*GROUND_COLUMNS, "neighbours")
        active_patches = with_halo(state.where("NOT lit")).select(*PATCH).distinct()
        thinned = run_sweep(
            with_halo(lit_pixels).join(active_patches, list(PATCH), "left_semi")
        )
        state = lit_pixels.join(active_patches, list(PATCH), "left_anti").unionByName(
            thinned
        )
