"""Connected-component labelling of pixels in a small, bounded number of passes.

Patches overlap by one line of pixels, their *seam*, and are labelled independently. Only seam
pixels enter later passes: progressively larger squares merge the labels on their internal seams and
forward their own boundary to the next pass. A task therefore processes at most a patch's area or a
square's seams, and the number of passes does not depend on component diameter.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_if, expr, lit, shiftright

from trackatlas.functions.grid import CELL_E7, GROUND_COLUMNS, MAX_LON_E7
from trackatlas.functions.lattice import (
    ALL_NEIGHBOURS_MASK,
    ID_BITS,
    find_component_minima,
    find_neighbour_indices,
)
from trackatlas.operators.arrays import map_groups
from trackatlas.operators.joins import lookup_join
from trackatlas.operators.patches import PATCH, with_patches
from trackatlas.sources.scratch import checkpoint_with_metrics

# Offset that makes all ground pixel and cell coordinates positive, as pixel IDs require.
ORIGIN = MAX_LON_E7 // CELL_E7 + 1

# Log2 side lengths of the patches and of the squares that merge them.
SIDE_BITS = (9, 13, 17, 20, ID_BITS)


def pixel_id(x: str = "ux", y: str = "uy") -> Column:
    """Encode pixel coordinates as a single ID. IDs sort by row, then by column."""
    return expr(f"(({y} + {ORIGIN}L) << {ID_BITS}) + {x} + {ORIGIN}")


def decode_pixel_id(column: str, prefix: str = "") -> dict[str, Column]:
    """Decode a pixel ID into ``ux`` and ``uy`` columns, with an optional name prefix."""
    return {
        f"{prefix}ux": expr(f"CAST({column} % {1 << ID_BITS} - {ORIGIN} AS INT)"),
        f"{prefix}uy": expr(f"CAST(({column} >> {ID_BITS}) - {ORIGIN} AS INT)"),
    }


def _on_seam(side_bits: int) -> Column:
    return expr(
        f"pixel % {1 << side_bits} = 0 OR (pixel >> {ID_BITS}) % {1 << side_bits} = 0"
    )


def _label_patch(_patch, pixels: np.ndarray, links: np.ndarray):
    order = np.argsort(pixels)
    pixels, links = pixels[order], links[order]
    neighbour_indices = find_neighbour_indices(pixels)
    direction, source = np.nonzero(
        (neighbour_indices >= 0) & (links >> np.arange(8)[:, None] & 1 == 1)
    )
    return (
        pixels,
        links,
        pixels[
            find_component_minima(
                len(pixels), source, neighbour_indices[direction, source]
            )
        ],
    )


def _merge_square(_square, pixels: np.ndarray, labels: np.ndarray):
    ids, inverse = np.unique(np.concatenate([pixels, labels]), return_inverse=True)
    pixel_indices, label_indices = np.split(inverse, 2)
    return (
        pixels,
        labels,
        ids[
            find_component_minima(len(ids), pixel_indices, label_indices)[label_indices]
        ],
    )


def _remap_roots(df: DataFrame, root_mapping: DataFrame | None) -> DataFrame:
    if root_mapping is None:
        return df
    joined = df.join(
        root_mapping.selectExpr("old_root AS root", "root AS new_root"), "root", "left"
    )
    return joined.withColumn("root", coalesce("new_root", "root")).drop("new_root")


def _resolve_seam_roots(
    seams: DataFrame, seam_count: int, side_bits: tuple[int, ...]
) -> DataFrame | None:
    """Map each changed ``old_root`` to its final ``root``, given the seams at ``side_bits[0]``."""
    if not seam_count:
        return None
    next_side_bits = side_bits[1:]
    squares = seams.withColumns(
        {name: shiftright(name, next_side_bits[0] - side_bits[0]) for name in PATCH}
    )
    output_schema = "pixel bigint, old_root bigint, root bigint"
    merged, metrics = checkpoint_with_metrics(
        map_groups(squares, PATCH, _merge_square, ["pixel", "root"], output_schema),
        seams=count_if(_on_seam(next_side_bits[0])),
    )
    next_mapping = _resolve_seam_roots(
        merged.where(_on_seam(next_side_bits[0])), metrics["seams"], next_side_bits
    )
    root_mapping = _remap_roots(
        merged.where("old_root != root").select("old_root", "root"), next_mapping
    )
    return (
        root_mapping if next_mapping is None else root_mapping.unionByName(next_mapping)
    ).distinct()


def label_components(pixels: DataFrame) -> DataFrame:
    """Label each pixel with ``root``, the smallest ``pixel_id`` in its component.

    Expects distinct pixels with ``ux``, ``uy`` and ``links``. ``links`` is a bitmask of the
    directions in which the pixel connects to a neighbour, if that neighbour exists.
    """
    shifted = pixels.select(
        pixel_id().alias("pixel"),
        "links",
        *(expr(f"{name} + {ORIGIN} AS {name}") for name in GROUND_COLUMNS),
    )
    patch_pixels = with_patches(shifted, before=1, after=0, bits=SIDE_BITS[0])
    output_schema = "pixel bigint, links int, root bigint"
    on_seam = _on_seam(SIDE_BITS[0])
    local_labels, metrics = checkpoint_with_metrics(
        map_groups(
            patch_pixels, PATCH, _label_patch, ["pixel", "links"], output_schema
        ),
        seams=count_if(on_seam),
    )
    root_mapping = _resolve_seam_roots(
        local_labels.where(on_seam), metrics["seams"], SIDE_BITS
    )
    in_own_patch = " AND ".join(
        f"(u{axis} + {ORIGIN}) >> {SIDE_BITS[0]} = patch_{axis}" for axis in "xy"
    )
    owned_pixels = local_labels.withColumns(decode_pixel_id("pixel")).where(
        in_own_patch
    )
    return _remap_roots(
        owned_pixels.select(*GROUND_COLUMNS, "links", "root"), root_mapping
    )


def connected_networks(pixels: DataFrame) -> DataFrame:
    """Return each distinct ground pixel with the root and size of its 8-connected component."""
    labelled = label_components(
        pixels.withColumn("links", lit(ALL_NEIGHBOURS_MASK))
    ).drop("links")
    sizes = labelled.groupBy("root").agg(expr("count(*) AS network_pixels"))
    with_sizes = lookup_join(labelled, sizes, ["root"]).withColumns(
        decode_pixel_id("root", "root_")
    )
    return with_sizes.select(*GROUND_COLUMNS, "root_ux", "root_uy", "network_pixels")
