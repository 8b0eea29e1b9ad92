"""Executor-side NumPy routines for the lit pixels of one patch.

A pixel's id is ``(y << ID_BITS) + x`` for positive x and y, so ids sort in row-major order.
"""

import numpy as np

ID_BITS = 22

# Offsets to a pixel's neighbours, clockwise from north. Bit k of a neighbour mask is offset k.
NEIGHBOUR_OFFSETS = (
    (0, -1),
    (1, -1),
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
)
NORTH, EAST, SOUTH, WEST = 1, 4, 16, 64
SIDE_NEIGHBOURS_MASK = NORTH | EAST | SOUTH | WEST
ALL_NEIGHBOURS_MASK = 255


def find_neighbour_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index in ``ids`` of each pixel's neighbour in each direction, or -1 if absent."""
    order = np.argsort(ids)
    neighbour_ids = ids + np.array(
        [[(dy << ID_BITS) + dx] for dx, dy in NEIGHBOUR_OFFSETS]
    )
    indices = order[np.searchsorted(ids[order], neighbour_ids).clip(max=len(ids) - 1)]
    return np.where(ids[indices] == neighbour_ids, indices, -1)


def find_component_minima(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's connected component.

    Nodes are numbered 0 to ``num_nodes - 1`` and linked by undirected ``src``-``dst`` edges.
    """
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(ancestor := root[root], root):
            root = ancestor
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _build_thinning_table(min_neighbours: int, *triples: int) -> np.ndarray:
    """Build a lookup table of the neighbour masks one pass removes (Zhang and Suen, 1984)."""
    masks = np.arange(256)
    rotated = (masks >> 1) | ((masks & 1) << 7)
    lit_count = np.bitwise_count(masks)
    transitions = np.bitwise_count(~masks & rotated)
    has_gaps = np.all([masks & triple != triple for triple in triples], axis=0)
    return (
        (lit_count >= min_neighbours) & (lit_count <= 6) & (transitions == 1) & has_gaps
    )


def thin(
    ids: np.ndarray, passes: int, min_neighbours: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Apply Zhang-Suen thinning.

    Returns, per pixel, the pass that removed it (1-based; 0 if kept) and the number of lit
    neighbours remaining.
    """
    removable = (
        _build_thinning_table(
            min_neighbours, NORTH | EAST | SOUTH, EAST | SOUTH | WEST
        ),
        _build_thinning_table(
            min_neighbours, NORTH | EAST | WEST, NORTH | SOUTH | WEST
        ),
    )
    neighbours = find_neighbour_indices(ids)
    # Append an unlit sentinel for index -1, which marks a missing neighbour.
    lit = np.append(np.ones(len(ids), bool), False)
    removal_pass = np.zeros(len(ids), np.int32)
    # Only pixels that lost a neighbour in the last two passes need to be re-evaluated.
    last_change_pass = np.zeros(len(lit), np.int32)
    for pass_number in range(1, passes + 1):
        candidates = np.flatnonzero(lit & (last_change_pass >= pass_number - 2))
        masks = np.packbits(lit[neighbours[:, candidates]], axis=0, bitorder="little")[
            0
        ]
        to_remove = candidates[removable[(pass_number - 1) % 2][masks]]
        (
            lit[to_remove],
            removal_pass[to_remove],
            last_change_pass[neighbours[:, to_remove]],
        ) = (False, pass_number, pass_number)
        if pass_number - removal_pass.max() >= 2:
            break
    return removal_pass, lit[neighbours].sum(axis=0)
