"""Executor-side routines for tracing contour segments within a patch and ordering them.

A contour consists of *edges*: pixel sides on the boundary of a connected component, numbered
``4 * pixel id + side`` with sides ordered north, east, south, west. Edges run clockwise around
the component. Where a component touches itself at a corner, they follow the background pixel so
that no ring self-intersects.
"""

from collections.abc import Iterator

import numpy as np

from trackatlas.functions.lattice import find_neighbour_indices


def _build_boundary_edges(
    ids, roots, xs, ys, in_patch
) -> dict[int, tuple[int, int, int, str]]:
    """Map each edge of an in-patch pixel to its root, next edge, area contribution and corner."""
    neighbours = find_neighbour_indices(ids)
    neighbours[roots[neighbours] != roots] = -1
    side, pixel = np.nonzero((neighbours[::2] < 0) & in_patch)
    diagonal = neighbours[2 * side + 1, pixel]
    ahead = neighbours[(2 * side + 2) % 8, pixel]
    conditions = [diagonal >= 0, ahead >= 0]
    turn = np.select(conditions, [-1, 0], 1)
    next_pixel = np.select(conditions, [diagonal, ahead], pixel)
    end_x = xs[pixel] + (side < 2)
    end_y = ys[pixel] + (side == 1) + (side == 2)
    # The area of each row of a component is its east edge's x minus its west edge's x.
    area = end_x * np.array([0, 1, 0, -1])[side]
    endpoints = zip(end_x.tolist(), end_y.tolist(), turn.tolist())
    corners = [f"{x} {y}, " if edge_turn else "" for x, y, edge_turn in endpoints]
    edge = 4 * ids[pixel] + side
    next_edge = 4 * ids[next_pixel] + (side + turn) % 4
    attributes = zip(roots[pixel].tolist(), next_edge.tolist(), area.tolist(), corners)
    return dict(zip(edge.tolist(), attributes))


def trace_segments(
    ids: np.ndarray,
    roots: np.ndarray,
    xs: np.ndarray,
    ys: np.ndarray,
    in_patch: np.ndarray,
) -> Iterator[tuple]:
    """Yield the contour segments along a patch's pixels. The input must include a one-pixel halo.

    Each tuple holds the component root, area contribution, length, minimum edge id, first edge,
    the edge following the segment, and the corner coordinates as text.
    """
    edges = _build_boundary_edges(ids, roots, xs, ys, in_patch)
    entry_edges = edges.keys() - {next_edge for _, next_edge, _, _ in edges.values()}
    for first_edge in [*entry_edges, *sorted(edges)]:
        edge = first_edge
        visited = []
        area = 0
        corners = []
        while edge in edges:
            visited.append(edge)
            root, edge, area_delta, corner = edges.pop(edge)
            area += area_delta
            corners.append(corner)
        if visited:
            yield root, area, len(visited), min(visited), first_edge, edge, "".join(
                corners
            )


def chain_segments(
    first_edges: np.ndarray, next_edges: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Link segments into chains, yielding (first edge, chain head, position) for each segment."""
    successors = dict(zip(first_edges.tolist(), next_edges.tolist()))
    for head in [*(successors.keys() - set(successors.values())), *sorted(successors)]:
        edge, position = head, 0
        while edge in successors:
            yield edge, head, position
            edge = successors.pop(edge)
            position = position + 1
