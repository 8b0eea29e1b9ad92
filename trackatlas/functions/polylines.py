"""Executor-side routines for ordering a road's pixels into a polyline and simplifying it."""

import numpy as np

from trackatlas.functions.lattice import NEIGHBOUR_OFFSETS

Point = tuple[int, int]


def walk_chain(xs: np.ndarray, ys: np.ndarray, link_masks: np.ndarray) -> list[Point]:
    """Order a chain of degree-2 pixels into a path from one end node to the other.

    A closed loop without a node starts and ends at its minimum (x, y) pixel.
    """
    adjacency = {
        (x, y): [
            (x + dx, y + dy)
            for k, (dx, dy) in enumerate(NEIGHBOUR_OFFSETS)
            if mask >> k & 1
        ]
        for x, y, mask in zip(xs.tolist(), ys.tolist(), link_masks.tolist())
    }
    entry_edges = [
        [end, pixel]
        for pixel, ends in adjacency.items()
        for end in ends
        if end not in adjacency
    ]
    path = (
        min(entry_edges)
        if entry_edges
        else [min(adjacency), min(adjacency[min(adjacency)])]
    )
    while path[-1] in adjacency and path[-1] != path[0]:
        neighbour_a, neighbour_b = adjacency[path[-1]]
        path.append(neighbour_b if neighbour_a == path[-2] else neighbour_a)
    return path


def simplify(path: list[Point], tolerance: float) -> np.ndarray:
    """Simplify a path to within ``tolerance`` (Douglas and Peucker, 1973)."""
    points = np.array(path)
    kept_indices = {0, len(path) - 1}
    spans = [(0, len(path) - 1)]
    while spans:
        first, last = spans.pop()
        if last - first < 2:
            continue
        chord = points[last] - points[first]
        offsets = points[first + 1 : last] - points[first]
        projections = (offsets @ chord / max(chord @ chord, 1)).clip(0, 1)
        distances = np.hypot(*(offsets - np.outer(projections, chord)).T)
        # A closed loop has a zero-length chord and must keep a second point to remain a line.
        if distances.max() > tolerance or not chord.any():
            farthest = first + 1 + int(distances.argmax())
            kept_indices.add(farthest)
            spans += [(first, farthest), (farthest, last)]
    return points[sorted(kept_indices)]
