import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from trackatlas.functions import lattice
from trackatlas.functions.polylines import simplify


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), max_size=60))
def test_find_component_minima_matches_naive_relabelling(edges):
    expected = list(range(40))
    for edge in edges:
        low, high = sorted(expected[node] for node in edge)
        expected = [low if root == high else root for root in expected]
    assert (
        lattice.find_component_minima(
            40, *np.array(edges, int).reshape(-1, 2).T
        ).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(st.sets(st.tuples(st.integers(1, 12), st.integers(1, 12)), max_size=100))
def test_thin_matches_reference_on_square_with_holes(holes):
    pixels = [(x, y) for x in range(1, 13) for y in range(1, 13) if (x, y) not in holes]
    removal_steps, _ = lattice.thin(
        np.array([(y << lattice.ID_BITS) + x for x, y in pixels]), 100
    )
    assert {
        p for p, removal_step in zip(pixels, removal_steps) if not removal_step
    } == plain.thin(set(pixels))


def test_simplify_preserves_corners_and_removes_stair_steps():
    stair_steps = [(x, x // 3) for x in range(31)]
    path = stair_steps + [(30, y) for y in range(11, 40)]
    assert simplify(path, 1.0).tolist() == [[0, 0], [30, 10], [30, 39]]


def test_simplify_does_not_collapse_closed_loop():
    assert len(simplify([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)], 5.0)) == 3
