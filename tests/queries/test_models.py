"""Validate the ML model outputs with NumPy."""

import os

import numpy as np
import pytest

from tests.helpers import collect_rows
from trackatlas.learning.gaps import predict_gaps
from trackatlas.queries.inputs import read_ground_pixels


def _to_unit_vectors(degrees: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(degrees).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def _optimal_cluster_cost(vectors: np.ndarray) -> float:
    vector_sum = vectors.sum(axis=0)
    return ((vectors - vector_sum / np.linalg.norm(vector_sum)) ** 2).sum()


def test_cluster_point_centres(run, tables):
    schema = "cluster_no int, lat double, lon double, cells bigint, cost double"
    centres = np.array(sorted(collect_rows(run("cluster_point_centres"), schema)))
    assert len(centres) == (16 if tables.points else 0)
    if tables.points:
        cells = _to_unit_vectors(
            np.array(sorted({point.cell for point in tables.points})) / 10000
        )
        costs = ((cells[:, None] - _to_unit_vectors(centres[:, 1:3])) ** 2).sum(axis=2)
        labels = costs.argmin(axis=1)
        total_cost = centres[:, 4].sum()
        assert centres[:, 0].tolist() == list(range(1, 17))
        assert centres[:, 3].tolist() == np.bincount(labels).tolist()
        assert centres[:, 4] == pytest.approx(
            np.bincount(labels, costs.min(axis=1)), abs=1e-7
        )
        assert total_cost <= _optimal_cluster_cost(cells) / 5
        assert (
            sum(_optimal_cluster_cost(cells[labels == label]) for label in range(16))
            >= 0.98 * total_cost
        )


def test_classify_noise_fixes(run, tables):
    schema = "point_id bigint, noise_score double, predicted_noise boolean"
    rows = collect_rows(run("classify_noise_fixes"), schema)
    assert sorted(row[0] for row in rows) == sorted(
        fix.point_id for fix in tables.fixes
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows
    )
    scores = {point_id: score for point_id, score, _ in rows}
    holdout = [
        r for r in tables.rows("fix_labels") if r.holdout and r.point_id in scores
    ]
    noise_scores, clean_scores = (
        np.array([scores[r.point_id] for r in holdout if r.is_noise is label])
        for label in (True, False)
    )
    assert (
        not holdout
        or (np.sign(noise_scores[:, None] - clean_scores).mean() + 1) / 2 >= 0.85
    )


def test_predict_missing_pixels_returns_only_unlit_pixels_near_tracks(run, tables):
    rows = collect_rows(
        run("predict_missing_pixels"), "ux int, uy int, road_score double"
    )
    assert bool(rows) == bool(tables.ground) and len({row[:2] for row in rows}) == len(
        rows
    )
    for x, y, score in rows:
        neighbourhood = {(x + dx, y + dy) for dx in range(-3, 4) for dy in range(-3, 4)}
        assert (
            (x, y) not in tables.ground
            and neighbourhood & tables.ground
            and 0.5 <= score <= 1
        )


def test_predict_gaps_recovers_masked_track_pixels(spark, tmp_path):
    pixels_df = read_ground_pixels(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    is_masked = "pmod(xxhash64(ux, uy), 10) = 0"
    gaps_df = predict_gaps(pixels_df.where(f"NOT {is_masked}"), 0.5, str(tmp_path))
    masked = set(collect_rows(pixels_df.where(is_masked)))
    predicted = set(collect_rows(gaps_df.select("ux", "uy")))
    assert len(masked & predicted) >= max(0.6 * len(masked), 0.3 * len(predicted))
