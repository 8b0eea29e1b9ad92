import json
import os
import random

import numpy as np
from pyspark.sql.functions import expr

from tests.helpers import assert_rows_equal, create_df, collect_rows
from trackatlas.learning import logistic
from trackatlas.learning.centres import (
    assign_cells,
    fit_centres,
    refine_centres,
    collect_centres,
)
from trackatlas.learning.gaps import predict_gaps
from trackatlas.learning.noise import score_fixes, train_noise_model
from trackatlas.queries.inputs import read_valid_fixes
from trackatlas.sources.tables import read_table

CELLS_SCHEMA = "lat_q bigint, lon_q bigint"


def _read_roc_auc(model_dir) -> float:
    return json.loads((model_dir / "quality.json").read_text())["roc_area"]


def test_centre_count_is_capped_at_distinct_locations(spark):
    cells = [
        (900_000, 5),
        (900_000, -70_000),
        (10, 1_800_000),
        (10, -1_800_000),
        (0, 0),
        (0, 1),
    ]
    centres_df = fit_centres(create_df(spark, CELLS_SCHEMA, cells), 16)
    expected = [
        (1, 0.0, 0.0, 1),
        (2, 0.0, 0.0001, 1),
        (3, 0.001, 180.0, 2),
        (4, 90.0, 0.0, 2),
    ]
    assert_rows_equal(centres_df, [(*centre, 0.0) for centre in expected])
    assigned_df = assign_cells(
        create_df(spark, CELLS_SCHEMA, [(800_000, 0)]), collect_centres(centres_df)
    )
    assert_rows_equal(assigned_df.select("cluster_no"), [(4,)])


def test_refine_centres_converges_and_reseeds_empty_cluster(spark):
    cells_df = create_df(
        spark,
        CELLS_SCHEMA,
        [(0, centre + offset) for centre in (0, 50_000) for offset in (-9, 9)],
    )
    refined_centres = refine_centres(
        cells_df.checkpoint(), np.array([[0.0, 1.0], [-80.0, 170.0]])
    )
    assert refined_centres.tolist() == [[0, 0], [0, 5]]


def test_centres_are_independent_of_partitioning(spark):
    cells_df = spark.range(3000).selectExpr(
        "hash(id) % 800000L AS lat_q", "500 * id AS lon_q"
    )
    assert_rows_equal(
        fit_centres(cells_df.repartition(7), 5), collect_rows(fit_centres(cells_df, 5))
    )


def test_roc_auc_gives_half_credit_to_ties(spark):
    rows = [(0.9, True, 1), (0.5, True, 1), (0.5, False, 2), (0.1, False, 2)]
    metrics = logistic.quality(
        create_df(spark, "score double, label boolean, weight int", rows)
    )
    assert metrics == dict(
        positives=2, negatives=4, roc_area=7 / 8, precision=0.5, recall=1
    )


def test_holdout_labels_do_not_leak_and_saved_model_reproduces_scores(spark, tmp_path):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    fixes_df = read_valid_fixes(spark, data_dir)
    labels_df = read_table(spark, data_dir, "fix_labels")
    scores = collect_rows(
        train_noise_model(fixes_df, labels_df, str(tmp_path / "true"))
    )
    flipped_labels_df = labels_df.withColumn(
        "is_noise", expr("is_noise != holdout")
    ).repartition(3)
    train_noise_model(fixes_df, flipped_labels_df, str(tmp_path / "flipped"))
    assert_rows_equal(score_fixes(fixes_df, str(tmp_path / "flipped")), scores)
    assert (
        _read_roc_auc(tmp_path / "true") > 0.85
        and _read_roc_auc(tmp_path / "flipped") < 0.15
    )


def test_predict_gaps_recovers_masked_road_pixels(spark, tmp_path):
    rng, road_pixels = random.Random(5), set()
    for road_index in range(120):
        slope = rng.uniform(-1, 1)
        road = [(i, 1000 * road_index + 500 + int(slope * i // 1)) for i in range(150)]
        road_pixels.update(pixel[:: 1 if road_index % 2 else -1] for pixel in road)
    masked = {pixel for pixel in sorted(road_pixels) if rng.random() < 0.1}
    gaps_df = predict_gaps(
        create_df(spark, "ux int, uy int", road_pixels - masked), 0.5, str(tmp_path)
    )
    predicted = set(collect_rows(gaps_df.select("ux", "uy")))
    assert len(predicted & masked) >= 0.7 * len(masked) and len(
        predicted & masked
    ) >= 0.7 * len(predicted)
    assert _read_roc_auc(tmp_path) > 0.95
