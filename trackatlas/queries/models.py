"""Queries that train, save and apply a model."""

from pyspark.sql import DataFrame, SparkSession

from trackatlas.learning.centres import fit_centres
from trackatlas.learning.gaps import predict_gaps
from trackatlas.learning.noise import train_noise_model
from trackatlas.operators.cells import distinct_cells
from trackatlas.queries.inputs import (
    read_ground_pixels,
    read_valid_points,
    read_valid_fixes,
)
from trackatlas.sources.scratch import create_output_folder
from trackatlas.sources.tables import read_table, write_table


def cluster_point_centres(
    spark: SparkSession, data_dir: str, num_clusters: int = 16
) -> DataFrame:
    """Fit and save activity cluster centres, for partitioning builds and initial map views."""
    centres = fit_centres(
        distinct_cells(read_valid_points(spark, data_dir)), num_clusters
    )
    return write_table(centres, f"{create_output_folder(spark, 'centres')}/model")


def classify_noise_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on labelled fixes and score every fix from 0 (on track) to 1 (noise)."""
    labels = read_table(spark, data_dir, "fix_labels")
    return train_noise_model(
        read_valid_fixes(spark, data_dir), labels, create_output_folder(spark, "noise")
    )


def predict_missing_pixels(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Find unlit ground pixels whose neighbourhood pattern usually has a lit centre elsewhere."""
    return predict_gaps(
        read_ground_pixels(spark, data_dir),
        min_score,
        create_output_folder(spark, "gaps"),
    )
