"""Scratch space and checkpoints on shared storage that survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trackatlas.session import is_local
from trackatlas.sources.files import create_temporary_folder, generate_unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.trackatlas.outputDir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="trackatlas-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output directory for a named query.

    It persists if an output location is configured; otherwise it is deleted on application exit.
    """
    if output_dir := spark.conf.get(OUTPUT_FOLDER_SETTING, None):
        return f"{output_dir}/{generate_unique_name(prefix)}"
    return create_temporary_folder(spark, get_shared_folder(spark), prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get
