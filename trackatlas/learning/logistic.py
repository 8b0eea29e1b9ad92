"""Train, apply and evaluate a logistic regression model on rows with a ``features`` array."""

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from trackatlas.sources.files import write_json
from trackatlas.sources.scratch import checkpoint

# Scores are rounded to this many decimals. This hides noise from nondeterministic float summation
# order and bounds the number of distinct scores that a quality report collects to the driver.
SCORE_DECIMALS = 4


def _fit(
    examples: DataFrame, feature_count: int, regularisation: float
) -> LogisticRegressionModel:
    """Fit a model on rows with ``features``, a boolean ``label`` and a ``weight``.

    A prior of one pseudo-example per class, with weight 0.01, keeps the fit well defined and the
    scores away from 0 and 1 when a class has no examples.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {feature_count}) AS features",
        "id = 1 AS label",
        "0.01D AS weight",
    )
    with_prior = examples.select(*prior.columns).unionByName(prior)
    training_df = with_prior.select(
        array_to_vector(col("features")).alias("features"),
        col("label").cast("int"),
        "weight",
    )
    return LogisticRegression(
        weightCol="weight", regParam=regularisation, tol=1e-4
    ).fit(training_df)


def train(
    examples: DataFrame, feature_count: int, regularisation: float, path: str
) -> LogisticRegressionModel:
    """Fit a model on the training examples and evaluate it on those flagged as ``holdout``.

    Writes the ``model`` and its ``quality.json`` under ``path``.
    """
    examples = checkpoint(examples)
    model = _fit(examples.where("NOT holdout"), feature_count, regularisation)
    model.save(f"{path}/model")
    holdout_df = examples.where("holdout").withColumn("score", score(model))
    write_json(examples.sparkSession, f"{path}/quality.json", quality(holdout_df), path)
    return model


def load(path: str) -> LogisticRegressionModel:
    """Load the model that ``train`` saved under ``path``."""
    return LogisticRegressionModel.load(f"{path}/model")


def score(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability for ``features`` as a SQL expression Spark can compile."""
    weights = model.coefficients.toArray().tolist()
    terms = [f"{weight!r}D * features[{index}]" for index, weight in enumerate(weights)]
    margin = " + ".join([f"{model.intercept!r}D", *terms])
    return expr(
        f"rint(1e{SCORE_DECIMALS} / (1 + exp(-({margin})))) / 1e{SCORE_DECIMALS}"
    )


def quality(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute class counts, ROC AUC, precision and recall from ``score`` and ``label``.

    Precision and recall use a threshold of 0.5. Undefined metrics are ``None``.
    """
    histogram = scored_df.groupBy("score").agg(
        expr("sum(IF(label, weight, 0))"), expr("sum(IF(label, 0, weight))")
    )
    scores, positives, negatives = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    negatives_below = negatives.cumsum() - negatives / 2
    predicted_positive = scores >= 0.5
    ratios = {
        "roc_area": (positives @ negatives_below, positives.sum() * negatives.sum()),
        "precision": (
            positives @ predicted_positive,
            (positives + negatives) @ predicted_positive,
        ),
        "recall": (positives @ predicted_positive, positives.sum()),
    }
    counts = {"positives": int(positives.sum()), "negatives": int(negatives.sum())}
    return counts | {
        name: num / denom if denom else None for name, (num, denom) in ratios.items()
    }
