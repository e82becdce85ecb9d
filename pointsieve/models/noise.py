"""A noise classifier trained on the local density features of labelled points."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.functions.geometry import operand
from pointsieve.operators.grid import (
    CELL,
    assign_cells,
    cell_counts,
    cell_neighborhoods,
)
from pointsieve.operators.joins import sized_join
from pointsieve.scratch import materialize_with_metrics, materialize_sized
from pointsieve.sources.results import publish_version, require_version

_MODEL_NAME = "noise_model"

# Scores are rounded because further digits depend on the summation order during training.
_SCORE_DIGITS = 6

# Point counts for a cell and its neighbourhoods. The features are their logarithms.
_COUNT_COLUMNS = ("size", "n3", "n7")


def density_features(points: DataFrame, d: float) -> DataFrame:
    """Return ``point_id`` and ``features``: log counts of the point's cell, 3x3 and 7x7 blocks."""
    cells = materialize_sized(cell_neighborhoods(cell_counts(points, d)))
    feature_exprs = ", ".join(f"ln({column})" for column in _COUNT_COLUMNS)
    return sized_join(assign_cells(points, d), cells, CELL).selectExpr(
        "point_id", f"array({feature_exprs}) AS features"
    )


@dataclass(frozen=True)
class NoiseModel:
    """Logistic regression on ``density_features``."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "NoiseModel":
        """Train on rows with ``features`` and ``is_noise``.

        Class weights are balanced, because how often a class was reviewed says little about how
        often it occurs. Two synthetic examples (an isolated point that is noise and a dense one
        that is not) act as a prior and keep the fit well defined when a class is missing.
        """
        examples, metrics = materialize_with_metrics(
            examples.select("features", "is_noise"),
            noise="count_if(is_noise)",
            densest="greatest(max(array_max(features)), 1D)",
        )
        noise_weight, non_noise_weight = (
            operand(metrics["rows"] / max(1, 2 * count))
            for count in (metrics["noise"], metrics["rows"] - metrics["noise"])
        )
        prior_df = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            f"array_repeat((1 - id) * {operand(metrics['densest'])}, {len(_COUNT_COLUMNS)})",
            "double(id)",
            "1D",
        )
        train_df = examples.selectExpr(
            "features",
            "double(is_noise) AS label",
            f"if(is_noise, {noise_weight}, {non_noise_weight}) AS weight",
        ).union(prior_df)
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-3
        )
        return cls(
            estimator.fit(train_df.withColumn("features", array_to_vector("features")))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NoiseModel":
        """Load the model saved in ``folder``."""
        version = require_version(spark, f"{folder}/{_MODEL_NAME}")
        return cls(LogisticRegressionModel.read().session(spark).load(version["path"]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, replacing any previous version."""
        publish_version(
            spark, folder, _MODEL_NAME, self.regression.write().session(spark).save
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with a ``score`` from 0 to 1 and the predicted ``is_noise``."""
        passthrough_cols = [
            name for name in df.columns if name not in ("features", "is_noise")
        ]
        scored_df = self.regression.transform(
            df.withColumn("features", array_to_vector("features"))
        )
        score = F.bround(vector_to_array("probability")[1], _SCORE_DIGITS)
        return scored_df.select(*passthrough_cols, score.alias("score")).selectExpr(
            "*", "score >= .5 AS is_noise"
        )


def train_and_score(
    points: DataFrame, labels: DataFrame, d: float, holdout_condition: str, folder: str
) -> DataFrame:
    """Train a model, save it to ``folder``, and score every point with the saved model.

    Labels matching the SQL predicate ``holdout_condition`` are excluded from training and affect
    no score. The ``split`` column marks each point as ``test``, ``train`` or ``unlabelled``.
    """
    spark = points.sparkSession
    features = density_features(points, d)
    labels = materialize_sized(
        labels.selectExpr("*", f"if({holdout_condition}, 'test', 'train') AS split")
    )
    dataset = sized_join(features, labels, ["point_id"], "left").fillna(
        {"split": "unlabelled"}
    )
    NoiseModel.fit(dataset.filter("split = 'train'")).save(spark, folder)
    return NoiseModel.load(spark, folder).score(dataset)
