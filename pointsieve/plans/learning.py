"""Queries that train and tune models on the stored points and their human-reviewed labels."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.models.noise import train_and_score
from pointsieve.models.novelty import NoveltyModel
from pointsieve.models.verdicts import get_latest_labels, tune_thresholds
from pointsieve.plans.settings import (
    EXACT_SWEEP_DS,
    FINE_K,
    HOLDOUT_FILTER,
    SWEEP_MS,
    D,
)
from pointsieve.scratch import new_scratch_path
from pointsieve.sources.tables import load_arrivals, load_points, read_table


def kcenter_novelty_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a k-center model, then flag arrivals beyond their centre's distance threshold."""
    model_path = new_scratch_path(spark, "novelty")
    NoveltyModel.fit(load_points(spark, folder), FINE_K).save(model_path)
    scored = NoveltyModel.load(spark, model_path).score(load_arrivals(spark, folder))
    return scored.drop("x", "y").withColumnRenamed("point_id", "arrival_id")


def tune_outlier_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search the distance and neighbour threshold for the best F1 score against the labels."""
    labels = get_latest_labels(read_table(spark, folder, "point_reviews"))
    return tune_thresholds(load_points(spark, folder), labels, EXACT_SWEEP_DS, SWEEP_MS)


def noise_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a noise classifier on density features, then score every point."""
    labels = get_latest_labels(read_table(spark, folder, "point_reviews"))
    points = load_points(spark, folder)
    return train_and_score(
        points, labels, D, HOLDOUT_FILTER, new_scratch_path(spark, "noise")
    )
