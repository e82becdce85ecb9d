"""Novelty detection: flag new points outside the region covered by a stored point set."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pointsieve.operators.assignment import nearest_center
from pointsieve.operators.joins import sized_join
from pointsieve.operators.ordering import exact_percentile
from pointsieve.operators.traversal import farthest_first
from pointsieve.scratch import SizedFrame, materialize
from pointsieve.sources.results import read_result, write_result

_MODEL_NAME = "novelty_model"


@dataclass(frozen=True)
class NoveltyModel:
    """Farthest-first centres, each with a ``reach``: its distance threshold for novelty."""

    centers: DataFrame

    @classmethod
    def fit(cls, points: DataFrame, k: int, percentile: int = 99) -> "NoveltyModel":
        """Fit ``k`` centres. Each ``reach`` is the exact ``percentile`` of its points' distances."""
        centers = farthest_first(points, k).drop("radius")
        assignments = materialize(nearest_center(points, centers).drop("x", "y"))
        thresholds = exact_percentile(
            assignments, "center_rank", "dist", percentile, unique="point_id"
        )
        return cls(
            centers.join(thresholds.withColumnRenamed("dist", "reach"), "center_rank")
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NoveltyModel":
        """Load the model saved in ``folder``."""
        return cls(read_result(spark, folder, _MODEL_NAME))

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, replacing any previous version."""
        write_result(self.centers, folder, _MODEL_NAME)

    def score(self, points: DataFrame) -> DataFrame:
        """Add ``center_rank``, ``dist``, ``reach`` and ``is_novel``. Empty if there are no centres."""
        thresholds = self.centers.select("center_rank", "reach")
        assignments = nearest_center(points, self.centers)
        return sized_join(
            assignments, SizedFrame(thresholds, thresholds.count()), ["center_rank"]
        ).selectExpr(*assignments.columns, "reach", "dist > reach AS is_novel")
