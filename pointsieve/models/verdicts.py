"""Derive labels from manual point reviews and tune outlier parameters against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.operators.outliers import outliers_at_distances
from pointsieve.operators.sweeps import sums_by_setting
from pointsieve.scratch import materialize_sized


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_noise`` label for each ``point_id``, by ``review_id``."""
    labelled_reviews = reviews.filter("is_noise IS NOT NULL")
    return labelled_reviews.groupBy("point_id").agg(
        F.expr("max_by(is_noise, review_id) AS is_noise")
    )


def tune_thresholds(
    points: DataFrame, labels: DataFrame, ds: Sequence[float], ms: Sequence[int]
) -> DataFrame:
    """Grid search over ``d`` and ``m``, evaluating outliers as noise predictions against ``labels``.

    Returns ``tp``, ``fp``, ``fn``, ``f1`` and ``is_best``, which flags the row with the highest
    ``f1``, breaking ties by the lowest ``d`` and then ``m``. Only labelled points are evaluated,
    but all points count as neighbours.
    """
    labelled_points = materialize_sized(
        points.select("point_id", "x", "y").join(labels, "point_id")
    )
    predictions = outliers_at_distances(points, ds, max(ms), among=labelled_points)
    confusion_counts = sums_by_setting(
        predictions,
        ds,
        ms,
        tp=lambda m: f"if(n_neighbors < {m} AND is_noise, 1, 0)",
        fp=lambda m: f"if(n_neighbors < {m} AND NOT is_noise, 1, 0)",
    )
    n_noise = labelled_points.frame.selectExpr("count_if(is_noise)").scalar()
    return (
        confusion_counts.withColumn("fn", n_noise - F.col("tp"))
        .selectExpr("*", "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1")
        .selectExpr("*", "row_number() OVER (ORDER BY f1 DESC, d, m) = 1 AS is_best")
    )
