"""K-means clustering (Lloyd's algorithm), initialised with farthest-first centres."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.operators.assignment import nearest_center
from pointsieve.operators.traversal import farthest_first
from pointsieve.parameters import require_count


def kmeans_from_kcenter(points: DataFrame, k: int, iterations: int) -> DataFrame:
    """Refine ``k`` farthest-first centres with up to ``iterations`` k-means iterations.

    Farthest-first centres lie at the extremes of the data, while centroids move towards dense
    regions. The centre of an empty cluster is left unchanged. Returns one row per centre with
    ``center_rank``, its final ``x`` and ``y``, ``n_points`` and ``sse`` (sum of squared distances).
    Each iteration is one scan that shuffles at most ``k`` rows per task.
    """
    require_count("iterations", iterations)
    spark = points.sparkSession
    centers = farthest_first(points, k).select("center_rank", "x", "y").toArrow()
    for _ in range(iterations):
        previous_centers = centers
        centers = _update_centroids(points, centers)
        if centers.equals(previous_centers):
            break

    final_centers = spark.createDataFrame(centers)
    cluster_stats = (
        nearest_center(points, final_centers)
        .groupBy("center_rank")
        .agg(F.expr("count(*) AS n_points"), F.expr("sum(dist * dist) AS sse"))
    )
    return final_centers.join(cluster_stats, "center_rank", "left").fillna(
        0, ["n_points", "sse"]
    )


def _update_centroids(points: DataFrame, centers: pa.Table) -> pa.Table:
    centroids = (
        nearest_center(points, points.sparkSession.createDataFrame(centers))
        .groupBy("center_rank")
        .agg(F.expr("avg(x) AS x"), F.expr("avg(y) AS y"))
    )
    centroids_by_rank = {
        row["center_rank"]: row.asDict() for row in centroids.collect()
    }
    rows = [
        centroids_by_rank.get(center["center_rank"], center)
        for center in centers.to_pylist()
    ]
    return pa.Table.from_pylist(rows, centers.schema)
