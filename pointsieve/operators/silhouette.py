"""Approximate silhouette scores (Rousseeuw, 1987) without computing pairwise point distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.operators.assignment import nearest_center
from pointsieve.operators.distance_sums import RadialSummary
from pointsieve.parameters import require_fraction
from pointsieve.scratch import materialize_sized


def cluster_silhouette(
    points: DataFrame, centers: DataFrame, tolerance: float
) -> DataFrame:
    """Return ``n_points`` and the mean ``silhouette`` per cluster, to an absolute ``tolerance``.

    A point's silhouette is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the rest of
    its cluster and ``b`` is its smallest mean distance to another cluster. It is 0 for a singleton
    cluster or if there is only one cluster.

    Aggregating points into fine radial cells adds an error of at most ``0.57 * tolerance``.
    Computing ``a`` and ``b`` from coarse cells adds at most another ``0.41 * tolerance``.
    """
    require_fraction("tolerance", tolerance)
    summary = RadialSummary(nearest_center(points, centers), "center_rank")
    cells = materialize_sized(summary.cells(0.4 * tolerance).drop("variance"))
    cluster_sizes = (
        cells.frame.groupBy("center_rank")
        .agg(F.expr("sum(weight) AS size"))
        .selectExpr("sort_array(collect_list(struct(center_rank AS label, size)))")
    )
    intra_cluster_dist = (
        "if(c.label = center_rank, try_divide(total, c.size - 1), NULL)"
    )
    inter_cluster_dist = "if(c.label = center_rank, NULL, total / c.size)"
    silhouette = "coalesce(try_divide(b - a, greatest(a, b)), 0D)"
    return (
        summary.total_distances(cells, 0.2 * tolerance)
        .withColumn("clusters", cluster_sizes.scalar())
        .selectExpr(
            "center_rank",
            "weight",
            f"array_min(zip_with(totals, clusters, (total, c) -> {intra_cluster_dist})) AS a",
            f"array_min(zip_with(totals, clusters, (total, c) -> {inter_cluster_dist})) AS b",
        )
        .groupBy("center_rank")
        .agg(
            F.expr("sum(weight) AS n_points"),
            F.expr(f"sum(weight * {silhouette}) / sum(weight) AS silhouette"),
        )
    )
