"""Coreset-based k-center clustering (Malkomes et al., 2015).

Each shard of the points is reduced to its farthest-first centres. Their union is the *coreset*,
whose own centres are the result, with a radius of at most four times the optimum. Shards are
derived from the ids rather than the physical partitioning, so results are reproducible and a
shard of any size is still processed by many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.functions.geometry import operand
from pointsieve.operators.assignment import (
    clustering_radius,
    describe_clusters,
    nearest_center,
    radius_by_plan,
)
from pointsieve.operators.grid import approx_outlier_summary
from pointsieve.operators.outliers import remove_outliers
from pointsieve.operators.sweeps import (
    explode_param_values,
    union_param_values,
    create_param_rows,
)
from pointsieve.operators.traversal import farthest_first, farthest_first_by_group
from pointsieve.parameters import require_count
from pointsieve.scratch import materialize


def shard_points(points: DataFrame, shards: int, scramble: bool = False) -> DataFrame:
    """Add ``shard``, computed as ``point_id`` modulo ``shards``.

    Set ``scramble`` to hash the ids first, which avoids skew when their stride shares a factor
    with ``shards``.
    """
    require_count("shards", shards, at_least=1)
    shard_key = "xxhash64(point_id)" if scramble else "point_id"
    return points.selectExpr("*", f"CAST(pmod({shard_key}, {shards}) AS INT) AS shard")


def kcenter_coreset(points: DataFrame, k: int, shards: int) -> DataFrame:
    """Select up to ``k`` centres per shard.

    Returns ``shard``, ``center_rank``, ``point_id``, ``x`` and ``y``.
    """
    return farthest_first_by_group(shard_points(points, shards), ["shard"], k).drop(
        "radius"
    )


def select_centers_from_coreset(coreset: DataFrame, k: int, shards: int) -> DataFrame:
    """Select the final centres from the output of ``kcenter_coreset``.

    Returns ``center_rank``, ``point_id``, ``x`` and ``y``.
    """
    return farthest_first(coreset, k, max_rows=k * shards).drop("radius")


def kcenter_centers(points: DataFrame, k: int, shards: int) -> DataFrame:
    """Build the coreset of ``points`` and return its final centres."""
    return select_centers_from_coreset(kcenter_coreset(points, k, shards), k, shards)


def kcenter(points: DataFrame, k: int, shards: int) -> DataFrame:
    """Return the final centres, each with the overall clustering ``radius``."""
    centers = kcenter_centers(points, k, shards)
    return centers.withColumn("radius", clustering_radius(points, centers).scalar())


def compute_outlier_distance(points: DataFrame, centers: DataFrame) -> float:
    """Return the clustering radius, validated for use as the outlier distance."""
    radius = clustering_radius(points, centers).first()["radius"]
    if radius is None:
        raise ValueError("there are no points to take a radius from")
    if radius == 0:
        raise ValueError(
            "the radius is 0, because every point is at a centre; use fewer centres"
        )
    return radius


def count_grid_outliers_at_radius(
    points: DataFrame, radius: float, m: int
) -> DataFrame:
    """Count grid outliers using ``radius`` as the distance.

    Returns one row with ``n_points``, ``radius``, ``n_sure`` and ``n_uncertain``.
    """
    return approx_outlier_summary(points, radius, m).selectExpr(
        "n_points", f"{operand(radius)} AS radius", "n_sure", "n_uncertain"
    )


def auto_radius_outliers(points: DataFrame, m: int, k: int, shards: int) -> DataFrame:
    """Count grid outliers using the k-center radius instead of a manually chosen distance."""
    return count_grid_outliers_at_radius(
        points, compute_outlier_distance(points, kcenter_centers(points, k, shards)), m
    )


def kcenter_shard_sweep(
    points: DataFrame, k: int, shard_counts: Sequence[int]
) -> DataFrame:
    """Compute ``coreset_size`` and ``radius`` for all ``shard_counts`` at once."""
    for shards in shard_counts:
        require_count("shards", shards, at_least=1)
    sharded = union_param_values(points, "shards", shard_counts).selectExpr(
        "*", "pmod(point_id, shards) AS shard"
    )
    coresets = materialize(farthest_first_by_group(sharded, ["shards", "shard"], k))
    centers = farthest_first_by_group(
        coresets, ["shards"], k, max_rows=k * max(shard_counts)
    )
    coreset_sizes = coresets.groupBy("shards").agg(F.expr("count(*) AS coreset_size"))
    return (
        create_param_rows(points.sparkSession, "shards", shard_counts)
        .join(coreset_sizes, "shards", "left")
        .join(radius_by_plan(points, materialize(centers), "shards"), "shards", "left")
        .selectExpr("shards", "coalesce(coreset_size, 0) AS coreset_size", "radius")
    )


def kcenter_outlier_sweep(
    points: DataFrame, m: int, k_values: Sequence[int], shards: int
) -> DataFrame:
    """Return ``radius``, ``n_sure`` and ``n_uncertain`` for each number of centres ``k``.

    A shard's centres for a smaller ``k`` are a prefix of those for a larger one, so the shards are
    traversed only once. The counts are null where the radius is 0.
    """
    max_k = max(k_values)
    coresets = explode_param_values(
        kcenter_coreset(points, max_k, shards), "k", k_values
    ).filter("center_rank <= k")
    centers = farthest_first_by_group(
        materialize(coresets), ["k"], max_k, max_rows=max_k * shards
    )
    centers = materialize(centers.filter("center_rank <= k"))
    radii = materialize(radius_by_plan(points, centers, "k").select("k", "radius"))

    positive_radii = [
        row["radius"] for row in radii.filter("radius > 0").take(len(k_values))
    ]
    if not positive_radii:
        return radii.selectExpr(
            "*", "bigint(NULL) AS n_sure", "bigint(NULL) AS n_uncertain"
        )
    counts = approx_outlier_summary(
        explode_param_values(points, "radius", positive_radii), "radius", m, ["radius"]
    )
    return radii.join(counts, "radius", "left").select(
        "k", "radius", "n_sure", "n_uncertain"
    )


def kcenter_per_group(points: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return up to ``k`` centres per group, each with the final ``radius`` of its group."""
    final_radius = F.min("radius").over(Window.partitionBy(*by))
    return farthest_first_by_group(points, by, k).withColumn("radius", final_radius)


def kcenter_by_traversal(points: DataFrame, k: int) -> DataFrame:
    """Return the farthest-first centres of all points. Even hundreds of centres take few scans.

    One more scan adds ``n_points`` and ``cluster_radius``, breaking ties by lowest ``point_id``.
    """
    centers = farthest_first(points, k).select("point_id", "x", "y")
    return describe_clusters(points, centers, "point_id")


def kcenter_without_outliers(points: DataFrame, d: float, m: int, k: int) -> DataFrame:
    """Cluster the points after removing exact outliers, which tend to be selected as centres."""
    inliers = materialize(remove_outliers(points, d, m))
    return describe_clusters(inliers, farthest_first(inliers, k).drop("radius"))


def extend_centers(points: DataFrame, existing_centers: DataFrame, k: int) -> DataFrame:
    """Select up to ``k`` additional centres by farthest-first from ``existing_centers``."""
    assigned_points = nearest_center(
        points, existing_centers.selectExpr("0 AS _center", "x", "y"), "_center"
    )
    return farthest_first(materialize(assigned_points.drop("_center")), k, gap="dist")
