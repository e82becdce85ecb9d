"""Queries for center selection, cluster assignment and cluster evaluation."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.jobs import clustering as jobs
from pointsieve.operators import assignment, kmeans, silhouette, traversal, trimmed
from pointsieve.operators import kcenter as coresets
from pointsieve.plans import settings
from pointsieve.plans.settings import SHARDS, D, K, M
from pointsieve.scratch import new_scratch_path
from pointsieve.sources.tables import load_points, load_sites


def farthest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return the farthest-first centers of the full table, with the radius after each one."""
    return traversal.farthest_first(load_points(spark, folder), K)


def kcenter_until_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Select centers until the radius drops to 1/20 of its initial value."""
    return traversal.farthest_first_until(
        load_points(spark, folder), settings.RADIUS_SHRINK
    )


def shard_points(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to a shard for coreset construction."""
    return coresets.shard_points(load_points(spark, folder), SHARDS)


def kcenter_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the farthest-first centers of each shard."""
    return coresets.kcenter_coreset(load_points(spark, folder), K, SHARDS)


def kcenter(spark: SparkSession, folder: str) -> DataFrame:
    """Select centers from the coreset and compute their radius over all points."""
    return coresets.kcenter(load_points(spark, folder), K, SHARDS)


def kcenter_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the points, write the centers and assignments, and summarize each cluster."""
    return jobs.cluster_job(
        load_points(spark, folder), K, SHARDS, new_scratch_path(spark, "clusters")
    )


def auto_radius_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count grid outliers using the k-center radius as the distance threshold."""
    return coresets.auto_radius_outliers(load_points(spark, folder), M, K, SHARDS)


def kcenter_shard_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the coreset size and radius for each shard count in the sweep."""
    return coresets.kcenter_shard_sweep(
        load_points(spark, folder), K, settings.SWEEP_SHARDS
    )


def kcenter_outlier_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the radius and resulting grid outlier counts for each ``k`` in the sweep."""
    return coresets.kcenter_outlier_sweep(
        load_points(spark, folder), M, settings.SWEEP_KS, SHARDS
    )


def kcenter_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Select centers for each source, processing all sources in one run."""
    return coresets.kcenter_per_group(
        load_points(spark, folder, "source_id"), ["source_id"], K
    )


def kcenter_many_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Select hundreds of centers and compute the size and radius of each cluster."""
    return coresets.kcenter_by_traversal(load_points(spark, folder), settings.MANY_K)


def kcenter_without_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the exact outliers and cluster the remaining points."""
    return coresets.kcenter_without_outliers(load_points(spark, folder), D, M, K)


def kcenter_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly select centers and outliers to exclude, approximately minimizing the radius."""
    return trimmed.kcenter_trimmed(
        load_points(spark, folder), K, settings.EXCLUDED_OUTLIERS
    )


def kcenter_extend_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Select additional centers at the points farthest from the proposed sites."""
    return coresets.extend_centers(
        load_points(spark, folder), load_sites(spark, folder), K
    )


def nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to its nearest site across all plans."""
    points = load_points(spark, folder)
    sites = load_sites(spark, folder)
    return assignment.nearest_center(points, sites, "site_id").drop("x", "y")


def clustering_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Return the radius of each site plan and the point farthest from its sites."""
    points = load_points(spark, folder)
    sites = load_sites(spark, folder)
    radii = assignment.radius_by_plan(points, sites, "plan_name")
    return radii.withColumnRenamed("n_centers", "n_sites")


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's covering radius over the full dataset, using its points as centers."""
    points = load_points(spark, folder, "source_id")
    return assignment.radius_by_plan(points, points, "source_id")


def density_cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run density-based clustering and label each point as core, border or noise."""
    points = load_points(spark, folder)
    output_path = new_scratch_path(spark, "density-clusters")
    return jobs.density_cluster_job(points, D, M, output_path)


def kmeans_from_kcenter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute k-means centroids, initialized from the farthest-first centers."""
    return kmeans.kmeans_from_kcenter(
        load_points(spark, folder), K, settings.KMEANS_ITERATIONS
    )


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the silhouette score of each farthest-first cluster."""
    points = load_points(spark, folder)
    centers = traversal.farthest_first(points, K)
    return silhouette.cluster_silhouette(points, centers, settings.SILHOUETTE_TOLERANCE)
