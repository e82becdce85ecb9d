"""Queries on exact distance-based outliers."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.jobs.outliers import peel_outliers_job
from pointsieve.jobs.upkeep import IncrementalOutliers
from pointsieve.operators import local_factor, outliers, scores
from pointsieve.operators.points import events_to_points
from pointsieve.plans import settings
from pointsieve.plans.settings import TOP, D, M
from pointsieve.scratch import new_scratch_path
from pointsieve.sources.tables import load_points, read_table


def exact_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each outlier with its neighbour count."""
    return outliers.exact_outliers(load_points(spark, folder), D, M)


def exact_outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total point count and the outlier count."""
    return outliers.exact_outlier_summary(load_points(spark, folder), D, M)


def top_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outliers with the fewest neighbours and their exact total distance to all points."""
    return outliers.top_outliers(load_points(spark, folder), D, M, TOP)


def outlier_total_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each outlier's total distance to all points, to within 1%."""
    points = load_points(spark, folder)
    tolerance = settings.TOTAL_DISTANCE_TOLERANCE
    return outliers.outlier_total_distances(points, D, M, tolerance).drop("x", "y")


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the outlier counts of the exact and grid methods."""
    return outliers.outlier_report(load_points(spark, folder), D, M)


def outliers_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact and grid outlier counts independently for each source."""
    points = load_points(spark, folder, "source_id")
    return outliers.outlier_report(points, D, M, ["source_id"]).drop("n_cells")


def event_outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact and grid outlier counts for events, treated as (time, value) points."""
    events = read_table(spark, folder, "events")
    points = events_to_points(events, "ts", "value", settings.EVENT_ORIGIN)
    return outliers.outlier_report(points, settings.EVENT_D, settings.EVENT_M)


def grid_versus_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the true outliers for each grid status."""
    return outliers.compare_grid_to_exact(load_points(spark, folder), D, M)


def exact_outlier_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the exact outliers over a range of distances and thresholds."""
    points = load_points(spark, folder)
    return outliers.exact_outlier_sweep(
        points, settings.EXACT_SWEEP_DS, settings.SWEEP_MS
    )


def outlier_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group outliers into connected components to distinguish isolated points from small clusters."""
    return outliers.outlier_groups(load_points(spark, folder), D, M)


def outlier_peeling(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively remove outliers until none remain; store the inliers and return the removed points."""
    points = load_points(spark, folder, "source_id")
    return peel_outliers_job(points, D, M, new_scratch_path(spark, "peeling"))


def outlier_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh a stored outlier list from the feed and return the changes."""
    stored_outliers = IncrementalOutliers(
        load_points(spark, folder), D, M, new_scratch_path(spark, "outlier-list")
    )
    stored_outliers.refresh(read_table(spark, folder, "point_feed"))
    return stored_outliers.changes()


def outlier_distance_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each point by the smallest distance threshold at which it is an inlier."""
    return scores.outlier_scores(load_points(spark, folder), M)


def calibrate_outlier_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Find the distance threshold at which about 5% of the points are outliers."""
    return scores.calibrate_distance(
        load_points(spark, folder), M, settings.OUTLIER_SHARE
    )


def outlier_nearest_inlier(spark: SparkSession, folder: str) -> DataFrame:
    """Find each outlier's nearest inlier, to suggest which cluster it may belong to."""
    return outliers.find_nearest_inliers(load_points(spark, folder), D, M)


def local_outlier_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each point's local outlier factor (LOF), which compares its density to its neighbours'."""
    return local_factor.local_outlier_factor(load_points(spark, folder), M)
