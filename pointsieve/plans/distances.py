"""Distance join and distance aggregation queries."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.operators import distance_sums, neighbor_index, neighbors
from pointsieve.operators.points import filter_valid_points
from pointsieve.plans.settings import JOIN_DISTANCE, D
from pointsieve.sources.tables import load_arrivals, load_points, load_sites, read_table


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from every point to every landmark."""
    pairs = distance_sums.pairwise_distances(
        load_points(spark, folder), _load_landmarks(spark, folder)
    )
    return pairs.toDF("point_id", "landmark_id", "dist")


def total_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each landmark's distances to all points, as a measure of centrality."""
    totals = distance_sums.add_total_distance(
        _load_landmarks(spark, folder), load_points(spark, folder)
    )
    return totals.selectExpr("point_id AS landmark_id", "total_dist")


def distance_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each proposed site to the points within distance ``D``."""
    sites = load_sites(spark, folder).withColumnRenamed("site_id", "point_id")
    pairs = neighbors.distance_join(sites, load_points(spark, folder), D)
    return pairs.toDF("site_id", "point_id", "dist")


def distance_self_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of stored locations within ``JOIN_DISTANCE`` of each other."""
    return neighbors.find_location_pairs(load_points(spark, folder), JOIN_DISTANCE)


def distance_join_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Join each incoming point to the stored locations within ``JOIN_DISTANCE``."""
    arrivals = load_arrivals(spark, folder)
    points = load_points(spark, folder)
    pairs = neighbors.find_nearby_locations(arrivals, points, JOIN_DISTANCE)
    return pairs.withColumnRenamed("point_id", "arrival_id")


def neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each point's uncapped neighbor count within the outlier distance ``D``."""
    return neighbor_index.neighbor_counts(load_points(spark, folder), D)


def _load_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    landmarks = filter_valid_points(read_table(spark, folder, "landmarks"))
    return landmarks.withColumnRenamed("landmark_id", "point_id")
