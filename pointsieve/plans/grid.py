"""Queries on the count, bounding box and density grid of the stored points."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.jobs.outliers import label_points_job
from pointsieve.jobs.upkeep import IncrementalGrid
from pointsieve.operators import grid, points
from pointsieve.plans.settings import (
    DELIVERIES,
    GRID_SWEEP_DS,
    HOT_CELL_SHARE,
    SWEEP_MS,
    TOP,
    D,
    M,
)
from pointsieve.scratch import new_scratch_path
from pointsieve.sources.backfill import split_into_ranges
from pointsieve.sources.catalog import write_table
from pointsieve.sources.tables import load_points, read_table


def point_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points with valid coordinates."""
    return points.point_count(load_points(spark, folder))


def point_set_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point counts and bounding box for each source."""
    return points.point_set_profile(read_table(spark, folder, "points"), ["source_id"])


def assign_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each point to its grid cell."""
    return grid.assign_cells(load_points(spark, folder), D)


def cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points in each non-empty cell."""
    return grid.cell_counts(load_points(spark, folder), D)


def cell_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points in each cell's 3x3 and 7x7 neighbourhoods."""
    return grid.cell_neighborhoods(cell_counts(spark, folder))


def classify_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell with its neighbourhood counts and outlier status."""
    return grid.classify_cells(load_points(spark, folder), D, M)


def publish_classified_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Write the classified grid to the ``classified_cells`` table, as CSV for tools outside Spark."""
    cells = classify_cells(spark, folder)
    output_path = new_scratch_path(spark, "grid")
    return write_table(cells, output_path, "cells", "classified_cells", "csv")


def approx_outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points that the grid method classifies as sure outliers and as uncertain."""
    return grid.approx_outlier_summary(load_points(spark, folder), D, M)


def smallest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-empty cells with the fewest points."""
    return grid.smallest_cells(cell_counts(spark, folder), TOP)


def frequent_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hotspot cells, which contain at least ``HOT_CELL_SHARE`` of all points."""
    return grid.frequent_cells(load_points(spark, folder), D, HOT_CELL_SHARE)


def label_points_by_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Label each row as sure, uncertain, inlier or invalid, and write the result to a table."""
    raw_points = read_table(spark, folder, "points")
    return label_points_job(raw_points, D, M, new_scratch_path(spark, "labels"))


def grid_outlier_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the grid method's outlier counts over a range of distances and thresholds."""
    return grid.grid_outlier_sweep(load_points(spark, folder), GRID_SWEEP_DS, SWEEP_MS)


def dense_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dense regions: connected components of adjacent inlier cells."""
    return grid.find_dense_regions(load_points(spark, folder), D, M)


def grid_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a stored grid in batches and return the cells that changed."""
    stored_grid = IncrementalGrid(
        load_points(spark, folder), D, new_scratch_path(spark, "stored-grid")
    )
    for batch in split_into_ranges(
        read_table(spark, folder, "point_feed"), "batch_id", DELIVERIES
    ):
        stored_grid.merge(batch)
    return stored_grid.changes(M)
