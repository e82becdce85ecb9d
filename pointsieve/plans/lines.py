"""Queries that parse, audit, load and export text lines."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.jobs import outliers
from pointsieve.jobs.clustering import kcenter_outlier_job
from pointsieve.jobs.ingest import PointTable, quarantine_item_lines
from pointsieve.operators import lines
from pointsieve.plans.settings import PARTITIONS, SHARDS, D, K, M
from pointsieve.scratch import new_scratch_path
from pointsieve.sources.tables import load_points, read_table
from pointsieve.sources.text import parse_line_points


def parse_points(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the point lines, dropping malformed ones."""
    return parse_line_points(read_table(spark, folder, "point_lines"), on_bad="drop")


def parse_items(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the item lines, dropping malformed ones and deduplicating replayed rows."""
    raw_lines = read_table(spark, folder, "item_lines").select("seq", "line")
    return lines.parse_items(raw_lines, on_bad="drop").distinct()


def point_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each point file would pass strict parsing, and its first malformed line."""
    return lines.audit_point_files(read_table(spark, folder, "point_lines"))


def ingest_point_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the point lines into a typed table, quarantining malformed ones."""
    table = PointTable(spark, new_scratch_path(spark, "point-table"))
    table.load(read_table(spark, folder, "point_lines"))
    return table.points()


def item_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid item lines with a rejection reason, so their producers can be fixed."""
    raw_lines = read_table(spark, folder, "item_lines").select("seq", "port", "line")
    return quarantine_item_lines(raw_lines, new_scratch_path(spark, "bad-items"))


def export_inlier_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the inliers as text files and read them back."""
    points = load_points(spark, folder)
    output_path = new_scratch_path(spark, "export")
    return outliers.export_inliers_job(points, D, M, output_path)


def cluster_lines_for_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count grid outliers in the point lines, using the k-center radius as the distance threshold."""
    raw_lines = read_table(spark, folder, "point_lines")
    output_path = new_scratch_path(spark, "kcenter-outliers")
    return kcenter_outlier_job(
        spark, raw_lines, M, K, SHARDS, output_path, on_bad="drop"
    )


def outlier_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """List the outliers in the point lines with file and line number, fewest neighbours first."""
    raw_lines = read_table(spark, folder, "point_lines")
    output_path = new_scratch_path(spark, "outlier-list")
    return outliers.outlier_list_job(
        spark, raw_lines, D, M, PARTITIONS, output_path, on_bad="drop"
    )
