"""Batch jobs for k-center and density-based clustering."""

from pyspark.sql import DataFrame, SparkSession

from pointsieve.jobs.timing import timed
from pointsieve.operators.assignment import nearest_center, summarize_assignment
from pointsieve.operators.density import density_clusters
from pointsieve.operators.kcenter import (
    select_centers_from_coreset,
    count_grid_outliers_at_radius,
    kcenter_centers,
    kcenter_coreset,
    compute_outlier_distance,
)
from pointsieve.parameters import require_count, require_path
from pointsieve.scratch import materialize
from pointsieve.sources.catalog import TableLayout, write_table
from pointsieve.sources.results import write_result
from pointsieve.sources.text import parse_line_points, read_line_table


def kcenter_outlier_job(
    spark: SparkSession,
    source: DataFrame | str,
    m: int,
    k: int,
    num_shards: int,
    output: str,
    on_bad: str = "fail",
) -> DataFrame:
    """Cluster ``x,y`` lines, then count grid outliers using the radius as the distance threshold.

    ``source`` is a DataFrame with ``line_id`` and ``line``, or a path to text files. Writes
    ``<output>/centers`` and ``<output>/report``, and returns the report: one row with
    ``n_points``, ``radius``, ``n_sure`` and ``n_uncertain``. Raises an error if there are no
    points or the radius is 0, because the grid is undefined in those cases.
    """
    require_count("m", m)
    require_count("k", k, at_least=1)
    require_count("shards", num_shards, at_least=1)
    require_path("output", output)
    lines = read_line_table(spark, source) if isinstance(source, str) else source
    points = materialize(parse_line_points(lines, on_bad))

    with timed("centres of the shards"):
        coreset = materialize(kcenter_coreset(points, k, num_shards))
    with timed("centres of the coreset"):
        centers = select_centers_from_coreset(coreset, k, num_shards)
    with timed("radius"):
        radius = compute_outlier_distance(points, centers)
    write_result(centers.coalesce(1), output, "centers")
    with timed("grid method"):
        return write_result(
            count_grid_outliers_at_radius(points, radius, m), output, "report"
        )


def cluster_job(points: DataFrame, k: int, num_shards: int, output: str) -> DataFrame:
    """Run k-center clustering and write ``<output>/centers`` and ``<output>/assignments``.

    Returns the centres with ``n_points``, ``cluster_radius`` and the overall ``radius``.
    """
    centers = kcenter_centers(points, k, num_shards)
    write_result(centers.coalesce(1), output, "centers")
    assignments = nearest_center(points, centers).select(
        "point_id", "center_rank", "dist"
    )
    clusters = summarize_assignment(
        write_result(assignments, output, "assignments"), centers
    )
    return clusters.selectExpr("*", "max(cluster_radius) OVER () AS radius")


def density_cluster_job(
    points: DataFrame, d: float, m: int, output: str, table: str = "density_clusters"
) -> DataFrame:
    """Write each point's role and cluster to ``<output>/clusters`` and return the written rows.

    Overwrites ``table``, which is partitioned by ``role`` so that noise can be read on its own.
    """
    require_path("output", output)
    layout = TableLayout(partition_by=["role"])
    return write_table(
        density_clusters(points, d, m), output, "clusters", table, layout=layout
    )
