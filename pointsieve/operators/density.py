"""Density-based clustering with noise (DBSCAN; Ester et al., 1996).

Points that are not outliers are *core* points, and core points connected by steps of at most ``d``
form a cluster. Pairs of core points are never enumerated. On a grid whose cell diagonal is just
under ``d``, all core points in a cell belong to the same cluster, so only cells need to be linked:

1. Comparing one representative point per cell links most neighbouring cells.
2. Neighbouring cells that are still in different clusters are checked exactly, by finding the
   nearest point in the larger cell for each point in the smaller one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import MIN_DISTANCE_TO_BOX, distance_to, operand
from pointsieve.operators.components import connected_components
from pointsieve.operators.grid import CELL, CLIQUE_SCALE, assign_cells
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.nearest import find_nearest_target
from pointsieve.operators.neighbors import find_pairs_within_distance
from pointsieve.operators.outliers import exact_outliers
from pointsieve.scratch import SizedFrame, materialize, materialize_sized

# Half of a cell's 5x5 neighbourhood, so that each pair of neighbouring cells is generated once.
_FORWARD_CELL_OFFSETS = [
    (di, dj) for di in range(3) for dj in range(-2, 3) if (di, dj) > (0, 0)
]


def density_clusters(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return ``role``, ``cluster_id`` and ``cluster_size`` for every ``point_id``.

    A ``core`` point has at least ``m`` other points within ``d``. An outlier within ``d`` of a core
    point is a ``border`` point: it joins the cluster of the nearest core point, with ties broken by
    lowest id, and never connects clusters. All other points are ``noise`` and have a null cluster.
    A cluster's id is its lowest core point id, and its size includes its border points.
    """
    points = points.select("point_id", "x", "y")
    outliers = materialize_sized(exact_outliers(points, d, m).select(points.columns))
    outlier_ids = SizedFrame(outliers.frame.select("point_id"), outliers.rows)
    core_points = sized_join(points, outlier_ids, ["point_id"], "left_anti")
    core_points = materialize(
        assign_cells(core_points, CLIQUE_SCALE * d).select(
            *points.columns, F.struct(*CELL).alias("cell")
        )
    )

    core_neighbors = find_pairs_within_distance(
        outliers, core_points.withColumnRenamed("point_id", "core_id"), d, sparse=True
    )
    non_core_points = materialize(
        union_all([core_neighbors, outlier_ids.frame])
        .groupBy("point_id")
        .agg(
            F.expr(
                "min(if(dist IS NULL, NULL, struct(dist, core_id, cell))).cell AS cell"
            )
        )
        .selectExpr("point_id", "if(cell IS NULL, 'noise', 'border') AS role", "cell")
    )
    members = core_points.selectExpr("point_id", "'core' AS role", "cell")
    members = members.union(non_core_points.filter("role = 'border'"))
    members = materialize(
        sized_join(
            members, _cluster_core_cells(core_points, d), ["cell"], side_is_even=True
        )
    )
    cluster_sizes = materialize_sized(
        members.groupBy("cluster_id").agg(F.expr("count(*) cluster_size"))
    )
    clustered_points = sized_join(
        members, cluster_sizes, ["cluster_id"], side_is_even=True
    )
    return union_all(
        [clustered_points, non_core_points.filter("role = 'noise'")]
    ).select("point_id", "role", "cluster_id", "cluster_size")


def _cluster_core_cells(core_points: DataFrame, d: float) -> SizedFrame:
    """Return the ``cluster_id`` of every ``cell`` that contains a core point."""
    cells, n_cells = materialize_sized(
        core_points.groupBy("cell").agg(
            F.expr("min(point_id) AS cluster_id"),
            F.expr("count(*) AS size"),
            *(F.expr(f"min_by({axis}, point_id) AS {axis}") for axis in "xy"),
            *(
                F.expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in "xy"
                for bound in ("min", "max")
            ),
        )
    )
    row_struct = f"struct({', '.join(cells.columns)})"
    cell_offsets = cells.selectExpr(
        f"{row_struct} AS a", f"inline(array{tuple(_FORWARD_CELL_OFFSETS)}) AS (di, dj)"
    )
    neighbor_key = (
        "struct(a.cell.cell_i + di AS cell_i, a.cell.cell_j + dj AS cell_j) AS cell"
    )
    cell_pairs = materialize(
        cell_offsets.selectExpr("a", neighbor_key)
        .join(cells.selectExpr("cell", f"{row_struct} AS b").hint("merge"), "cell")
        .select("a", "b", "a.x", "a.y")
        .selectExpr("*", f"{distance_to('b.x', 'b.y')} <= {operand(d)} AS linked")
    )
    edges = cell_pairs.filter("linked").selectExpr(
        "a.cluster_id node", "b.cluster_id other", "x", "y"
    )
    clusters = _merge_linked_clusters(
        SizedFrame(cells.select("cell", "cluster_id"), n_cells), edges
    )

    candidate_pairs = cell_pairs.filter("NOT linked").selectExpr(
        "if(a.size <= b.size, a, b).cell AS cell",
        "if(a.size <= b.size, b, a) AS larger",
    )
    candidate_pairs = candidate_pairs.selectExpr("*", "larger.cell AS searched")
    for cell_col, cluster_col in (("cell", "node"), ("searched", "other")):
        labels = SizedFrame(clusters.frame.toDF(cell_col, cluster_col), n_cells)
        candidate_pairs = sized_join(
            candidate_pairs, labels, [cell_col], side_is_even=True
        )
    candidate_pairs = materialize_sized(candidate_pairs.filter("node != other"))
    return (
        _merge_linked_clusters(
            clusters, _verify_cell_links(core_points, candidate_pairs, d)
        )
        if candidate_pairs.rows
        else clusters
    )


def _verify_cell_links(
    core_points: DataFrame, candidate_pairs: SizedFrame, d: float
) -> DataFrame:
    """Return the pairs where a point in ``cell`` is within ``d`` of a point in ``searched``."""
    bbox_cols = (f"larger.{bound}_{axis}" for axis in "xy" for bound in ("min", "max"))
    query_points = materialize(
        sized_join(core_points, candidate_pairs, ["cell"], side_is_even=True)
        .select("*", *bbox_cols)
        .filter(f"{MIN_DISTANCE_TO_BOX} <= {operand(d)}")
        .selectExpr("point_id", "x", "y", "node", "other", "searched AS cell")
    )
    target_cells = materialize_sized(query_points.select("cell").distinct())
    targets = sized_join(core_points, target_cells, ["cell"], "left_semi")
    nearest_df = find_nearest_target(query_points, targets, "point_id", ["cell"])
    return nearest_df.filter(f"nearest.dist <= {operand(d)}").dropDuplicates(
        ["node", "other"]
    )


def _merge_linked_clusters(clusters: SizedFrame, edges: DataFrame) -> SizedFrame:
    """Relabel each cell with the lowest ``cluster_id`` in its connected component."""
    components = materialize_sized(
        connected_components(edges).withColumnRenamed("node", "cluster_id")
    )
    joined_df = sized_join(clusters.frame, components, ["cluster_id"], "left")
    cluster_id_expr = "coalesce(component, cluster_id) AS cluster_id"
    return materialize_sized(joined_df.selectExpr("cell", cluster_id_expr))
