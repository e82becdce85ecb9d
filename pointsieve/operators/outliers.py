"""Exact distance-based outliers: points with fewer than ``m`` others within distance ``d``.

The grid rules out all points in dense cells without computing any distances. The remaining cells
contain at most ``m`` points each, so counting their points' neighbours is linear in the input size,
even next to a hotspot. If there are too many of those cells to broadcast, Bloom filters drop most
points that are neither in nor near one of them before the shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import Operand
from pointsieve.limits import BROADCAST_ROWS
from pointsieve.operators.bloom import apply_bloom_filter
from pointsieve.operators.components import connected_components
from pointsieve.operators.distance_sums import (
    estimate_total_distance,
    add_total_distance,
)
from pointsieve.operators.grid import (
    CELL,
    STATUSES,
    assign_cells,
    classify_cells,
    grid_summary_aggregates,
    find_sparse_cells,
)
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.nearest import find_nearest_target
from pointsieve.operators.neighbors import (
    count_probe_neighbors,
    find_pairs_within_distance,
)
from pointsieve.operators.ordering import top_rows
from pointsieve.operators.sweeps import (
    explode_param_values,
    union_param_values,
    sums_by_setting,
    create_param_rows,
)
from pointsieve.parameters import require_positive
from pointsieve.scratch import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_sized,
)


class OutlierGridIndex:
    """Checkpointed grid index for finding the exact outliers of a point set.

    If ``whole_grid`` is set, ``cells`` holds the full classified grid, for reports that also include
    the grid-only result. ``sparse`` holds the cells that may contain outliers. If only those are
    needed, they can be built from ``gridded``: the same rows as ``points``, with a known row count
    and smaller partitions.
    """

    def __init__(
        self,
        points: DataFrame,
        d: Operand,
        m: int,
        by: Sequence[str] = (),
        whole_grid: bool = True,
        gridded: SizedFrame | None = None,
    ) -> None:
        self._points = points
        self._d = d
        self._m = m
        self._by = by
        grid_input_df, n_rows = gridded or (points, None)
        self.cells, metrics = materialize_with_metrics(
            (
                classify_cells(points, d, m, by)
                if whole_grid
                else find_sparse_cells(grid_input_df, d, m, by, n_rows)
            ),
            cells=f"count_if(n3 <= {m})",
            points=f"coalesce(sum(if(n3 <= {m}, size, 0)), 0)",
        )
        self.sparse = SizedFrame(self.cells.filter(f"n3 <= {m}"), metrics["cells"])
        self._n_candidates = metrics["points"]

    def outliers(self, among: SizedFrame | None = None) -> DataFrame:
        """Return the outliers with their ``n_neighbors``.

        ``among`` restricts the result to a subset of the points, and any extra columns it has are
        preserved. Neighbours are still counted over all points.
        """
        d = self._d
        by = self._by
        max_candidates = self._n_candidates
        if among is None:
            query_points = self._points.select(*by, "point_id", "x", "y")
        else:
            query_points = among.frame
            max_candidates = min(max_candidates, among.rows)
        query_points = assign_cells(query_points, d)
        if self.sparse.rows > BROADCAST_ROWS.of(query_points):
            query_points = apply_bloom_filter(query_points, self.sparse, [*by, *CELL])
        candidates = sized_join(query_points, self.sparse, CELL, "left_semi", by)
        candidate_counts = count_probe_neighbors(
            SizedFrame(candidates.drop(*CELL), max_candidates), self._points, d, by
        )
        return candidate_counts.filter(f"n_neighbors < {self._m}")


def exact_outliers(
    points: DataFrame,
    d: Operand,
    m: int,
    by: Sequence[str] = (),
    among: SizedFrame | None = None,
    gridded: SizedFrame | None = None,
) -> DataFrame:
    """Return all outliers, or only those in ``among``, with their coordinates and ``n_neighbors``.

    Coincident points and points exactly ``d`` apart count as neighbours. See ``OutlierGridIndex``
    for ``gridded``.
    """
    return OutlierGridIndex(
        points, d, m, by, whole_grid=False, gridded=gridded
    ).outliers(among)


def remove_outliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Remove outliers in a single pass, without re-evaluating the remaining points."""
    outliers = materialize_sized(exact_outliers(points, d, m).select("point_id"))
    return sized_join(points, outliers, ["point_id"], "left_anti")


def find_nearest_inliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return ``inlier_id``, ``inlier_x``, ``inlier_y`` and ``dist`` of each outlier's nearest
    inlier. Ties are broken by the lowest id, and all four are null if there are no inliers.
    """
    outliers, n_outliers = materialize_sized(exact_outliers(points, d, m))
    outlier_ids = SizedFrame(outliers.select("point_id"), n_outliers)
    inliers = sized_join(points, outlier_ids, ["point_id"], "left_anti")
    return find_nearest_target(outliers, inliers, "point_id").selectExpr(
        "point_id",
        "nearest.label AS inlier_id",
        "nearest.x AS inlier_x",
        "nearest.y AS inlier_y",
        "nearest.dist",
    )


def top_outliers(points: DataFrame, d: float, m: int, top: int) -> DataFrame:
    """Return the ``top`` outliers with the fewest neighbours and their ``total_dist`` to all points."""
    ranked_outliers = top_rows(
        exact_outliers(points, d, m), ["n_neighbors", "point_id"], top
    )
    return add_total_distance(ranked_outliers, points)


def outlier_total_distances(
    points: DataFrame, d: float, m: int, tolerance: float
) -> DataFrame:
    """Estimate each outlier's ``total_dist`` to all points, within a relative ``tolerance``."""
    return estimate_total_distance(exact_outliers(points, d, m), points, tolerance)


def outlier_report(
    points: DataFrame, d: float, m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Summarise the exact and grid-only results, both computed from one shared grid.

    Columns: ``n_points``, ``n_outliers``, ``n_cells``, ``n_sure`` and ``n_uncertain``.
    """
    grid_index = OutlierGridIndex(points, d, m, by)
    outliers = grid_index.outliers().select(*by, "n_neighbors")
    return (
        union_all([grid_index.cells, outliers])
        .groupBy(*by)
        .agg(*grid_summary_aggregates(), F.expr("count(n_neighbors) AS n_outliers"))
        .select(*by, "n_points", "n_outliers", "n_cells", "n_sure", "n_uncertain")
    )


def exact_outlier_summary(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return a single row with ``n_points`` and ``n_outliers``."""
    outlier_flags = points.selectExpr("false AS is_outlier").union(
        exact_outliers(points, d, m).selectExpr("true")
    )
    return outlier_flags.selectExpr(
        "count_if(NOT is_outlier) AS n_points", "count_if(is_outlier) AS n_outliers"
    )


def compare_grid_to_exact(points: DataFrame, d: float, m: int) -> DataFrame:
    """Count the cells, points and exact outliers for each of the three cell statuses."""
    grid_index = OutlierGridIndex(points, d, m)
    outliers = assign_cells(grid_index.outliers(), d)
    status_dfs = [
        grid_index.cells.select("status", "size"),
        sized_join(outliers, grid_index.sparse, CELL).select("status", "n_neighbors"),
        create_param_rows(points.sparkSession, "status", STATUSES),
    ]
    return (
        union_all(status_dfs)
        .groupBy("status")
        .agg(*grid_summary_aggregates(), F.expr("count(n_neighbors) AS n_outliers"))
        .select("status", "n_cells", "n_points", "n_outliers")
    )


def outliers_at_distances(
    points: DataFrame,
    ds: Sequence[float],
    m: int,
    among: SizedFrame | None = None,
    n_points: int | None = None,
) -> DataFrame:
    """Run ``exact_outliers`` for several distances in one job, keyed by the column ``d``.

    The joins scan the points once for all distances. Only the grid scans them once per distance,
    because its tasks hold their cells in memory. Pass ``n_points``, if known, to avoid a count.
    """
    for d in ds:
        require_positive("d", d)
    if among is not None:
        among = SizedFrame(
            explode_param_values(among.frame, "d", ds), len(ds) * among.rows
        )
    if n_points is None:
        n_points = points.count()
    gridded = SizedFrame(union_param_values(points, "d", ds), len(set(ds)) * n_points)
    return exact_outliers(
        explode_param_values(points, "d", ds), "d", m, ["d"], among, gridded
    )


def exact_outlier_sweep(
    points: DataFrame, ds: Sequence[float], ms: Sequence[int]
) -> DataFrame:
    """Return ``n_points`` and ``n_outliers`` for each combination of ``d`` and ``m``.

    The outliers at the largest ``m`` are a superset of the others, so they are computed only once.
    """
    n_points = points.count()
    outliers = outliers_at_distances(points, ds, max(ms), n_points=n_points)
    counts = sums_by_setting(
        outliers, ds, ms, n_outliers=lambda m: f"if(n_neighbors < {m}, 1, 0)"
    )
    return counts.selectExpr("d", "m", f"{n_points}L AS n_points", "n_outliers")


def outlier_groups(points: DataFrame, d: float, m: int) -> DataFrame:
    """Group outliers into connected components, with edges between those at most ``d`` apart.

    ``group_id`` is the lowest ``point_id`` in the group. A ``group_size`` of 1 indicates an isolated
    outlier, and a larger one a small anomalous cluster. Each outlier has fewer than ``m`` edges.
    """
    outliers = materialize_sized(
        exact_outliers(points, d, m).selectExpr("point_id AS node", "x", "y")
    )
    edges = find_pairs_within_distance(
        outliers, outliers.frame.withColumnRenamed("node", "other"), d
    )
    components = materialize(connected_components(edges.filter("node <= other")))
    component_sizes = components.groupBy("component").agg(
        F.expr("count(*) AS group_size")
    )
    return sized_join(
        components, SizedFrame(component_sizes, outliers.rows), ["component"]
    ).selectExpr("node AS point_id", "component AS group_id", "group_size")
