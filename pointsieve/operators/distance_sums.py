"""Pairwise distance tables and distance sums over entire point sets, with no distance cutoff."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointsieve.functions.geometry import distance_to, operand
from pointsieve.functions.vectorized import (
    columns_to_numpy,
    row_slices,
    squared_distances,
    append_columns,
)
from pointsieve.limits import BROADCAST_ROWS, INLINE_ROWS
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.parameters import require_fraction
from pointsieve.scratch import SizedFrame, materialize_with_metrics, materialize_sized

# Angular cell width, in radians, of the initial (coarsest) summary.
_MAX_RADIAL_STEP = 0.2

_TERMS_PER_TASK = 20_000_000

# Avoids division by zero in the relative error when a sum is 0.
_EPSILON = 1e-100


def paged_cross_join(left: DataFrame, right: SizedFrame) -> DataFrame:
    """Cross join ``left`` with ``right``, for results that need the full Cartesian product.

    ``right`` is grouped into pages of bounded size, which are joined to each row and exploded.
    If ``right`` is small, ``left`` is not shuffled.
    """
    n_pages = max(1, math.ceil(right.rows / INLINE_ROWS.of(left)))
    columns = ", ".join(right.frame.columns)
    pages = right.frame.groupBy(
        F.expr(f"pmod(hash({columns}), {n_pages}) AS _page")
    ).agg(F.expr(f"collect_list(struct({columns})) AS _entries"))
    replicated_df = left.selectExpr(
        "*", f"explode(sequence(0, {n_pages - 1})) AS _page"
    )
    joined_df = sized_join(replicated_df, SizedFrame(pages, right.rows), ["_page"])
    return joined_df.selectExpr(*left.columns, "inline(_entries)")


def pairwise_distances(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``dist`` for every pair of left and right points.

    The result has one row per combination, so ``right`` should be small. For pairs of nearby
    points in two large sets, use ``neighbors.distance_join``.
    """
    return _compute_anchor_distances(
        left, materialize_sized(right.select("point_id", "x", "y"))
    )


def add_total_distance(targets: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``total_dist``, the exact sum of distances to all ``points``, to a small set of targets.

    Sums are partially aggregated, so only one row per task and target is shuffled. The cost is the
    product of the two row counts; for many targets, use ``estimate_total_distance``.
    """
    targets = materialize_sized(targets)
    sums = (
        _compute_anchor_distances(points, targets)
        .groupBy(F.expr("right_id AS point_id"))
        .agg(F.expr("sum(dist) AS total_dist"))
    )
    return sized_join(
        targets.frame, SizedFrame(sums, targets.rows), ["point_id"], "left"
    ).selectExpr(*targets.frame.columns, "coalesce(total_dist, 0D) AS total_dist")


def estimate_total_distance(
    targets: DataFrame, points: DataFrame, tolerance: float
) -> DataFrame:
    """Add ``total_dist`` to any number of targets, with a relative error within ``tolerance``."""
    summary = RadialSummary(points.selectExpr("x", "y", "0 AS whole"), "whole")
    estimates = summary.total_distances(materialize_sized(targets), tolerance)
    return estimates.selectExpr(
        *targets.columns, "coalesce(get(totals, 0), 0D) AS total_dist"
    )


class RadialSummary:
    """Log-polar grid summary for approximating distance sums to a few large groups of points.

    Each group is binned into rings and sectors around its centroid. Cell size is proportional to
    the distance from that centroid, so for a given ``step`` the cell count is only logarithmic in
    the group size. Replacing points with the centroid of their cell changes any distance sum by a
    relative error of at most about ``step``.
    """

    def __init__(self, points: DataFrame, group: str) -> None:
        self._group = group
        centroids = points.groupBy(group).agg(
            F.expr("avg(x) AS hub_x"),
            F.expr("avg(y) AS hub_y"),
            F.expr("sqrt((var_pop(x) + var_pop(y)) / count(*)) AS least_mean_radius"),
        )
        self._points = sized_join(points, materialize_sized(centroids), [group])

    def cells(self, step: float) -> DataFrame:
        """Return each cell's group, ``weight``, centroid ``x`` and ``y``, and ``variance``."""
        step = operand(step)
        radius = (
            f"greatest({distance_to('hub_x', 'hub_y')}, least_mean_radius * {step} / 2)"
        )
        ring = f"floor(ln({radius}) / {step}) AS ring"
        sector = f"floor(atan2(y - hub_y, x - hub_x) / {step}) AS sector"
        return (
            self._points.groupBy(self._group, F.expr(ring), F.expr(sector))
            .agg(
                F.expr("count(*) AS weight"),
                F.expr("least(greatest(avg(x), min(x)), max(x)) AS x"),
                F.expr("least(greatest(avg(y), min(y)), max(y)) AS y"),
                F.expr("var_pop(x) + var_pop(y) AS variance"),
            )
            .drop("ring", "sector")
        )

    def total_distances(self, targets: SizedFrame, tolerance: float) -> DataFrame:
        """Add ``totals``: each distinct target's summed distance to every group, in group order.

        The mean distance to a cell lies between the distance R to its centroid and
        ``sqrt(R*R + variance)``, which gives an error bound for each target. Only targets whose
        bound exceeds ``tolerance`` are recomputed with a finer summary, until all have converged.
        """
        require_fraction("tolerance", tolerance)
        exceeds_tolerance = f"error > {operand(tolerance)}"
        converged_dfs, step = [], _MAX_RADIAL_STEP
        while True:
            cells = materialize_sized(
                self.cells(step).withColumnRenamed(self._group, "_group")
            )
            can_broadcast = cells.rows <= BROADCAST_ROWS.of(cells.frame)
            estimate_fn = _estimate_by_broadcast if can_broadcast else _estimate_by_join
            estimates, metrics = materialize_with_metrics(
                estimate_fn(targets, cells), unproven=f"count_if({exceeds_tolerance})"
            )
            if not metrics["unproven"]:
                return union_all([*converged_dfs, estimates]).drop("error")
            converged_dfs.append(estimates.filter(f"NOT {exceeds_tolerance}"))
            targets = SizedFrame(
                estimates.filter(exceeds_tolerance).drop("totals", "error"),
                metrics["unproven"],
            )
            step /= 3


def _estimate_by_broadcast(targets: SizedFrame, cells: SizedFrame) -> DataFrame:
    """Add the midpoints of the bounds as ``totals``, and their maximum relative ``error``."""
    targets_df = targets.frame
    spark = targets.frame.sparkSession
    group_ids, *cell_stats = columns_to_numpy(
        cells.frame.toArrow(), "_group", "x", "y", "weight", "variance"
    )
    cell_stats = np.array(cell_stats, dtype=float)
    summaries_bc = spark.sparkContext.broadcast(
        [cell_stats[:, group_ids == g] for g in np.unique(group_ids)]
    )

    def estimate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_estimate_batch_totals(batch, summaries_bc.value) for batch in batches)

    # Rows are small but CPU-intensive, so size the partitions by compute cost rather than bytes.
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(1 + targets.rows * cells.rows // _TERMS_PER_TASK, max_partitions)
    extra_fields = StructType.fromDDL("totals array<double>, error double")
    repartitioned_df = targets_df.repartition(n_partitions, *targets_df.columns)
    return repartitioned_df.mapInArrow(
        estimate_partition, StructType([*targets_df.schema, *extra_fields])
    )


def _estimate_by_join(targets: SizedFrame, cells: SizedFrame) -> DataFrame:
    """Like ``_estimate_by_broadcast``, for a summary that is too large to broadcast."""
    columns = targets.frame.columns
    cell_structs = cells.frame.selectExpr("struct(*) AS cell")
    return (
        paged_cross_join(targets.frame, SizedFrame(cell_structs, cells.rows))
        .selectExpr("*", f"{distance_to('cell.x', 'cell.y')} AS dist")
        .groupBy(*columns, "cell._group")
        .agg(
            F.expr("sum(cell.weight * dist) AS low"),
            F.expr("sum(cell.weight * sqrt(dist * dist + cell.variance)) AS high"),
        )
        .groupBy(*columns)
        .agg(
            F.expr(
                "sort_array(collect_list((_group, (low + high) / 2 AS total))).total AS totals"
            ),
            F.expr(
                f"max((high - low) / 2 / greatest(low, {operand(_EPSILON)})) AS error"
            ),
        )
    )


def _estimate_batch_totals(
    targets: pa.RecordBatch, summaries: list[np.ndarray]
) -> pa.RecordBatch:
    x, y = columns_to_numpy(targets, "x", "y")
    lower, upper = np.zeros((2, len(x), len(summaries)))
    for group_idx, summary in enumerate(summaries):
        cell_x, cell_y, weight, variance = np.ascontiguousarray(summary)
        for rows in row_slices(len(x), len(weight)):
            squared_dist = squared_distances(
                x[rows, None], y[rows, None], cell_x, cell_y
            )
            lower[rows, group_idx] = np.einsum("ij,j->i", np.sqrt(squared_dist), weight)
            upper[rows, group_idx] = np.einsum(
                "ij,j->i", np.sqrt(squared_dist + variance), weight
            )
    error = (upper - lower) / 2 / np.maximum(lower, _EPSILON)
    offsets = np.arange(len(x) + 1, dtype=np.int32) * len(summaries)
    totals = pa.ListArray.from_arrays(offsets, ((lower + upper) / 2).ravel())
    return append_columns(targets, totals=totals, error=error.max(axis=1, initial=0.0))


def _compute_anchor_distances(points: DataFrame, anchors: SizedFrame) -> DataFrame:
    right_df = anchors.frame.selectExpr(
        "point_id AS right_id", "x AS right_x", "y AS right_y"
    )
    return paged_cross_join(
        points.select("point_id", "x", "y"), SizedFrame(right_df, anchors.rows)
    ).selectExpr(
        "point_id AS left_id",
        "right_id",
        f"{distance_to('right_x', 'right_y')} AS dist",
    )
