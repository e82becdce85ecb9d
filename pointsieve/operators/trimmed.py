"""K-center clustering with up to ``z`` outliers excluded (Charikar et al., 2001).

Plain farthest-first traversal tends to select outliers as centers. This module instead reduces the
points to a weighted grid cover and runs a greedy densest-disc search on it for each candidate
radius, in parallel. The best set of centers is then evaluated against the full dataset.

The cover has ``400 * k + z`` cells, which keeps the cell side below 2/9 of the optimal radius for
any ``k`` and ``z``. Each search uses memory proportional to the cover size and compares only
nearby cells. The resulting radius is at most 7.1 times the optimum, and usually much closer. If
the cover would not fit in a single task, it is not built and ``densest_blocks`` is used as a
fallback with the same approximation bound.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.vectorized import (
    StripIndex,
    columns_to_numpy,
    distances,
    find_nearest_centers,
    append_columns,
)
from pointsieve.limits import TASK_ROWS
from pointsieve.operators.assignment import nearest_center
from pointsieve.operators.cover import points_to_cover, find_finest_level, merge_covers
from pointsieve.operators.densest_blocks import densest_block_centers
from pointsieve.operators.ordering import add_global_row_number, top_rows
from pointsieve.operators.traversal import farthest_first_in_memory
from pointsieve.parameters import require_count
from pointsieve.scratch import materialize

# Maximum number of cells a disc intersects when the cell side is 1/9 of its radius.
_CELLS_PER_DISC = 400

# For each candidate radius, the cover is merged into cells of side radius / this value, which
# bounds the number of cells per disc.
_CELLS_PER_GUESS = 16

# Ratio between consecutive candidate radii.
_GUESS_RATIO = 1.1

# Selecting a disc marks points within these multiples of the candidate radius as covered. The
# approximation bound requires 3; the smaller values often perform better in practice.
_CLEARANCES = (1.0, 1.5, 3.0)

_RECENTERINGS = 12

# A cluster's convex hull is approximated by its extreme points in this many directions.
_DIRECTIONS = 32


def kcenter_trimmed(points: DataFrame, k: int, z: int) -> DataFrame:
    """Select up to ``k`` centers and up to ``z`` outliers to exclude.

    ``role`` is ``center`` or ``left_out``. ``rank`` starts at 1 within each role, with outliers
    ranked farthest first. ``dist`` is the row's distance to its nearest center. ``radius`` is the
    exact maximum of that distance over the non-excluded points, and is the same on every row.
    """
    require_count("k", k, at_least=1)
    require_count("z", z)
    cover_size = _CELLS_PER_DISC * k + z
    order = [F.desc("dist"), "point_id"]
    if cover_size <= TASK_ROWS.of(points):
        centers = _select_best_centers(
            merge_covers(points_to_cover(points), cover_size), k, z
        )
    else:
        centers = densest_block_centers(points, k, z)

    assigned = nearest_center(points, centers).filter("dist > 0")
    if z < TASK_ROWS.of(points):
        ranked = materialize(top_rows(assigned, order, z + 1))
    else:
        ranked = add_global_row_number(assigned, order, "rank")
    radius = ranked.filter(f"rank > {z}").selectExpr("coalesce(max(dist), 0D)").scalar()
    center_rows = centers.selectExpr(
        "'center' AS role", "center_rank AS rank", "point_id", "x", "y"
    )
    outlier_rows = ranked.filter(f"rank <= {z}").selectExpr("'left_out' AS role", "*")
    return (
        center_rows.selectExpr("*", "0D AS dist")
        .union(outlier_rows.select(*center_rows.columns, "dist"))
        .withColumn("radius", radius)
    )


def _select_best_centers(cover_df: DataFrame, k: int, z: int) -> DataFrame:
    spark = cover_df.sparkSession
    cover = cover_df.toArrow()

    def evaluate_radii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for candidate_radius in candidate_radii[batch["id"].to_numpy()]:
                for initial_indices in _select_densest_discs(
                    *broadcast_cover.value, k, candidate_radius
                ):
                    radius, center_indices = _refine_centers(
                        *broadcast_cover.value, initial_indices, k, z
                    )
                    yield pa.record_batch(
                        {"radius": [radius], "picks": [center_indices.tolist()]}
                    )

    center_indices = range(cover.num_rows)
    if cover.num_rows > k:
        candidate_radii = _generate_candidate_radii(cover, k, z)
        broadcast_cover = spark.sparkContext.broadcast(
            columns_to_numpy(cover, "x", "y", "weight")
        )
        results = spark.range(len(candidate_radii)).mapInArrow(
            evaluate_radii, "radius double, picks array<long>"
        )
        center_indices = results.orderBy("radius", "picks").first()["picks"]
    centers = cover.take(np.array(center_indices, dtype=np.int64)).select(
        ["point_id", "x", "y"]
    )
    ranks = np.arange(1, len(center_indices) + 1, dtype=np.int32)
    return spark.createDataFrame(append_columns(centers, center_rank=ranks))


def _generate_candidate_radii(cover: pa.Table, k: int, z: int) -> np.ndarray:
    """Return a geometric sequence of radii from below the optimal radius to well above it.

    A disc no wider than a cell intersects at most four cells. A nonzero optimal radius therefore
    exceeds half the cell side of any grid with more than ``4 * k + z`` occupied cells.
    """
    candidates = append_columns(cover, gap=np.full(cover.num_rows, np.inf))
    max_radius = 2 * farthest_first_in_memory(candidates, k)["radius"][-1].as_py()
    spacings = np.concatenate(
        [np.diff(np.unique(coords)) for coords in columns_to_numpy(cover, "x", "y")]
    )
    min_radius = max(
        2.0 ** (find_finest_level(cover, 4 * k + z) - 2), spacings.min() / 2
    )
    max_radius = max(max_radius, min_radius)
    return np.geomspace(
        min_radius,
        max_radius,
        math.ceil(math.log(max_radius / min_radius, _GUESS_RATIO)) + 1,
    )


def _select_densest_discs(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, k: int, radius: float
) -> Iterator[np.ndarray]:
    """For each radius multiplier, greedily select the discs with the most uncovered weight."""
    cell_side = radius / _CELLS_PER_GUESS
    cell_keys = np.floor(x / cell_side) + 1j * np.floor(y / cell_side)
    _, first_indices, cell_ids = np.unique(
        cell_keys, return_index=True, return_inverse=True
    )
    x = x[first_indices]
    y = y[first_indices]
    weight = np.bincount(cell_ids, weight)
    initial_gain = StripIndex(x, y, radius, 2).weight_near(x, y, weight)
    for multiplier in _CLEARANCES:
        gain = initial_gain.copy()
        uncovered = np.ones(len(x), dtype=bool)
        center_indices = []
        while len(center_indices) < k and uncovered.any():
            center_indices.append(gain.argmax())
            dist = distances(x, y, x[center_indices[-1]], y[center_indices[-1]])
            newly_covered = uncovered & (dist <= multiplier * radius)
            affected = dist <= (multiplier + 1.001) * radius
            covered_index = StripIndex(x[newly_covered], y[newly_covered], radius, 2)
            gain[affected] -= covered_index.weight_near(
                x[affected], y[affected], weight[newly_covered]
            )
            uncovered &= ~newly_covered
        yield first_indices[center_indices]


def _refine_centers(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, picks: np.ndarray, k: int, z: int
) -> tuple[float, np.ndarray]:
    """Add centers up to ``k``, recenter each cluster, and return the best (radius, indices) found."""
    best = (math.inf, picks)
    for _ in range(k + _RECENTERINGS):
        picks = np.unique(picks)
        labels, min_dist = find_nearest_centers(x, y, x[picks], y[picks])
        descending_order = np.argsort(-min_dist, kind="stable")
        inliers = descending_order[weight[descending_order].cumsum() > z]
        radius = float(min_dist[inliers].max(initial=0.0))
        best = min(best, (radius, picks), key=lambda result: result[0])
        if radius == 0:
            break
        if len(picks) < k:
            picks = np.append(picks, inliers[0])
            continue
        updated_picks = picks.copy()
        for label in np.unique(labels[inliers]):
            members = inliers[labels[inliers] == label]
            updated_picks[label] = members[_find_minimax_center(x[members], y[members])]
        if np.array_equal(updated_picks, picks):
            break
        picks = updated_picks
    return best


def _find_minimax_center(x: np.ndarray, y: np.ndarray) -> int:
    """Return the index of the point minimizing the maximum distance to the approximate hull."""
    angles = np.linspace(0, 2 * np.pi, _DIRECTIONS, endpoint=False)[:, None]
    hull_indices = np.unique((x * np.cos(angles) + y * np.sin(angles)).argmax(axis=1))
    return (
        distances(x, y, x[hull_indices, None], y[hull_indices, None])
        .max(axis=0)
        .argmin()
    )
