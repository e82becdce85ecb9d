"""Iterative outlier removal (k-core peeling), repeated until no outliers remain.

The remaining points form the *core*: the largest subset in which every point has at least ``m``
others within ``d``. One removal can trigger a long cascade, so running a Spark job per step would
be far too slow. Instead, each spatial tile is peeled to convergence in one task, and is recomputed
only when a neighbouring tile removes a point that lies in the tile or its margin.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import BOX_MARGIN, grid_indices_in_range, operand
from pointsieve.functions.vectorized import columns_to_numpy, distances, append_columns
from pointsieve.operators.grid import (
    CLIQUE_SCALE,
    cell_counts,
    filter_non_clique_points,
)
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.neighbors import count_probe_neighbors
from pointsieve.parameters import require_count, require_positive
from pointsieve.scratch import materialize, materialize_sized

_TILE_KEYS = ("tile_i", "tile_j")

# Tile side length and overlap margin, in multiples of ``d``.
_TILE_SIDE = 64
_TILE_MARGIN = 8

# Number of removed points per vectorized neighbour lookup.
_REMOVAL_BATCH_SIZE = 256

_REMOVAL_SCHEMA = "tile_i long, tile_j long, point_id long, x double, y double, n_neighbors long, n_left long"


def peel_outliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return the non-core points, with ``n_neighbors`` over all points and ``n_core_neighbors``."""
    require_positive("d", d)
    require_count("m", m)

    def peel_tiles(tiled_df: DataFrame) -> DataFrame:
        return tiled_df.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: _peel_tile(tile, d, m), _REMOVAL_SCHEMA
        )

    # Points in cliques can never be removed. Excluding them bounds the tile size at any density.
    candidates = filter_non_clique_points(
        points, cell_counts(points, CLIQUE_SCALE * d), d, m
    )
    tiled_candidates = _replicate_to_tiles(
        materialize(count_probe_neighbors(candidates, points, d)), d
    )
    removals = materialize(peel_tiles(tiled_candidates))
    while True:
        tombstones = _replicate_to_tiles(
            removals.select("point_id", "x", "y"), d
        ).select(*_TILE_KEYS, "point_id")
        unapplied_tombstones = tombstones.join(
            removals, [*_TILE_KEYS, "point_id"], "left_anti"
        )
        stale_tiles = materialize_sized(
            unapplied_tombstones.select(*_TILE_KEYS).distinct()
        )
        if not stale_tiles.rows:
            break
        recomputed_removals = peel_tiles(
            sized_join(
                union_all([tiled_candidates, tombstones]),
                stale_tiles,
                _TILE_KEYS,
                "left_semi",
            )
        )
        removals = materialize(
            sized_join(removals, stale_tiles, _TILE_KEYS, "left_anti").unionByName(
                recomputed_removals
            )
        )
    # The tile that owns a point covers all of its neighbours, so it has the lowest ``n_left``.
    return removals.groupBy("point_id", "n_neighbors").agg(
        F.expr("min(n_left) AS n_core_neighbors")
    )


def _replicate_to_tiles(points: DataFrame, d: float) -> DataFrame:
    """Replicate each point to every tile that contains it, margin included."""
    margin = operand(_TILE_MARGIN * d)
    side = operand(_TILE_SIDE * d)
    tiled_df = points
    for axis, tile_key in zip("xy", _TILE_KEYS):
        tiled_df = tiled_df.selectExpr(
            "*", f"explode({grid_indices_in_range(axis, margin, side)}) AS {tile_key}"
        )
    return tiled_df.select(*_TILE_KEYS, *points.columns)


def _peel_tile(tile: pa.Table, d: float, m: int) -> pa.Table:
    """Peel one tile to convergence and return the removed points.

    Rows with null coordinates are tombstones for points removed in earlier iterations. Neighbours
    beyond the tile's margin are assumed to remain, so no point is removed incorrectly.
    """
    (tombstone_ids,) = columns_to_numpy(tile.filter(tile["x"].is_null()), "point_id")
    tile = tile.filter(tile["x"].is_valid()).sort_by("x")
    point_id, x, y, n_neighbors = columns_to_numpy(
        tile, "point_id", "x", "y", "n_neighbors"
    )
    range_starts = np.searchsorted(x, x - d * BOX_MARGIN)
    range_sizes = np.searchsorted(x, x + d * BOX_MARGIN, side="right") - range_starts

    n_remaining = n_neighbors.copy()
    is_removed = (n_remaining < m) | np.isin(point_id, tombstone_ids)
    queue = np.flatnonzero(is_removed)
    while len(queue):
        batch = queue[:_REMOVAL_BATCH_SIZE]
        queue = queue[_REMOVAL_BATCH_SIZE:]
        batch_range_sizes = range_sizes[batch]
        removed_idx = np.repeat(batch, batch_range_sizes)
        neighbor_idx = np.arange(batch_range_sizes.sum()) + np.repeat(
            range_starts[batch] - (batch_range_sizes.cumsum() - batch_range_sizes),
            batch_range_sizes,
        )
        neighbor_idx = neighbor_idx[
            (neighbor_idx != removed_idx)
            & (
                distances(
                    x[neighbor_idx], y[neighbor_idx], x[removed_idx], y[removed_idx]
                )
                <= d
            )
        ]
        np.subtract.at(n_remaining, neighbor_idx, 1)
        newly_removed_idx = np.unique(
            neighbor_idx[(n_remaining[neighbor_idx] < m) & ~is_removed[neighbor_idx]]
        )
        is_removed[newly_removed_idx] = True
        queue = np.concatenate([queue, newly_removed_idx])
    return append_columns(tile, n_left=n_remaining).filter(is_removed)
