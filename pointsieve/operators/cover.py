"""A mergeable, bounded-size summary of a point set, with a representative near every point.

The *cover* keeps the lowest id in each cell of the finest grid, of side ``2**level``, that has at
most ``size`` non-empty cells. The grids are nested, so covers can be merged and coarsened any
number of times without accumulating error, and the result does not depend on how the points were
partitioned or batched.

With ``size = CELLS_PER_CENTER * k``, the cell side is less than the optimal k-centre radius r.
Otherwise, k circles of radius r would each intersect at most 6 x 6 cells of the next finer grid,
and that grid would have been chosen.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pointsieve.functions.vectorized import columns_to_numpy, chunks, sort_by_column
from pointsieve.limits import TASK_ROWS
from pointsieve.parameters import require_count
from pointsieve.scratch import materialize_sized

CELLS_PER_CENTER = 36
COVER_SCHEMA = "point_id long, x double, y double, weight long, level int"

# The finest level keeps scaled coordinates finite; the coarsest has at most four cells.
_GRID_LEVELS = range(-990, 31)


def points_to_cover(points: DataFrame) -> DataFrame:
    """Convert points to a unit-weight cover that can be unioned and merged with other covers."""
    return points.selectExpr(
        "point_id", "x", "y", "1L AS weight", f"{_GRID_LEVELS[0]} AS level"
    )


def merge_covers(covers: DataFrame, size: int) -> DataFrame:
    """Tree-reduce a union of covers to one of at most ``size`` rows, using bounded-size tasks.

    ``weight`` is the number of points that a row represents.
    """
    require_count("size", size, at_least=4)
    task_rows = max(TASK_ROWS.of(covers), 4 * size)

    def coarsen_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_coarsen_cover(chunk, size) for chunk in chunks(batches, task_rows))

    while True:
        covers, n_rows = materialize_sized(
            covers.mapInArrow(coarsen_partition, COVER_SCHEMA)
        )
        if n_rows <= task_rows:
            return covers.coalesce(1).mapInArrow(coarsen_partition, COVER_SCHEMA)
        covers = covers.repartition(math.ceil(n_rows / task_rows), "point_id")


def _coarsen_cover(chunk: pa.Table, size: int) -> pa.RecordBatch:
    # The finest level for the first rows is a lower bound for the whole chunk. Merging at that
    # level first leaves far fewer rows for the binary search that follows.
    min_level = find_finest_level(chunk.slice(0, 4 * size), size)
    merged = _merge_cells(sort_by_column(chunk, "point_id"), min_level)
    return _merge_cells(merged, find_finest_level(merged, size))


def find_finest_level(cover: pa.Table | pa.RecordBatch, size: int) -> int:
    """Return the lowest level with at most ``size`` cells, starting from the cover's max level."""
    levels = _GRID_LEVELS[
        _GRID_LEVELS.index(int(np.max(columns_to_numpy(cover, "level")))) :
    ]
    return levels[
        bisect_left(
            levels, True, key=lambda level: _compute_cell_ids(cover, level).max() < size
        )
    ]


def _compute_cell_ids(cover: pa.Table | pa.RecordBatch, level: int) -> np.ndarray:
    """Return each row's cell id, numbered from 0 in order of first appearance."""
    i, j = (
        pd.factorize(np.floor(coords * 2.0**-level))[0]
        for coords in columns_to_numpy(cover, "x", "y")
    )
    return pd.factorize(i * cover.num_rows + j)[0]


def _merge_cells(cover: pa.Table | pa.RecordBatch, level: int) -> pa.RecordBatch:
    """Deduplicate rows by cell, keeping the first row and summing the weights."""
    point_id, x, y, weight = columns_to_numpy(cover, "point_id", "x", "y", "weight")
    cell_ids = _compute_cell_ids(cover, level)
    first_idx = np.flatnonzero(~pd.Series(cell_ids).duplicated())
    return pa.record_batch(
        {
            "point_id": point_id[first_idx],
            "x": x[first_idx],
            "y": y[first_idx],
            "weight": np.bincount(cell_ids, weight).astype(np.int64),
            "level": np.full(len(first_idx), level, dtype=np.int32),
        }
    )
