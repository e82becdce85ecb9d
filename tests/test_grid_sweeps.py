"""Test that grid sweeps scale with distances and points by adding tasks of bounded size."""

import numpy as np
from pyspark.sql import functions as F

from pointsieve.limits import TASK_ROWS
from pointsieve.operators import grid
from tests.support import make_points, collect_rows


def test_grid_sweep_bounds_cells_per_task(spark, monkeypatch):
    session = spark.newSession()
    max_partition_sizes = []
    original_sums = grid.sums_by_setting
    session.conf.set(TASK_ROWS.key, 300)

    def spy_sums_by_setting(cells, *args, **kwargs):
        max_partition_sizes.extend(
            cells.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
        )
        return original_sums(cells, *args, **kwargs)

    monkeypatch.setattr(grid, "sums_by_setting", spy_sums_by_setting)
    positions = np.random.default_rng(22).random((1500, 2)) * 200 - 100
    expected = []
    for d in (0.5, 1.0, 2.0):
        cells = np.floor(positions / (d / np.sqrt(8)))
        cell_distances = np.abs(cells[:, None] - cells).max(axis=2)
        n_sure, n_sparse = (
            ((cell_distances <= radius).sum(axis=1) <= 1).sum() for radius in (3, 1)
        )
        expected.append(
            (d, 1, len(np.unique(cells, axis=0)), n_sure, n_sparse - n_sure)
        )
    result = grid.grid_outlier_sweep(
        make_points(session, positions), [0.5, 1, 2.0, 0.5], [1]
    )
    assert collect_rows(result) == expected
    assert max(max_partition_sizes) < 2 * 300
