"""An outlier sweep returns exact counts and shares input scans across distances."""

import numpy as np

from pointsieve.operators.outliers import exact_outlier_sweep, exact_outliers
from tests.support import distance_matrix, make_frame, make_points, collect_rows


def test_sweep_rescans_points_per_distance_only_to_build_grid(either_spark):
    positions = np.random.default_rng(36).integers(-12, 12, (200, 2)) / 4
    points = make_points(either_spark, positions)
    rows_read = either_spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result = exact_outlier_sweep(
        points.mapInArrow(count_rows_read, points.schema), [0.25, 0.6, 1], [2, 9]
    )
    neighbor_counts = {
        d: (distance_matrix(positions) <= d).sum(axis=1) - 1 for d in (0.25, 0.6, 1)
    }
    assert collect_rows(result) == [
        (d, m, 200, (neighbor_counts[d] < m).sum())
        for d in neighbor_counts
        for m in (2, 9)
    ]
    assert rows_read.value <= 6 * len(positions)


def test_sweep_matches_exact_outliers_for_duplicate_ids_nulls_and_empty_input(spark):
    points = make_frame(
        spark, point_id=[1, 1, None, 2, 3], x=[0, 0, 5, 5.75, None], y=[0.0] * 5
    )
    expected = [(d, 1, 5, exact_outliers(points, d, 1).count()) for d in (0.5, 1.0)]
    assert collect_rows(exact_outlier_sweep(points, [0.5, 1.0, 0.5], [1])) == expected
    assert collect_rows(exact_outlier_sweep(points.limit(0), [0.5], [1])) == [
        (0.5, 1, 0, 0)
    ]
