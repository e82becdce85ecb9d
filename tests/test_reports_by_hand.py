"""Check reports against hand-computed results on small inputs."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from pointsieve.models.verdicts import tune_thresholds
from pointsieve.operators import frequency, grid, outliers
from pointsieve.operators.distance_sums import estimate_total_distance
from pointsieve.operators.local_factor import local_outlier_factor
from tests.support import (
    MIXED_POSITIONS,
    UNIT_CELL_D,
    collect_column,
    distance_matrix,
    make_frame,
    make_items,
    make_points,
    collect_rows,
)


def test_frequent_item_changes_reports_entries_and_exits(spark):
    days = [date(2025, 3, day) for day in (3, 3, 3, 4, 4, 4, 6)]
    items_df = make_items(spark, [1, 1, 2, 2, 2, 1, 9], day=days)
    changes_df = frequency.frequent_item_changes(items_df, 0.5)
    assert collect_rows(changes_df) == [
        (days[3], 1, "left", 1, 2),
        (days[3], 2, "entered", 2, 1),
    ]


def test_batch_progress_reports_per_batch_and_cumulative_counts(spark):
    items_df = make_items(spark, [5, 5, 6, 5, 7, 7], batch_id=[0, 0, 0, 2, 3, 3])
    expected = [(0, 3, 2, 3, 2), (2, 1, 0, 4, 2), (3, 2, 1, 6, 3)]
    assert collect_rows(frequency.batch_progress(items_df)) == expected


def test_dense_regions_connect_diagonally_adjacent_cells(spark):
    positions = [(0.5, 0.5), (1.5, 1.5), (2.5, 0.5), (9.5, 0.5), (9.6, 0.5), (20, 20)]
    regions_df = grid.find_dense_regions(
        make_points(spark, positions), UNIT_CELL_D, m=1
    )
    assert collect_rows(regions_df) == [(0, 0, 3, 3), (9, 0, 1, 2)]


def test_outliers_are_grouped_into_connected_components(spark):
    positions = [(0, 0), (1, 0), (2, 0), (9, 9), *[(50, 50)] * 4]
    groups_df = outliers.outlier_groups(make_points(spark, positions), d=1.0, m=3)
    assert collect_rows(groups_df) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_thresholds_are_scored_against_labels(spark):
    points_df = make_points(spark, [(0, 0), (1, 0), (3, 0), (30, 0)])
    labels_df = make_frame(spark, point_id=[1, 3, 4], is_noise=[False, True, True])
    scored_df = tune_thresholds(points_df, labels_df, [1.0, 2.0], [1, 2])
    assert collect_rows(scored_df, "d", "m", "tp", "fp", "fn", "is_best") == [
        (1.0, 1, 2, 0, 0, True),
        (1.0, 2, 2, 1, 0, False),
        (2.0, 1, 1, 0, 1, False),
        (2.0, 2, 2, 1, 0, False),
    ]


def test_nearest_inlier_breaks_ties_by_id_and_is_null_without_inliers(spark):
    points_df = make_points(spark, [(3, 0), (3, 0), (-3, 0), (-3, 0), (0, 4)])
    assert collect_rows(outliers.find_nearest_inliers(points_df, 1.0, m=1)) == [
        (5, 1, 3, 0, 5)
    ]
    assert (
        collect_column(outliers.find_nearest_inliers(points_df, 1.0, m=2), "dist")
        == [None] * 5
    )


def test_local_outlier_factor_deduplicates_locations(spark):
    points_df = make_points(spark, [(0, 0), (1, 0), (5, 0), (1, 0)])
    assert collect_column(local_outlier_factor(points_df, 1), "factor", "point_id") == [
        1,
        1,
        4,
        1,
    ]
    assert collect_column(local_outlier_factor(points_df, 3), "factor") == [None] * 4


def test_cell_index_overflow_raises(spark):
    points_df = make_points(spark, [(8e8, 0), (9e8, 0), (1e9, 0)])
    with pytest.raises(PySparkException, match="distance is too small"):
        grid.cell_counts(points_df, 1e-10).collect()


def test_total_distance_estimates_are_refined_until_within_tolerance(spark):
    points_df = make_points(spark, MIXED_POSITIONS)
    totals = collect_column(
        estimate_total_distance(points_df, points_df, 1e-9), "total_dist", "point_id"
    )
    assert totals == pytest.approx(
        distance_matrix(MIXED_POSITIONS).sum(axis=1), rel=1e-9
    )
