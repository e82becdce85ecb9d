"""Check that above the broadcast limits, most rows are still pruned early and none incorrectly."""

import numpy as np
import pytest

from pointsieve.operators import assignment, neighbors, outliers
from pointsieve.operators.bloom import apply_bloom_filter
from pointsieve.operators.coverage import iter_box_bounds
from pointsieve.scratch import SizedFrame
from tests.support import distance_matrix, make_frame, make_points, collect_rows


@pytest.mark.parametrize(
    ("count", "others"),
    [(0, 0), (300, 0.003), (500, 0.02), (1300, 0.2), (4000, 0.6), (6000, 1)],
)
def test_small_bloom_filter_keeps_all_matches_and_limits_false_positives(
    tight_spark, count, others
):
    df = tight_spark.range(50_000).selectExpr("id", "nullif(id % 2, 0) AS part")
    filtered_df = apply_bloom_filter(
        df, SizedFrame(df.filter(f"id < {count}"), count), ["part", "id"]
    )
    assert (
        filtered_df.columns == df.columns
        and filtered_df.filter(f"id < {count}").count() == count
    )
    assert filtered_df.count() - count <= others * 50_000


def test_bloom_filter_matches_keys_of_narrower_type(spark):
    int_keys = SizedFrame(spark.range(50).selectExpr("int(id) AS id"), 50)
    assert apply_bloom_filter(spark.range(50), int_keys, ["id"]).count() == 50


def test_exact_outliers_shuffle_only_points_near_sparse_cells(tight_spark, monkeypatch):
    rng = np.random.default_rng(5)
    dense = rng.random((4000, 2)) * 10
    sparse = rng.random((90, 2)) * 60 + (9.5, 0)
    positions = np.concatenate([dense, sparse, [(10.3, 5), (10.6, 5)]])
    shuffled_counts = []

    def spy_on_join(join):
        def wrapper(df, *args, **kwargs):
            shuffled_counts.append(df.count())
            return join(df, *args, **kwargs)

        return wrapper

    for module in (outliers, neighbors):
        monkeypatch.setattr(module, "sized_join", spy_on_join(module.sized_join))
    outliers_df = outliers.exact_outliers(make_points(tight_spark, positions), 1.0, 5)
    neighbor_counts = (distance_matrix(positions) <= 1.0).sum(axis=1) - 1
    expected = [
        (index + 1, count) for index, count in enumerate(neighbor_counts) if count < 5
    ]
    assert collect_rows(outliers_df, "point_id", "n_neighbors") == expected
    assert len(shuffled_counts) == 2 and max(shuffled_counts) < len(positions) / 5


def test_radius_by_plan_matches_brute_force_and_breaks_ties_by_lowest_id(tight_spark):
    rng = np.random.default_rng(6)
    positions = rng.integers(-9, 10, (700, 2)) / 2
    center_coords = rng.integers(-4, 5, (160, 2)) * 1.0
    plans = np.array([0] + [1] * 9 + [2] * 150)
    centers_df = make_frame(
        tight_spark, plan=plans, x=center_coords[:, 0], y=center_coords[:, 1]
    )
    expected = []
    for plan in range(3):
        min_dists = distance_matrix(positions, center_coords[plans == plan]).min(axis=1)
        expected.append(
            (plan, (plans == plan).sum(), min_dists.max(), min_dists.argmax() + 1)
        )
    assert (min_dists == min_dists.max()).sum() > 1
    points_df = make_points(tight_spark, positions)
    assert (
        collect_rows(assignment.radius_by_plan(points_df, centers_df, "plan"))
        == expected
    )
    null_radii_df = assignment.radius_by_plan(points_df.limit(0), centers_df, "plan")
    assert collect_rows(null_radii_df) == [
        (plan, size, None, None) for plan, size, _, _ in expected
    ]


def test_box_bounds_prune_most_points_for_each_plan(spark):
    rng = np.random.default_rng(7)
    positions = rng.normal(size=(30_000, 2))
    center_coords = rng.normal(size=(1000, 2))
    centers_df = make_frame(
        spark, plan=np.arange(1000) % 20, x=center_coords[:, 0], y=center_coords[:, 1]
    )
    levels = list(iter_box_bounds(make_points(spark, positions), centers_df, "plan"))
    assert sum(level.count() for level in levels) < 20 * len(positions) / 20
    radii = [
        distance_matrix(positions, center_coords[plan::20]).min(axis=1).max()
        for plan in range(20)
    ]
    assert collect_rows(levels[-1].groupBy("plan").max("dist")) == list(
        enumerate(radii)
    )


def test_clustering_radius_matches_brute_force_for_large_center_set(tight_spark):
    positions = np.random.default_rng(8).normal(size=(30, 2))
    points_df = make_points(tight_spark, positions)
    radius = distance_matrix(positions, positions[:20]).min(axis=1).max()
    centers_df = points_df.filter("point_id <= 20")
    assert collect_rows(assignment.clustering_radius(points_df, centers_df)) == [
        (radius,)
    ]


def test_box_bounds_prune_most_boxes_for_small_center_sets_with_distant_outlier(spark):
    rng = np.random.default_rng(9)
    angle = rng.random(20_000) * 2 * np.pi
    r = np.sqrt(rng.random(20_000))
    positions = np.concatenate([np.c_[r * np.cos(angle), r * np.sin(angle)], [(4, 1)]])
    center_coords = np.tile(positions[:20], (3, 1)) + rng.normal(size=(60, 2)) / 100
    centers_df = make_frame(
        spark, plan=np.arange(60) % 20, x=center_coords[:, 0], y=center_coords[:, 1]
    )
    levels = list(iter_box_bounds(make_points(spark, positions), centers_df, "plan"))
    assert sum(level.count() for level in levels) < 20 * 40
    radii = [
        distance_matrix(positions, center_coords[plan::20]).min(axis=1).max()
        for plan in range(20)
    ]
    assert collect_rows(levels[-1].groupBy("plan").max("dist")) == list(
        enumerate(radii)
    )
