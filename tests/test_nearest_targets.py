"""Test that nearest-target search is exact and avoids shuffles on small tree levels."""

import numpy as np
import pytest

from pointsieve.limits import BROADCAST_ROWS, TASK_ROWS
from pointsieve.operators import nearest
from tests.support import distance_matrix, make_frame, make_points, collect_rows


@pytest.mark.parametrize("broadcast_rows", [20, 1000, 10_000])
def test_breaks_ties_by_lowest_label_for_any_broadcast_threshold(spark, broadcast_rows):
    session = spark.newSession()
    rng = np.random.default_rng(31)
    session.conf.set(BROADCAST_ROWS.key, broadcast_rows)
    target_positions = rng.integers(-40, 40, (4000, 2)) * 1.0
    positions = np.concatenate([rng.integers(-120, 120, (300, 2)) / 2, [(1e9, -1e9)]])
    points = make_points(session, positions)
    targets = make_points(session, target_positions)
    result = nearest.find_nearest_target(points, targets, "point_id")
    distances = distance_matrix(positions, target_positions)
    expected = [
        (index + 1, row.argmin() + 1, row.min()) for index, row in enumerate(distances)
    ]
    assert collect_rows(result, "point_id", "nearest.label", "nearest.dist") == expected


def test_query_points_are_shuffled_once_for_all_broadcast_levels(
    spark, monkeypatch, capsys
):
    rng = np.random.default_rng(32)
    tree = nearest.build_box_tree(
        make_points(spark, rng.random((40_000, 2))), "point_id"
    )
    query_points = make_points(spark, rng.random((200, 2))).select("x", "y")
    original_checkpoint = type(query_points).checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(type(query_points), "checkpoint", explain_and_checkpoint)
    nearest.find_nearest_candidates(query_points, tree).explain()
    assert len(tree) == 4
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_partition_count_scales_with_query_points(spark):
    session = spark.newSession()
    rng = np.random.default_rng(33)
    session.conf.set(TASK_ROWS.key, 1600)
    tree = nearest.build_box_tree(
        make_points(session, rng.random((2000, 2))), "point_id"
    )

    def count_partitions(n_points):
        query_points = make_points(session, rng.random((n_points, 2))).select("x", "y")
        return nearest.find_nearest_candidates(
            query_points, tree, n_spots=n_points
        ).rdd.getNumPartitions()

    assert count_partitions(600) == 3 * count_partitions(200)


def test_handles_null_groups_duplicate_ids_and_groups_without_targets(either_spark):
    points = make_frame(
        either_spark,
        group=[1, 1, None, 2],
        point_id=[7, 7, 8, 9],
        x=[0.0] * 4,
        y=[0.0] * 4,
    )
    targets = make_frame(
        either_spark,
        group=[1, 1, None],
        site=[5, 5, 6],
        x=[3.0, 3.0, 0.0],
        y=[4.0, 4.0, 2.0],
    )

    def collect_nearest(points):
        joined = nearest.find_nearest_target(points, targets, "site", ["group"])
        return collect_rows(joined, "point_id", "nearest.label", "nearest.dist")

    assert collect_nearest(points) == [
        (7, 5, 5.0),
        (7, 5, 5.0),
        (8, 6, 2.0),
        (9, None, None),
    ]
    assert collect_nearest(points.limit(0)) == []
