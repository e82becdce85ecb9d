"""Test that nearest-neighbor search is exact and only exchanges boundary points between blocks."""

import numpy as np

from pointsieve.limits import GROUP_ROWS
from pointsieve.operators import local_factor, scores
from tests.support import collect_column, distance_matrix, make_points


def make_lattice_with_outliers(count: int) -> np.ndarray:
    """Return distinct positions with many tied distances.

    The positions are sampled from a square lattice with a circular hole, plus three outliers.
    """
    lattice = (
        np.random.default_rng(21).permutation(np.indices((70, 70)).reshape(2, -1).T)
        - 35.0
    )
    outside_hole = lattice[np.hypot(*lattice.T) > 20]
    return np.concatenate([outside_hole[:count], [(0, 0), (900, -3), (-1e6, 1e6)]])


def reference_neighbors(positions: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    distances = distance_matrix(positions)
    np.fill_diagonal(distances, np.inf)
    neighbor_indices = distances.argsort(axis=1, kind="stable")[:, :m]
    return neighbor_indices, np.take_along_axis(distances, neighbor_indices, axis=1)


def session_with_block_size(spark, block_size: int):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS.key, block_size)
    return session


def test_local_outlier_factor_avoids_joining_one_row_per_neighbor_pair(
    spark, monkeypatch
):
    positions = make_lattice_with_outliers(2000)
    join_input_sizes = []
    original_join = local_factor.sized_join

    def spy_sized_join(left, right, *args, **kwargs):
        join_input_sizes.append(left.count() + right.frame.count())
        return original_join(left, right, *args, **kwargs)

    monkeypatch.setattr(local_factor, "sized_join", spy_sized_join)
    points = make_points(session_with_block_size(spark, 600), positions)
    factors = collect_column(
        local_factor.local_outlier_factor(points, 20), "factor", "point_id"
    )
    indices, distances = reference_neighbors(positions, 20)
    mean_reach_dist = np.maximum(distances, distances[:, -1][indices]).mean(axis=1)
    np.testing.assert_allclose(
        factors,
        (mean_reach_dist[:, None] / mean_reach_dist[indices]).mean(axis=1),
        rtol=1e-12,
    )
    assert max(join_input_sizes) < 2 * len(positions)


def test_nearest_neighbors_break_ties_by_id_across_small_blocks(spark):
    positions = make_lattice_with_outliers(1500)
    result = scores.nearest_neighbors(
        make_points(session_with_block_size(spark, 16), positions), 7
    )
    indices, distances = reference_neighbors(positions, 7)
    expected = [
        sorted(zip(index_row + 1, dist_row))
        for index_row, dist_row in zip(indices, distances)
    ]
    assert [
        list(map(tuple, row)) for row in collect_column(result, "neighbors", "point_id")
    ] == expected


def test_outlier_scores_fetch_fewer_cross_block_neighbors_than_points(
    spark, monkeypatch
):
    positions = make_lattice_with_outliers(3000)
    fetched_counts = []
    original_fetch = scores._nearest_guests
    positions = np.concatenate([positions, positions[:40], [positions[7]] * 30])

    def spy_fetch(*args):
        fetched_counts.append((cross_block_neighbors := original_fetch(*args)).count())
        return cross_block_neighbors

    monkeypatch.setattr(scores, "_nearest_guests", spy_fetch)
    scored = scores.outlier_scores(make_points(spark, positions), 20)
    expected = reference_neighbors(positions, 20)[1][:, -1]
    assert collect_column(scored, "score", "point_id") == expected.tolist()
    assert sum(fetched_counts) < len(positions)
