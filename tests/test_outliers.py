import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointsieve.operators import (
    distance_sums,
    grid,
    neighbor_index,
    outliers,
    peeling,
    scores,
)
from tests.support import (
    MIXED_POSITIONS,
    UNIT_CELL_D,
    collect_column,
    distance_matrix,
    make_points,
    collect_rows,
)

COLLINEAR_POSITIONS = [(0, 0), (3, 4), (6, 8), (60, 80)]


def test_classify_cells_returns_block_counts_and_status(spark):
    assert collect_rows(
        grid.classify_cells(make_points(spark, MIXED_POSITIONS), UNIT_CELL_D, m=3)
    ) == [
        (-21, 7, 1, 1, 1, "sure"),
        (-3, -3, 1, 1, 4, "uncertain"),
        (0, 0, 3, 4, 6, "inlier"),
        (1, 0, 1, 4, 5, "inlier"),
        (3, 0, 1, 1, 5, "uncertain"),
        (10, 10, 2, 2, 2, "sure"),
    ]


def test_outliers_are_ranked_by_neighbor_count_then_id(spark):
    ranked = outliers.top_outliers(
        make_points(spark, MIXED_POSITIONS), UNIT_CELL_D, m=3, top=3
    )
    assert collect_column(ranked, "point_id", "rank") == [6, 9, 7]


def test_neighbor_distance_threshold_is_inclusive(spark):
    ranked = outliers.top_outliers(
        make_points(spark, COLLINEAR_POSITIONS), d=5, m=2, top=10
    )
    assert collect_rows(ranked.drop("x", "y")) == [
        (1, 4, 0, 285),
        (2, 1, 1, 115),
        (3, 3, 1, 105),
    ]


def test_finds_neighbors_across_bucket_boundaries_and_at_coordinate_limit(spark):
    positions = [
        (-1e-20, 0),
        (1, 0),
        (1e9, -1e9),
        (1e9 - 1, -1e9),
        (-1e9, 1e9),
        (0, 4.002),
    ]
    counts = neighbor_index.neighbor_counts(make_points(spark, positions), d=1)
    assert collect_column(counts, "n_neighbors", "point_id") == [1, 1, 1, 1, 0, 0]


@pytest.mark.parametrize(
    "positions, m, report",
    [
        ([], 3, (0, 0, 0, 0, 0)),
        ([(1, 1)], 1, (1, 1, 1, 1, 0)),
        (MIXED_POSITIONS, 0, (9, 0, 6, 0, 0)),
    ],
    ids=["no points", "one point", "no neighbours needed"],
)
def test_outlier_report_edge_cases(spark, positions, m, report):
    points = make_points(spark, positions)
    assert collect_rows(outliers.outlier_report(points, UNIT_CELL_D, m)) == [report]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-12, 12), st.integers(-12, 12)), min_size=20, max_size=60
    ),
    st.sampled_from([0.25, 1.0, 1.25, UNIT_CELL_D]),
    st.integers(1, 8),
)
def test_grid_classification_bounds_exact_outliers(spark, lattice_coords, d, m):
    positions = np.array(lattice_coords) / 4
    n_outliers = ((distance_matrix(positions) <= d).sum(axis=1) <= m).sum()
    comparison = outliers.compare_grid_to_exact(make_points(spark, positions), d, m)
    inlier, sure, uncertain = comparison.orderBy("status").collect()
    assert (inlier.n_outliers, sure.n_outliers) == (0, sure.n_points)
    assert sure.n_outliers + uncertain.n_outliers == n_outliers


def test_skewed_buckets_are_counted_exactly_without_materializing_pairs(spark):
    # Materializing all pairs in this dense cluster would produce 4e10 rows.
    rng = np.random.default_rng(1)
    cluster = rng.uniform(0.3, 0.31, (200_000, 2))
    angles = rng.uniform(0, 2 * np.pi, 30)
    ring = 0.305 + np.column_stack([np.cos(angles), np.sin(angles)])
    positions = np.concatenate([ring, cluster])
    is_ring_neighbor = distance_matrix(ring, positions) <= 1
    expected = (
        np.concatenate(
            [
                is_ring_neighbor.sum(axis=1),
                is_ring_neighbor.sum(axis=0)[30:] + len(cluster),
            ]
        )
        - 1
    )

    points = make_points(spark, positions).checkpoint()
    counts = neighbor_index.neighbor_counts(points, d=1).toArrow()
    np.testing.assert_array_equal(counts.sort_by("point_id")["n_neighbors"], expected)


def test_peeling_cascades_along_chain_across_tiles(spark):
    # Removal cascades from the chain's free end; the ring and the cluster at the other end remain.
    chain = [(x, 0) for x in range(1, 200)]
    angles = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    ring = 60 * np.column_stack([np.cos(angles), np.sin(angles)]) + (0, 100)
    points = make_points(spark, [*chain, (0, 0), (-0.5, 0), (-0.5, 0.1), *ring])
    removed = collect_rows(peeling.peel_outliers(points, d=1, m=2))
    assert removed == [
        (1, 2, 1),
        *((point_id, 2, 0) for point_id in range(2, 199)),
        (199, 1, 0),
    ]


def test_outlier_scores_are_exact_across_extreme_scales(tight_spark):
    rng = np.random.default_rng(2)
    positions = np.concatenate(
        [rng.normal(0, 10.0**exponent, (50, 2)) for exponent in range(-13, 9, 3)]
    )
    scored = scores.outlier_scores(make_points(tight_spark, positions), m=3)
    expected = np.sort(distance_matrix(positions), axis=1)[:, 3]
    assert collect_column(scored, "score", "point_id") == expected.tolist()


def test_calibrated_distance_is_null_with_too_few_points(spark):
    calibrated = scores.calibrate_distance(
        make_points(spark, COLLINEAR_POSITIONS), m=4, share=0.05
    )
    assert collect_rows(calibrated) == [(4, None, None)]


def test_total_distance_estimates_are_refined_to_strict_tolerance(either_spark):
    rng = np.random.default_rng(3)
    positions = np.concatenate(
        [rng.normal(-50, 3, (400, 2)), rng.normal(50, 3, (400, 2))]
    )
    points = make_points(either_spark, positions)
    estimated = distance_sums.estimate_total_distance(points, points, tolerance=1e-4)
    exact = distance_matrix(positions).sum(axis=1)
    assert collect_column(estimated, "total_dist", "point_id") == pytest.approx(
        exact, rel=1e-4
    )


@pytest.mark.parametrize(
    "d, m", [(0, 1), (-1, 1), (math.nan, 1), (math.inf, 1), (1, -1), (1, 2.5)]
)
def test_rejects_invalid_parameters(spark, d, m):
    with pytest.raises(ValueError):
        outliers.exact_outliers(make_points(spark, MIXED_POSITIONS), d, m)
