from itertools import combinations

import numpy as np
import pytest

from pointsieve.limits import TASK_ROWS
from pointsieve.operators import (
    assignment,
    cover,
    kcenter,
    kmeans,
    silhouette,
    traversal,
    trimmed,
)
from pointsieve.operators.nearest import build_box_tree, find_nearest_candidates
from tests.support import (
    collect_column,
    distance_matrix,
    make_points,
    reference_farthest_first,
    collect_rows,
)

SQUARE = [(0, 0), (1, 0), (0, 1), (1, 1)]


def optimal_radius(positions, k: int, left_out: int = 0) -> float:
    distances = distance_matrix(positions)
    center_sets = combinations(range(len(distances)), k)
    return min(
        np.sort(distances[list(indices)].min(axis=0))[-1 - left_out]
        for indices in center_sets
    )


def test_traversal_breaks_ties_by_lowest_id(spark):
    centers = traversal.farthest_first(make_points(spark, SQUARE), k=3)
    assert collect_rows(centers.drop("x", "y")) == [
        (1, 1, 2**0.5),
        (2, 4, 1),
        (3, 2, 1),
    ]


def test_traversal_stops_when_every_location_is_a_center(spark):
    centers = traversal.farthest_first(make_points(spark, SQUARE * 3), k=20)
    assert collect_column(centers, "point_id", "center_rank") == [1, 4, 2, 3]


@pytest.mark.parametrize("partitions", [1, 5])
def test_traversal_matches_sequential_reference_for_any_partitioning(
    tight_spark, partitions
):
    positions = np.random.default_rng(4).integers(0, 80, (4000, 2)) / 8
    points = make_points(tight_spark, positions).repartition(partitions)
    centers = traversal.farthest_first(points, k=60)
    center_indices, radius = reference_farthest_first(positions, 60)
    assert collect_column(centers, "point_id", "center_rank") == [
        index + 1 for index in center_indices
    ]
    assert min(collect_column(centers, "radius")) == radius


@pytest.mark.parametrize(
    "task_rows", [5000, 800, 200], ids=["in tasks", "by scans", "in blocks"]
)
def test_grouped_traversal_matches_reference_for_any_group_size(spark, task_rows):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.key, task_rows)
    positions = np.random.default_rng(15).integers(0, 80, (3000, 2)) / 8
    source_expr = "CASE WHEN point_id <= 3 THEN 'tiny' WHEN point_id <= 1200 THEN 'big' END AS source"
    points = make_points(session, positions).selectExpr("*", source_expr)
    expected = [
        (name, rank, start + index + 1)
        for name, start, stop in [(None, 1200, 3000), ("big", 3, 1200), ("tiny", 0, 3)]
        for rank, index in enumerate(
            reference_farthest_first(positions[start:stop], 6)[0], start=1
        )
    ]
    centers = traversal.farthest_first_by_group(points, ["source"], k=6)
    assert collect_rows(centers, "source", "center_rank", "point_id") == expected


@pytest.mark.parametrize("shards, factor", [(1, 2), (3, 4), (100, 4)])
def test_coreset_radius_is_within_approximation_factor(spark, shards, factor):
    positions = np.random.default_rng(5).normal(size=(30, 2))
    centers = kcenter.kcenter(
        make_points(spark, positions), k=3, shards=shards
    ).collect()
    radius = distance_matrix(positions, [(c.x, c.y) for c in centers]).min(axis=1).max()
    assert {center.radius for center in centers} == {radius}
    assert radius <= factor * optimal_radius(positions, 3)


def test_scrambling_spreads_strided_ids_over_all_shards(spark):
    points = make_points(spark, SQUARE * 20).selectExpr("4 * point_id AS point_id")
    assert set(collect_column(kcenter.shard_points(points, 4), "shard")) == {0}
    assert set(
        collect_column(kcenter.shard_points(points, 4, scramble=True), "shard")
    ) == {0, 1, 2, 3}


@pytest.mark.parametrize(
    "positions, message", [([], "no points"), ([(2, 2)] * 5, "radius is 0")]
)
def test_auto_radius_rejects_empty_input_and_zero_radius(spark, positions, message):
    with pytest.raises(ValueError, match=message):
        kcenter.auto_radius_outliers(make_points(spark, positions), m=1, k=2, shards=2)


def test_empty_centers_give_null_assignments_and_extend_from_scratch(spark):
    points = make_points(spark, SQUARE)
    empty_centers = points.filter("false").withColumnRenamed("point_id", "site_id")
    assigned = assignment.nearest_center(points, empty_centers, "site_id")
    assert collect_rows(assigned, "site_id", "dist") == [(None, None)] * 4
    assert collect_column(
        kcenter.extend_centers(points, empty_centers, 2), "point_id", "center_rank"
    ) == [1, 4]


def test_kmeans_converges_to_cluster_centroids(spark):
    points = make_points(spark, [(0, 0), (2, 0), (10, 0), (10, 4)])
    centroids = kmeans.kmeans_from_kcenter(points, k=2, iterations=5)
    assert collect_rows(centroids) == [(1, 1, 0, 2, 2), (2, 10, 2, 2, 8)]


def test_single_cluster_has_zero_silhouette(spark):
    points = make_points(spark, [(0.1, 0.1)] * 3)
    result = silhouette.cluster_silhouette(
        points, traversal.farthest_first(points, 2), 0.02
    )
    assert collect_rows(result) == [(1, 3, 0)]


def test_cover_has_bounded_size_and_error_and_is_independent_of_merge_order(
    spark, tight_spark
):
    positions = np.random.default_rng(6).normal(size=(3000, 2))
    single_partition_df = cover.merge_covers(
        cover.points_to_cover(make_points(spark, positions).coalesce(1)), 40
    )
    multi_partition_df = cover.merge_covers(
        cover.points_to_cover(make_points(tight_spark, positions)), 40
    )
    cover_rows = collect_rows(single_partition_df)
    assert collect_rows(multi_partition_df) == cover_rows
    assert 10 < len(cover_rows) <= 40 and sum(row[3] for row in cover_rows) == len(
        positions
    )
    distances = distance_matrix(positions, [row[1:3] for row in cover_rows]).min(axis=1)
    assert distances.max() < 2 ** (cover_rows[0][4] + 0.5)


def test_trimming_excludes_outliers_and_is_near_optimal(spark):
    rng = np.random.default_rng(7)
    blobs = [rng.normal(mean, 1, (12, 2)) for mean in (0, 30, 60)]
    positions = np.concatenate([[(500, 0), (-400, 900), (0, -700)], *blobs])
    result = trimmed.kcenter_trimmed(make_points(spark, positions), k=3, z=3).collect()
    assert {row.point_id for row in result if row.role == "left_out"} == {1, 2, 3}
    assert result[0].radius <= 1.1 * optimal_radius(positions, 3, left_out=3)


def test_trimming_excludes_nothing_when_every_location_is_a_center(spark):
    result = trimmed.kcenter_trimmed(make_points(spark, SQUARE * 2), k=5, z=2)
    assert collect_rows(result, "role", "radius") == [("center", 0)] * 4


def test_trimming_finds_tight_clusters_among_thousands_of_outliers(spark):
    rng = np.random.default_rng(16)
    disc = np.sqrt(rng.random(3000)) * np.exp(2j * np.pi * rng.random(3000))
    clusters = np.column_stack([disc.real + 30 * (np.arange(3000) % 10), disc.imag])
    positions = rng.permutation(
        np.concatenate([clusters, rng.uniform(-1e4, 1e4, (5000, 2))])
    )
    assert (
        trimmed.kcenter_trimmed(make_points(spark, positions), k=10, z=5000)
        .first()
        .radius
        < 1.2
    )


def test_trimming_skips_cover_when_outlier_count_exceeds_task_limit(
    tight_spark, monkeypatch
):
    monkeypatch.delattr(trimmed, "merge_covers")
    rng = np.random.default_rng(19)
    cluster = [(0, 0), (0.01, 0), (0, 0.01), (-0.01, 0), (0, -0.01)]
    positions = [
        *cluster * 40,
        *np.add(cluster, (7, 7)),
        *rng.uniform(-900, 900, (400, 2)),
    ]
    result = trimmed.kcenter_trimmed(make_points(tight_spark, positions), k=2, z=400)
    centers = collect_rows(result.filter("role = 'center'"), "x", "y")
    distances = np.sort(distance_matrix(positions, centers).min(axis=1))[::-1]
    assert (
        collect_column(result.filter("role = 'left_out'"), "dist", "rank")
        == distances[:400].tolist()
    )
    assert (
        set(collect_column(result, "radius")) == {distances[400]}
        and distances[400] <= 7.1 * 0.01
    )


def test_kcenter_by_traversal_is_independent_of_partitioning_and_limits(
    spark, tight_spark
):
    positions = np.random.default_rng(17).normal(size=(2000, 2))
    single_partition_df = kcenter.kcenter_by_traversal(
        make_points(spark, positions).coalesce(1), 12
    )
    multi_partition_df = kcenter.kcenter_by_traversal(
        make_points(tight_spark, positions).repartition(7), 12
    )
    assert collect_rows(multi_partition_df) == collect_rows(single_partition_df)


def test_outlier_among_thousands_of_centers_does_not_inflate_candidates(spark):
    rng = np.random.default_rng(18)
    sites = [*rng.random((5000, 2)), (1e6, 1e6)]
    positions = [*rng.random((1000, 2)), (-500, 0.5)]
    centers = make_points(spark, sites)
    points = make_points(spark, positions)
    assigned = assignment.nearest_center(points, centers.toDF("site", "x", "y"), "site")
    expected = distance_matrix(positions, sites).argmin(axis=1) + 1
    assert collect_column(assigned, "site", "point_id") == expected.tolist()
    tree = build_box_tree(centers, "point_id")
    assert find_nearest_candidates(points.select("x", "y"), tree).count() < 5 * len(
        positions
    )
