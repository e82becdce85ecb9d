from collections import Counter

import numpy as np
import pytest

from pointsieve import cli
from pointsieve.operators.density import density_clusters
from tests.support import distance_matrix, make_points, collect_rows


def reference_clusters(positions, d: float, m: int) -> list[tuple]:
    distances = distance_matrix(positions)
    is_core = (distances <= d).sum(axis=1) > m
    dist_to_core = np.where(is_core & (distances <= d), distances, np.inf)
    labels = np.arange(len(distances))
    for _ in positions:
        labels = np.where(dist_to_core <= d, labels, len(distances)).min(axis=1)
    cluster_ids = [
        labels[row.argmin()] + 1 if row.min() <= d else None for row in dist_to_core
    ]
    sizes = Counter(filter(None, cluster_ids))
    roles = np.select(
        [is_core, dist_to_core.min(axis=1) <= d], ["core", "border"], "noise"
    )
    return [
        (n, role, c, sizes.get(c))
        for n, (role, c) in enumerate(zip(roles, cluster_ids), 1)
    ]


@pytest.mark.parametrize(
    ("session", "m"), [("spark", 0), ("spark", 4), ("tight_spark", 3)]
)
def test_clusters_match_brute_force_on_lattice_with_tied_distances(request, session, m):
    positions = np.random.default_rng(m).integers(-32, 32, (330, 2)) / 4
    result = density_clusters(
        make_points(request.getfixturevalue(session), positions), 1.0, m
    )
    assert collect_rows(result) == reference_clusters(positions, 1.0, m)


def test_border_point_does_not_merge_clusters_and_breaks_ties_by_lowest_id(spark):
    positions = [(0, 0), (1, 0), (-1, 0), *[(1.5, 0), (-1.5, 0)] * 3, (9, 9)]
    rows = collect_rows(density_clusters(make_points(spark, positions), 1.0, 3))
    assert rows[:3] == [(1, "border", 2, 5), (2, "core", 2, 5), (3, "core", 3, 4)]
    assert rows[-1] == (10, "noise", None, None)


@pytest.mark.parametrize(("gap", "sizes"), [(1.0, [40_002]), (1.001, [20_001, 20_001])])
def test_dense_clusters_merge_only_when_closest_pair_is_within_radius(
    spark, gap, sizes
):
    blob = np.random.default_rng(9).random((20_000, 2)) * (-0.2, 0.2) - (0.01, 0)
    positions = [*blob, *(blob * (-1, 1) + (gap, 0)), (0, 0.125), (gap, 0.125)]
    result = density_clusters(make_points(spark, positions), 1.0, 5)
    assert [
        size for _, size in collect_rows(result.groupBy("cluster_id").count())
    ] == sizes


def test_cli_writes_clusters_to_table(spark, tmp_path, folder):
    (tmp_path / "points").write_text("0,0\n0,1\n0,2\n7,7\n")
    options = ["-d", "1", "-m", "2", "--output", folder, "--database", "harbour"]
    cli.main(["density-clusters", str(tmp_path / "points"), *options])
    expected_roles = [(1, "border"), (2, "core"), (3, "border"), (4, "noise")]
    assert (
        collect_rows(spark.table("harbour.clusters"), "point_id", "role")
        == expected_roles
    )
