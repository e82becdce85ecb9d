"""Check that approximate and randomised queries meet their error bounds on the stored tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from pointsieve.plans import (
    clustering,
    clustering_sql,
    common_sql,
    items,
    items_sql,
    learning,
    learning_sql,
    outliers,
    outliers_sql,
    sampling,
    settings,
    streams,
)
from pointsieve.plans.settings import GOAL
from tests.support import (
    collect_column,
    distance_matrix,
    reference_farthest_first,
    collect_rows,
    sql_rows,
)


@pytest.fixture(scope="module")
def arrivals(medium_tables):
    sql = f"SELECT seq, item, port, batch_id FROM ({common_sql.ITEMS}) ORDER BY seq"
    return sql_rows(medium_tables, sql)


@pytest.fixture(scope="module")
def counts(arrivals):
    return Counter(item for _, item, _, _ in arrivals)


def items_with_min_share(counts: Counter, min_share: float) -> set:
    total = counts.total()
    return {item for item, count in counts.items() if count / total >= min_share}


def positions_by_id(tables_dir: str, sql: str) -> dict:
    rows = sql_rows(tables_dir, f"SELECT point_id, x, y FROM ({sql}) ORDER BY point_id")
    return {point_id: (x, y) for point_id, x, y in rows}


def assert_count_close(count: float, expected: float) -> None:
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 1


def expected_table_size(counts: Counter, eps: float) -> float:
    rate = min(1, math.log(1 / (GOAL.phi * GOAL.delta)) / (eps * counts.total()))
    return sum(1 - (1 - rate) ** count for count in counts.values())


def assert_valid_report(report_df, counts: Counter) -> None:
    reported = defaultdict(list)
    frequent = items_with_min_share(counts, GOAL.phi)
    for method, item, true_cnt, flag, rank in collect_rows(report_df):
        reported[method].append(item)
        assert (true_cnt, flag) == (counts[item], "+" if item in frequent else "-")
        assert rank == len(reported[method])
    assert set(reported["exact"]) == frequent
    assert (
        frequent
        <= set(reported["sticky"])
        <= items_with_min_share(counts, GOAL.phi - GOAL.eps)
    )
    assert 1 <= len(reported["reservoir"]) <= GOAL.reservoir_size


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_total_distances_are_within_one_percent(spark, tables):
    estimated = collect_rows(outliers.outlier_total_distances(spark, tables))
    exact = sorted(sql_rows(tables, outliers_sql.EXACT_TOTAL_DISTANCES))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.01
    )


def test_silhouettes_are_within_tolerance(spark, tables):
    estimated = collect_rows(clustering.cluster_silhouette(spark, tables))
    exact = sorted(sql_rows(tables, clustering_sql.EXACT_SILHOUETTES))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], abs=0.02
    )


def test_calibrated_distance_flags_five_percent_as_outliers(spark, tables):
    scores = np.array(
        [row[1] for row in sql_rows(tables, outliers_sql.OUTLIER_DISTANCE_SCORES)]
    )
    [(n_points, d, n_outliers)] = collect_rows(
        outliers.calibrate_outlier_distance(spark, tables)
    )
    low, high = np.quantile(scores, [0.945, 0.955], method="inverted_cdf")
    assert low <= d <= high
    assert (n_points, n_outliers) == (len(scores), (scores > d).sum())


def test_many_centers_radius_is_within_four_times_farthest_first(
    either_spark, small_tables
):
    points = positions_by_id(small_tables, common_sql.POINTS)
    centers = collect_rows(clustering.kcenter_many_centers(either_spark, small_tables))
    assert all(points[point_id] == (x, y) for point_id, x, y, _, _ in centers)
    assert len({row[1:3] for row in centers}) == settings.MANY_K
    distances = distance_matrix(list(points.values()), [row[1:3] for row in centers])
    nearest_center = distances.argmin(axis=1)
    min_dist = distances.min(axis=1)
    cluster_dists = [min_dist[nearest_center == index] for index in range(len(centers))]
    assert [row[3:] for row in centers] == [
        (len(dists), dists.max()) for dists in cluster_dists
    ]
    assert (
        min_dist.max()
        <= 4 * reference_farthest_first(list(points.values()), settings.MANY_K)[1]
    )


def test_trimmed_kcenter_beats_farthest_first_on_trimmed_radius(spark, small_tables):
    positions = list(positions_by_id(small_tables, common_sql.POINTS).values())
    result = clustering.kcenter_trimmed(spark, small_tables).collect()

    def trimmed_radius(centers):
        return np.sort(distance_matrix(positions, centers).min(axis=1))[
            -settings.EXCLUDED_OUTLIERS - 1
        ]

    radius = trimmed_radius([(row.x, row.y) for row in result if row.role == "center"])
    assert Counter(row.role for row in result) == {
        "center": 10,
        "left_out": settings.EXCLUDED_OUTLIERS,
    }
    assert {row.radius for row in result} == {radius}
    assert radius < trimmed_radius(
        [positions[i] for i in reference_farthest_first(positions, 10)[0]]
    )


def test_stream_kcenter_radius_is_within_approximation_bound(spark, medium_tables):
    feed = positions_by_id(medium_tables, common_sql.FEED)
    centers = collect_rows(streams.stream_kcenter(spark, medium_tables))
    assert all(feed[arrival_id] == (x, y) for arrival_id, x, y in centers)
    assert len({row[1:] for row in centers}) == settings.FINE_K
    radius = (
        distance_matrix(list(feed.values()), [row[1:] for row in centers])
        .min(axis=1)
        .max()
    )
    assert (
        radius
        <= 3.42 * reference_farthest_first(list(feed.values()), settings.FINE_K)[1]
    )


def test_noise_classifier_is_accurate_on_held_out_labels(spark, medium_tables):
    labels = dict(sql_rows(medium_tables, learning_sql.POINT_LABELS))
    scored = collect_rows(learning.noise_classifier(spark, medium_tables))
    assert [row[0] for row in scored] == list(
        positions_by_id(medium_tables, common_sql.POINTS)
    )
    correct_by_label = defaultdict(list)
    for point_id, split, score, is_noise in scored:
        assert 0 <= score <= 1 and is_noise == (score >= 0.5)
        expected_split = "train" if point_id % 5 else "test"
        assert split == (expected_split if point_id in labels else "unlabelled")
        if split == "test":
            correct_by_label[labels[point_id]].append(is_noise == labels[point_id])
    assert (
        np.mean(correct_by_label[True]) + np.mean(correct_by_label[False])
    ) / 2 >= 0.8


def test_distinct_estimates_are_within_five_percent(spark, medium_tables):
    exact = {row[0]: row[-1] for row in sql_rows(medium_tables, items_sql.ITEM_STATS)}
    estimated = dict(collect_rows(items.approx_distinct_items(spark, medium_tables)))
    assert estimated == pytest.approx(exact, rel=0.05)


def test_merged_daily_summaries_find_frequent_items(spark, medium_tables, counts):
    rows = collect_rows(items.merge_daily_item_summaries(spark, medium_tables))
    reported = {item for item, _, _ in rows}
    assert (
        items_with_min_share(counts, GOAL.phi)
        <= reported
        <= items_with_min_share(counts, GOAL.phi - GOAL.eps)
    )
    for item, estimate, stream_length in rows:
        assert stream_length == counts.total()
        assert counts[item] - GOAL.eps * stream_length <= estimate <= counts[item]


def test_reservoir_sample_matches_between_batch_and_streaming(
    spark, medium_tables, arrivals
):
    sample = collect_rows(sampling.reservoir_sample(spark, medium_tables))
    assert sorted(slot for _, _, slot in sample) == list(range(1, 101))
    assert len({row[:2] for row in sample} & {row[:2] for row in arrivals}) == 100
    assert collect_rows(streams.stream_reservoir(spark, medium_tables)) == sample
    estimates_df = sampling.reservoir_frequent_items(spark, medium_tables)
    assert collect_column(estimates_df, "item") == sorted(
        {item for _, item, _ in sample}
    )


def test_merged_reservoir_weights_ports_by_traffic(spark, medium_tables, arrivals):
    sample = collect_rows(
        sampling.merge_port_reservoirs(spark, medium_tables), "seq", "item", "port"
    )
    assert len(set(sample) & {row[:3] for row in arrivals}) == len(sample) == 1000
    sample_counts = Counter(port for _, _, port in sample)
    for port, traffic in Counter(port for _, _, port, _ in arrivals).items():
        assert_count_close(sample_counts[port], 1000 * traffic / len(arrivals))


def test_port_reservoir_flags_match_true_counts(spark, medium_tables, arrivals):
    port_totals = Counter(port for _, _, port, _ in arrivals)
    true_counts = Counter((port, item) for _, item, port, _ in arrivals)
    sample_counts = Counter()
    for row in sampling.reservoir_per_port(spark, medium_tables).collect():
        assert 1 <= row.sample_cnt <= row.true_cnt == true_counts[row.port, row.item]
        assert row.flag == (
            "+" if row.true_cnt / port_totals[row.port] >= GOAL.phi else "-"
        )
        sample_counts[row.port] += row.sample_cnt
    assert sample_counts == {
        port: min(total, 100) for port, total in port_totals.items()
    }


def assert_counts_from_admission(sticky_rows, arrivals) -> None:
    occurrences = defaultdict(list)
    for seq, item, _, _ in arrivals:
        occurrences[item].append(seq)
    assert all(
        occurrences[item][-cnt] == admit_seq for item, admit_seq, cnt in sticky_rows
    )


def test_sticky_sample_counts_occurrences_since_admission(
    spark, medium_tables, arrivals, counts
):
    sticky_rows = collect_rows(sampling.sticky_sample(spark, medium_tables))
    assert_counts_from_admission(sticky_rows, arrivals)
    assert_count_close(len(sticky_rows), expected_table_size(counts, GOAL.eps))

    stream_length = len(arrivals)
    expected = [
        (item, n, stream_length)
        for item, _, n in sticky_rows
        if n >= (GOAL.phi - GOAL.eps) * stream_length
    ]
    assert (
        collect_rows(sampling.sticky_frequent_items(spark, medium_tables)) == expected
    )


def test_batch_rate_sampling_admits_expected_number_of_items(
    spark, medium_tables, arrivals
):
    sticky_rows = collect_rows(sampling.sticky_sample_batch_rate(spark, medium_tables))
    assert_counts_from_admission(sticky_rows, arrivals)
    batch_sizes = Counter(batch_id for _, _, _, batch_id in arrivals)
    miss_probs = defaultdict(lambda: 1.0)
    for _, item, _, batch_id in arrivals:
        miss_probs[item] *= 1 - min(
            1, math.log(1 / 0.1) / (0.03 * batch_sizes[batch_id])
        )
    assert_count_close(len(sticky_rows), sum(1 - prob for prob in miss_probs.values()))


def test_report_summary_and_labels_are_consistent(spark, medium_tables, counts):
    report_df = sampling.frequent_items_report(spark, medium_tables)
    assert_valid_report(report_df, counts)
    rows = collect_rows(report_df.drop("rank"))
    labelled = collect_rows(sampling.label_estimates(spark, medium_tables))
    assert labelled == [row for row in rows if row[0] != "exact"]

    exact, reservoir, sticky = collect_rows(
        sampling.frequent_items_summary(spark, medium_tables)
    )
    reported_counts = Counter(row[0] for row in rows)
    assert exact == ("exact", counts.total(), len(counts), reported_counts["exact"])
    assert reservoir == ("reservoir", counts.total(), 100, reported_counts["reservoir"])
    assert sticky[3] == reported_counts["sticky"]
    assert_count_close(sticky[2], expected_table_size(counts, GOAL.eps))


def test_epsilon_sweep_stays_within_error_bounds(spark, medium_tables, counts):
    sweep = sampling.sticky_epsilon_sweep(spark, medium_tables).collect()
    assert sorted(row.eps for row in sweep) == list(settings.SWEEP_EPSILONS)
    frequent = items_with_min_share(counts, GOAL.phi)
    for row in sweep:
        assert row.n_frequent == len(frequent) and row.n_frequent - row.n_true in (0, 1)
        borderline = items_with_min_share(counts, GOAL.phi - row.eps) - frequent
        assert row.n_false <= row.n_borderline == len(borderline)
        assert_count_close(row.table_size, expected_table_size(counts, row.eps))


def test_trial_detection_rates_match_theoretical_probabilities(
    spark, medium_tables, counts
):
    detections = defaultdict(dict)
    for row in sampling.sampler_accuracy_trials(spark, medium_tables).collect():
        assert row.true_cnt == counts[row.item]
        detections[row.method][row.item] = row.n_found
    assert (
        set(detections["sticky"])
        == set(detections["reservoir"])
        == items_with_min_share(counts, GOAL.phi)
    )
    assert min(detections["sticky"].values()) >= 18
    probs = [
        1 - (1 - counts[item] / counts.total()) ** 100
        for item in detections["reservoir"]
    ]
    assert (
        abs(sum(detections["reservoir"].values()) - 20 * sum(probs))
        <= 10 * len(probs) ** 0.5
    )
