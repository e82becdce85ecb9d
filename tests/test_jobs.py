import logging
import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException

from pointsieve import cli
from pointsieve.jobs.clustering import cluster_job, kcenter_outlier_job
from pointsieve.jobs.ingest import PointTable
from pointsieve.jobs.item_summaries import DailySummaries
from pointsieve.jobs.outliers import (
    export_inliers_job,
    grid_outlier_job,
    label_points_job,
    outlier_job,
    outlier_list_job,
    peel_outliers_job,
)
from pointsieve.jobs.upkeep import (
    IncrementalGrid,
    IncrementalHistogram,
    IncrementalOutliers,
)
from pointsieve.models.noise import density_features, train_and_score
from pointsieve.operators.grid import cell_counts
from pointsieve.sources.results import read_result, result_path
from pointsieve.sources.state import JobState
from pointsieve.sources.text import read_points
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


@pytest.fixture
def point_file(tmp_path):
    """Write the sample points to a CSV file with two synthetic bad lines: a blank and a header."""
    path = tmp_path / "points.csv"
    path.write_text("".join(f"{x},{y}\n" for x, y in MIXED_POSITIONS) + "\nx,y\n")
    return str(path)


def test_outlier_job_writes_report_and_logs_timings(spark, point_file, folder, caplog):
    caplog.set_level(logging.INFO, "pointsieve")
    outlier_job(spark, point_file, UNIT_CELL_D, 3, 2, 4, folder, on_bad="drop")
    assert collect_rows(read_result(spark, folder, "report")) == [
        ("cell", 1, 1, None, None, -21, 7),
        ("cell", 2, 1, None, None, -3, -3),
        ("outlier", 1, 0, -20.5, 7.25, None, None),
        ("outlier", 2, 0, -2.75, -2.75, None, None),
        ("outliers", 0, 4, None, None, None, None),
        ("points", 0, 9, None, None, None, None),
        ("rejected", 0, 2, None, None, None, None),
        ("sure", 0, 3, None, None, None, None),
        ("uncertain", 0, 2, None, None, None, None),
    ]
    assert "grid method took" in caplog.text and "exact method took" in caplog.text
    assert collect_column(read_result(spark, folder, "outliers"), "x") == [
        -20.5,
        -2.75,
        10,
        10,
    ]


def test_outlier_list_reports_source_file_and_line(spark, tmp_path, folder):
    (tmp_path / "a.csv").write_text("x,y\n0,0\n9,9\n")
    (tmp_path / "b.csv").write_text("0,1\n\n-5,5\n")
    path = f"{tmp_path}/*.csv"
    outlier_rows = run_command(
        spark, f"outlier-list {path} -d 1 -m 1 --on-bad drop --output {folder}"
    )
    actual = [(row.file_name[-5:], *row[1:]) for row in outlier_rows]
    assert actual == [("b.csv", 3, -5, 5, 0, 1), ("a.csv", 3, 9, 9, 0, 2)]
    assert outlier_list_job(spark, path, 1, 0, 2, folder, on_bad="drop").isEmpty()
    assert collect_rows(read_result(spark, folder, "totals")) == [(4, 0)]
    for invalid_args in [
        ("", 1, 1, 1),
        (path, 0, 1, 1),
        (path, 1, -1, 1),
        (path, 1, 1, 0),
    ]:
        with pytest.raises(ValueError):
            outlier_list_job(spark, *invalid_args, folder)
    with pytest.raises(PySparkException, match="not an x,y point"):
        outlier_list_job(spark, path, 1, 1, 1, folder)


@pytest.mark.parametrize("job", [outlier_job, grid_outlier_job])
def test_outlier_jobs_reject_invalid_input(spark, point_file, folder, job):
    for invalid_args in [
        (0, 1, 1, 1),
        (math.nan, 1, 1, 1),
        (1, -1, 1, 1),
        (1, 1, -1, 1),
        (1, 1, 1, 0),
    ]:
        with pytest.raises(ValueError):
            job(spark, point_file, *invalid_args, folder)
    for input_path, output_path in [("", folder), (point_file, "")]:
        with pytest.raises(ValueError, match="must be a path"):
            job(spark, input_path, 1, 1, 1, 1, output_path)
    with pytest.raises(FileNotFoundError):
        job(spark, f"{point_file}.missing", 1, 1, 1, 1, folder)
    with pytest.raises(PySparkException, match="not an x,y point"):
        job(spark, point_file, 1, 1, 1, 1, folder)


def test_kcenter_job_rejects_invalid_input(spark, point_file, folder):
    for invalid_args in [(-1, 1, 1), (1, 0, 1), (1, 1, 0)]:
        with pytest.raises(ValueError):
            kcenter_outlier_job(spark, point_file, *invalid_args, folder)
    with pytest.raises(PySparkException, match="not an x,y point"):
        kcenter_outlier_job(spark, point_file, 1, 1, 1, folder)


def test_kcenter_job_reads_text_files_and_logs_round_timings(
    spark, point_file, folder, caplog
):
    caplog.set_level(logging.INFO, "pointsieve")
    report = kcenter_outlier_job(spark, point_file, 3, 3, 2, folder, on_bad="drop")
    assert collect_rows(report) == [(9, math.sqrt(18), 3, 2)]
    centers = read_result(spark, folder, "centers")
    assert collect_column(centers, "point_id", "center_rank") == [1, 9, 7]
    assert all(
        f"{step} took" in caplog.text
        for step in ("the shards", "the coreset", "radius")
    )


def test_cluster_job_writes_all_assignments(spark, folder):
    cluster_job(make_points(spark, MIXED_POSITIONS), 3, 2, folder)
    assignments = read_result(spark, folder, "assignments")
    assert collect_column(assignments, "center_rank", "point_id") == [
        1,
        1,
        1,
        1,
        1,
        1,
        3,
        3,
        2,
    ]


def test_export_overwrites_previous_output_and_is_readable_by_other_jobs(spark, folder):
    for m in (0, 3):
        export_inliers_job(make_points(spark, MIXED_POSITIONS), UNIT_CELL_D, m, folder)
    cells = grid_outlier_job(spark, f"{folder}/inliers", UNIT_CELL_D, 3, 1, 1, folder)
    assert collect_rows(cells) == [(1, 1, 0, 1, 5, 3, 0, 1)]
    for pattern in ("inliers/*", "inliers/*/part-*"):
        assert read_points(spark, f"{folder}/{pattern}").count() == 5
    assert spark.read.text(result_path(spark, folder, "inliers")).count() == 5


def test_label_job_overwrites_previous_output(spark, folder):
    for m in (100, 0):
        label_points_job(make_points(spark, MIXED_POSITIONS), UNIT_CELL_D, m, folder)
    labels = spark.read.parquet(result_path(spark, folder, "labels"))
    assert collect_column(labels, "status") == ["inlier"] * len(MIXED_POSITIONS)


def test_peeling_job_writes_core_points(spark, folder):
    removed = peel_outliers_job(
        make_points(spark, MIXED_POSITIONS), UNIT_CELL_D, 3, folder
    )
    assert collect_column(removed, "point_id") == [6, 7, 8, 9]
    assert collect_column(read_result(spark, folder, "core"), "point_id") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_reloading_file_is_idempotent(spark, folder):
    lines = make_frame(
        spark, line_id=[1, 2, 3], file_name=list("aab"), line=["1,2", " ?", "3,4"]
    )
    PointTable(spark, folder).load(lines.filter("file_name = 'a'"))
    table = PointTable(spark, folder)
    table.load(lines)
    assert collect_rows(table.points()) == [(1, "a", 1, 2), (3, "b", 3, 4)]
    assert collect_rows(table.quarantine()) == [(2, "a", " ?", "short")]


def test_load_ingests_appended_lines_and_rejects_modified_file(spark, folder):
    def load_lines(*raw_lines):
        lines = make_frame(spark, line_id=range(len(raw_lines)), line=raw_lines)
        PointTable(spark, folder).load(lines.selectExpr("*", "'a' AS file_name"))

    load_lines("1,2")
    load_lines("1,2", "3,4", "?")
    for modified_lines in (["1,2", "3,5", "?"], ["1,2"]):
        with pytest.raises(ValueError, match="a has changed"):
            load_lines(*modified_lines)
    assert collect_rows(PointTable(spark, folder).points()) == [
        (0, "a", 1, 2),
        (1, "a", 3, 4),
    ]
    assert collect_rows(PointTable(spark, folder).quarantine()) == [
        (2, "a", "?", "short")
    ]


@pytest.fixture
def growing_set(spark):
    """Return base positions, new positions, and overlapping, out-of-order batches of the latter."""
    base_positions, new_positions = np.random.default_rng(11).normal(size=(2, 80, 2))
    feed = make_points(spark, new_positions).withColumnRenamed("point_id", "arrival_id")
    return (
        base_positions,
        new_positions,
        [feed.filter("arrival_id > 30"), feed.union(feed), feed],
    )


def test_incremental_grid_counts_each_arrival_once(spark, folder, growing_set):
    base_positions, new_positions, batches = growing_set
    for batch in batches:
        grid = IncrementalGrid(make_points(spark, base_positions), 1.0, folder)
        grid.merge(batch)
    assert collect_rows(grid.cells()) == collect_rows(
        cell_counts(make_points(spark, [*base_positions, *new_positions]), 1.0)
    )


def test_retrying_interrupted_grid_merge_does_not_double_count(
    spark, folder, growing_set, monkeypatch
):
    base_positions, new_positions, batches = growing_set
    points = make_points(spark, base_positions)
    original_append = JobState.append

    def interrupt_on_cells_append(state, name, rows):
        if name == "cells":
            raise KeyboardInterrupt
        return original_append(state, name, rows)

    grid = IncrementalGrid(points, 1.0, folder)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(JobState, "append", interrupt_on_cells_append)
        grid.merge(batches[-1])
    grid = IncrementalGrid(points, 1.0, folder)
    assert collect_rows(grid.cells()) == collect_rows(cell_counts(points, 1.0))
    grid.merge(batches[-1])
    assert collect_rows(grid.cells()) == collect_rows(
        cell_counts(make_points(spark, [*base_positions, *new_positions]), 1.0)
    )


def test_incremental_outliers_match_full_recompute(spark, folder, growing_set):
    base_positions, new_positions, batches = growing_set
    for batch in batches:
        outliers = IncrementalOutliers(
            make_points(spark, base_positions), 0.4, 4, folder
        )
        outliers.refresh(batch)
    point_keys = [
        (origin, n) for origin in ("points", "point_feed") for n in range(1, 81)
    ]
    neighbor_counts = (distance_matrix([*base_positions, *new_positions]) <= 0.4).sum(
        axis=1
    ) - 1
    expected = sorted(
        (*key, count) for key, count in zip(point_keys, neighbor_counts) if count < 4
    )
    assert collect_rows(outliers.outliers().drop("x", "y")) == expected


def test_incremental_histogram_counts_each_batch_once(spark, folder):
    log_df = make_items(spark, [5, 6, None, 5, 5], batch_id=[0, 0, 1, 2, 3])
    for increment in (
        log_df.filter("batch_id >= 2"),
        log_df.union(log_df).filter("batch_id <= 2"),
        log_df,
    ):
        table = IncrementalHistogram(spark, folder)
        table.merge(increment)
    assert collect_rows(table.histogram()) == [(5, 3, 1, 5), (6, 1, 2, 2)]


def test_rebuilding_one_day_preserves_other_days(spark, folder):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    daily = DailySummaries(spark, folder, eps=0.5)
    daily.rebuild(
        make_items(spark, [1, 1, 2, 3, 4, 5], day=[*[monday] * 4, tuesday, None])
    )
    daily.rebuild(make_items(spark, [1, 1], day=[tuesday] * 2))
    assert collect_rows(daily.summaries(), "day", "item", "cnt", "n_items") == [
        (None, 5, 1, 1),
        (monday, 1, 2, 4),
        (monday, 2, 1, 4),
        (tuesday, 1, 2, 2),
    ]


def test_held_out_labels_do_not_leak_into_scores(spark, folder):
    points = make_points(spark, MIXED_POSITIONS)

    def compute_scores(held_out_label: bool):
        labels = make_frame(
            spark, point_id=[1, 2, 5], is_noise=[False, False, held_out_label]
        )
        scored = train_and_score(points, labels, UNIT_CELL_D, "point_id = 5", folder)
        return collect_column(scored, "score", "point_id")

    assert compute_scores(True) == pytest.approx(compute_scores(False), abs=1e-12)


def test_density_features_distinguish_dense_clusters(spark):
    features = density_features(
        make_points(spark, [(0, 0)] * 2000 + [(9, 9)] * 4000), 0.5
    )
    densities = collect_column(
        features.selectExpr("exp(features[0]) AS size").distinct(), "size"
    )
    assert densities == pytest.approx([2000, 4000])


def test_cli_prints_long_report_without_truncation(
    spark, tmp_path, folder, capsys, monkeypatch
):
    (tmp_path / "line.csv").write_text("".join(f"{x},0\n" for x in range(600)))
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        f"grid-outliers {tmp_path}/line.csv -d 1 -m 1 --top 600 --output {folder}".split()
    )
    assert capsys.readouterr().out.count("\n|") == 601


def run_command(spark, command: str):
    args = cli.build_parser().parse_args(command.split())
    return args.run(spark, args).collect()


def test_cli_runs_grid_outlier_job(spark, point_file, folder):
    command = f"grid-outliers {point_file} -d {UNIT_CELL_D} -m 3 --on-bad drop --output {folder}"
    assert [row.size for row in run_command(spark, command)] == [1, 1, 1, 1, 2, 3]


def test_cli_finds_frequent_items_in_files(spark, tmp_path, folder):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "items").write_text("\n".join("112132142225"))
    cli_args = "-n 10 --phi 0.4 --eps 0.3 --delta 0.9"
    report = run_command(
        spark, f"frequent-items --path {tmp_path}/inbox {cli_args} --output {folder}"
    )
    assert [(row.item, row.true_cnt) for row in report if row.method == "exact"] == [
        (1, 4),
        (2, 4),
    ]
    assert collect_column(read_result(spark, folder, "summary"), "n_items") == [10] * 3
