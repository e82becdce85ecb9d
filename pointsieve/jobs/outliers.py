"""Batch jobs that report outliers in ``x,y`` text files and write cleaned or labelled datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointsieve.jobs.timing import timed
from pointsieve.operators.grid import (
    classify_cells,
    grid_summary_aggregates,
    label_points,
    smallest_cells,
)
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.lines import parse_points
from pointsieve.operators.ordering import (
    add_global_row_number,
    rank_selected_rows,
    top_rows,
)
from pointsieve.operators.outliers import (
    OutlierGridIndex,
    exact_outliers,
    remove_outliers,
)
from pointsieve.operators.peeling import peel_outliers
from pointsieve.operators.points import with_point_ids
from pointsieve.parameters import require_count, require_path, require_positive
from pointsieve.scratch import materialize, materialize_sized, observe_metrics
from pointsieve.sources.catalog import TableLayout, write_table
from pointsieve.sources.results import write_result
from pointsieve.sources.text import (
    export_points,
    parse_line_points,
    read_line_table,
    read_lines,
)


def outlier_job(
    spark: SparkSession,
    path: str,
    d: float,
    m: int,
    top: int,
    partitions: int,
    output: str,
    on_bad: str = "fail",
) -> DataFrame:
    """Run exact and grid outlier detection on the points in ``path``; write ``<output>/report``.

    Report rows are identified by ``kind``: the counts ``points``, ``rejected``, ``outliers``,
    ``sure`` and ``uncertain`` (rank 0); an ``outlier`` row for each of the ``top`` most isolated
    outliers (``n`` is the neighbour count); and a ``cell`` row for each of the ``top`` smallest
    cells (``n`` is the point count). The input is split into at least ``partitions`` partitions.
    All outliers are written to ``<output>/outliers``.
    """
    _validate_params(d, m, top, partitions, output)
    lines, input_metrics = observe_metrics(_read_repartitioned(spark, path, partitions))
    points = with_point_ids(parse_points(lines, on_bad))
    with timed("grid method"):
        grid_index = OutlierGridIndex(points, d, m)
    with timed("exact method"):
        outliers, outlier_metrics = observe_metrics(
            grid_index.outliers().drop("point_id")
        )
        outliers, n_outliers = (
            write_result(outliers, output, "outliers"),
            outlier_metrics.get["rows"],
        )

    counts = grid_index.cells.agg(*grid_summary_aggregates()).selectExpr(
        f"stack(5, 'points', n_points, 'rejected', {input_metrics.get['rows']} - n_points,"
        f" 'outliers', {n_outliers}L, 'sure', n_sure, 'uncertain', n_uncertain) AS (kind, n)"
    )
    top_outliers = top_rows(outliers, ["n_neighbors", "x", "y"], top)
    sparsest_cells = smallest_cells(grid_index.cells, top)
    report = union_all(
        [
            counts.selectExpr("kind", "0 AS rank", "n"),
            top_outliers.selectExpr(
                "'outlier' AS kind", "rank", "n_neighbors AS n", "x", "y"
            ),
            sparsest_cells.selectExpr(
                "'cell' AS kind", "rank", "size AS n", "cell_i", "cell_j"
            ),
        ]
    )
    return write_result(report, output, "report")


def outlier_list_job(
    spark: SparkSession,
    source: DataFrame | str,
    d: float,
    m: int,
    partitions: int,
    output: str,
    on_bad: str = "fail",
) -> DataFrame:
    """Write every exact outlier, with its source file and line number, to ``<output>/outliers``.

    ``source`` is a DataFrame with ``line_id``, ``file_name`` and ``line``, or a path to text files.
    ``line_no`` is 1-based and counts all lines in a file; ``rank`` puts the most isolated outlier
    first. Also writes ``n_points`` and ``n_outliers`` to ``<output>/totals``. Returns the written
    outliers.
    """
    _validate_params(d, m, 0, partitions, output)
    lines = read_line_table(spark, source) if isinstance(source, str) else source
    points, n_points = materialize_sized(
        parse_line_points(_ensure_min_partitions(lines, partitions), on_bad)
    )
    with timed("exact method"):
        outliers = materialize_sized(exact_outliers(points, d, m))

    line_keys = lines.selectExpr("file_name", "line_id AS point_id")
    with_line_no = rank_selected_rows(
        line_keys, outliers, "file_name", "point_id", "line_no"
    )
    with_line_no = with_line_no.select("file_name", "line_no", "x", "y", "n_neighbors")
    sort_keys = [
        "n_neighbors",
        F.col("x") + 0.0,
        F.col("y") + 0.0,
        "file_name",
        "line_no",
    ]
    totals = spark.sql(
        f"SELECT {n_points}L AS n_points, {outliers.rows}L AS n_outliers"
    )
    write_result(totals, output, "totals")
    return write_result(
        add_global_row_number(materialize(with_line_no), sort_keys, "rank"),
        output,
        "outliers",
    )


def grid_outlier_job(
    spark: SparkSession,
    path: str,
    d: float,
    m: int,
    top: int,
    partitions: int,
    output: str,
    on_bad: str = "fail",
) -> DataFrame:
    """Run only the grid method, in one scan; write ``<output>/totals`` and ``smallest_cells``.

    Returns the ``top`` smallest cells, each with the dataset-wide ``n_points``, ``n_cells``,
    ``n_sure`` and ``n_uncertain``.
    """
    _validate_params(d, m, top, partitions, output)
    points = parse_points(_read_repartitioned(spark, path, partitions), on_bad)
    with timed("grid method"):
        cells = materialize(classify_cells(points, d, m).drop("n3", "n7"))
    totals = write_result(
        cells.agg(*grid_summary_aggregates()), output, "totals"
    ).first()
    sparsest_cells = write_result(smallest_cells(cells, top), output, "smallest_cells")
    return sparsest_cells.withColumns(
        {name: F.expr(f"{n}L") for name, n in totals.asDict().items()}
    )


def label_points_job(
    df: DataFrame, d: float, m: int, output: str, table: str = "labelled_points"
) -> DataFrame:
    """Write each row's cell and grid status to ``<output>/labels`` and return the written rows.

    Overwrites ``table``, which is partitioned by ``status`` so outliers can be read on their own.
    """
    layout = TableLayout(partition_by=["status"])
    return write_table(label_points(df, d, m), output, "labels", table, layout=layout)


def export_inliers_job(points: DataFrame, d: float, m: int, output: str) -> DataFrame:
    """Export the inliers as text files to ``<output>/inliers``.

    The files overwrite any previous export and are valid input for the other jobs. Returns the
    points read back from those files.
    """
    return export_points(remove_outliers(points, d, m), output, "inliers")


def peel_outliers_job(points: DataFrame, d: float, m: int, output: str) -> DataFrame:
    """Write the largest outlier-free subset to ``<output>/core`` and return the removed points."""
    removed = materialize_sized(peel_outliers(points, d, m))
    write_result(sized_join(points, removed, ["point_id"], "left_anti"), output, "core")
    return removed.frame


def _validate_params(d: float, m: int, top: int, partitions: int, output: str) -> None:
    require_path("output", output)
    require_positive("d", d)
    require_count("m", m)
    require_count("top", top)
    require_count("partitions", partitions, at_least=1)


def _read_repartitioned(spark: SparkSession, path: str, partitions: int) -> DataFrame:
    return _ensure_min_partitions(read_lines(spark, path).select("line"), partitions)


def _ensure_min_partitions(lines: DataFrame, partitions: int) -> DataFrame:
    """Repartition only if there are too few partitions, to avoid an unnecessary shuffle."""
    return (
        lines.repartition(partitions)
        if lines.rdd.getNumPartitions() < partitions
        else lines
    )
