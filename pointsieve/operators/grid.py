"""Grid-based approximation of distance-based outliers.

A point is an outlier if fewer than ``m`` others lie within distance ``d``. On a grid with cell
diagonal ``d / 2``, every point in the 3x3 block around a point's cell is within ``d`` of it, and
no point outside the 7x7 block is. Cell counts alone therefore classify most points:

* ``sure``: the 7x7 block contains at most ``m`` points, so the cell's points are outliers;
* ``inlier``: the 3x3 block contains more than ``m`` points, so the cell's points are inliers;
* ``uncertain``: exact distances are needed to decide.

``d`` is a number, or the name of a ``by`` column that holds one distance per group.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import (
    Operand,
    cell_index,
    is_valid_position,
    operand,
)
from pointsieve.limits import TASK_ROWS
from pointsieve.operators.components import connected_components
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.ordering import top_rows
from pointsieve.operators.points import filter_valid_points
from pointsieve.operators.sweeps import union_param_values, sums_by_setting
from pointsieve.parameters import require_count, require_positive, require_fraction
from pointsieve.scratch import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_sized,
)

CELL = ("cell_i", "cell_j")
STATUSES = ("sure", "uncertain", "inlier")

# On the grid for ``CLIQUE_SCALE * d``, all points of a cell are safely within ``d`` of each other.
CLIQUE_SCALE = 1.999

# Neighbourhood sums are computed in tiles of 2**_TILE_BITS cells per side.
_TILE_BITS = 6


def assign_cells(points: DataFrame, d: Operand) -> DataFrame:
    """Add ``cell_i`` and ``cell_j``, the point's cell on the grid for distance ``d``."""
    if not isinstance(d, str):
        require_positive("d", d)
    return points.selectExpr(
        "*", f"{cell_index('x', d)} AS cell_i", f"{cell_index('y', d)} AS cell_j"
    )


def cell_counts(points: DataFrame, d: Operand, by: Sequence[str] = ()) -> DataFrame:
    """Return the sparse grid: ``cell_i``, ``cell_j`` and ``size`` of every non-empty cell."""
    return assign_cells(points, d).groupBy(*by, *CELL).agg(F.expr("count(*) AS size"))


def add_cell_counts(cells: DataFrame) -> DataFrame:
    """Merge a union of grids by summing the sizes per cell."""
    return cells.groupBy(*CELL).agg(F.expr("sum(size) AS size"))


def cell_neighborhoods(
    cells: DataFrame,
    by: Sequence[str] = (),
    prefixes: Sequence[str] = ("",),
    widths: Sequence[int] = (3, 7),
    max_cells: int = 0,
) -> DataFrame:
    """Add ``n3`` and ``n7``, the point counts of the 3x3 and 7x7 blocks around each cell.

    Block sums are separable: an aggregation along i, then a window along j. Both run within tiles
    of 64 x 64 cells with a three-cell halo, so there is a single shuffle of 1.2 rows per cell and
    no hot keys. With ``prefixes``, each ``<prefix>size`` column gets its own ``<prefix>n3`` and
    ``<prefix>n7``. ``widths`` selects other odd block widths.

    Spark sizes tasks by shuffle bytes, but a cell needs many times more memory in these sums than
    in the shuffle. Pass ``max_cells``, an upper bound on the cell count, to size tasks by rows.
    """
    radii = {"size": 0} | {f"n{width}": width // 2 for width in widths}
    halo = max(radii.values())
    partition_cols = ["tile_i", "tile_j"]
    if by:
        # Partition by a hash: Spark normalises floating-point keys, so partitioning by them
        # directly would cause a second shuffle.
        cells = cells.withColumn("tile_group", F.hash(*by))
        partition_cols = [*partition_cols, "tile_group"]
    tile_keys = [*by, *partition_cols]
    num_partitions = math.ceil(max_cells / TASK_ROWS.of(cells))
    is_large = num_partitions > cells.sparkSession.sparkContext.defaultParallelism
    for index, name in zip(CELL, ("tile_i", "tile_j")):
        first_tile, last_tile = (
            f"({index} {sign} {halo}) >> {_TILE_BITS}" for sign in "-+"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS {name}"
        )

    sums_along_i, sums_along_j = [], []
    window_spec = f"PARTITION BY cell_i, {', '.join(tile_keys)} ORDER BY cell_j"
    for prefix, (name, radius) in product(prefixes, radii.items()):
        column = prefix + name
        window_frame = f"RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
        sums_along_i.append(
            F.expr(f"sum(if(abs(di) <= {radius}, {prefix}size, 0)) AS {column}")
        )
        sums_along_j.append(
            f"sum({column}) OVER ({window_spec} {window_frame}) AS {column}"
            if radius
            else column
        )
    return (
        (
            cells.repartition(num_partitions, *partition_cols)
            if is_large
            else cells.repartition(*partition_cols)
        )
        .selectExpr("*", f"explode(sequence(-{halo}, {halo})) AS di")
        .filter(f"(cell_i + di) >> {_TILE_BITS} = tile_i")
        .groupBy(*tile_keys, F.expr("cell_i + di AS cell_i"), "cell_j")
        .agg(*sums_along_i)
        .selectExpr(*tile_keys, *CELL, *sums_along_j)
        .filter(f"cell_j >> {_TILE_BITS} = tile_j")
        .filter(" OR ".join(f"{prefix}size > 0" for prefix in prefixes))
        .drop(*partition_cols)
    )


def cell_status_sql(m: int, prefix: str = "") -> str:
    """Return a SQL expression that derives a cell's status from its ``n3`` and ``n7`` columns."""
    require_count("m", m)
    return (
        f"CASE WHEN {prefix}n7 <= {m} THEN 'sure' WHEN {prefix}n3 <= {m} THEN 'uncertain'"
        " ELSE 'inlier' END"
    )


def classify_grid(cells: DataFrame, m: int, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n3``, ``n7`` and ``status`` to a grid of cell sizes."""
    return cell_neighborhoods(cells, by).selectExpr(
        "*", f"{cell_status_sql(m)} AS status"
    )


def _compute_point_cell_neighborhoods(
    points: DataFrame,
    d: Operand,
    by: Sequence[str],
    widths: Sequence[int] = (3, 7),
    max_cells: int | None = None,
) -> DataFrame:
    """Aggregate points into cells and apply ``cell_neighborhoods``.

    Grouping multiplies the number of cells, so grouped input is counted to size the tasks.
    """
    if max_cells is None:
        max_cells = points.count() if by else 0
    return cell_neighborhoods(
        cell_counts(points, d, by), by, widths=widths, max_cells=max_cells
    )


def classify_cells(
    points: DataFrame, d: Operand, m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return every non-empty cell with its ``size``, ``n3``, ``n7`` and ``status``."""
    return _compute_point_cell_neighborhoods(points, d, by).selectExpr(
        "*", f"{cell_status_sql(m)} AS status"
    )


def find_sparse_cells(
    points: DataFrame,
    d: Operand,
    m: int,
    by: Sequence[str] = (),
    n_points: int | None = None,
) -> DataFrame:
    """Return the sure and uncertain cells with ``size`` and ``n3``, without computing ``n7``.

    Pass ``n_points``, if known, to avoid counting the points to size the tasks.
    """
    require_count("m", m)
    return _compute_point_cell_neighborhoods(
        points, d, by, widths=[3], max_cells=n_points
    ).filter(f"n3 <= {m}")


def grid_summary_aggregates() -> list[Column]:
    """Return the cell aggregates ``n_points``, ``n_cells``, ``n_sure`` and ``n_uncertain``."""
    return [
        F.expr("coalesce(sum(size), 0) AS n_points"),
        F.expr("count(size) AS n_cells"),
        F.expr("coalesce(sum(if(status = 'sure', size, 0)), 0) AS n_sure"),
        F.expr("coalesce(sum(if(status = 'uncertain', size, 0)), 0) AS n_uncertain"),
    ]


def approx_outlier_summary(
    points: DataFrame, d: Operand, m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count the points, the non-empty cells, and the points in sure and in uncertain cells."""
    return classify_cells(points, d, m, by).groupBy(*by).agg(*grid_summary_aggregates())


def smallest_cells(cells: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` smallest non-empty cells with their ``rank``, breaking ties by index."""
    return top_rows(cells.select(*CELL, "size"), ["size", *CELL], top)


def frequent_cells(points: DataFrame, d: float, phi: float) -> DataFrame:
    """Return the cells whose ``share`` of all points is at least ``phi``, largest first."""
    require_fraction("phi", phi)
    cells = cell_counts(points, d)
    share = F.col("size") / cells.agg(F.sum("size")).scalar()
    frequent = cells.withColumn("share", share).filter(f"share >= {operand(phi)}")
    ranked = top_rows(frequent, [F.desc("size"), *CELL], math.floor(1 / phi) + 1)
    return ranked.select(*frequent.columns, "rank")


def label_points(rows: DataFrame, d: float, m: int) -> DataFrame:
    """Label each row with its cell and cell status; rows without a valid position are ``invalid``.

    Only the sparse cells are joined to the points. Dense cells, which contain most of the points
    and all the hot spots, default to ``inlier``.
    """
    points = filter_valid_points(rows).select("point_id", "x", "y")
    sparse_cells = (
        classify_cells(points, d, m)
        .filter("status != 'inlier'")
        .select(*CELL, "status")
    )
    labelled = sized_join(
        assign_cells(points, d), materialize_sized(sparse_cells), CELL, "left"
    )
    invalid = rows.filter(f"{is_valid_position()} IS NOT TRUE")
    return union_all(
        [
            labelled.selectExpr(
                "point_id", *CELL, "coalesce(status, 'inlier') AS status"
            ),
            invalid.selectExpr("point_id", "'invalid' AS status"),
        ]
    )


def grid_outlier_sweep(
    points: DataFrame, d_values: Sequence[float], m_values: Sequence[int]
) -> DataFrame:
    """Compute ``n_cells``, ``n_sure`` and ``n_uncertain`` for all (``d``, ``m``) pairs at once."""
    for d in d_values:
        require_positive("d", d)
    cells = _compute_point_cell_neighborhoods(
        union_param_values(points, "d", d_values), "d", ["d"]
    )
    return sums_by_setting(
        cells,
        d_values,
        m_values,
        n_cells=lambda m: "1",
        n_sure=lambda m: f"if({cell_status_sql(m)} = 'sure', size, 0)",
        n_uncertain=lambda m: f"if({cell_status_sql(m)} = 'uncertain', size, 0)",
    )


def diff_grids(before: DataFrame, after: DataFrame, m: int) -> DataFrame:
    """Return the cells whose size or status differs between two snapshots of a growing grid."""
    sizes = (
        before.selectExpr(*CELL, "size AS old_size", "0L AS new_size")
        .union(after.selectExpr(*CELL, "0L", "size"))
        .groupBy(*CELL)
        .agg(F.expr("sum(old_size) AS old_size"), F.expr("sum(new_size) AS new_size"))
    )
    prefixes = ("old_", "new_")
    status_exprs = [
        f"if({prefix}size > 0, {cell_status_sql(m, prefix)}, NULL) AS {prefix}status"
        for prefix in prefixes
    ]
    return (
        cell_neighborhoods(sizes, prefixes=prefixes)
        .selectExpr(*sizes.columns, *status_exprs)
        .filter("old_size != new_size OR old_status != new_status")
    )


def filter_non_clique_points(
    points: DataFrame, clique_cells: DataFrame, d: float, m: int
) -> SizedFrame:
    """Return the points in cells of size at most ``m``.

    ``clique_cells`` is the output of ``cell_counts`` at ``CLIQUE_SCALE * d``. Every excluded point
    has at least ``m`` neighbours in its own cell, as does each of those neighbours.
    """
    sparse_cells, metrics = materialize_with_metrics(
        clique_cells.filter(f"size <= {m}"), points="coalesce(sum(size), 0)"
    )
    points_with_cells = assign_cells(
        points.select("point_id", "x", "y"), CLIQUE_SCALE * d
    )
    non_clique_points = sized_join(
        points_with_cells, SizedFrame(sparse_cells, metrics["rows"]), CELL, "left_semi"
    ).drop(*CELL)
    return SizedFrame(non_clique_points, metrics["points"])


def find_dense_regions(points: DataFrame, d: float, m: int) -> DataFrame:
    """Group adjacent inlier cells, including diagonal neighbours, into connected regions.

    Returns one row per region with its lowest cell index, ``n_cells`` and ``n_points``.
    """
    dense_cells = materialize(
        classify_cells(points, d, m)
        .filter("status = 'inlier'")
        .selectExpr(*CELL, "size", "monotonically_increasing_id() AS node")
    )
    # Checking four of the eight directions finds each adjacent pair exactly once.
    forward_neighbors = dense_cells.selectExpr(
        "*", "inline(array((0, 1), (1, -1), (1, 0), (1, 1))) AS (di, dj)"
    ).selectExpr("node AS other", "cell_i + di AS cell_i", "cell_j + dj AS cell_j")
    cell_width = operand(d / math.sqrt(8))
    edges = forward_neighbors.join(dense_cells, list(CELL)).selectExpr(
        "node", "other", f"cell_i * {cell_width} AS x", f"cell_j * {cell_width} AS y"
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.expr("coalesce(component, node)"))
        .agg(
            F.expr("min(struct(cell_i, cell_j)) AS first_cell"),
            F.expr("count(*) AS n_cells"),
            F.expr("sum(size) AS n_points"),
        )
        .select("first_cell.*", "n_cells", "n_points")
    )
