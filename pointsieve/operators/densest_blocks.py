"""k-centre clustering with ``z`` outliers, when ``z`` is too large for a summary to fit in a task.

Implements the greedy algorithm of Charikar et al. (2001) on a grid stored as a distributed table. A
disc whose radius is one cell side lies within the 3x3 block around its centre. Selecting the
densest such block ``k`` times, and marking the surrounding 7x7 block as covered each time,
therefore leaves at most ``z`` points uncovered whenever the cell side is at least the optimal
radius. All other points are then within sqrt(32) cell sides of a centre.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.operators.grid import (
    CELL,
    assign_cells,
    cell_counts,
    cell_neighborhoods,
)
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.ordering import top_rows
from pointsieve.operators.sweeps import explode_param_values
from pointsieve.scratch import SizedFrame, materialize

# Ratio between successive grid sizes, which range down to the precision of the coordinates.
_GRID_RATIO = 1.25
_GRIDS_PER_BATCH = 13


def densest_block_centers(points: DataFrame, k: int, z: int) -> DataFrame:
    """Return up to ``k`` centres whose radius, excluding ``z`` outliers, is within 7.1x optimal."""
    max_abs_coord = points.selectExpr("max(greatest(abs(x), abs(y)))").first()[0]
    d = math.sqrt(8) * (max_abs_coord or 1.0)
    for stride in (_GRIDS_PER_BATCH, 1):
        d_values = [
            d / _GRID_RATIO ** (stride * step) for step in range(_GRIDS_PER_BATCH)
        ]
        selected_cells, uncovered_counts = _select_cells_greedily(
            cell_counts(explode_param_values(points, "d", d_values), "d", ["d"]), k
        )
        d = min(
            (grid_d for grid_d, count in uncovered_counts.items() if count <= z),
            default=d,
        )
    center_cells = SizedFrame(selected_cells.filter(F.col("d") == d).select(*CELL), k)
    centers = sized_join(
        assign_cells(points, d), center_cells, CELL, "left_semi"
    ).groupBy(*CELL)
    centers = centers.agg(F.expr("min(struct(point_id, x, y)) AS center")).select(
        "center.*"
    )
    return materialize(top_rows(centers, ["point_id"], k, "center_rank"))


def _select_cells_greedily(
    cells: DataFrame, k: int
) -> tuple[DataFrame, dict[float, int]]:
    """Return the selected cells and the number of uncovered points for each grid size ``d``."""
    cells = materialize(cells.withColumn("left_size", F.col("size")))
    selections = []
    for _ in range(k):
        blocks = cell_neighborhoods(cells, ["d"], prefixes=("", "left_"), widths=[3])
        densest_agg = F.max(F.struct("left_n3", "left_size", *CELL)).alias("pick")
        densest_df = blocks.groupBy("d").agg(densest_agg)
        # There is only one row per grid, so recreate it as a local table to truncate the lineage.
        densest_df = cells.sparkSession.createDataFrame(densest_df.toArrow())
        selections.append(densest_df.select("d", "pick.cell_i", "pick.cell_j"))
        is_covered = " AND ".join(f"abs({col} - pick.{col}) <= 3" for col in CELL)
        cells = materialize(
            sized_join(
                cells, SizedFrame(densest_df, _GRIDS_PER_BATCH), ["d"]
            ).selectExpr(
                "d", *CELL, "size", f"if({is_covered}, 0L, left_size) AS left_size"
            )
        )
    return union_all(selections), dict(cells.groupBy("d").sum("left_size").collect())
