"""Nearest-neighbour search over a large set of targets, with no distance limit.

Targets are sorted in Z-order and packed into a tree. Each node stores the bounding box of each
child and one representative target in it (the *witness*). Query points traverse the tree with one
join per level. The nearest representative seen so far gives an upper bound on the distance, and
boxes beyond that bound are pruned. The search therefore adapts to the local target density, and a
distant outlier does not increase the cost for other points.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointsieve.functions.geometry import MIN_DISTANCE_TO_BOX, distance_to
from pointsieve.limits import BROADCAST_ROWS, TASK_ROWS
from pointsieve.operators.bloom import apply_bloom_filter
from pointsieve.operators.joins import sized_join
from pointsieve.operators.ordering import sort_by_z_order
from pointsieve.scratch import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_sized,
)

# Each node has up to 2**_FANOUT_BITS children.
_FANOUT_BITS = 5

# ``monotonically_increasing_id`` uses 33 bits for the row index within a partition, which leaves
# this many for the leaf index.
_LEAF_BITS = 33 - _FANOUT_BITS


def find_nearest_target(
    points: DataFrame, targets: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``nearest`` struct with the ``dist``, ``label``, ``x`` and ``y`` of the nearest target.

    Only targets in the same ``by`` group are considered, and ``nearest`` is null if there are none.
    Ties are broken by the lowest ``label_col`` value.
    """
    return find_nearest_in_tree(points, build_box_tree(targets, label_col, by), by)


def find_nearest_in_tree(
    points: DataFrame, tree: Sequence[SizedFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``nearest`` as in ``find_nearest_target``, using a tree from ``build_box_tree``."""
    locations_df, n_locations = materialize_sized(
        points.select(*by, "x", "y").distinct()
    )
    candidate_sql = f"struct({distance_to('target.x', 'target.y')} AS dist, target.*)"
    candidates = find_nearest_candidates(
        locations_df, tree, by, n_locations
    ).selectExpr(*by, "x", "y", f"{candidate_sql} AS offer")
    nearest_df = candidates.groupBy(*by, "x", "y").agg(F.min("offer").alias("nearest"))
    return sized_join(points, materialize_sized(nearest_df), ["x", "y"], "left", by)


def find_nearest_candidates(
    locations_df: DataFrame,
    tree: Sequence[SizedFrame],
    by: Sequence[str] = (),
    n_spots: int = 0,
) -> DataFrame:
    """Pair each distinct location with the few ``target`` candidates that may be nearest to it.

    A location stays in one task across all levels that are small enough to broadcast, so the boxes
    it visits on those levels are never shuffled. ``n_spots`` is the number of locations, if known,
    and is used to bound the rows per task.
    """
    *internal_levels, leaves = tree
    # Partition by a hash: Spark normalises floating-point keys, so partitioning by the raw
    # coordinates would trigger another shuffle.
    keyed_df = locations_df.select(F.hash(*locations_df.columns).alias("_spot"), "*")
    n_broadcast_levels = sum(
        level.rows <= BROADCAST_ROWS.of(locations_df) for level in internal_levels
    )
    if n_broadcast_levels > 1:
        n_partitions = math.ceil(
            (n_spots << _FANOUT_BITS) * n_broadcast_levels / TASK_ROWS.of(locations_df)
        )
        default_parallelism = locations_df.sparkSession.sparkContext.defaultParallelism
        keyed_df = keyed_df.repartition(max(n_partitions, default_parallelism), "_spot")
    frontier = keyed_df.selectExpr("*", "0L AS node", "double('inf') AS bound")
    dist_sql = distance_to("target.x", "target.y")

    def tighten_bound_sql(targets_col: str) -> str:
        return f"least(bound, array_min(transform({targets_col}, target -> {dist_sql}))) AS bound"

    for depth, level in enumerate(internal_levels):
        frontier = (
            _join_tree_level(frontier, level, depth, by)
            .selectExpr(
                *keyed_df.columns, "children", tighten_bound_sql("children.target")
            )
            .selectExpr(*keyed_df.columns, "bound", "inline(children)")
            .selectExpr(
                *keyed_df.columns, "node", "bound", f"{MIN_DISTANCE_TO_BOX} AS gap"
            )
            .filter("gap <= bound")
        )
        if depth > 0:
            # Prune all of a location's branches with the tightest bound found in any of them.
            min_bound = F.min("bound").over(Window.partitionBy(*keyed_df.columns))
            frontier = frontier.withColumn("bound", min_bound).filter("gap <= bound")
        frontier = frontier.drop("gap")

    # A single target's bounding box duplicates its coordinates, so drop it before the join.
    leaves = SizedFrame(
        leaves.frame.selectExpr(*by, "node", "children.target AS targets"), leaves.rows
    )
    return materialize(
        _join_tree_level(frontier.drop("_spot"), leaves, len(internal_levels), by)
        .selectExpr(*locations_df.columns, "targets", tighten_bound_sql("targets"))
        .selectExpr(*locations_df.columns, "bound", "explode(targets) AS target")
        .filter(f"{dist_sql} <= bound")
        .drop("bound")
    )


def _join_tree_level(
    frontier: DataFrame, level: SizedFrame, depth: int, by: Sequence[str]
) -> DataFrame:
    """Join the search frontier to one tree level on ``node``."""
    if level.rows > BROADCAST_ROWS.of(frontier):
        # Materialize the frontier, because a shuffle join also scans it to detect skewed keys.
        frontier, metrics = materialize_with_metrics(
            frontier, nodes="approx_count_distinct(node)"
        )
        # If most of a large level is unvisited, filter those nodes out before the shuffle.
        if depth > 1 and level.rows > 2 * (metrics["nodes"] << _FANOUT_BITS):
            level = SizedFrame(
                apply_bloom_filter(
                    level.frame, SizedFrame(frontier, metrics["nodes"]), ["node"]
                ),
                level.rows,
            )
    return sized_join(frontier, level, ["node"], by=by, side_is_even=True)


def build_box_tree(
    points: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    witness: str = "hash(target)",
) -> list[SizedFrame]:
    """Build a bounding-box tree and return its levels, starting at the root (node 0).

    Each level has ``node`` and ``children`` columns, and its size is its total number of children.
    The children of the last level are the distinct locations, each with its lowest ``label_col``
    value. A box's representative is the ``target`` that minimises the SQL expression ``witness``.
    """
    box_bounds = [(agg, axis) for axis in "xy" for agg in ("min", "max")]
    box_cols = [f"{agg}_{axis}" for agg, axis in box_bounds]
    targets = points.groupBy(*by, "x", "y").agg(
        F.expr(f"min(struct({label_col} AS label, x, y)) AS target")
    )
    representative = F.expr(f"min_by(target, {witness}) AS target")
    # Only the leaf level is as large as the input, so its targets are stored without boxes.
    leaves, metrics = materialize_with_metrics(
        sort_by_z_order(
            targets.selectExpr(*by, "target.label AS _label", "target.x", "target.y"),
            by,
        )
        .selectExpr(
            *by,
            f"shiftright(monotonically_increasing_id(), {_FANOUT_BITS}) AS node",
            "struct(_label AS label, x, y) AS target",
        )
        .groupBy(*by, "node")
        .agg(
            F.expr("collect_list(target) AS targets"),
            representative,
            *(
                F.expr(f"{agg}(target.{axis}) AS {agg}_{axis}")
                for agg, axis in box_bounds
            ),
        ),
        locations="coalesce(sum(size(targets)), 0)",
    )
    point_box_sql = ", ".join(f"one.{axis} AS {agg}_{axis}" for agg, axis in box_bounds)
    children_sql = f"transform(targets, one -> struct(node, one AS target, {point_box_sql})) AS children"
    levels = [
        SizedFrame(leaves.selectExpr(*by, "node", children_sql), metrics["locations"])
    ]

    nodes, max_position = _assign_leaf_positions(leaves.drop("targets"))
    n_children = metrics["rows"]
    while max_position > 0 or len(levels) == 1:
        nodes, n_parents = materialize_sized(
            nodes.withColumn("child", F.struct("node", "target", *box_cols))
            .groupBy(*by, F.shiftright("_place", _FANOUT_BITS).alias("node"))
            .agg(
                F.expr("collect_list(child) AS children"),
                representative,
                *(
                    F.expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}")
                    for agg, axis in box_bounds
                ),
            )
        )
        levels.append(SizedFrame(nodes.select(*by, "node", "children"), n_children))
        nodes = nodes.withColumn("_place", F.col("node"))
        n_children = n_parents
        max_position = max_position >> _FANOUT_BITS
    return levels[::-1]


def _assign_leaf_positions(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Add ``_place``, each leaf's consecutive 0-based Z-order index, and also return its maximum."""
    leaves = leaves.withColumn("_range", F.shiftright("node", _LEAF_BITS))
    offsets, metrics = materialize_with_metrics(
        leaves.groupBy("_range")
        .agg(
            F.expr("max(node) - min(node) + 1 AS size"),
            F.expr("max(node) AS last_node"),
        )
        .selectExpr(
            "_range", "last_node", "sum(size) OVER (ORDER BY _range) - 1 AS last_place"
        ),
        highest="coalesce(max(last_place), 0)",
    )
    offsets = SizedFrame(
        offsets.selectExpr("_range", "last_place - last_node AS _shift"),
        metrics["rows"],
    )
    leaves_with_offsets = sized_join(leaves, offsets, ["_range"], side_is_even=True)
    return (
        leaves_with_offsets.selectExpr("*", "node + _shift AS _place"),
        metrics["highest"],
    )
