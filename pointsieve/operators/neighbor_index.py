"""Neighbour counts for every point, without enumerating pairs in dense regions.

Coincident points are deduplicated into one weighted location. Regular buckets are counted with the
bucket join, or per tile when a set is counted against itself. *Dense* buckets are instead split
recursively into quadtree-style nodes that store their bounding box and total weight. A probe sums
the nodes inside its search radius, prunes those outside it, and descends only into those that
partially overlap it. Once a node fits in one task, that task continues the traversal in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointsieve.functions.geometry import (
    BOX_MARGIN,
    MAX_DISTANCE_TO_BOX,
    MIN_DISTANCE_TO_BOX,
    grid_indices_in_range,
    operand,
)
from pointsieve.functions.vectorized import (
    StripIndex,
    columns_to_numpy,
    distances,
    append_columns,
)
from pointsieve.limits import GROUP_ROWS, TASK_ROWS
from pointsieve.operators.joins import sized_join, union_all
from pointsieve.operators.neighbors import (
    point_bucket_sql,
    find_pairs_within_distance,
    aggregate_per_probe,
    explode_probe_buckets,
)
from pointsieve.operators.points import locations, expand_locations_to_points
from pointsieve.parameters import require_positive
from pointsieve.scratch import SizedFrame, materialize, materialize_sized, store

# A node is a bucket or a subdivision of one; ``path`` has one letter per split from the root.
_QUADTREE_NODE_KEYS = ("bucket", "path")
_MEMBER_COLUMNS = ("x", "y", "n_near", *_QUADTREE_NODE_KEYS)

# Number of strips per axis when a node is split.
_NUM_STRIPS = 4

# The in-memory traversal uses brute force for boxes with at most this many locations.
_MIN_BOX_SIZE = 32

# Tile width in multiples of ``d``. With its margin, a tile overlaps at most 196 regular buckets.
_TILE_WIDTH = 24


def neighbor_counts(points: DataFrame, d: float) -> DataFrame:
    """Return ``n_neighbors``, the number of other points within ``d``, for each ``point_id``."""
    sized_locations = materialize_sized(locations(points))
    location_counts = NeighborIndex(sized_locations.frame, d).count_own(sized_locations)
    return expand_locations_to_points(location_counts, points).selectExpr(
        "point_id", "n_near - 1 AS n_neighbors"
    )


class NeighborIndex:
    """Spatial index that counts the points of a fixed set within ``d`` of any number of probes."""

    def __init__(self, locations_df: DataFrame, d: float) -> None:
        """Build the index from ``locations_df``, a materialized result of ``locations``."""
        require_positive("d", d)
        self._d = d
        self._leaf_rows = max(1, TASK_ROWS.of(locations_df) // 8)
        self._levels: list[SizedFrame] = []
        self._leaves: list[DataFrame] = []

        members = locations_df.selectExpr(
            "x", "y", "weight", point_bucket_sql(d), "''"
        ).toDF(*_MEMBER_COLUMNS)
        nodes = materialize_sized(
            self._squares(members).filter(f"size > {GROUP_ROWS.of(locations_df)}")
        )
        regular_df = (
            sized_join(members, nodes, _QUADTREE_NODE_KEYS, "left_anti")
            if nodes.rows
            else members
        )
        self._ordinary = regular_df.drop(*_QUADTREE_NODE_KEYS)
        while nodes.rows:
            self._levels.append(nodes)
            assigned_df = materialize(
                _descend_quadtree(sized_join(members, nodes, _QUADTREE_NODE_KEYS))
            )
            self._leaves.append(assigned_df.filter("is_leaf").drop("is_leaf"))
            members = assigned_df.filter("NOT is_leaf").drop("is_leaf")
            nodes = store(self._squares(members))

    def count_near(self, probes: SizedFrame) -> DataFrame:
        """Add ``n_near``, the number of indexed points within ``d``. Probes must have an id."""
        zero_counts = probes.frame.selectExpr("*", "0L AS n_near")
        return self._with_crowded(
            probes,
            [zero_counts, find_pairs_within_distance(probes, self._ordinary, self._d)],
        )

    def count_own(self, sized_locations: SizedFrame) -> DataFrame:
        """Add ``n_near`` to the indexed locations, with far fewer comparisons than ``count_near``."""
        if not self._levels:
            return _count_neighbors_in_tiles(sized_locations.frame, self._d)
        bucketed_df = sized_locations.frame.selectExpr(
            "*", f"{point_bucket_sql(self._d)} AS bucket", "'' AS path"
        )
        regular_df, dense_df = (
            sized_join(bucketed_df, self._levels[0], _QUADTREE_NODE_KEYS, how).select(
                sized_locations.frame.columns
            )
            for how in ("left_anti", "left_semi")
        )
        dense_regular_pairs = find_pairs_within_distance(
            materialize_sized(dense_df), self._ordinary, self._d
        )
        return self._with_crowded(
            sized_locations,
            [_count_neighbors_in_tiles(regular_df, self._d), dense_regular_pairs],
        )

    def _with_crowded(
        self, probes: SizedFrame, partial_counts: list[DataFrame]
    ) -> DataFrame:
        """Sum each probe's ``partial_counts`` and its counts from dense buckets."""
        d = operand(self._d)
        probe_columns = probes.frame.columns
        frontier = explode_probe_buckets(probes.frame, self._d).selectExpr(
            "*", "'' AS path"
        )
        leaf_probes = []
        for nodes in self._levels:
            overlapping_df = materialize(
                sized_join(frontier, nodes, _QUADTREE_NODE_KEYS)
                .filter(f"{MIN_DISTANCE_TO_BOX} <= {d}")
                .selectExpr(
                    *frontier.columns,
                    "total",
                    "is_leaf",
                    f"{MAX_DISTANCE_TO_BOX} > {d} AS cut",
                )
            )
            partial_counts.append(
                overlapping_df.filter("NOT cut").withColumnRenamed("total", "n_near")
            )
            leaf_probes.append(
                overlapping_df.filter("cut AND is_leaf").select(*frontier.columns)
            )
            frontier = (
                overlapping_df.filter("cut AND NOT is_leaf")
                .selectExpr("*", f"explode(sequence(0, {_NUM_STRIPS**2 - 1})) AS part")
                .selectExpr(
                    *probe_columns, "bucket", f"{_child_path_sql('part')} AS path"
                )
            )
        if leaf_probes:
            partial_counts.append(self._count_in_leaves(union_all(leaf_probes)))
        partial_counts = union_all(
            df.select(*probe_columns, "n_near") for df in partial_counts
        )
        return aggregate_per_probe(
            partial_counts, probe_columns, "sum(n_near) AS n_near"
        )

    def _squares(self, members: DataFrame) -> DataFrame:
        return members.groupBy(*_QUADTREE_NODE_KEYS).agg(
            F.expr("count(*) AS size"),
            F.expr(f"count(*) <= {self._leaf_rows} AS is_leaf"),
            F.expr("sum(n_near) AS total"),
            *(
                F.expr(f"{agg}({axis}) AS {agg}_{axis}")
                for axis in "xy"
                for agg in ("min", "max")
            ),
        )

    def _count_in_leaves(self, leaf_probes: DataFrame) -> DataFrame:
        """Count within leaves, salting probes into bounded slices that each get a copy of the leaf."""
        d = self._d
        group_keys = [*_QUADTREE_NODE_KEYS, "slice"]
        slice_counts = materialize_sized(
            leaf_probes.groupBy(*_QUADTREE_NODE_KEYS).agg(
                F.expr(f"ceil(count(*) / {self._leaf_rows}) AS n_slices")
            )
        )
        salted_probes = sized_join(
            leaf_probes, slice_counts, _QUADTREE_NODE_KEYS
        ).selectExpr(
            *leaf_probes.columns,
            f"pmod(xxhash64({', '.join(leaf_probes.columns)}), n_slices) AS slice",
        )
        replicated_leaves = sized_join(
            union_all(self._leaves), slice_counts, _QUADTREE_NODE_KEYS
        ).selectExpr(*_MEMBER_COLUMNS, "explode(sequence(0, n_slices - 1)) AS slice")

        def count_leaf_neighbors(probes: pa.Table, leaf: pa.Table) -> pa.Table:
            leaf_arrays = columns_to_numpy(leaf, "x", "y", "n_near")
            return append_columns(
                probes,
                n_near=_sum_neighbor_weights(
                    *columns_to_numpy(probes, "x", "y"), *leaf_arrays, d
                ),
            )

        schema = salted_probes.selectExpr("*", "0L AS n_near").schema
        return (
            salted_probes.groupBy(*group_keys)
            .cogroup(replicated_leaves.groupBy(*group_keys))
            .applyInArrow(count_leaf_neighbors, schema)
        )


def _count_neighbors_in_tiles(locations_df: DataFrame, d: float) -> DataFrame:
    """Add ``n_near`` among locations in regular buckets, shuffling about 1.2 copies of each."""
    radius = operand(BOX_MARGIN * d)
    width = operand(_TILE_WIDTH * d)
    columns = locations_df.columns

    def count_tile_neighbors(tile: pa.Table) -> pa.Table:
        x, y, weight = columns_to_numpy(tile, "x", "y", "weight")
        owned_rows = tile.filter(tile["is_home"]).select(columns)
        n_near = StripIndex(x, y, d, 3).weight_near(
            *columns_to_numpy(owned_rows, "x", "y"), weight
        )
        return append_columns(owned_rows, n_near=n_near)

    return (
        locations_df.selectExpr(
            "*", f"explode({grid_indices_in_range('x', radius, width)}) AS i"
        )
        .selectExpr("*", f"explode({grid_indices_in_range('y', radius, width)}) AS j")
        .selectExpr(
            "*", f"i = floor(x / {width}) AND j = floor(y / {width}) AS is_home"
        )
        .groupBy("i", "j")
        .applyInArrow(
            count_tile_neighbors, locations_df.selectExpr("*", "0L AS n_near").schema
        )
    )


def _descend_quadtree(members: DataFrame) -> DataFrame:
    """Assign members of non-leaf nodes to child nodes. The input must be joined to its nodes."""

    def strip_index_sql(axis: str) -> str:
        fraction_sql = (
            f"coalesce(try_divide({axis} - min_{axis}, max_{axis} - min_{axis}), 0D)"
        )
        return f"least(floor({fraction_sql} * {_NUM_STRIPS}), {_NUM_STRIPS - 1})"

    child_path = _child_path_sql(
        f"{strip_index_sql('x')} * {_NUM_STRIPS} + {strip_index_sql('y')}"
    )
    assigned_df = members.withColumn("path", F.expr(f"if(is_leaf, path, {child_path})"))
    return assigned_df.select(*_MEMBER_COLUMNS, "is_leaf")


def _child_path_sql(child_index: str) -> str:
    return f"concat(path, char(ascii('a') + {child_index}))"


def _sum_neighbor_weights(
    x: np.ndarray,
    y: np.ndarray,
    box_x: np.ndarray,
    box_y: np.ndarray,
    weight: np.ndarray,
    d: float,
) -> np.ndarray:
    """Sum the weights of a box's locations within ``d`` of each probe by recursive bisection."""
    if len(weight) <= _MIN_BOX_SIZE:
        return weight @ (distances(x, y, box_x[:, None], box_y[:, None]) <= d)
    min_x = box_x.min()
    max_x = box_x.max()
    min_y = box_y.min()
    max_y = box_y.max()
    min_dist = distances(x, y, x.clip(min_x, max_x), y.clip(min_y, max_y))
    max_dist = distances(
        np.maximum(x - min_x, max_x - x), np.maximum(y - min_y, max_y - y), 0, 0
    )
    totals = np.where(max_dist <= d, weight.sum(), 0)
    partial_overlap_idx = np.flatnonzero((min_dist <= d) & (max_dist > d))
    if len(partial_overlap_idx):
        x = x[partial_overlap_idx]
        y = y[partial_overlap_idx]
        split_coords = box_x if max_x - min_x > max_y - min_y else box_y
        for half_idx in np.array_split(
            split_coords.argpartition(len(split_coords) // 2), 2
        ):
            totals[partial_overlap_idx] += _sum_neighbor_weights(
                x, y, box_x[half_idx], box_y[half_idx], weight[half_idx], d
            )
    return totals
